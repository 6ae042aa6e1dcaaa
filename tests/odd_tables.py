"""Small input tables covering edge cases. All names, titles and malformed lines are synthetic test data."""

from datetime import datetime
from math import inf, nan

LARGE_ID = 9_000_000_001
EARLY = datetime(2019, 1, 31, 23, 59, 59)
MIDDLE = datetime(2023, 6, 1)
LATE = datetime(2024, 5, 31)

RATINGS = [
    *[
        (1, movie_id, rating, EARLY)
        for movie_id, rating in [(1, 5.0), (2, 4.0), (3, 3.0), (99, 4.5)]
    ],
    *[
        (2, movie_id, rating, MIDDLE)
        for movie_id, rating in [
            (1, 1.0),
            (3, 5.0),
            (4, 4.5),
            (7, 5.0),
            (LARGE_ID, 10.0),
        ]
    ],
    *[
        (3, 2, 3.0, None),
        (3, 4, 3.0, LATE),
        (3, 4, 3.0, LATE),
        (3, 4, 2.0, LATE),
        (3, 4, 5.0, None),
    ],
    *[
        (LARGE_ID, movie_id, 4.7, EARLY)
        for movie_id in (1, 1, 2, 3, 4, 5, 6, 7, 8, LARGE_ID)
    ],
    *[
        (4, 5, 2.5, LATE),
        (5, 8, 4.0, EARLY),
        (6, 1, 5.0, EARLY),
        (6, 2, -1.0, LATE),
        (1, 4, 2.0, LATE),
    ],
    *[
        (7, 2, 5.0, None),
        (7, 6, 1.0, None),
        (8, 1, 4.0, EARLY),
        (9, 1, 4.0, EARLY),
        (-3, 1, 0.0, EARLY),
    ],
    *[
        (None, 1, 3.0, LATE),
        (1, None, 3.0, LATE),
        (1, 5, None, LATE),
        (1, 5, nan, LATE),
        (10, 5, inf, LATE),
    ],
]

MOVIES = [
    (1, "Alpha (2001)", "Action|Comedy"),
    (2, "Beta, The (2002)", "Action"),
    (3, 'Say "Hi", Gamma (2003)', "Drama|Romance|Drama"),
    (4, "Délta  (2004) ", "|Comedy|| drama|Drama|"),
    (5, "Epsilon", "(no genres listed)"),
    (6, "The Beta (1950)", "Action"),
    (7, None, "𝒜|Ａ|Action"),
    (8, "(1999)", None),
    (9, "X", ""),
    (10, "Long " + "la" * 700 + " Tail (2010)", "War"),
    (LARGE_ID, "ゼータ𝒜 (2020)", "Comedy"),
]

LINKS = [
    (1, "0000101"),
    (2, "102"),
    (3, "0000103"),
    (4, "104"),
    (5, "tt105"),
    (6, "101"),
    (7, None),
    (9, "109"),
]
LINKS += [(10, "1" * 19), (LARGE_ID, "999999999999999999"), (77, "177"), (78, "")]

CREW = [
    ("tt0000101", "p1", "p2,p3"),
    ("tt0000101", "p1", "p2,p3"),
    ("xx101", "p4,,p1,", " p3"),
    ("tt0000102", "p1", "\\N"),
    ("tt0000103", "\\N", None),
    ("tt104", "p3", "p9,p9,\\N"),
    ("tt109", "", "\\N"),
    ("tt177", "p9", "p8"),
    ("tt999999999999999999", "Ü,z", "p7"),
    ("tt555", "p7", "p8"),
    ("tt_105", "p1", "p1"),
    ("t", "p1", "p1"),
]

GENOME_SCORES = [
    *[
        (1, 1, 0.6),
        (1, 2, 0.8),
        (1, 2, 0.8),
        (2, 2, 0.6),
        (2, 1, 0.8),
        (3, 1, 0.0),
        (3, 2, None),
    ],
    *[
        (4, 1, 1.0),
        (4, LARGE_ID, 0.5),
        (4, 3, nan),
        (6, 1, 0.6),
        (6, 2, 0.8),
        (LARGE_ID, 3, -0.25),
        (LARGE_ID, 2, inf),
    ],
    *[(5, 2, 0.3), (99, 1, 0.9), (99, 7, 0.1)],
]

ANSWERS = [
    *[
        (1, 100, 1, 2.0),
        (2, 100, 1, 5.0),
        (2, 100, 1, 5.0),
        (3, 100, 3, 2.0),
        (4, 100, 1, None),
        (5, 100, None, 5.0),
    ],
    *[
        (6, 101, 99, 4.0),
        (7, 102, 2, None),
        (8, 1, 3, 3.0),
        (9, 1, 4, 3.0),
        (10, 103, 2, 5.0),
        (11, 103, 6, 1.0),
    ],
    *[
        (20 + i, 104, movie_id, 1.0 + i * 3 % 5)
        for i, movie_id in enumerate([2, 7, LARGE_ID, 1, 3, 4, 5, 6, 8, 9, 10, 77, 99])
    ],
]

EXTERNAL_RATINGS = [
    (1, "101", 1.0),
    (50, "000102", 4.0),
    (50, "102", 3.3),
    (50, "102", 3.3),
    (50, "tt102", 5.0),
]
EXTERNAL_RATINGS += [
    (50, None, 2.0),
    (50, "", 2.0),
    (51, "103", None),
    (51, "404", 9.0),
    (50, "104", 1.0),
]

TITLE_RATINGS = [
    *[
        (60, title, 4.0)
        for title in [
            "THE BETA",
            " alpha ",
            "alpha ",
            "DÉLTA",
            "Delta",
            "Alpa",
            "Alpa",
            "Alphaa",
        ]
    ],
    *[
        (61, title, 2.0)
        for title in [
            None,
            "",
            "(1999)",
            "Y",
            "XY",
            "Aplha",
            "ゼータ",
            "ゼタ𝒜",
            "A Beta, An",
        ]
    ],
    *[
        (62, "Long " + "la" * 350 + edit + "la" * 349 + " Tail", 5.0)
        for edit in ["l", "lo", "laa", "oo"]
    ],
    (63, "Epsilom", None),
]

PAIRS = [
    (1, 2),
    (2, 1),
    (2, 2),
    (1, 3),
    (3, 3),
    (1, 4),
    (4, LARGE_ID),
    (1, 6),
    (1, 5),
    (9, 9),
    (1, 99),
    (None, 1),
    (1, 2),
]

ALS_SETTINGS = [
    (1, 2, 0.1, 2),
    (2, 2, 0.1, 2),
    (3, 0, 0.1, 2),
    (4, 2, nan, 2),
    (5, 2, 0.0, 2),
    (6, None, 0.1, 2),
]

FILES = {
    (1, "ratings.csv"): [
        "userId,movieId,rating,timestamp",
        *[
            "1,2,3.5,9",
            "1,2,3.5,9",
            " 1,  2, -1.0",
            '"1", "002","4"',
            '1,2," 4"',
            "1,2,4 ",
            "1,2,1e1",
            "1,2,NaN",
        ],
        *[
            "",
            None,
            "1,2",
            '1,"2,3',
            '1,2,3,a"b',
            "userId,movieId,rating",
            f"1,{'9' * 19},3",
            "1,2,.5",
            " ",
        ],
        "1,2,3," + '"a""b",' * 5_000,
    ],
    (2, "ratings.csv"): [
        'note, "rating",movieId,userId,rating',
        '"a, ""b""",2,7,8,x',
        "x,2,7",
        '"x" ,2,7,8',
    ],
    (3, "ratings.csv"): ["userId,movieId,score", "1,2,3"],
    (4, "ratings.csv"): [None, "userId,movieId,rating", "1,2,3"],
    (5, "ratings.csv"): ["userId,movieId,rating"],
    (1, "movies.csv"): [
        "id,name,kinds",
        *[
            '3,"Say ""Hi"", Gamma (2003)",Drama|Romance|Drama',
            "1,Older,A",
            "20, Néw ,|A||A|b,extra",
        ],
        *["21,,", '22,"",""'],
        *[
            "23,Short",
            " 24,Spaced,A",
            '25,"Open,A',
            "8,(1999),",
            '26,"""",\\N',
            "x,Bad,A",
            "",
        ],
    ],
    (2, "movies.csv"): ["id,name,kinds", "01,Newer,B", "1,Newest,C", "9,X,"],
    (1, "links.csv"): [
        "movieId,imdbId",
        "1,0000101,5",
        '"2","102"',
        "3,",
        "4",
        "5, 105",
        "6,tt1",
        '7,107,"',
        "-8,1",
    ],
    (1, "genome-scores.csv"): [
        "movieId,tagId,relevance",
        *["1,1,1", "1,2,-0.01", "1,3,2.5E-4", "1,4,7.5e+04,x", "1,5,1e999"],
        *["1,6,NaN", "1,7, 1", "1,8,1.", "1,9", "1,9,1d"],
    ],
    (1, "crew.tsv"): [
        "title\tdirectors\twriters",
        *[
            'tt01\tb,a,,b, c\t"x,y"',
            "tt02\t\\N\t",
            "tt03\t\\N,a\tb\textra",
            "tt04\ta",
            "t5\ta\tb",
            "tt6x\ta\tb",
        ],
    ],
    (1, "other.csv"): [
        'small,large, "huge",mixed,,blank',
        *[
            "2147483647,2147483648,9223372036854775808,1,1,",
            "-2147483648,-9223372036854775808,1,2.5E-4,NaN,  ",
        ],
        *['x,x,x,"', "0000000000000000000000001"],
    ],
    (1, "notes.txt"): ["a,b", "1,2"],
}

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "links": LINKS,
    "crew": CREW,
    "genome_scores": GENOME_SCORES,
    "answers": [(*answer, LATE) for answer in ANSWERS],
    "external_ratings": EXTERNAL_RATINGS,
    "title_ratings": TITLE_RATINGS,
    "movie_pairs": [(pair_id, *pair) for pair_id, pair in enumerate(PAIRS, 1)],
    "als_settings": ALS_SETTINGS,
    "file_lines": [
        (*file_key, line_no, line)
        for file_key, lines in FILES.items()
        for line_no, line in enumerate(lines, 1)
    ],
}
