"""Test the main jobs on small text files with hand-calculated expected results."""

from math import sqrt

import pytest

from matinee import cli
from matinee.plans import catalog, factors, neighbors, onboarding, ratings
from matinee.sources.tables import GUEST_USER_ID
from tests.support import assert_rows, collect_sorted_rows, write_text

NEW_USER_ID = 50

FILES = {
    "movies.csv": [
        "movieId,title,genres",
        "1,Alpha (2001),Action|Comedy",
        '2,"Beta, The (2002)",Action',
        '3,"Say ""Hi"", Gamma (2003)",Drama|Romance',
        "4,Delta (2004),Comedy|Drama",
        "5,Epsilon (2005),(no genres listed)",
        "6,Zeta (2006),Action",
    ],
    "ratings.csv": [
        "rating, userId, movieId",
        *[
            "5,1,1",
            "4,1,2",
            "3,1,3",
            "1,2,1",
            "5,2,3",
            "4.5,2,4",
            "3,3,2",
            "3,3,4",
            "2.5,4,5",
        ],
    ],
    "answers.csv": [
        "answer_id,user_id,movie_id,rating,answered_at",
        f"1,{NEW_USER_ID},1,5,",
        f"2,{NEW_USER_ID},3,2,",
    ],
    "links.csv": ["movieId,imdbId", "1,0000101", "2,0000102", "3,0000103", "4,0000104"],
    "genome-scores.csv": [
        "movieId,tagId,relevance",
        "1,1,0.6",
        "1,2,0.8",
        "2,2,0.6",
        "2,1,0.8",
        "4,1,1.0",
    ],
    "data.tsv": [
        "title\tdirectors\twriters",
        *[
            "tt0000101\tnm1\tnm2,nm3",
            "tt0000102\tnm1\t\\N",
            "tt0000103\t\\N\t\\N",
            "tt0000999\tnm9\tnm9",
        ],
    ],
    "movie_pairs.csv": ["pair_id,movie_a,movie_b", "1,1,2", "2,2,2", "3,1,3"],
    "external_ratings.csv": ["user_id,imdb_id,rating", "7,102,4.3", "7,555,1"],
    "title_ratings.tsv": ["The Beta\t5", "Alpha", "Omega\t2"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("example")
    for name, lines in FILES.items():
        write_text(path / name, *lines)
    return str(path)


def test_user_means_and_liked_ratings(spark, folder):
    assert_rows(
        ratings.user_means(spark, folder),
        [(1, 3, 4.0), (2, 3, 3.5), (3, 2, 3.0), (4, 1, 2.5)],
    )
    liked = collect_sorted_rows(
        ratings.liked_ratings(spark, folder), "user_id", "movie_id"
    )
    assert liked == [(1, 1), (1, 2), (2, 3), (2, 4), (3, 2), (3, 4), (4, 5)]


def test_user_id_filter_and_custom_sql_query(spark, folder):
    assert_rows(
        ratings.user_ratings(spark, folder, user_id=4),
        [(4, 5, "Epsilon (2005)", 2.5, None)],
    )
    statement = (
        "SELECT title FROM ratings JOIN movies USING (movie_id) WHERE rating = 5"
    )
    result = ratings.sql_view(
        spark, folder, statement=statement, tables="ratings,movies"
    )
    assert_rows(result, [("Alpha (2001)",), ('Say "Hi", Gamma (2003)',)])


def test_user_cosine_similarity(spark, folder):
    expected = [(1, 3 / sqrt(10)), (2, 1 / sqrt(12)), (3, 2 / sqrt(6)), (4, 0.0)]
    assert_rows(neighbors.user_similarity(spark, folder).drop("query_id"), expected)


def test_two_nearest_and_farthest_neighbors(spark, folder):
    assert collect_sorted_rows(
        neighbors.recommend_neighbors(spark, folder, k=2), "movie_id"
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        neighbors.recommend_neighbors_ranked(spark, folder, k=2), "rank", "movie_id"
    ) == [(1, 2), (2, 4)]
    assert collect_sorted_rows(
        neighbors.nearest_users_farthest(spark, folder, k=2), "rank", "user_id"
    ) == [(1, 4), (2, 2)]


def test_rated_movie_features_for_user_include_tag_scores(spark, folder):
    (row,) = catalog.rated_movie_features(
        spark, folder, user_id=3, tag_scores=True
    ).collect()
    assert (row.movie_id, row.n_tags, row.tags) == (2, 2, [(1, 0.8), (2, 0.6)])


def test_matches_ratings_by_imdb_id_and_title(spark, folder):
    assert_rows(
        onboarding.ratings_by_imdb_id(spark, folder),
        [(7, "102", 2, 4.3), (7, "555", None, 1.0)],
    )
    expected_by_title = [
        (GUEST_USER_ID, "The Beta", 5.0, 2, 1),
        (GUEST_USER_ID, "Omega", 2.0, None, 0),
    ]
    assert_rows(onboarding.ratings_by_title(spark, folder), expected_by_title)


def test_cli_prints_questionnaire_and_recommends_from_answers(
    spark, folder, tmp_path, capsys
):
    cli.main(
        [
            "questionnaire",
            folder,
            "--user-id",
            "60",
            "--questions",
            "2",
            "--pool-size",
            "2",
        ]
    )
    assert "Beta, The (2002)" in capsys.readouterr().out

    answers_path = write_text(
        tmp_path / "mine.csv", "movie_id,rating", "1,1", "2,", "5,1", "5,4"
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "recommend_neighbors",
            folder,
            "--answers",
            answers_path,
            "--k",
            "1",
            "--output",
            output_path,
        ]
    )
    assert_rows(spark.read.parquet(output_path), [(GUEST_USER_ID, 5, "Epsilon (2005)")])


def test_cli_prompts_for_ratings_interactively(spark, folder, monkeypatch, capsys):
    responses = iter(["great", "4"])
    monkeypatch.setattr(
        "builtins.input",
        lambda prompt: next(responses) if prompt.startswith("Epsilon") else "",
    )
    cli.main(["recommend_neighbors", folder, "--ask", "--k", "1"])
    stdout = capsys.readouterr().out
    assert "'great' is not a number" in stdout
    assert "Epsilon (2005)" in stdout
