"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

VALID_RATINGS_CTE = """
usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

LABELED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
rated AS (
    SELECT *, rating >= user_mean - 1e-9 AS liked
    FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM usable)
),
fans AS (SELECT DISTINCT user_id, movie_id FROM rated WHERE liked)"""

ANSWERS_CTE = """
counted AS (
    SELECT answer_id, user_id, movie_id, rating
    FROM answers WHERE movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY answer_id DESC) = 1
),
answered AS (SELECT *, rating >= avg(rating) OVER (PARTITION BY user_id) - 1e-9 AS liked FROM counted)"""

GENRES_CTE = """
genre_lists AS (
    SELECT movie_id, [g FOR g IN string_split(coalesce(genres, ''), '|') IF g <> ''] AS genres FROM movies
),
genre_rows AS (SELECT movie_id, unnest(genres) AS genre FROM genre_lists),
distinct_genre_rows AS (SELECT DISTINCT * FROM genre_rows)"""

NUMERIC_LINKS_CTE = """
numbered_links AS (
    SELECT movie_id, try_cast(imdb_id AS BIGINT) AS imdb_id FROM links WHERE regexp_full_match(imdb_id, '[0-9]{1,18}')
)"""

CREWS_CTE = NUMERIC_LINKS_CTE + r""",
crew_fields AS (
    SELECT try_cast(substr(title_key, 3) AS BIGINT) AS imdb_id,
           coalesce(string_agg(nullif(directors, '\N'), ','), '') AS directors,
           coalesce(string_agg(nullif(writers, '\N'), ','), '') AS writers
    FROM crew WHERE regexp_full_match(substr(title_key, 3), '[0-9]{1,18}') GROUP BY 1
),
crew_sets AS (
    SELECT imdb_id,
           list_sort(list_distinct([p FOR p IN string_split(directors, ',') IF p <> ''])) AS directors,
           list_sort(list_distinct([p FOR p IN string_split(writers, ',') IF p <> ''])) AS writers
    FROM crew_fields
),
crews AS (SELECT movie_id, imdb_id, directors, writers FROM numbered_links JOIN crew_sets USING (imdb_id)),
credits AS (
    SELECT movie_id, 'director' AS role, unnest(directors) AS person FROM crews
    UNION ALL SELECT movie_id, 'writer', unnest(writers) FROM crews
)"""

TAGS_CTE = """
tag_rows AS (
    SELECT DISTINCT movie_id, tag_id, CASE WHEN isfinite(relevance) THEN relevance ELSE 0 END AS relevance
    FROM genome_scores
),
tagged AS (
    SELECT movie_id, count(*)::INT AS n_tags, sqrt(sum(relevance * relevance)) AS tag_length,
           list({'tag_id': tag_id, 'relevance': relevance} ORDER BY tag_id) AS tags
    FROM tag_rows GROUP BY movie_id
)"""

FEATURES_CTE = f"""{GENRES_CTE}, {CREWS_CTE}, {TAGS_CTE},
categories AS (
    SELECT movie_id, list_sort(list_distinct(genres)) AS genres, directors, writers
    FROM genre_lists JOIN crews USING (movie_id)
),
features AS (SELECT * FROM categories JOIN tagged USING (movie_id))"""
