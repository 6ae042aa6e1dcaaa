"""DuckDB reference queries for the onboarding jobs."""

from matinee.plans.inputs_sql import ANSWERS_CTE, NUMERIC_LINKS_CTE

_NORMALIZED_TITLE = r"""nullif(regexp_replace(regexp_replace(regexp_replace(
    trim(lower(title), ' '), ' *\([0-9]{4}\)$', ''), ', (the|a|an)$', ''), '^(the|a|an) ', ''), '') AS reduced"""

_TITLES_CTE = f"""
known AS (SELECT *, {_NORMALIZED_TITLE} FROM movies),
typed AS (SELECT *, {_NORMALIZED_TITLE} FROM title_ratings)"""

NEW_USER_RATINGS = (
    f"WITH {ANSWERS_CTE} SELECT user_id, movie_id, rating, liked FROM answered"
)

RATINGS_BY_IMDB_ID = f"""WITH {NUMERIC_LINKS_CTE}
SELECT e.user_id, e.imdb_id, l.movie_id, e.rating
FROM external_ratings e LEFT JOIN numbered_links l
  ON l.imdb_id = CASE WHEN regexp_full_match(e.imdb_id, '[0-9]{{1,18}}') THEN try_cast(e.imdb_id AS BIGINT) END
WHERE isfinite(e.rating)"""

RATINGS_BY_TITLE = f"""WITH {_TITLES_CTE},
matches AS (SELECT reduced, min(movie_id) AS movie_id, count(*) AS n FROM known GROUP BY reduced)
SELECT user_id, title, rating, movie_id, coalesce(n, 0) AS n_matches
FROM typed LEFT JOIN matches USING (reduced) WHERE isfinite(rating)"""

# DuckDB's built-in edit distance counts bytes, so check each position for a single-character edit instead.
TITLE_SUGGESTIONS = f"""WITH {_TITLES_CTE},
unmatched AS (
    SELECT reduced AS typed_title, count(*) AS n_rows FROM typed ANTI JOIN known USING (reduced) GROUP BY reduced
),
alike_in_length AS (
    SELECT *, greatest(length(typed_title), length(reduced)) AS longer
    FROM unmatched JOIN known ON abs(length(typed_title) - length(reduced)) <= 1
)
SELECT typed_title, movie_id, title, n_rows FROM alike_in_length
WHERE list_bool_or([
    left(typed_title, i) = left(reduced, i) AND right(typed_title, longer - i - 1) = right(reduced, longer - i - 1)
    FOR i IN range(longer)
])"""
