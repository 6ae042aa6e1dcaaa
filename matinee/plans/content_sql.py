"""DuckDB reference queries for the content jobs."""

from matinee.plans.inputs_sql import (
    ANSWERS_CTE,
    FEATURES_CTE,
    LABELED_RATINGS_CTE,
    TAGS_CTE,
)

_SET_SCORE_COLUMNS = {
    "genres": "genre_score",
    "directors": "director_score",
    "writers": "writer_score",
}
_JACCARD_SCORES = ", ".join(
    f"len(list_intersect(a.{set_col}, b.{set_col})) / nullif(len(list_distinct(a.{set_col} || b.{set_col})), 0) AS {score_col}"
    for set_col, score_col in _SET_SCORE_COLUMNS.items()
)
_CONCAT_OVERLAP_SCORES = ", ".join(
    f"len(list_intersect(a.{set_col}, b.{set_col})) / nullif(len(a.{set_col} || b.{set_col}), 0) AS {score_col}"
    for set_col, score_col in _SET_SCORE_COLUMNS.items()
)

# The next two CTE fragments require a table of movie pairs named ``requests``.
_TAG_SCORES_CTE = """
products AS (
    SELECT movie_a, movie_b, sum(a.relevance * b.relevance) AS product
    FROM (SELECT DISTINCT movie_a, movie_b FROM requests)
    JOIN tag_rows a ON a.movie_id = movie_a JOIN tag_rows b ON b.movie_id = movie_b AND a.tag_id = b.tag_id
    GROUP BY ALL
),
tag_scores AS (
    SELECT requests.*, coalesce(product, 0) / nullif(a.tag_length * b.tag_length, 0) AS tag_score
    FROM requests LEFT JOIN products USING (movie_a, movie_b)
    JOIN tagged a ON a.movie_id = movie_a JOIN tagged b ON b.movie_id = movie_b
)"""
COMPARISONS_CTE = f"""{_TAG_SCORES_CTE},
parts AS (
    SELECT tag_scores.* EXCLUDE (tag_score), {_JACCARD_SCORES}, tag_score
    FROM tag_scores JOIN features a ON a.movie_id = movie_a JOIN features b ON b.movie_id = movie_b
),
compared AS (
    SELECT *, coalesce(list_sum([genre_score, director_score, writer_score, tag_score]), 0) AS score FROM parts
)"""

MOVIE_COMPARISONS = f"WITH {FEATURES_CTE}, requests AS (FROM movie_pairs), {COMPARISONS_CTE} SELECT * FROM compared"

MOVIE_SIMILARITY = f"SELECT pair_id, movie_a, movie_b, score FROM ({MOVIE_COMPARISONS})"

TAG_SIMILARITY = f"WITH {TAGS_CTE}, requests AS (FROM movie_pairs), {_TAG_SCORES_CTE} SELECT * FROM tag_scores"

CATEGORY_SIMILARITY = f"""WITH {FEATURES_CTE}
SELECT movie_pairs.*, {_JACCARD_SCORES}
FROM movie_pairs JOIN categories a ON a.movie_id = movie_a JOIN categories b ON b.movie_id = movie_b"""

CATEGORY_SIMILARITY_CONCAT = f"""WITH {FEATURES_CTE}
SELECT movie_pairs.*, {_CONCAT_OVERLAP_SCORES}
FROM movie_pairs JOIN categories a ON a.movie_id = movie_a JOIN categories b ON b.movie_id = movie_b"""

SIMILAR_MOVIES = f"""WITH {FEATURES_CTE},
requests AS MATERIALIZED (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b FROM features a JOIN features b ON a.movie_id <> b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM answers)
), {COMPARISONS_CTE}
SELECT movie_a AS movie_id,
       row_number() OVER (PARTITION BY movie_a ORDER BY round(score, 9) DESC, movie_b)::INT AS rank,
       movie_b AS similar_id, score
FROM compared QUALIFY rank <= 10"""

CONTENT_RECOMMENDATIONS = f"""WITH {ANSWERS_CTE}, {TAGS_CTE},
profiles AS (
    SELECT user_id, tag_id, sum(relevance) AS weight
    FROM answered JOIN tag_rows USING (movie_id) WHERE liked GROUP BY ALL
),
lengths AS (SELECT user_id, sqrt(sum(weight * weight)) AS length FROM profiles GROUP BY user_id),
products AS (
    SELECT user_id, movie_id, sum(weight * relevance) AS product FROM profiles JOIN tag_rows USING (tag_id) GROUP BY ALL
),
scores AS (
    SELECT user_id, movie_id, title, coalesce(product, 0) / (length * tag_length) AS score
    FROM (FROM lengths, tagged WHERE length > 0 AND tag_length > 0)
    JOIN movies USING (movie_id) LEFT JOIN products USING (user_id, movie_id)
    ANTI JOIN counted USING (user_id, movie_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, score
FROM scores QUALIFY rank <= 20"""

USER_TAG_PROFILES = f"""WITH {LABELED_RATINGS_CTE}, {TAGS_CTE},
weights AS (
    SELECT user_id, tag_id, sum(relevance) AS weight FROM rated JOIN tag_rows USING (movie_id) WHERE liked GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, tag_id)::INT AS rank,
       tag_id, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 10"""
