"""DuckDB SQL equivalents of the rating jobs."""

from matinee.plans.inputs_sql import GENRES_CTE, LABELED_RATINGS_CTE, VALID_RATINGS_CTE

RAW_RATINGS = "SELECT user_id, movie_id, rating FROM ratings"

MOST_ACTIVE_USER_RATINGS = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, title, rating, rated_at FROM usable LEFT JOIN movies USING (movie_id)
WHERE user_id = (SELECT user_id FROM usable GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

USER_MEANS = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY user_id"""

CENTERED_RATINGS = f"""WITH {LABELED_RATINGS_CTE}
SELECT user_id, movie_id, rating,
       CASE WHEN abs(rating - user_mean) < 1e-9 THEN 0 ELSE rating - user_mean END AS centered
FROM rated"""

LIKED_RATINGS = f"WITH {LABELED_RATINGS_CTE} SELECT user_id, movie_id, rating FROM rated WHERE liked"

RATING_COUNTS = f"WITH {VALID_RATINGS_CTE} SELECT movie_id, count(*) AS n_ratings FROM usable GROUP BY movie_id"

MOST_RATED_IDS = f"""
SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id)::INT AS rank, movie_id, n_ratings
FROM ({RATING_COUNTS}) QUALIFY rank <= 200"""

MOST_RATED = f"SELECT rank, movie_id, title, n_ratings FROM ({MOST_RATED_IDS}) LEFT JOIN movies USING (movie_id)"

RATED_MOVIES = f"""WITH {VALID_RATINGS_CTE}
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM movies JOIN usable USING (movie_id) GROUP BY movie_id, title"""

GENRE_TOP_MOVIES = f"""WITH {LABELED_RATINGS_CTE}, {GENRES_CTE},
fan_counts AS (SELECT movie_id, count(*) AS n_fans FROM fans GROUP BY movie_id)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_fans DESC, movie_id)::INT AS rank,
       movie_id, title, n_fans
FROM fan_counts JOIN distinct_genre_rows USING (movie_id) JOIN movies USING (movie_id) QUALIFY rank <= 20"""

_BIAS_PASS_TEMPLATE = """
movies_{after} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, avg(residual - bias) AS bias
    FROM residuals JOIN users_{before} USING (user_id) GROUP BY movie_id
),
users_{after} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, avg(residual - bias) AS bias
    FROM residuals JOIN movies_{after} USING (movie_id) GROUP BY user_id
)"""

RATING_BIASES = f"""WITH {VALID_RATINGS_CTE},
residuals AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS residual FROM usable),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM usable),
{",".join(_BIAS_PASS_TEMPLATE.format(before=i, after=i + 1) for i in range(10))}
SELECT side, id, n_ratings, CASE WHEN abs(bias) < 1e-9 THEN 0 ELSE bias END AS bias
FROM (SELECT 'user' AS side, user_id AS id, n_ratings, bias FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10)"""
