"""DuckDB reference queries for the evaluation jobs that do not require a trained model."""

from matinee.plans.content_sql import COMPARISONS_CTE
from matinee.plans.inputs_sql import FEATURES_CTE, VALID_RATINGS_CTE

TIME_SPLIT_CTE = f"""{VALID_RATINGS_CTE},
dated AS (SELECT *, coalesce(rated_at > max(rated_at) OVER () - INTERVAL 365 DAY, false) AS is_test FROM usable),
training AS (FROM dated WHERE NOT is_test),
test AS (FROM dated WHERE is_test),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY user_id)"""

BASELINE_ERRORS = f"""WITH {TIME_SPLIT_CTE},
movie_means AS (
    SELECT movie_id, avg(rating) AS movie_mean, avg(rating - user_mean) AS movie_lead
    FROM training JOIN user_means USING (user_id) GROUP BY movie_id
),
predictors AS (SELECT unnest(['global_mean', 'user_mean', 'movie_mean', 'user_plus_movie']) AS predictor),
guesses AS (
    SELECT predictor, rating,
           CASE predictor WHEN 'global_mean' THEN (SELECT avg(rating) FROM training) WHEN 'user_mean' THEN user_mean
                          WHEN 'movie_mean' THEN movie_mean ELSE user_mean + movie_lead END AS guess
    FROM test LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id), predictors
)
SELECT predictor, count(rating) AS n_test, count(guess) AS n_scored, avg((rating - guess) ** 2) AS mse
FROM predictors LEFT JOIN guesses USING (predictor) GROUP BY predictor"""

CONTENT_PREDICTIONS = f"""WITH {TIME_SPLIT_CTE}, {FEATURES_CTE},
evidence AS MATERIALIZED (
    SELECT user_id, asked.movie_id AS movie_a, known.movie_id AS movie_b, n, total
    FROM (SELECT DISTINCT user_id, movie_id FROM test SEMI JOIN features USING (movie_id)) asked
    JOIN (
        SELECT user_id, movie_id, count(*) AS n, sum(rating) AS total
        FROM training SEMI JOIN features USING (movie_id) GROUP BY ALL
    ) known USING (user_id)
    WHERE asked.movie_id <> known.movie_id
),
requests AS MATERIALIZED (SELECT DISTINCT movie_a, movie_b FROM evidence), {COMPARISONS_CTE},
predictions AS (
    SELECT user_id, movie_a AS movie_id, sum(n)::BIGINT AS n_history, sum(score * total) / sum(score * n) AS prediction
    FROM evidence JOIN compared USING (movie_a, movie_b) WHERE score > 1e-9 GROUP BY ALL
)
SELECT user_id, movie_id, rating, n_history, prediction FROM test JOIN predictions USING (user_id, movie_id)"""
