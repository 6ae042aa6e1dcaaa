"""DuckDB SQL for the final results of the streaming jobs that have no batch equivalent."""

from matinee.plans.content_sql import MOVIE_SIMILARITY
from matinee.plans.ingest_sql import LOADED_RATINGS
from matinee.plans.inputs_sql import GENRES_CTE, VALID_RATINGS_CTE

DELIVERY_LOG = f"""
SELECT delivery_id, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT delivery_id FROM file_lines WHERE file_name = 'ratings.csv')
LEFT JOIN ({LOADED_RATINGS}) USING (delivery_id) GROUP BY delivery_id"""

GENRE_ACTIVITY = f"""WITH {VALID_RATINGS_CTE}, {GENRES_CTE}
SELECT date_trunc('month', rated_at)::DATE AS month_start, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM usable JOIN distinct_genre_rows USING (movie_id) WHERE rated_at IS NOT NULL GROUP BY ALL"""

SCORED_COMPARISONS = f"""
SELECT movie_pairs.*, score FROM movie_pairs LEFT JOIN ({MOVIE_SIMILARITY}) USING (pair_id)"""
