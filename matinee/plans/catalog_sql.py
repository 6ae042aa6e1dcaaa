"""DuckDB reference queries for the catalog jobs."""

from matinee.plans.inputs_sql import (
    CREWS_CTE,
    FEATURES_CTE,
    GENRES_CTE,
    LABELED_RATINGS_CTE,
    TAGS_CTE,
    VALID_RATINGS_CTE,
)

MOVIE_TITLES = "SELECT movie_id, title FROM movies"

ANSWERED_MOVIE_TITLES = (
    "SELECT movie_id, title FROM movies SEMI JOIN answers USING (movie_id)"
)

MOVIE_GENRES = f"WITH {GENRES_CTE} SELECT movie_id, genres FROM genre_lists"

CLEAN_CREW = f"WITH {CREWS_CTE} SELECT imdb_id, directors, writers FROM crew_sets"

MOVIE_CREW = f"WITH {CREWS_CTE} SELECT movie_id, imdb_id, directors, writers FROM crews"

TAG_VECTORS = f"WITH {TAGS_CTE} SELECT movie_id, tags FROM tagged"

MOVIE_FEATURES = f"WITH {FEATURES_CTE} SELECT movie_id, genres, directors, writers, tags FROM features"

FIRST_MOVIES = f"""WITH {FEATURES_CTE}
SELECT movie_id, genres, directors, writers, n_tags FROM features ORDER BY movie_id LIMIT 10"""

FIRST_MOVIE = f"SELECT * FROM ({FIRST_MOVIES}) ORDER BY movie_id LIMIT 1"

FEATURE_COVERAGE = f"""WITH {FEATURES_CTE}, {VALID_RATINGS_CTE}
SELECT movie_id,
       movie_id IN (SELECT movie_id FROM numbered_links) AS has_link,
       movie_id IN (SELECT movie_id FROM crews) AS has_crew,
       movie_id IN (SELECT movie_id FROM genome_scores) AS has_genome,
       movie_id IN (SELECT movie_id FROM features) AS has_features,
       (SELECT count(*) FROM usable WHERE usable.movie_id = movies.movie_id) AS n_ratings
FROM movies"""

RATED_MOVIE_FEATURES = f"""WITH {FEATURES_CTE}, {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, genres, directors, writers, n_tags FROM usable JOIN features USING (movie_id)"""

CREW_RATING_STATS = f"""WITH {CREWS_CTE}, {LABELED_RATINGS_CTE}
SELECT role, person, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
       count(*) FILTER (liked) AS n_liked, avg(rating) AS mean_rating
FROM credits JOIN rated USING (movie_id) GROUP BY role, person"""

CREW_RELATED_MOVIES = f"""WITH {CREWS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id, role) AS size FROM credits),
role_scores AS (
    SELECT a.movie_id, b.movie_id AS related_id, count(*) / (a.size + b.size - count(*)) AS score
    FROM sized a JOIN sized b ON a.role = b.role AND a.person = b.person AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.role, a.size, b.size
),
scores AS (SELECT movie_id, related_id, sum(score) AS score FROM role_scores GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, related_id)::INT AS rank,
       related_id, score
FROM scores QUALIFY rank <= 10"""

CREW_COMPONENTS = f"""WITH RECURSIVE {CREWS_CTE},
edges AS MATERIALIZED (
    SELECT DISTINCT a.movie_id AS here, b.movie_id AS there FROM credits a JOIN credits b USING (person)
),
lowest(movie_id, component_id) USING KEY (movie_id) AS (
    SELECT movie_id, movie_id FROM crews
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM lowest changed JOIN edges ON here = changed.movie_id JOIN recurring.lowest known ON known.movie_id = there
    WHERE changed.component_id < known.component_id GROUP BY there
)
SELECT movie_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""
