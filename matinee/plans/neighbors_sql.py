"""DuckDB reference queries for the taste and neighbour jobs."""

from matinee.plans.inputs_sql import ANSWERS_CTE, GENRES_CTE, LABELED_RATINGS_CTE

_SIMILARITIES_TEMPLATE = """
known AS (SELECT user_id, genre, sum({weight}) AS n FROM rated JOIN genre_rows USING (movie_id) GROUP BY ALL),
asking AS (
    SELECT user_id AS query_id, genre, sum({weight}) AS n FROM {new} JOIN genre_rows USING (movie_id) GROUP BY ALL
),
known_lengths AS (SELECT user_id, sqrt(sum(n * n)) AS length FROM known GROUP BY ALL HAVING length > 0),
asking_lengths AS (SELECT query_id, sqrt(sum(n * n)) AS query_length FROM asking GROUP BY ALL HAVING query_length > 0),
products AS (
    SELECT query_id, user_id, sum(asking.n * known.n) AS product FROM asking JOIN known USING (genre) GROUP BY ALL
),
similarities AS (
    SELECT query_id, user_id, coalesce(product, 0) / (query_length * length) AS similarity
    FROM (FROM asking_lengths, known_lengths WHERE query_id <> user_id) LEFT JOIN products USING (query_id, user_id)
),
neighbors AS (
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) {order}, user_id)::INT AS rank,
           user_id, similarity
    FROM similarities QUALIFY rank <= 4
),
votes AS (
    SELECT query_id AS user_id, movie_id, title, sum(similarity) AS score, count(*)::INT AS n_neighbors
    FROM neighbors JOIN fans USING (user_id) JOIN movies USING (movie_id) GROUP BY query_id, movie_id, title
)"""
_INPUTS_CTE = f"{LABELED_RATINGS_CTE}, {ANSWERS_CTE}, {GENRES_CTE}"
_NEAREST_CTE = (
    _INPUTS_CTE
    + ","
    + _SIMILARITIES_TEMPLATE.format(weight="liked::INT", new="answered", order="DESC")
)
_FARTHEST_CTE = (
    _INPUTS_CTE
    + ","
    + _SIMILARITIES_TEMPLATE.format(weight="liked::INT", new="answered", order="ASC")
)
_SIGNED_NEAREST_CTE = (
    _INPUTS_CTE
    + ","
    + _SIMILARITIES_TEMPLATE.format(
        weight="if(liked, 1, -1)", new="answered", order="DESC"
    )
)

LIKED_GENRES = f"""WITH {LABELED_RATINGS_CTE}, {GENRES_CTE}
SELECT user_id, movie_id, rating, genre FROM rated JOIN genre_rows USING (movie_id) WHERE liked"""

USER_GENRE_COUNTS = (
    f"SELECT user_id, genre, count(*) AS n_liked FROM ({LIKED_GENRES}) GROUP BY ALL"
)

USER_SIMILARITY = f"WITH {_NEAREST_CTE} SELECT * FROM similarities"

NEAREST_USERS = f"WITH {_NEAREST_CTE} SELECT * FROM neighbors"

FARTHEST_USERS = f"WITH {_FARTHEST_CTE} SELECT * FROM neighbors"

NEAREST_USERS_SIGNED = f"WITH {_SIGNED_NEAREST_CTE} SELECT * FROM neighbors"

NEIGHBOR_LIKES = f"WITH {_NEAREST_CTE} SELECT query_id, user_id, movie_id FROM neighbors JOIN fans USING (user_id)"

NEIGHBOR_RECOMMENDATIONS = (
    f"WITH {_NEAREST_CTE} SELECT user_id, movie_id, title FROM votes"
)

RANKED_NEIGHBOR_RECOMMENDATIONS = f"""WITH {_NEAREST_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, score, n_neighbors
FROM votes ANTI JOIN counted USING (user_id, movie_id) QUALIFY rank <= 20"""

NEIGHBOR_HITS = f"""WITH {_INPUTS_CTE},
divided AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY answer_id DESC) <= 10 AS held_out FROM counted),
judged AS (
    SELECT *, rating >= avg(rating) FILTER (NOT held_out) OVER (PARTITION BY user_id) - 1e-9 AS liked FROM divided
),
earlier AS (FROM judged WHERE NOT held_out),
{_SIMILARITIES_TEMPLATE.format(weight="liked::INT", new="earlier", order="DESC")}
SELECT user_id, count(*) FILTER (liked) AS n_liked, count(score) AS n_recommended,
       count(score) FILTER (liked) AS n_hits
FROM judged LEFT JOIN votes USING (user_id, movie_id)
WHERE held_out AND user_id IN (SELECT query_id FROM asking_lengths) GROUP BY user_id"""

CO_LIKED_MOVIES = f"""WITH {LABELED_RATINGS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM fans),
scores AS (
    SELECT a.movie_id, b.movie_id AS related_id, count(*) AS n_shared, count(*) / sqrt(a.n_fans * b.n_fans) AS score
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, related_id)::INT AS rank,
       related_id, n_shared, score
FROM scores QUALIFY rank <= 10"""

_WALK_STEP_TEMPLATE = """
at_fans_{after} AS MATERIALIZED (
    SELECT walker, user_id, sum(mass / n_fans) AS mass FROM mass_{before} JOIN edges USING (movie_id) GROUP BY ALL
),
mass_{after} AS MATERIALIZED (
    SELECT walker, movie_id, sum(mass) AS mass FROM (
        SELECT walker, movie_id, 0.85 * mass / n_likes AS mass FROM at_fans_{after} JOIN edges USING (user_id)
        UNION ALL SELECT walker, movie_id, 0.15 * mass FROM mass_0
    ) GROUP BY ALL
)"""

RANDOM_WALK_RECOMMENDATIONS = f"""WITH {LABELED_RATINGS_CTE}, {ANSWERS_CTE},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans, count(*) OVER (PARTITION BY user_id) AS n_likes FROM fans
),
mass_0 AS MATERIALIZED (
    SELECT user_id AS walker, movie_id, 1 / count(*) OVER (PARTITION BY user_id) AS mass
    FROM answered WHERE liked AND movie_id IN (SELECT movie_id FROM fans)
),
{",".join(_WALK_STEP_TEMPLATE.format(before=step, after=step + 1) for step in range(5))},
scores AS (SELECT walker AS user_id, movie_id, mass AS score FROM mass_5 WHERE mass > 0)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id)::INT AS rank,
       movie_id, score
FROM scores ANTI JOIN counted USING (user_id, movie_id) QUALIFY rank <= 20"""
