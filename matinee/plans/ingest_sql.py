"""DuckDB reference queries for the load and merge jobs."""

from matinee.plans.inputs_sql import ANSWERS_CTE, FEATURES_CTE, VALID_RATINGS_CTE
from matinee.plans.onboarding_sql import RATINGS_BY_IMDB_ID

_ID_PATTERN = "'[0-9]{1,18}'"
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

_SPLIT_TEMPLATE = """
split AS (
    SELECT delivery_id, file_name, line_no,
           CASE WHEN regexp_full_match(',' || line, '({field})+') THEN [
               CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(',' || line, '{field}', 1)
           ] END AS f
    FROM file_lines WHERE line <> ''
)"""
_FIELDS_CTE = _SPLIT_TEMPLATE.format(field=',("(?:[^"]|"")*"|[^",]*)')
_LTRIMMED_FIELDS_CTE = _SPLIT_TEMPLATE.format(field=', *("(?:[^"]|"")*"|[^",]*)')

LOADED_RATINGS = rf"""WITH {_LTRIMMED_FIELDS_CTE},
headers AS (SELECT delivery_id, f AS names FROM split WHERE file_name = 'ratings.csv' AND line_no = 1),
picked AS (
    SELECT delivery_id, line_no, f[list_position(names, 'userId')] AS u, f[list_position(names, 'movieId')] AS m,
           f[list_position(names, 'rating')] AS r
    FROM split LEFT JOIN headers USING (delivery_id) WHERE file_name = 'ratings.csv' AND line_no > 1
)
SELECT delivery_id, line_no,
       coalesce(regexp_full_match(u, {_ID_PATTERN}) AND regexp_full_match(m, {_ID_PATTERN})
                AND regexp_full_match(r, '-?[0-9]+(\.[0-9]+)?'), false) AS accepted,
       if(accepted, try_cast(u AS BIGINT), NULL) AS user_id,
       if(accepted, try_cast(m AS BIGINT), NULL) AS movie_id,
       if(accepted, try_cast(r AS DOUBLE), NULL) AS rating
FROM picked"""

LOADED_MOVIES = f"""WITH {_FIELDS_CTE}
SELECT delivery_id, line_no, coalesce(len(f) >= 3 AND regexp_full_match(f[1], {_ID_PATTERN}), false) AS accepted,
       if(accepted, try_cast(f[1] AS BIGINT), NULL) AS movie_id,
       if(accepted, nullif(f[2], ''), NULL) AS title,
       if(accepted, [g FOR g IN string_split(f[3], '|') IF g <> ''], NULL) AS genres
FROM split WHERE file_name = 'movies.csv' AND line_no > 1"""

LOADED_LINKS = f"""WITH {_FIELDS_CTE}
SELECT delivery_id, line_no,
       coalesce(regexp_full_match(f[1], {_ID_PATTERN}) AND regexp_full_match(f[2], {_ID_PATTERN}), false) AS accepted,
       if(accepted, try_cast(f[1] AS BIGINT), NULL) AS movie_id,
       if(accepted, try_cast(f[2] AS BIGINT), NULL) AS imdb_id
FROM split WHERE file_name = 'links.csv' AND line_no > 1"""

LOADED_GENOME_SCORES = f"""WITH {_FIELDS_CTE}
SELECT delivery_id, line_no,
       coalesce(regexp_full_match(f[1], {_ID_PATTERN}) AND regexp_full_match(f[2], {_ID_PATTERN})
                AND regexp_full_match(f[3], {_NUMBER_PATTERN}) AND isfinite(try_cast(f[3] AS DOUBLE)), false) AS accepted,
       if(accepted, try_cast(f[1] AS BIGINT), NULL) AS movie_id,
       if(accepted, try_cast(f[2] AS BIGINT), NULL) AS tag_id,
       if(accepted, try_cast(f[3] AS DOUBLE), NULL) AS relevance
FROM split WHERE file_name = 'genome-scores.csv' AND line_no > 1"""

LOADED_CREW = rf"""
WITH split AS (
    SELECT delivery_id, line_no, string_split(line, chr(9)) AS f
    FROM file_lines WHERE file_name = 'crew.tsv' AND line_no > 1 AND line <> ''
)
SELECT delivery_id, line_no, len(f) >= 3 AND regexp_full_match(substr(f[1], 3), {_ID_PATTERN}) AS accepted,
       if(accepted, try_cast(substr(f[1], 3) AS BIGINT), NULL) AS imdb_id,
       if(accepted, [p FOR p IN string_split(f[2], ',') IF p <> '' AND f[2] <> '\N'], NULL) AS directors,
       if(accepted, [p FOR p IN string_split(f[3], ',') IF p <> '' AND f[3] <> '\N'], NULL) AS writers
FROM split"""

CSV_SCHEMAS = f"""WITH {_LTRIMMED_FIELDS_CTE},
cells AS (
    SELECT delivery_id, file_name, line_no, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS cell
    FROM split WHERE ends_with(file_name, '.csv')
),
types AS (
    SELECT delivery_id, file_name, column_no, count(*) AS n_values,
           CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double' END AS data_type
    FROM cells WHERE line_no > 1 AND cell <> '' GROUP BY ALL
)
SELECT delivery_id, file_name, column_no, cell AS column_name, coalesce(data_type, 'string') AS data_type,
       coalesce(n_values, 0) AS n_values
FROM cells LEFT JOIN types USING (delivery_id, file_name, column_no) WHERE line_no = 1"""

MERGED_CATALOG = f"""WITH {_FIELDS_CTE},
changes AS (
    SELECT try_cast(f[1] AS BIGINT) AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM split WHERE file_name = 'movies.csv' AND line_no > 1 AND len(f) >= 3 AND regexp_full_match(f[1], {_ID_PATTERN})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivery_id DESC, line_no DESC) = 1
)
SELECT c.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN c.title IS DISTINCT FROM m.title OR c.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'unchanged' END AS status
FROM changes c LEFT JOIN movies m ON c.movie_id = m.movie_id
UNION ALL SELECT *, 'unchanged' FROM movies ANTI JOIN changes USING (movie_id)"""

APPENDED_RATINGS = f"""WITH {VALID_RATINGS_CTE}, {ANSWERS_CTE}
SELECT user_id, movie_id, rating, false AS is_new FROM usable
UNION ALL SELECT user_id, movie_id, rating, true FROM counted"""

LATEST_RATINGS = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

MERGED_RATINGS = f"""WITH {VALID_RATINGS_CTE}, {_LTRIMMED_FIELDS_CTE},
stamps AS (
    SELECT delivery_id, body.line_no, body.f[list_position(header.f, 'timestamp')] AS stamp
    FROM split body JOIN split header USING (delivery_id, file_name)
    WHERE file_name = 'ratings.csv' AND header.line_no = 1
),
pooled AS (
    SELECT user_id, movie_id, rating, rated_at, NULL::BIGINT AS delivery_id FROM usable
    UNION ALL
    SELECT user_id, movie_id, rating,
           make_timestamp(try_cast(regexp_extract(stamp, '^[0-9]{{1,10}}$') AS BIGINT) * 1000000), delivery_id
    FROM ({LOADED_RATINGS}) JOIN stamps USING (delivery_id, line_no) WHERE accepted
)
FROM pooled QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, delivery_id NULLS FIRST
) = 1"""

_LATEST_PER_KEY_TEMPLATE = "WHERE accepted QUALIFY row_number() OVER (PARTITION BY {} ORDER BY delivery_id DESC, line_no DESC) = 1"

REFRESHED_FEATURES = f"""WITH {FEATURES_CTE},
new_genres AS (SELECT movie_id, genres FROM ({LOADED_MOVIES}) {_LATEST_PER_KEY_TEMPLATE.format("movie_id")}),
new_links AS (SELECT movie_id, imdb_id FROM ({LOADED_LINKS}) {_LATEST_PER_KEY_TEMPLATE.format("movie_id")}),
new_crew AS (SELECT imdb_id, directors, writers FROM ({LOADED_CREW}) {_LATEST_PER_KEY_TEMPLATE.format("imdb_id")}),
new_scores AS (SELECT movie_id, tag_id, relevance FROM ({LOADED_GENOME_SCORES}) {_LATEST_PER_KEY_TEMPLATE.format("movie_id, tag_id")}),
new_tags AS (
    SELECT movie_id, list({{'tag_id': tag_id, 'relevance': relevance}} ORDER BY tag_id) AS tags
    FROM (FROM new_scores UNION ALL FROM tag_rows ANTI JOIN new_scores USING (movie_id, tag_id)) GROUP BY movie_id
),
refreshed AS (
    SELECT movie_id, list_sort(list_distinct(genres)) AS genres, list_sort(list_distinct(directors)) AS directors,
           list_sort(list_distinct(writers)) AS writers, tags
    FROM (FROM new_genres UNION ALL FROM genre_lists ANTI JOIN new_genres USING (movie_id))
    JOIN (FROM new_links UNION ALL FROM numbered_links ANTI JOIN new_links USING (movie_id)) USING (movie_id)
    JOIN (FROM new_crew UNION ALL FROM crew_sets ANTI JOIN new_crew USING (imdb_id)) USING (imdb_id)
    JOIN new_tags USING (movie_id)
)
SELECT coalesce(a.movie_id, b.movie_id) AS movie_id,
       CASE WHEN b.movie_id IS NULL THEN 'inserted' WHEN a.movie_id IS NULL THEN 'removed'
            WHEN a.genres = b.genres AND a.directors = b.directors AND a.writers = b.writers AND a.tags = b.tags
                THEN 'unchanged'
            ELSE 'updated' END AS status,
       a.genres, a.directors, a.writers, a.tags
FROM refreshed a FULL JOIN features b ON a.movie_id = b.movie_id"""

CURRENT_RATINGS = f"""
WITH own AS ({LATEST_RATINGS}), translated AS ({RATINGS_BY_IMDB_ID})
SELECT user_id, movie_id, rating, 'own' AS source FROM own
UNION ALL
SELECT user_id, movie_id, avg(rating), 'imported' FROM translated ANTI JOIN own USING (user_id, movie_id)
WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id"""

RATING_VERDICTS = """
WITH checked AS (
    SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
                   WHEN rating IS NULL OR NOT isfinite(rating) THEN 'no_rating'
                   WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
                   WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS fault
    FROM ratings
),
judged AS (
    SELECT user_id, coalesce(fault, if(row_number() OVER latest_first = 1, 'clean', 'repeated')) AS verdict
    FROM checked
    WINDOW latest_first AS (PARTITION BY user_id, movie_id, fault ORDER BY rated_at DESC NULLS LAST, rating DESC)
),
verdicts AS (
    SELECT unnest(['missing_id', 'no_rating', 'out_of_range', 'unknown_movie', 'repeated', 'clean']) AS verdict
)
SELECT v.verdict, count(j.verdict) AS n_rows, count(DISTINCT user_id) AS n_users
FROM verdicts v LEFT JOIN judged j ON v.verdict = j.verdict GROUP BY v.verdict"""
