"""Movie metadata transformations: titles, genres, crew and tag scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import text
from matinee.functions.numbers import finite_or_zero
from matinee.operators.ratings import distinct_liked_pairs, mark_liked, rating_counts
from matinee.runtime.scaling import skew_join, top_per_group

# Maps each crew role to the column that lists its members.
ROLES = {"director": "directors", "writer": "writers"}


def with_titles(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add a ``title`` column. Movies missing from the catalogue are dropped unless ``how`` is "left"."""
    return skew_join(df, movies.select("movie_id", "title"), "movie_id", how)


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``genres`` as an array, preserving the original values, order and duplicates."""
    return movies.select("movie_id", text.split_genres(F.col("genres")).alias("genres"))


def explode_genres(df: DataFrame, movies: DataFrame, *, repeats: bool) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie. Genres are deduplicated unless ``repeats`` is set."""
    genres = movie_genres(movies)
    if not repeats:
        genres = genres.withColumn("genres", F.array_distinct("genres"))
    return (
        skew_join(df, genres, "movie_id")
        .withColumn("genre", F.explode("genres"))
        .drop("genres")
    )


def parse_link_ids(links: DataFrame) -> DataFrame:
    """Parse ``imdb_id`` as a number and drop links where it is not numeric."""
    return links.select(
        "movie_id", text.parse_id(F.col("imdb_id")).alias("imdb_id")
    ).filter(F.isnotnull("imdb_id"))


def clean_crew(crew: DataFrame) -> DataFrame:
    """Aggregate crew rows by ``imdb_id`` into sorted, deduplicated ``directors`` and ``writers`` arrays."""

    def collect_people(name: str) -> Column:
        fields = F.array_join(
            F.collect_set(text.nullify_missing_people(F.col(name))),
            text.PERSON_SEPARATOR,
        )
        return text.sorted_set(text.pieces(fields, text.PERSON_SEPARATOR)).alias(name)

    return (
        crew.withColumn("imdb_id", text.parse_title_key(F.col("title_key")))
        .filter(F.isnotnull("imdb_id"))
        .groupBy("imdb_id")
        .agg(*map(collect_people, ROLES.values()))
    )


def movie_crew(links: DataFrame, crew: DataFrame) -> DataFrame:
    """Return ``movie_id, imdb_id, directors, writers``. Movies that share an ``imdb_id`` get the same crew."""
    return skew_join(parse_link_ids(links), clean_crew(crew), "imdb_id")


def explode_crew(crews: DataFrame) -> DataFrame:
    """Explode the director and writer arrays into one row per ``role`` and ``person``."""
    roles = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.col(name).alias("people"))
            for role, name in ROLES.items()
        ]
    )
    return (
        crews.select("*", F.inline(roles))
        .withColumn("person", F.explode("people"))
        .drop("people", *ROLES.values())
    )


def tag_vectors(genome_scores: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``tags``, an array of ``tag_id, relevance`` structs sorted by tag.

    Duplicate scores are removed, and a null or non-finite relevance becomes 0. The array length is
    bounded by the size of the tag vocabulary.
    """
    score = F.struct("tag_id", finite_or_zero("relevance").alias("relevance"))
    return genome_scores.groupBy("movie_id").agg(
        F.sort_array(F.collect_set(score)).alias("tags")
    )


def tag_maps(genome_scores: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``tags`` as a map from tag to relevance, omitting zero scores."""
    scores = F.filter("tags", lambda tag: tag.relevance != 0)
    return tag_vectors(genome_scores).withColumn("tags", F.map_from_entries(scores))


def tag_counts(genome_scores: DataFrame) -> DataFrame:
    """Count distinct tags per movie as ``movie_id, n_tags``. Use this when the scores are not needed."""
    return genome_scores.groupBy("movie_id").agg(
        F.count_distinct("tag_id").cast("int").alias("n_tags")
    )


def movie_categories(movies: DataFrame, crews: DataFrame) -> DataFrame:
    """Return each movie's sorted, distinct ``genres, directors, writers``. ``crews`` comes from ``movie_crew``."""
    genres = movie_genres(movies).withColumn("genres", text.sorted_set(F.col("genres")))
    return genres.join(crews.drop("imdb_id"), "movie_id")


def movie_features(movies: DataFrame, crews: DataFrame, tags: DataFrame) -> DataFrame:
    """Join ``movie_categories`` to ``tag_vectors`` or ``tag_counts``, keeping movies present in all three inputs."""
    return movie_categories(movies, crews).join(tags, "movie_id")


def feature_coverage(
    movies: DataFrame,
    links: DataFrame,
    crew: DataFrame,
    genome_scores: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Report which feature table inputs are available for each catalogue movie, along with its rating count."""
    crew_flags = clean_crew(crew).select("imdb_id", F.lit(True).alias("has_crew"))
    link_flags = skew_join(
        parse_link_ids(links), crew_flags, "imdb_id", "left"
    ).withColumn("has_link", F.lit(True))
    genome_flags = (
        genome_scores.select("movie_id")
        .distinct()
        .withColumn("has_genome", F.lit(True))
    )
    return (
        movies.join(link_flags, "movie_id", "left")
        .join(genome_flags, "movie_id", "left")
        .join(rating_counts(ratings), "movie_id", "left")
        .fillna(
            {"has_link": False, "has_crew": False, "has_genome": False, "n_ratings": 0}
        )
        .withColumn("has_features", F.col("has_crew") & F.col("has_genome"))
        .select(
            "movie_id",
            "has_link",
            "has_crew",
            "has_genome",
            "has_features",
            "n_ratings",
        )
    )


def crew_rating_stats(ratings: DataFrame, crews: DataFrame) -> DataFrame:
    """Compute rating counts and the mean rating per role and person. Ratings are pre-aggregated by movie."""
    movie_stats = (
        mark_liked(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if("liked").alias("liked"),
            F.sum("rating").alias("total"),
        )
    )
    return (
        explode_crew(crews.join(movie_stats, "movie_id"))
        .groupBy("role", "person")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            F.sum("liked").alias("n_liked"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )


def fan_counts(ratings: DataFrame) -> DataFrame:
    """Count the distinct users who liked each movie, returning ``movie_id, n_fans``."""
    return (
        distinct_liked_pairs(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_fans"))
    )


def genre_top_movies(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return ``genre, rank, movie_id, title, n_fans`` for the top ``n`` movies per genre by fan count."""
    genre = F.explode(F.array_distinct(text.split_genres(F.col("genres"))))
    liked_movies = movies.join(fan_counts(ratings), "movie_id").withColumn(
        "genre", genre
    )
    top_movies = top_per_group(liked_movies, "genre", [F.desc("n_fans"), "movie_id"], n)
    return top_movies.select("genre", "rank", "movie_id", "title", "n_fans")
