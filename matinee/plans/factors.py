"""Jobs that train the ALS model and generate recommendations from it.

``train_als`` persists a model. Jobs that use the stored model train one first if none exists,
and reject a model that was trained with different settings.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import (
    catalog,
    evaluation,
    factors,
    lists,
    onboarding,
    recommend,
    tastes,
)
from matinee.operators.cells import Effort
from matinee.operators.factors import AlsSettings, FactorModel
from matinee.operators.ratings import POOL_SIZE, RATING_COLUMNS
from matinee.operators.recommend import Blend
from matinee.plans.inputs import TableSource, Inputs
from matinee.runtime.scaling import semi_join, adaptive_semi_join
from matinee.runtime.scratch import materialize, materialize_all
from matinee.sources.store import Store

# Default number of recommendations per list.
LIST_LENGTH = 20

# Shrinkage strength: a movie with this many ratings has its model score halved.
SHRINKAGE = 10.0

FACTOR_COLUMNS = ("user_factors", "movie_factors")


def train_als(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    store_dir: str | None = None,
) -> DataFrame:
    """Train the ALS model on all mean-centred ratings, store it with the user means, and return its factor vectors.

    Before the commit, the model is reloaded and evaluated on the training set; the error is saved as ``training_fit``.
    """
    training_set = factors.TrainingSet(Inputs(spark, data_dir).ratings)
    store = Store(spark, store_dir)
    training_set.fit(settings).save(store)
    model = FactorModel.load(store)
    store.replace("training_fit", training_set.errors(model))
    store.commit()
    return model.all_vectors()


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    settings: AlsSettings = AlsSettings(),
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert new users' vectors into the stored model without retraining, and return predictions for their answers.

    If a user already exists in the model, their vector is replaced.
    """
    inputs = Inputs(spark, data_dir, answers=answers)
    store = Store(spark, store_dir)
    new_ratings = materialize(inputs.new_ratings)
    new_users = factors.fold_in(_load_model(inputs, store, settings), new_ratings)
    store.upsert("user_vectors", new_users, ["user_id"])
    store.commit()
    predictions = evaluation.prediction_errors(
        FactorModel.load(store).only_for(new_ratings), new_ratings
    )
    return predictions.select(
        "user_id", "movie_id", "centered", "prediction", *FACTOR_COLUMNS
    )


def top_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    n: int = LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
    store_dir: str | None = None,
) -> DataFrame:
    """Score the full catalogue with the stored model, without retraining, and return the top ``n`` per new user."""
    inputs = Inputs(spark, data_dir, answers=answers)
    model = _load_model(inputs, Store(spark, store_dir), settings)
    new_users = materialize(factors.fold_in(model, inputs.new_ratings))
    return recommend.top_predictions(replace(model, users=new_users), inputs.movies, n)


def recommend_als(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    n: int = LIST_LENGTH,
    exclude_rated: bool = False,
    exclude_answered: bool = False,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Append new users' answers to the ratings, retrain, and return the top ``n`` movies per new user.

    ``answers`` holds responses to the ``questionnaire`` job, which the CLI collects interactively with ``--ask``.
    ``score`` plus ``user_mean`` is the predicted rating. ``exclude_answered`` excludes movies the user rated
    in the questionnaire; ``exclude_rated`` also excludes those in their rating history.
    """
    inputs = Inputs(spark, data_dir, answers=answers)
    new_ratings = materialize(inputs.new_ratings)
    all_ratings = onboarding.append_ratings(inputs.ratings, new_ratings)
    full_model = factors.train(all_ratings, settings)
    model = replace(
        full_model,
        users=materialize(adaptive_semi_join(full_model.users, new_ratings, "user_id")),
    )
    answered = new_ratings if exclude_answered else None
    seen = semi_join(all_ratings, model.users, "user_id") if exclude_rated else answered
    top_n = materialize(recommend.top_predictions(model, inputs.movies, n, seen=seen))
    with_titles = catalog.with_titles(
        model.only_for(top_n).predict(top_n),
        adaptive_semi_join(inputs.movies, top_n, "movie_id"),
    )
    return with_titles.select(
        "user_id", "rank", "movie_id", "title", "score", "user_mean", *FACTOR_COLUMNS
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
    effort: Effort = Effort(),
    store_dir: str | None = None,
) -> DataFrame:
    """Store each user's top ``n`` unrated movies and predicted star ratings as ``recommendations``, with the model."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    model = factors.train(inputs.ratings, settings)
    top_n = recommend.top_predictions(
        model, inputs.movies, n, seen=inputs.ratings, effort=effort
    )
    with_means = top_n.join(model.users.select("user_id", "user_mean"), "user_id")
    model.save(store)
    store.replace(
        "recommendations",
        with_means.withColumn("score", F.col("score") + F.col("user_mean")),
    )
    store.commit()
    return store.read("recommendations")


def recommend_from_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    external_ratings: TableSource = None,
    title_ratings: TableSource = None,
    n: int = LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
    effort: Effort = Effort(),
) -> DataFrame:
    """Import personal rating lists, append them to the ratings, retrain, and recommend movies to each list's user.

    Only one of the two list types is required. Movies the user has rated or listed are excluded, and
    scores of rarely rated movies are shrunk.
    ``score`` is the predicted offset from the user's mean, and ``n_imported`` counts their matched movies.
    Users whose ratings carry no preference signal fall back to the typical user's list, with ``personalized`` false.
    """
    inputs = Inputs(
        spark, data_dir, external_ratings=external_ratings, title_ratings=title_ratings
    )
    users, imported_ratings = _load_personal_lists(inputs)
    import_counts = imported_ratings.groupBy("user_id").agg(
        F.count("*").alias("n_imported")
    )

    all_ratings = onboarding.append_ratings(inputs.ratings, imported_ratings)
    model = (
        factors.train(all_ratings, settings)
        .damped(SHRINKAGE)
        .covering(users.join(import_counts, "user_id", "left").fillna(0))
    )
    seen = adaptive_semi_join(all_ratings, model.users, "user_id")
    top_n = recommend.top_predictions(model, inputs.movies, n, seen=seen, effort=effort)
    with_titles = catalog.with_titles(top_n.join(model.users, "user_id"), inputs.movies)
    return with_titles.select(
        "user_id",
        "rank",
        "movie_id",
        "title",
        "score",
        "user_mean",
        "n_imported",
        "personalized",
    )


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    n: int = LIST_LENGTH,
    k: int = tastes.DEFAULT_N_NEIGHBORS,
    blend: Blend = Blend(),
    settings: AlsSettings = AlsSettings(),
    store_dir: str | None = None,
) -> DataFrame:
    """Recommend movies to each new user by blending stored model scores, neighbour likes and content similarity.

    Each row includes the three component scores. Users with no valid answers fall back to the typical user's list.
    """
    inputs = Inputs(spark, data_dir, answers=answers)
    new_ratings = materialize(inputs.new_ratings)
    movies = inputs.movies
    stored_model = _load_model(inputs, Store(spark, store_dir), settings)
    new_users, new_tastes, existing_tastes = materialize_all(
        factors.fold_in(stored_model, new_ratings),
        tastes.user_tastes(new_ratings, movies),
        tastes.user_tastes(inputs.ratings, movies),
    )
    model = (
        stored_model.with_users(new_users)
        .damped(SHRINKAGE)
        .covering(inputs["answers"].select("user_id").distinct())
    )
    votes = tastes.compute_neighbor_votes(
        tastes.find_nearest_users(new_tastes, existing_tastes, k),
        inputs.ratings,
        movies,
    )
    content_vectors = recommend.content_vectors(movies, inputs.crews, inputs.tag_maps)
    vote_shares = votes.withColumn("share", F.col("score") / k)
    top_n = recommend.recommend_hybrid(
        model, vote_shares, content_vectors, new_ratings, n, blend
    )
    return catalog.with_titles(top_n, movies).select(
        "user_id",
        "rank",
        "movie_id",
        "title",
        "score",
        "model_score",
        "neighbor_score",
        "content_score",
    )


def movie_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    n_movies: int = POOL_SIZE,
    n_users: int = LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
    store_dir: str | None = None,
) -> DataFrame:
    """For each of the most rated movies, return the stored model's top-scoring users who have not rated it."""
    inputs = Inputs(spark, data_dir)
    model = _load_model(inputs, Store(spark, store_dir), settings)
    audiences = materialize(
        recommend.movie_audiences(model, inputs.ratings, n_movies, n_users)
    )
    return (
        model.only_for(audiences)
        .predict(audiences)
        .select("movie_id", "rank", "user_id", "score", *FACTOR_COLUMNS)
    )


def similar_movies_by_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    settings: AlsSettings = AlsSettings(),
    effort: Effort = Effort(),
    store_dir: str | None = None,
) -> DataFrame:
    """Find each rated movie's nearest neighbours by stored latent factors; no crew or tag data is required."""
    model = _load_model(Inputs(spark, data_dir), Store(spark, store_dir), settings)
    return recommend.similar_movies_by_factors(model, n, effort)


def _load_personal_lists(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the distinct users in the available personal lists, and their ratings matched to movie ids."""
    matched_by_source = {}
    if "external_ratings" in inputs:
        matched_by_source["external_ratings"] = lists.match_ratings_by_imdb_id(
            inputs["external_ratings"], inputs["links"]
        )
    if "title_ratings" in inputs or not matched_by_source:
        matched_by_source["title_ratings"] = lists.match_ratings_by_title(
            inputs["title_ratings"], inputs.movies
        )

    def union_all(dfs: Iterable[DataFrame], *columns: str) -> DataFrame:
        return reduce(
            lambda left, right: left.union(right), [df.select(*columns) for df in dfs]
        )

    users = union_all(
        [inputs[name] for name in matched_by_source], "user_id"
    ).distinct()
    return users, materialize(
        lists.mean_per_movie(union_all(matched_by_source.values(), *RATING_COLUMNS))
    )


def _load_model(inputs: Inputs, store: Store, settings: AlsSettings) -> FactorModel:
    if "model_settings" not in store:
        factors.train(inputs.ratings, settings).save(store)
        store.commit()
    return FactorModel.load(store, settings)
