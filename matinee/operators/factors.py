"""Matrix factorization: user and movie factor vectors whose dot product predicts the mean-centered rating."""

import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import vectors
from matinee.functions.matrices import as_matrix, matrix_to_list_array, find_indices
from matinee.functions.numbers import DEFAULT_SEED, hash_bucket, deterministic_uniform
from matinee.operators import least_squares
from matinee.operators.blocks import (
    BlockExchange,
    MovieBlock,
    ReceivedMessages,
    UserBlock,
    partition_into_blocks,
    assign_movie_blocks,
)
from matinee.operators.least_squares import RATING_TOO_LARGE_MESSAGE
from matinee.operators.ratings import (
    USER_MOVIE_KEY,
    centered_rating,
    union_users_and_movies,
    user_means,
)
from matinee.runtime.bundles import encode_bundles, decode_bundles
from matinee.runtime.scaling import (
    skew_join,
    number_duplicates,
    adaptive_semi_join,
    compute_task_count,
)
from matinee.runtime.scratch import materialize
from matinee.sources.store import Store

# Default hyperparameters: number of latent factors, regularization strength and iteration count.
RANK = 12
REG_PARAM = 0.01
ITERATIONS = 20

# Vectors with a smaller norm have no meaningful direction and are treated as zero.
MIN_VECTOR_NORM = 1e-6

MIN_RATINGS_PER_BLOCK = 25_000
MAX_RATINGS_PER_BLOCK = 8_000_000
MAX_RATINGS_PER_ID = 1_000_000

# Below this rating count, replicating vectors in a shuffle is cheaper than running a job per half-iteration.
FEWEST_RATINGS_FOR_POSTS = 2_000_000

# Number of normal equation entries that a task builds per batch.
ENTRIES_PER_BATCH = 1 << 21

# Broadcast the vectors of movies with at least this many ratings, subject to the broadcast size limit.
MIN_RATINGS_FOR_BROADCAST = 64
MOST_BROADCAST_BYTES = 16 << 20
VECTOR_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: rank, L2 penalty (scaled by rating count), iteration count and seed."""

    rank: int = RANK
    penalty: float = REG_PARAM
    iterations: int = ITERATIONS
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not 0 < self.penalty < math.inf:
            raise ValueError(
                f"rank and iterations must be at least 1 and the penalty finite and positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Fitted factors: ``user_id, n_ratings, user_mean, user_factors`` and ``movie_id, n_ratings, movie_factors``."""

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings

    @classmethod
    def load(cls, store: Store, expected: AlsSettings | None = None) -> "FactorModel":
        """Load the stored model, validating its training settings against ``expected`` if given."""
        settings = AlsSettings(**store.read("model_settings").first().asDict())
        if expected not in (None, settings):
            raise ValueError(
                f"the model in {store.folder} was trained with {settings}, not with {expected}"
            )
        return cls(store.read("user_vectors"), store.read("movie_vectors"), settings)

    def save(self, store: Store) -> None:
        """Write the model to the store. It replaces the previous one when the store is committed."""
        store.replace("user_vectors", self.users)
        store.replace("movie_vectors", self.movies)
        values = [
            F.lit(value).alias(name) for name, value in asdict(self.settings).items()
        ]
        store.replace(
            "model_settings", store.spark.range(1, numPartitions=1).select(*values)
        )

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_mean``, both factor vectors and their dot product as ``prediction``.

        Pairs with a user or movie unknown to the model are dropped, or kept with nulls if ``how`` is "left".
        """
        with_users = skew_join(pairs, self.users.drop("n_ratings"), "user_id", how)
        return self._with_prediction(
            skew_join(with_users, self.movies.drop("n_ratings"), "movie_id", how)
        )

    def predict_many(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``predict``, for inputs too large to shuffle a vector with every pair.

        Most pairs reference a few popular movies, whose vectors are broadcast-joined after the last shuffle.
        Only the remaining pairs are joined to their movie vectors before the user join. ``pairs`` is scanned twice.
        """
        popular = self._popular_movies()
        if popular is None:
            return self.predict(pairs, how)
        popular = F.broadcast(
            popular.selectExpr("movie_id", "movie_factors AS _popular_factors")
        )
        movie_factors = self.movies.selectExpr(
            "movie_id", "movie_factors AS _fetched_factors"
        )
        long_tail = skew_join(
            skew_join(pairs, popular, "movie_id", "left_anti"),
            movie_factors,
            "movie_id",
            how,
        )
        rows = skew_join(pairs, popular, "movie_id", "left_semi").unionByName(
            long_tail, allowMissingColumns=True
        )
        rows = skew_join(
            skew_join(rows, self.users.drop("n_ratings"), "user_id", how),
            popular,
            "movie_id",
            "left",
        )
        factor_cols = ["_popular_factors", "_fetched_factors"]
        return self._with_prediction(
            rows.withColumn("movie_factors", F.coalesce(*factor_cols)).drop(
                *factor_cols
            )
        )

    def only_for(self, pairs: DataFrame) -> "FactorModel":
        """Filter the model to the users and movies in ``pairs``, so that scoring a few pairs shuffles few vectors."""
        users = adaptive_semi_join(self.users, pairs, "user_id")
        movies = adaptive_semi_join(self.movies, pairs, "movie_id")
        return replace(self, users=users, movies=movies)

    def all_vectors(self) -> DataFrame:
        """Return the union of user and movie vectors as ``side, id, n_ratings, factors``."""
        return union_users_and_movies(
            self.users.selectExpr("user_id", "n_ratings", "user_factors AS factors"),
            self.movies.selectExpr("movie_id", "n_ratings", "movie_factors AS factors"),
        )

    def with_users(self, users: DataFrame) -> "FactorModel":
        """Return a copy of the model with ``users`` upserted by ``user_id``."""
        return replace(
            self,
            users=self.users.join(users, "user_id", "left_anti").unionByName(users),
        )

    def damped(self, shrinkage: float) -> "FactorModel":
        """Shrink rarely rated movies toward the mean. A movie with ``shrinkage`` ratings has its vector halved."""
        weight = F.col("n_ratings") / (F.col("n_ratings") + shrinkage)
        factors = F.transform(
            "movie_factors", lambda value: (value * weight).cast("float")
        )
        return replace(self, movies=self.movies.withColumn("movie_factors", factors))

    def covering(self, users: DataFrame) -> "FactorModel":
        """Return a model for exactly the given users. Missing or near-zero vectors fall back to the mean user vector.

        The mean is weighted by rating count. The added ``personalized`` flag is false for users given the fallback.
        """
        means = [
            f"float(sum(user_factors[{i}] * n_ratings) / sum(n_ratings))"
            for i in range(self.settings.rank)
        ]
        mean_factors = self.users.select(F.array(*map(F.expr, means))).scalar()
        personalized = F.coalesce(has_nonzero_norm("user_factors"), F.lit(False))
        known_users = adaptive_semi_join(self.users, users, "user_id")
        joined = users.join(known_users, "user_id", "left").withColumn(
            "personalized", personalized
        )
        factors = F.when(F.col("personalized"), F.col("user_factors")).otherwise(
            mean_factors
        )
        return replace(
            self, users=materialize(joined.withColumn("user_factors", factors))
        )

    def _with_prediction(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "prediction",
            vectors.unrolled_dot("user_factors", "movie_factors", self.settings.rank),
        )

    def _popular_movies(self) -> DataFrame | None:
        """Return the movies to broadcast, if any, doubling the minimum rating count until they fit the size limit."""
        capacity = MOST_BROADCAST_BYTES // (
            VECTOR_OVERHEAD_BYTES + 4 * self.settings.rank
        )
        candidates = self.movies.filter(F.col("n_ratings") >= MIN_RATINGS_FOR_BROADCAST)
        popularity_level = F.floor(
            F.log2(F.col("n_ratings") / MIN_RATINGS_FOR_BROADCAST)
        )
        popular = None
        for level, n_movies in sorted(
            candidates.groupBy(popularity_level).count().collect(), reverse=True
        ):
            capacity -= n_movies
            if capacity < 0:
                break
            popular = candidates.filter(popularity_level >= level)
        return popular


class TrainingSet:
    """Ratings prepared for alternating least squares (ALS), reusable across hyperparameter settings.

    The ratings are partitioned into user blocks once, and each iteration exchanges per-movie messages
    between blocks twice. Skewed users are split into one part per ``most_per_id`` ratings, each in a
    different block. Their final vectors are solved from all of their ratings combined.

    Only rows matching ``training`` are fitted, but all rows contribute to the user means.
    """

    def __init__(
        self,
        ratings: DataFrame,
        *,
        center: bool = True,
        training: Column | None = None,
        most_per_id: int = MAX_RATINGS_PER_ID,
    ):
        training = F.lit(True) if training is None else training
        users = ratings.groupBy("user_id").agg(
            F.count_if(training).alias("n_ratings"),
            (F.avg("rating") if center else F.lit(0.0)).alias("user_mean"),
            F.ceil(F.count_if(training) / most_per_id).alias("user_parts"),
        )
        self._users = materialize(users.filter("n_ratings > 0"))
        self._n_ratings, max_parts = (
            self._users.selectExpr("sum(n_ratings)", "max(user_parts)")
            .fillna(0)
            .first()
        )
        n_blocks = compute_task_count(
            ratings.sparkSession,
            self._n_ratings,
            least_each=MIN_RATINGS_PER_BLOCK,
            most_each=MAX_RATINGS_PER_BLOCK,
        )
        n_blocks = max(n_blocks, max_parts)
        self._tile = (
            ((hash_bucket(n_blocks, "user_id") + F.col("part")) % n_blocks)
            .cast("int")
            .alias("tile")
        )

        rows = ratings.filter(training & F.isnotnull("user_id"))
        salted = rows.selectExpr(
            *USER_MOVIE_KEY, "0 AS part", "double(rating) AS value"
        )
        self._split_rows = None
        if max_parts > 1:
            skewed_users = materialize(
                self._users.filter("user_parts > 1").drop("n_ratings")
            )
            joined = skew_join(rows, skewed_users, "user_id")
            skewed_ratings = joined.select(
                *USER_MOVIE_KEY, "user_parts", centered_rating().alias("centered")
            )
            part = hash_bucket(
                F.col("user_parts"), "movie_id", "centered", "copy_no"
            ).alias("part")
            self._split_rows = materialize(
                number_duplicates(skewed_ratings).select(*skewed_ratings.columns, part)
            )
            salted = skew_join(
                salted, skewed_users, "user_id", "left_anti"
            ).unionByName(
                self._split_rows.selectExpr(
                    *USER_MOVIE_KEY, "part", "centered AS value"
                )
            )
        # Subtract the means inside the blocks to avoid a join. Skewed users' ratings are already centered.
        means = _parts(self._users).selectExpr(
            "user_id", "part", "if(user_parts = 1, user_mean, 0) AS value"
        )
        self._by_posts = self._n_ratings >= FEWEST_RATINGS_FOR_POSTS
        with _translate_solver_errors():
            sides = partition_into_blocks(
                salted.unionByName(means, allowMissingColumns=True).select(
                    self._tile, *USER_MOVIE_KEY, "value"
                ),
                n_blocks,
                least_squares.describe_share,
                prepare=least_squares.centered,
                n_movie_blocks=n_blocks if self._by_posts else None,
            )
        self._user_blocks, self._movie_blocks = (
            side.in_audiences() if self._by_posts else side for side in sides
        )

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        users = self._users.withColumn("user_factors", F.lit(None).cast("array<float>"))
        return self._iterate(users, settings, settings.iterations)

    def refit(self, previous: FactorModel) -> FactorModel:
        """Warm-start from a previous model, running fewer iterations when a smaller fraction of ratings is new."""
        settings = previous.settings
        n_previous_ratings = previous.movies.agg(F.sum("n_ratings")).first()[0] or 0
        n_iterations = math.ceil(
            settings.iterations
            * (1 - n_previous_ratings / max(1, self._n_ratings)) ** 2
        )
        users = self._users.join(
            previous.users.select("user_id", "user_factors"), "user_id", "left"
        )
        return self._iterate(users, settings, max(1, n_iterations))

    def errors(self, model: FactorModel) -> DataFrame:
        """Return the training error as one row of ``n_test, n_scored, mse, zero_mse`` for a model fitted to this set.

        Ratings are scored within their blocks to avoid copying a vector per rating.
        """

        def encode_user_factors(block: UserBlock, users: pa.Table) -> pa.Table:
            return encode_bundles(
                -1, [(block.number, {"vectors": _user_matrix(block, users)})]
            )

        def score(block: UserBlock, messages: pa.Table) -> pa.Table:
            user_bundle, *movie_bundles = decode_bundles(messages)
            users = user_bundle["vectors"].reshape(len(block.user_ids), -1)
            errors, zero_errors = least_squares.squared_errors(
                block, users, block.received(movie_bundles)
            )
            return pa.table(
                {
                    "n": [len(block.values)],
                    "errors": [errors],
                    "zero_errors": [zero_errors],
                }
            )

        users = self._stand_ins(
            self._users.join(model.users.select("user_id", "user_factors"), "user_id")
        )
        messages = self._user_blocks.meet(users, encode_user_factors).union(
            self._send_movies(model.movies, BlockExchange(by_posts=False))
        )
        return self._user_blocks.meet(
            messages, score, "n bigint, errors double, zero_errors double"
        ).selectExpr(
            "coalesce(sum(n), 0) AS n_test",
            "coalesce(sum(n), 0) AS n_scored",
            "sum(errors) / sum(n) AS mse",
            "sum(zero_errors) / sum(n) AS zero_mse",
        )

    def _iterate(
        self, users: DataFrame, settings: AlsSettings, n_iterations: int
    ) -> FactorModel:
        """Run ``n_iterations`` of ALS from the given user vectors, solving for movies and then users each time.

        Null or near-zero user vectors are randomly initialized after being shuffled to their block.
        """
        exchange = BlockExchange(self._by_posts)
        pack = exchange.pack

        def init_factors(df: DataFrame) -> DataFrame:
            existing_factors = F.when(
                has_nonzero_norm("user_factors"), F.col("user_factors")
            )
            return df.withColumn(
                "user_factors", existing_factors.otherwise(_random_vector(settings))
            )

        def solve_movie_factors(
            block: MovieBlock, messages: ReceivedMessages
        ) -> np.ndarray:
            return least_squares.solve_movies(
                block, messages, settings.penalty, settings.rank
            )

        def initial_step(block: UserBlock, initial_factors: pa.Table) -> pa.Table:
            return least_squares.build_user_messages(
                block, _user_matrix(block, initial_factors), pack
            )

        def movie_step(block: MovieBlock, messages: ReceivedMessages) -> pa.Table:
            return block.send(solve_movie_factors(block, messages), pack)

        def user_step(block: UserBlock, messages: ReceivedMessages) -> pa.Table:
            return least_squares.build_user_messages(
                block,
                least_squares.solve_users(block, messages, settings.penalty),
                pack,
            )

        def build_movie_table(
            block: MovieBlock, messages: ReceivedMessages
        ) -> pa.Table:
            columns = [
                block.movie_ids,
                block.counts(),
                matrix_to_list_array(solve_movie_factors(block, messages)),
            ]
            return pa.table(columns, ["movie_id", "n_ratings", "movie_factors"])

        with _translate_solver_errors(), closing(exchange):
            user_messages = self._user_blocks.meet(
                self._stand_ins(users), initial_step, exchange.schema, init_factors
            )
            for _ in range(1, n_iterations):
                movie_messages = exchange.deliver(
                    user_messages, self._movie_blocks, movie_step
                )
                user_messages = exchange.deliver(
                    movie_messages, self._user_blocks, user_step
                )
            schema = "movie_id bigint, n_ratings bigint, movie_factors array<float>"
            movies = materialize(
                exchange.deliver(
                    user_messages, self._movie_blocks, build_movie_table, schema
                )
            )
            return FactorModel(
                materialize(self._best_users(movies, settings, exchange)),
                movies,
                settings,
            )

    def _best_users(
        self, movies: DataFrame, settings: AlsSettings, exchange: BlockExchange
    ) -> DataFrame:
        """Solve for ``FactorModel.users`` from all of each user's ratings, holding the movie vectors fixed."""

        def build_user_table(block: UserBlock, messages: ReceivedMessages) -> pa.Table:
            solutions = least_squares.solve_users(block, messages, settings.penalty)
            return pa.table(
                {
                    "user_id": block.user_ids,
                    "user_factors": matrix_to_list_array(solutions),
                }
            )

        schema = "user_id bigint, user_factors array<float>"
        factors = exchange.deliver(
            self._send_movies(movies, exchange),
            self._user_blocks,
            build_user_table,
            schema,
        )
        users = self._users.filter("user_parts = 1").join(factors, "user_id")
        if self._split_rows is not None:
            rows = skew_join(self._split_rows, movies, "movie_id")
            skewed_user_factors = solve_factors(
                rows, "user", "movie_factors", settings, spread="part"
            ).drop("n_ratings")
            users = users.unionByName(self._users.join(skewed_user_factors, "user_id"))
        return users.select("user_id", "n_ratings", "user_mean", "user_factors")

    def _stand_ins(self, users: DataFrame) -> DataFrame:
        """Replicate each user's vector to the ``tile`` of every block the user is assigned to."""
        return _parts(users).select(
            self._tile,
            *[F.col(name).alias(name) for name in ("user_id", "user_factors")],
        )

    def _send_movies(self, movies: DataFrame, exchange: BlockExchange) -> DataFrame:
        """Build the messages that send each user block the vectors of its rated movies."""
        pack, blocks = exchange.pack, self._movie_blocks

        def send(block: MovieBlock, factors: pa.Table) -> pa.Table:
            matrix = as_matrix(factors["movie_factors"]).astype(np.float32)
            return block.send(
                matrix[find_indices(pa.array(block.movie_ids), factors["movie_id"])],
                pack,
            )

        return blocks.meet(
            assign_movie_blocks(movies.drop("n_ratings"), blocks), send, exchange.schema
        )


def train(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit the model to ratings centered on each user's mean. Values the solver cannot handle raise an error."""
    return TrainingSet(ratings).fit(settings)


def fold_in(model: FactorModel, new_ratings: DataFrame) -> DataFrame:
    """Compute ``model.users`` rows for new users from their ratings, holding the movie vectors fixed."""
    means = user_means(new_ratings).withColumnRenamed("mean_rating", "user_mean")
    n_parts = F.ceil(F.col("n_ratings") / MAX_RATINGS_PER_ID)
    centered = skew_join(new_ratings, means, "user_id").withColumns(
        {
            "centered": centered_rating(),
            "user_parts": n_parts,
            "part": hash_bucket(n_parts, "movie_id"),
        }
    )
    rated_movies = adaptive_semi_join(model.movies, new_ratings, "movie_id")
    rows = skew_join(
        centered, rated_movies.select("movie_id", "movie_factors"), "movie_id"
    )
    factors = solve_factors(
        rows, "user", "movie_factors", model.settings, spread="part"
    )
    return means.join(factors.drop("n_ratings"), "user_id")


def solve_factors(
    rows: DataFrame, side: str, fixed_col: str, settings: AlsSettings, *, spread: str
) -> DataFrame:
    """Return ``n_ratings`` and factors for each id of ``side`` by regressing ``centered`` on ``fixed_col``.

    Minimizes the ALS loss. The ``user_parts`` or ``movie_parts`` column gives the number of values of the
    salt column ``spread`` that an id's rows span. Single-part ids are solved in the task that sums their
    normal equations. Only multi-part ids have their partial sums shuffled, so an id may have any number of rows.
    """
    key, rank = f"{side}_id", settings.rank
    rows_per_chunk = max(1, ENTRIES_PER_BATCH // rank**2)

    def build_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(rows_per_chunk):
                keys, starts, counts = np.unique(
                    chunk[key], return_index=True, return_counts=True
                )
                columns = np.vstack(
                    [as_matrix(chunk[fixed_col]).T, chunk["centered"]]
                ).copy("C")
                sums = [
                    np.add.reduceat(columns * column, starts, axis=1)
                    for column in columns[:rank]
                ]
                yield keys, np.vstack([*sums, counts]).T

    def sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_by_sorted_key(build_equations(batches)):
            yield pa.record_batch([keys, matrix_to_list_array(sums)], [key, "sums"])

    def solve(
        chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_by_sorted_key(chunks):
            systems = sums[:, :-1].reshape(-1, rank, rank + 1)
            counts = sums[:, -1]
            ridge = settings.penalty * counts[:, None, None] * np.eye(rank)
            solutions = np.linalg.solve(
                systems[:, :, :rank] + ridge, systems[:, :, rank:]
            )[:, :, 0]
            columns = [
                keys,
                counts.astype(np.int64),
                matrix_to_list_array(solutions.astype(np.float32)),
            ]
            yield pa.record_batch(columns, [key, "n_ratings", f"{side}_factors"])

    def solve_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return solve(build_equations(batches))

    def solve_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return solve(
            (batch[key].to_numpy(), as_matrix(batch["sums"])) for batch in batches
        )

    def shuffle_rows(condition: str, *cols: str) -> DataFrame:
        return (
            rows.filter(condition)
            .repartition(*cols)
            .select(key, fixed_col, "centered")
            .sortWithinPartitions(key)
        )

    schema = f"{key} bigint, n_ratings bigint, {side}_factors array<float>"
    single_part = shuffle_rows(f"{side}_parts = 1", key).mapInArrow(solve_rows, schema)
    sums = shuffle_rows(f"{side}_parts > 1", key, spread).mapInArrow(
        sum_equations, f"{key} bigint, sums array<double>"
    )
    return single_part.union(
        sums.repartition(key).sortWithinPartitions(key).mapInArrow(solve_sums, schema)
    )


def has_nonzero_norm(factors_col: str) -> Column:
    return vectors.length(F.col(factors_col)) >= MIN_VECTOR_NORM


def _sum_by_sorted_key(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum rows by key. The input must be sorted by key, and a key may span consecutive chunks."""
    carry = None
    for keys, values in chunks:
        if carry:
            keys = np.append(carry[0], keys)
            values = np.vstack([carry[1], values])
        unique_keys, starts = np.unique(keys, return_index=True)
        sums = (
            np.add.reduceat(values, starts) if len(unique_keys) < len(keys) else values
        )
        carry = unique_keys[-1:], sums[-1:]
        yield unique_keys[:-1], sums[:-1]
    if carry:
        yield carry


def _parts(users: DataFrame) -> DataFrame:
    """Explode each user into one row per ``part`` of their ratings."""
    return users.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("user_parts") - 1))
    )


def _random_vector(settings: AlsSettings) -> Column:
    """Return a random initial vector with roughly unit norm, deterministic for a given seed and ``user_id``."""
    samples = [
        deterministic_uniform(settings.seed, "user_id", F.lit(i)) - 0.5
        for i in range(settings.rank)
    ]
    return F.array(
        *[(sample * math.sqrt(12 / settings.rank)).cast("float") for sample in samples]
    )


def _user_matrix(block: UserBlock, users: pa.Table) -> np.ndarray:
    """Return ``user_factors`` as a matrix with rows in ``block.user_ids`` order."""
    indices = find_indices(pa.array(block.user_ids), users["user_id"].cast(pa.int64()))
    return as_matrix(users["user_factors"]).astype(np.float32)[indices]


@contextmanager
def _translate_solver_errors() -> Iterator[None]:
    """Re-raise Spark task failures caused by out-of-range ratings as ``ValueError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if RATING_TOO_LARGE_MESSAGE in str(error):
            raise ValueError(RATING_TOO_LARGE_MESSAGE) from error
        raise
