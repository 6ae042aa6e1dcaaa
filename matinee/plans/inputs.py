"""Access to raw input tables and the derived tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import catalog
from matinee.operators.onboarding import get_latest_valid_answers
from matinee.operators.ratings import filter_usable_ratings
from matinee.sources.store import Store
from matinee.sources.tables import find_table, read_file, read_table

# Optional override for a table in the data directory: a DataFrame, or the path to a Parquet or text file.
TableSource = DataFrame | str | None


class Inputs:
    """Lazily loaded tables from a data directory, with optional per-table overrides."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: TableSource):
        self._spark = spark
        self._data_dir = data_dir
        self._tables = {
            name: source for name, source in overrides.items() if source is not None
        }

    def __getitem__(self, name: str) -> DataFrame:
        """Return the raw table with the given name."""
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        elif isinstance(self._tables[name], str):
            self._tables[name] = read_file(self._spark, self._tables[name], name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return (
            name in self._tables
            or find_table(self._spark, self._data_dir, name) is not None
        )

    @property
    def ratings(self) -> DataFrame:
        """Ratings with non-null user and movie ids and a finite value."""
        return filter_usable_ratings(self["ratings"])

    @property
    def new_ratings(self) -> DataFrame:
        """The latest valid answer per new user and movie."""
        return get_latest_valid_answers(self["answers"])

    @property
    def movies(self) -> DataFrame:
        return self["movies"]

    @property
    def crews(self) -> DataFrame:
        return catalog.movie_crew(self["links"], self["crew"])

    @property
    def tag_maps(self) -> DataFrame:
        return catalog.tag_maps(self["genome_scores"])

    def features(self, *, tag_scores: bool = True) -> DataFrame:
        """Build the movie feature table with ``tags``, or only the count ``n_tags`` if ``tag_scores`` is false."""
        aggregate_tags = catalog.tag_vectors if tag_scores else catalog.tag_counts
        return catalog.movie_features(
            self.movies, self.crews, aggregate_tags(self["genome_scores"])
        )

    def stored_features(self, store: Store) -> DataFrame:
        """Read the feature table from the store, building and committing it first if it is missing."""
        if "movie_features" not in store:
            store.replace("movie_features", self.features())
            store.commit()
        return store.read("movie_features")
