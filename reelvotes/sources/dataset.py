"""Access to the site's data, stored in a single directory."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelvotes import schemas
from reelvotes.session import run_concurrently, sized_tasks
from reelvotes.sources import files
from reelvotes.sources.delimited import scan_delimited
from reelvotes.sources.lines import ENCODINGS, decode_sql, read_lines, write_lines
from reelvotes.sources.patterns import LINE_PATTERNS, scan_table
from reelvotes.workspace import new_temp_path

LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "users": "user_lines",
}
READERS = ("split", *LINE_PATTERNS)


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``, each stored as ``<name>.parquet``.

    Raw text is stored either in line tables (``line_no``, ``line``) or in the files ``ratings.dat``,
    ``movies.dat`` and ``users.dat``. A raw file with no corresponding typed table is parsed with ``reader``,
    one of :data:`READERS`. The split reader preserves half-star ratings, so its ``rating`` is a double.
    """

    spark: SparkSession
    folder: str
    reader: str = "split"

    @cached_property
    def ratings(self) -> DataFrame:
        """The ratings table, with one row per vote."""
        return self._base_table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalogue."""
        return self._base_table("movies")

    @cached_property
    def users(self) -> DataFrame:
        """The user profiles."""
        return self._base_table("users")

    @cached_property
    def new_ratings(self) -> DataFrame:
        """The votes that arrived after the ``ratings`` snapshot."""
        return self._table("new_ratings", schemas.NEW_RATINGS_SCHEMA)

    @cached_property
    def target_users(self) -> DataFrame:
        """The users for whom recommendations are requested."""
        return self._table("target_users", schemas.TARGET_USERS_SCHEMA)

    @cached_property
    def occupations(self) -> DataFrame:
        """The lookup table of occupation codes and names."""
        return self._table("occupations", schemas.OCCUPATIONS_SCHEMA)

    @cached_property
    def genre_names(self) -> DataFrame:
        """The allowed genres."""
        return self._table("genre_names", schemas.GENRE_NAMES_SCHEMA)

    def sized_tasks(self, scale: int = 1) -> AbstractContextManager[None]:
        """Return a :func:`~reelvotes.session.sized_tasks` context based on the size of the ratings files."""
        table_path = f"{self.folder}/ratings.parquet"
        paths = files.glob(self.spark, table_path) or files.glob(
            self.spark, f"{self.folder}/ratings.dat"
        )
        return sized_tasks(
            self.spark,
            sum(files.size_in_bytes(self.spark, path) for path in paths),
            scale,
        )

    def declare_views(self) -> None:
        """Register ``ratings``, ``movies`` and ``users`` as temporary views."""
        for source in schemas.BASE_TABLE_SCHEMAS:
            self._base_table(source).createOrReplaceTempView(source)

    def lines(self, source: str) -> DataFrame:
        """Read the raw ``ratings``, ``movies`` or ``users`` as ``line_no`` and the decoded ``line``."""
        if raw_file := self._raw_file(source):
            return read_lines(self.spark, raw_file, source)
        line_type = "string" if ENCODINGS[source] == "UTF-8" else "binary"
        lines_df = self._table(LINE_TABLES[source], f"line_no bigint, line {line_type}")
        return lines_df.selectExpr("line_no", f"{decode_sql('line', source)} AS line")

    def text_path(self, source: str) -> str:
        """Return a path to the source as text, exporting its line table if needed. Line order is not guaranteed."""
        if raw_file := self._raw_file(source):
            return raw_file
        path = new_temp_path(self.spark, source)
        write_lines(self.lines(source), path, source)
        return path

    def stage_text(self, staging_dir: str) -> dict[str, str]:
        """Stage the three sources as text directories, overwriting existing copies, and return their paths.

        Line order is preserved for movies and users, where a later line supersedes an earlier one.
        """
        paths = {source: f"{staging_dir}/{source}" for source in LINE_TABLES}

        def stage_source(source: str) -> None:
            lines = self.lines(source)
            write_lines(
                lines if source == "ratings" else lines.orderBy("line_no"),
                paths[source],
                source,
            )

        run_concurrently(self.spark, stage_source, paths)
        return paths

    def _raw_file(self, source: str) -> str | None:
        path = f"{self.folder}/{source}.dat"
        return path if files.exists(self.spark, path) else None

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _base_table(self, source: str) -> DataFrame:
        schema = schemas.BASE_TABLE_SCHEMAS[source]
        raw_file = self._raw_file(source)
        if not raw_file or files.exists(self.spark, f"{self.folder}/{source}.parquet"):
            return self._table(source, schema)
        if self.reader != "split":
            return scan_table(self.spark, raw_file, source, self.reader)
        return scan_delimited(self.spark, raw_file, source).select(
            *schemas.parse_column_types(schema)
        )
