"""Incremental update jobs for stored tables. Each is idempotent and safe to rerun after an interruption."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from reelvotes import schemas
from reelvotes.functions.calendar import rating_year
from reelvotes.operators.changes import (
    VOTE_CHANGES_SCHEMA,
    catalogue_changes,
    update_totals,
    find_new_rows,
    vote_changes,
)
from reelvotes.operators.ranking import first_per_group
from reelvotes.operators.reports import latest_catalogue
from reelvotes.operators.votes import USER_MOVIE_KEY, latest_votes, movie_totals
from reelvotes.sources import files
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.keyed_table import KeyedTable
from reelvotes.workspace import materialize


def refresh_year_partitions(table_name: str, new_ratings: DataFrame) -> DataFrame:
    """Append distinct new votes to a table partitioned by ``year_rated`` and return per-partition statistics.

    Deduplication scans only the partitions present in the batch, and writes are append-only. An interrupted
    run therefore loses no existing rows, and a rerun inserts only the rows that are still missing.
    """
    spark = new_ratings.sparkSession
    # An interrupted insert may have written a new partition without registering it in the catalog.
    spark.catalog.recoverPartitions(table_name)
    counts_before = materialize(
        spark.table(table_name)
        .groupBy("year_rated")
        .agg(expr("count(*) AS rows_before"))
    )
    incoming = new_ratings.withColumn("year_rated", rating_year()).select(
        *spark.table(table_name).columns
    )
    years = incoming.selectExpr("collect_set(coalesce(year_rated, 0))").first()[0]
    existing = spark.table(table_name).filter(zeroifnull("year_rated").isin(years))
    find_new_rows(existing, incoming).hint("rebalance", "year_rated").write.insertInto(
        table_name
    )

    stats_after = (
        spark.table(table_name)
        .groupBy("year_rated")
        .agg(
            expr("count(*) AS row_count"),
            expr("coalesce(sum(rating), 0) AS rating_sum"),
        )
    )
    return stats_after.join(
        counts_before.toDF("year", "rows_before"), expr("year_rated <=> year"), "left"
    ).selectExpr(
        "year_rated",
        "row_count",
        "row_count - coalesce(rows_before, 0) AS added_rows",
        "rating_sum",
    )


def _commit_changes(table: KeyedTable, changes: DataFrame, otherwise: str) -> DataFrame:
    """Commit ``changes`` and return the table. Rows unaffected by the commit get the status ``otherwise``."""
    version = table.last_version() + 1
    table.commit(version, changes)
    status = when(col("version") == version, col("status")).otherwise(otherwise)
    return table.read_versioned().withColumn("status", status).drop("version")


def open_or_create_current_ratings(ratings: DataFrame, path: str) -> KeyedTable:
    """Open the table of latest ratings per user and movie, initialising it from ``ratings`` if it is new."""
    schema = schemas.RATINGS_SCHEMA.replace(
        "rating int", f"rating {dict(ratings.dtypes)['rating']}"
    )
    table = KeyedTable(
        ratings.sparkSession, path, f"{schema}, status string", tuple(USER_MOVIE_KEY)
    )
    if table.last_version() < 0:
        table.commit(0, latest_votes(ratings).withColumn("status", lit("inserted")))
    return table


def merge_ratings(table: KeyedTable, new_ratings: DataFrame) -> DataFrame:
    """Upsert votes into the current ratings table and return every row with its merge status."""
    incoming = materialize(latest_votes(new_ratings))
    changes = vote_changes(table.read(matching=incoming), incoming)
    status = "if(replaced_rating IS NULL, 'inserted', 'updated') AS status"
    return _commit_changes(
        table, changes.selectExpr("*", status), otherwise="unchanged"
    )


def open_or_create_catalogue(movies: DataFrame, path: str) -> KeyedTable:
    """Open the catalogue. If it is new, load the first ``movies`` row per id, ordered by title and genres."""
    table = KeyedTable(
        movies.sparkSession,
        path,
        f"{schemas.MOVIES_SCHEMA}, status string",
        ("movie_id",),
    )
    if table.last_version() < 0:
        entries = first_per_group(
            movies.filter("movie_id IS NOT NULL"), ["movie_id"], ["title", "genres"]
        )
        table.commit(0, entries.withColumn("status", lit("inserted")))
    return table


def merge_catalogue(table: KeyedTable, movie_lines: DataFrame) -> DataFrame:
    """Merge a raw catalogue file into the catalogue table and return every row with its merge status."""
    return _commit_changes(
        table,
        catalogue_changes(table.read(), latest_catalogue(movie_lines)),
        otherwise="kept",
    )


@dataclass(frozen=True)
class RunningMovieStats:
    """Per-movie totals, counting one vote per user, updated incrementally from each batch's deltas.

    A batch is committed first to ``votes`` and then to ``totals``, under the same version. If a run is
    interrupted between the two commits, the next run recovers by replaying the stored vote changes.
    """

    votes: KeyedTable
    totals: KeyedTable

    @classmethod
    def start(cls, ratings: DataFrame, path: str) -> "RunningMovieStats":
        """Open the tables under ``path``, initialising them from ``ratings`` if they do not exist."""
        spark = ratings.sparkSession
        votes = KeyedTable(
            spark, f"{path}/votes", VOTE_CHANGES_SCHEMA, tuple(USER_MOVIE_KEY)
        )
        totals = KeyedTable(
            spark,
            f"{path}/totals",
            "movie_id bigint, votes bigint, stars double",
            ("movie_id",),
        )
        if totals.last_version() < 0:
            votes.commit(
                0, latest_votes(ratings).selectExpr("*", "NULL AS replaced_rating")
            )
            totals.commit(0, movie_totals(votes.read()))
        return cls(votes, totals)

    def apply(self, batches: Mapping[str, DataFrame]) -> None:
        """Apply batches in any order. A name must uniquely identify its content, as processed names are skipped.

        Rows replayed under another name have no effect, because they are not newer than the stored votes.
        """
        if self.totals.last_version() < self.votes.last_version():
            self._update_totals(self.votes.last_version())
        for name, batch in batches.items():
            marker_path = f"{self.votes.path}/receipts/{name}"
            if not files.exists(batch.sparkSession, marker_path):
                version = self.votes.last_version() + 1
                incoming = latest_votes(batch)
                self.votes.commit(
                    version, vote_changes(self.votes.read(matching=incoming), incoming)
                )
                files.create_directory(batch.sparkSession, marker_path)
                self._update_totals(version)

    def apply_weeks(self, new_ratings: DataFrame) -> None:
        """Apply one batch per Monday-to-Sunday week of ``arrived_at``, named by its start date and checksum."""
        monday = expr("date(arrived_at) - weekday(date(arrived_at)) AS monday")
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)")).alias(
            "checksum"
        )
        weeks = sorted(new_ratings.groupBy(monday).agg(checksum).collect())

        def get_weekly_batch(week_start: date) -> DataFrame:
            start = f"TIMESTAMP_NTZ '{week_start}'"
            return new_ratings.filter(
                f"arrived_at >= {start} AND arrived_at < {start} + INTERVAL 7 DAYS"
            )

        self.apply(
            {
                f"{week.monday}_{week.checksum}": get_weekly_batch(week.monday)
                for week in weeks
            }
        )

    def figures(self) -> DataFrame:
        """Return each movie's current and initial rating count and mean."""
        initial = self.totals.read(before=1).selectExpr(
            "movie_id",
            "votes AS previous_ratings",
            "stars / votes AS previous_avg_rating",
        )
        current = self.totals.read().selectExpr(
            "movie_id", "votes AS num_ratings", "stars / votes AS avg_rating"
        )
        return current.join(initial, "movie_id", "left").fillna({"previous_ratings": 0})

    def _update_totals(self, version: int) -> None:
        changes = self.votes.changes(version)
        self.totals.commit(
            version,
            update_totals(self.totals.read(matching=changes), changes, "movie_id"),
        )


def update_current_ratings(data: Dataset, path: str) -> DataFrame:
    """Upsert the dataset's ``new_ratings`` into the current ratings table at ``path``."""
    return merge_ratings(
        open_or_create_current_ratings(data.ratings, path), data.new_ratings
    )


def update_catalogue(data: Dataset, path: str) -> DataFrame:
    """Merge the dataset's raw catalogue file into the catalogue table at ``path``."""
    return merge_catalogue(
        open_or_create_catalogue(data.movies, path), data.lines("movies")
    )


def update_movie_stats(data: Dataset, path: str) -> DataFrame:
    """Incrementally update the movie statistics at ``path`` with the dataset's ``new_ratings``."""
    stats = RunningMovieStats.start(data.ratings, path)
    stats.apply_weeks(data.new_ratings)
    return stats.figures()
