"""Incremental sessionization of user votes, including arbitrarily late data.

Spark's session windows require a watermark and drop votes that arrive behind it, so each micro-batch
is merged into the stored sessions instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from reelvotes.functions.calendar import SECONDS_PER_DAY, has_valid_time
from reelvotes.functions.means import TOTAL_COLUMNS, mean, vote_totals
from reelvotes.operators.joins import union_all
from reelvotes.sources.keyed_table import KeyedTable
from reelvotes.streaming.sinks import upsert_sink

MAX_IDLE_SECONDS = 1800
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`maintain_rating_sessions`. A session has one row per week it overlaps."""
    schema = "user_id bigint, session_start bigint, session_end bigint, votes bigint, rated bigint, stars double"
    keys = ("week", "user_id", "session_start")
    return KeyedTable(
        spark,
        path,
        f"week bigint, {schema}",
        keys,
        found_by=("week", "user_id"),
        period="week",
    )


def read_rating_sessions(table: KeyedTable) -> DataFrame:
    """Return one row per stored session with its rating count and average rating."""
    metrics = [expr("votes AS num_ratings"), mean().alias("avg_rating")]
    unique_sessions = table.read().filter(
        f"week = session_start DIV {SECONDS_PER_WEEK}"
    )
    return unique_sessions.select("user_id", "session_start", "session_end", *metrics)


def maintain_rating_sessions(
    votes: DataFrame, table: KeyedTable, max_idle: int = MAX_IDLE_SECONDS
) -> DataStreamWriter:
    """Return a stream writer that sessionizes each user's votes, splitting on gaps over ``max_idle`` seconds.

    Each micro-batch reads only the stored sessions for its users and weeks, never the full history.
    """

    def merge_batch(batch_df: DataFrame, version: int) -> DataFrame:
        # Votes in the same idle-timeout slot share a session, so even a hot user aggregates to one row per slot.
        partials = batch_df.groupBy(
            "user_id", expr(f"timestamp_val DIV {max_idle + 1} AS slot")
        ).agg(
            expr("min(timestamp_val) AS session_start"),
            expr("max(timestamp_val) AS session_end"),
            *vote_totals(),
        )
        existing = (
            table.read(version, matching=_explode_by_week(partials, max_idle))
            .drop("week")
            .distinct()
        )
        return _explode_by_week(
            _compute_session_changes(existing, partials.drop("slot"), max_idle)
        )

    return upsert_sink(
        votes.filter(col("user_id").isNotNull() & has_valid_time()), table, merge_batch
    )


def _explode_by_week(intervals: DataFrame, margin: int = 0) -> DataFrame:
    """Return one row per interval and ``week`` it overlaps when padded by ``margin`` seconds on both sides."""
    first_week, last_week = (
        f"({bound}) DIV {SECONDS_PER_WEEK}"
        for bound in (f"session_start - {margin}", f"session_end + {margin}")
    )
    return intervals.selectExpr(
        "*", f"explode(sequence({first_week}, {last_week})) AS week"
    )


def _compute_session_changes(
    existing: DataFrame, partials: DataFrame, max_idle: int
) -> DataFrame:
    """Return upserts for new or updated sessions, and deletes for existing sessions merged into them."""
    intervals = union_all(
        [
            existing.withColumn("is_new", lit(False)),
            partials.withColumn("is_new", lit(True)),
        ]
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = prev_max_end.isNull() | (
        col("session_start") > prev_max_end + max_idle
    )
    merged_start = F.max(expr("if(opens, session_start, NULL)")).over(user_window)
    intervals = intervals.withColumn("opens", starts_session).withColumn(
        "opened_at", merged_start
    )

    over_session = "OVER (PARTITION BY user_id, opened_at)"
    return intervals.selectExpr(
        "user_id",
        "session_start",
        f"if(opens, max(session_end) {over_session}, session_end) AS session_end",
        *(f"sum({column}) {over_session} AS {column}" for column in TOTAL_COLUMNS),
        "NOT is_new AND session_start > opened_at AS deleted",
        f"opens AND bool_or(is_new) {over_session} AS changed",
    ).filter("changed OR deleted")
