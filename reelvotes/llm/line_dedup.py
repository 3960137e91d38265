"""Cross-document line deduplication using LSM-style sorted runs of line hashes. Uses only built-in Spark functions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    keyed_texts,
    materialize_and_free_shuffle,
    text_or_empty,
)
from reelvotes.llm.expressions import ASCII_WHITESPACE, bind_once
from reelvotes.operators.joins import lookup_join, union_all
from reelvotes.session import session_settings, get_shuffle_partitions
from reelvotes.sources import files
from reelvotes.workspace import create_temp_database, new_temp_path, save_bucketed

# 128 bits in total, so a hash collision is unlikely even among a trillion distinct lines.
LINE_HASH = ["hash_high", "hash_low"]
RUN_SCHEMA = "hash_high bigint, hash_low bigint, n_docs bigint, keeper bigint"
# Spark 4.1 plans a union of bucketed Parquet scans as bucketed but does not execute it that way, which splits counts.
UNION_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def _line_key(line: Column) -> Column:
    stripped = btrim(line, lit(ASCII_WHITESPACE))
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # ``lower`` is much faster than ``translate``, but it would also lowercase non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, uppercase, uppercase.lower())
    )


def hash_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """Return the document key, ``line_no`` and hash of each line with at least ``min_length`` code points once trimmed."""
    lines = keyed_texts(documents).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    eligible_lines = lines.filter(
        length(btrim("line", lit(ASCII_WHITESPACE))) >= min_length
    )
    keyed_lines = eligible_lines.withColumn("key", _line_key(col("line")))
    return keyed_lines.selectExpr(
        *ROW_KEY,
        "line_no",
        "xxhash64(key) AS hash_high",
        "xxhash64(1, key) AS hash_low",
    )


class LineRuns:
    """An incremental index of line hashes, stored as sorted runs in ``base_dir``.

    A run covers consecutive batches. It stores each line's document count for those batches and, if the line
    first appeared there, the document that keeps it. ``fanout`` runs of one level are compacted into one run of
    the next. All runs use the same bucketing, so they join without a shuffle; reopen a directory with its
    original ``num_buckets``. Incomplete runs are ignored, so an interrupted job can resume.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, num_buckets: int, fanout: int = 3
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = files.qualify_path(spark, base_dir)
        self._num_buckets = num_buckets
        self._fanout = fanout
        self._database = create_temp_database(spark, "line_runs")

    def runs(self) -> list[range]:
        """Return the batch range of each active run, oldest first. A compacted run supersedes its input runs."""
        markers = files.glob(self._spark, f"{self._folder}/run_*/_SUCCESS")
        committed_runs = [
            range(*map(int, re.search(r"run_(\d+)_(\d+)/_SUCCESS$", path).groups()))
            for path in markers
        ]
        active_runs: list[range] = []
        for run in sorted(committed_runs, key=lambda run: (run.start, -run.stop)):
            if not active_runs or run.start >= active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    def add_batch(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest one batch of :func:`hash_lines` output. Batch ids must increase; an already ingested batch is skipped.

        A line not yet in any run is kept by the largest ``doc_id`` in the batch that contains it.
        """
        runs = self.runs()
        if not runs or batch_id >= runs[-1].stop:
            docs_by_line = (
                lines.select(*LINE_HASH, "doc_id").distinct().groupBy(*LINE_HASH)
            )
            line_counts = docs_by_line.agg(
                expr("count(*) AS n_docs"), expr("max(doc_id) AS keeper")
            )
            batch = new_lines = line_counts.repartition(self._num_buckets, *LINE_HASH)
            for run in runs:
                new_lines = new_lines.join(
                    self._read(run).hint("merge"), LINE_HASH, "left_anti"
                )
            entries = batch.drop("keeper").join(
                new_lines.drop("n_docs").hint("merge"), LINE_HASH, "left"
            )
            self._write(range(batch_id, batch_id + 1), entries)
        self._compact()

    def common_lines(self, min_docs: int) -> DataFrame:
        """Return the hash, ``n_docs`` and ``keeper`` of each line that appears in at least ``min_docs`` documents."""
        with session_settings(self._spark, UNION_CONF):
            return materialize_and_free_shuffle(
                self._merged(self.runs()).filter(col("n_docs") >= min_docs)
            )

    def _level(self, run: range) -> int:
        return next(
            level for level in range(len(run)) if len(run) < self._fanout ** (level + 1)
        )

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fanout :]) == self._fanout:
            if self._level(latest_runs[0]) > self._level(latest_runs[-1]):
                break
            with session_settings(self._spark, UNION_CONF):
                self._write(
                    range(latest_runs[0].start, latest_runs[-1].stop),
                    self._merged(latest_runs),
                )

    def _merged(self, runs: Sequence[range]) -> DataFrame:
        entries = (
            union_all(map(self._read, runs))
            if runs
            else self._spark.createDataFrame([], RUN_SCHEMA)
        )
        return entries.groupBy(*LINE_HASH).agg(
            expr("sum(n_docs) AS n_docs"), expr("max(keeper) AS keeper")
        )

    def _write(self, run: range, entries: DataFrame) -> None:
        save_bucketed(
            entries,
            LINE_HASH,
            self._num_buckets,
            path=f"{self._folder}/run_{run.start}_{run.stop}",
        )

    def _read(self, run: range) -> DataFrame:
        name = f"run_{run.start}_{run.stop}"
        columns = ", ".join(LINE_HASH)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._database}.{name} ({RUN_SCHEMA}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self._num_buckets} BUCKETS LOCATION {{path}}",
            path=f"{self._folder}/{name}",
        )
        return self._spark.table(f"{self._database}.{name}")


def drop_common_lines(
    documents: DataFrame, lines: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Remove ``common_lines`` from every document but their ``keeper``. ``lines`` is the :func:`hash_lines` of ``documents``."""
    duplicate_lines = lookup_join(lines, common_lines, *LINE_HASH).filter(
        "NOT doc_id <=> keeper"
    )
    lines_to_drop = materialize_and_free_shuffle(
        duplicate_lines.groupBy(*ROW_KEY).agg(
            expr("sort_array(collect_set(line_no)) AS dropped_lines")
        )
    )
    annotated_docs = join_findings(documents, lines_to_drop).withColumn(
        "dropped_lines", expr("nvl(dropped_lines, array())")
    )

    def rebuild_text(line_array: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(line_array) - 1), "dropped_lines"
        )
        return concat_ws(
            "\n", transform(retained_indices, lambda index: get(line_array, index))
        )

    all_lines = split(text_or_empty(), "\n")
    return annotated_docs.withColumns(
        {
            "n_lines": size(all_lines).cast("long"),
            "n_dropped": size("dropped_lines").cast("long"),
            "text": when(
                size("dropped_lines") > 0, bind_once(all_lines, rebuild_text)
            ).otherwise(text_or_empty()),
        }
    )


def dedup_lines(
    documents: DataFrame, min_length: int = 40, min_docs: int = 5, num_batches: int = 4
) -> DataFrame:
    """Remove common lines from ``text``, and add ``dropped_lines`` (0-based), ``n_lines`` and ``n_dropped``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that appears in ``min_docs`` or more documents is kept only in the one with the
    largest id: documents pass through :class:`LineRuns` in ``num_batches`` batches, in descending id order.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and a null id
    is the smallest. A document that loses every line is kept with an empty text.
    """
    spark = documents.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        documents.select(percentile_approx("doc_id", quantiles)).first()[0] or []
    )[:-1]
    batch_col = sum(
        (when(col("doc_id") > bound, 0).otherwise(1) for bound in bounds), lit(0)
    )
    hashed_lines = hash_lines(documents, min_length).withColumn("batch", batch_col)
    staging_dir = new_temp_path(spark, "lines")
    hashed_lines.write.partitionBy("batch").parquet(staging_dir)
    lines = spark.read.schema(hashed_lines.schema).parquet(staging_dir)

    runs = LineRuns(spark, new_temp_path(spark, "runs"), get_shuffle_partitions(spark))
    for batch_id in range(len(bounds) + 1):
        runs.add_batch(batch_id, lines.filter(col("batch") == batch_id))
    return drop_common_lines(documents, lines, runs.common_lines(min_docs))
