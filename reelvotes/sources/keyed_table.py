"""Upserts on bucketed Parquet directories."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from reelvotes.schemas import parse_column_types
from reelvotes.session import get_shuffle_partitions
from reelvotes.sources import catalog, files
from reelvotes.workspace import new_temp_table_name, save_bucketed

_COMMITTED_RUN_PATTERN = re.compile(
    r"/buckets-([0-9]+)/run=([0-9]+)_([0-9]+)/_SUCCESS$"
)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read table with one row per non-null key.

    Data is stored as runs: directories holding the rows changed by a range of commits. A commit writes only changed
    rows and becomes visible once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the previous
    version intact. All runs are bucketed identically on ``found_by`` (default: all keys), so neither merging versions
    nor joining on those columns shuffles stored rows. A new table takes its bucket count from
    ``spark.sql.shuffle.partitions``. If a ``found_by`` column is a day or a coarser period, pass it as ``period``:
    files are then sorted by it, and lookups skip the row groups of other periods.

    Once there are ``compact_after`` runs, the newer ones are compacted. A large older run is included only when their
    combined size reaches its own. Superseded runs are retained for time travel. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    found_by: tuple[str, ...] = ()
    period: str | None = None
    compact_after: int = 16

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return list(parse_column_types(self.schema))

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((run[-1] for run in self._runs()), default=-1)

    def commit(self, version: int, changes: DataFrame) -> None:
        """Upsert rows. Rows whose ``deleted`` column is true are tombstones that delete their key.

        Versions must increase, but the latest can be recommitted so that a restarted job can retry.
        """
        if version < max(self.last_version(), 0):
            raise ValueError(
                f"Version {version} is older than the last commit to {self.path}"
            )
        self._compact(self._runs(before=version))
        deleted = col("deleted") if "deleted" in changes.columns else lit(False)
        self._write(
            changes.withColumns({"version": lit(version), "deleted": deleted}),
            range(version, version + 1),
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version ``before``.

        ``matching`` restricts the result to rows with the given ``found_by`` values. Files in buckets
        that none of those values hash to are pruned without being opened.
        """
        return self._current(self._runs(before), matching).drop("version")

    def read_versioned(self) -> DataFrame:
        """Read the current snapshot, including the ``version`` that last wrote each row."""
        return self._current(self._runs())

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted by the given commit."""
        return self._current([range(version, version + 1)]).drop("version")

    @property
    def _bucket_columns(self) -> list[str]:
        return list(self.found_by or self.keys)

    @property
    def _stored_types(self) -> dict[str, str]:
        return parse_column_types(f"{self.schema}, version bigint, deleted boolean")

    @cached_property
    def _num_buckets(self) -> int:
        return next(
            (num_buckets for num_buckets, _ in self._finished()),
            get_shuffle_partitions(self.spark),
        )

    @cached_property
    def _table(self) -> str:
        """The name of a catalog table over the runs. Spark can only get bucketing metadata from the catalog."""
        name = new_temp_table_name(self.spark)
        location = f"{self.path}/buckets-{self._num_buckets}"
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema}, version bigint, deleted boolean, run string) USING parquet"
            f" PARTITIONED BY (run) CLUSTERED BY ({', '.join(self._bucket_columns)}) INTO {self._num_buckets} BUCKETS"
            f" {catalog.location_clause(self.spark, location)}"
        )
        return name

    def _folder(self, run: range) -> str:
        return f"{self.path}/buckets-{self._num_buckets}/run={run[0]}_{run[-1]}"

    def _finished(self) -> list[tuple[int, range]]:
        matches = map(
            _COMMITTED_RUN_PATTERN.search,
            files.glob(self.spark, f"{self.path}/buckets-*/*/_SUCCESS"),
        )
        return [
            (int(match[1]), range(int(match[2]), int(match[3]) + 1))
            for match in matches
            if match
        ]

    def _runs(self, before: int | None = None) -> list[range]:
        """Return the minimal set of runs covering all versions before ``before``, oldest first."""
        visible_runs = [
            run for _, run in self._finished() if before is None or run[-1] < before
        ]
        runs: list[range] = []
        for run in sorted(visible_runs, key=lambda run: (run.start, -run.stop)):
            if not runs or run.start >= runs[-1].stop:
                runs.append(run)
        return runs

    def _compact(self, runs: list[range]) -> None:
        if len(runs) < max(self.compact_after, 2):
            return
        sizes = [files.size_in_bytes(self.spark, self._folder(run)) for run in runs]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(runs) - 2,
        )
        self._write(
            self._newest(runs[start_index:]),
            range(runs[start_index].start, runs[-1].stop),
        )

    def _current(
        self, runs: list[range], matching: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._newest(runs, matching)
            .filter("NOT deleted")
            .select(*self.columns, "version")
        )

    def _newest(
        self, runs: list[range], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each key in ``runs``, including tombstones."""
        if not runs:
            null_exprs = [
                f"cast(NULL AS {dtype}) AS {name}"
                for name, dtype in self._stored_types.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        run_names = [f"{run[0]}_{run[-1]}" for run in runs]
        partition_specs = " ".join(f"PARTITION (run = '{name}')" for name in run_names)
        self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}")
        df = self.spark.table(self._table).filter(col("run").isin(run_names))
        if matching is not None:
            df = self._matching(df, matching.select(self._bucket_columns).distinct())
        if len(runs) == 1:
            return df
        aggs = [
            expr(f"max_by({name}, version) AS {name}")
            for name in self._stored_types
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*aggs)

    def _matching(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        keys_df = keys_df.selectExpr(
            *(
                f"cast({name} AS {self._stored_types[name]}) AS {name}"
                for name in keys_df.columns
            )
        )
        bucket_sql = f"pmod(hash({', '.join(keys_df.columns)}), {self._num_buckets})"
        period_sql = self.period or "0"
        bucket_ids, periods = keys_df.selectExpr(
            f"collect_set({bucket_sql})", f"collect_set({period_sql})"
        ).first()
        pruned_df = df.filter(
            catalog.file_bucket_id().isin(bucket_ids) & expr(period_sql).isin(periods)
        )
        # If ``keys_df`` had more partitions than there are buckets, Spark would shuffle the stored side.
        return pruned_df.join(
            keys_df.repartition(self._num_buckets, *keys_df.columns),
            keys_df.columns,
            "left_semi",
        )

    def _write(self, df: DataFrame, run: range) -> None:
        typed_df = df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self._stored_types.items()
            )
        )
        sort_keys = sorted(self.keys, key=lambda key: key != self.period)
        save_bucketed(
            typed_df,
            self._bucket_columns,
            self._num_buckets,
            sort_keys,
            self._folder(run),
            f"{self._table}_last",
        )
