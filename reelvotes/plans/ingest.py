"""Jobs that ingest a batch of the three raw files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelvotes.operators.counts import row_counts
from reelvotes.operators.joins import union_all
from reelvotes.operators.rejects import rejected_lines
from reelvotes.plans import text_jobs
from reelvotes.schemas import BASE_TABLE_SCHEMAS
from reelvotes.sources import catalog
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.patterns import line_matches_sql
from reelvotes.workspace import save_parquet

log = logging.getLogger(__name__)

# Display names of the three tables in the batch run's summary.
TABLE_LABELS = {"movies": "Films", "ratings": "Ratings", "users": "Users"}


def load_base_tables(
    data: Dataset, output_dir: str, database: str, keep: bool = False
) -> DataFrame:
    """Stage the raw text, register the three tables over it, and list, preview and count them.

    The counts show how many lines became all-null rows. Unless ``keep`` is set, the tables are
    dropped afterwards, leaving their data files in place.
    """
    spark = data.spark
    catalog.create_database(spark, database, f"{output_dir}/warehouse")
    catalog.register_tables(
        spark, database, data.stage_text(f"{output_dir}/staged"), "lenient"
    )
    log.info("Tables in %s: %s", database, catalog.list_tables(spark, database))
    for source in BASE_TABLE_SCHEMAS:
        log.info(
            "Some rows of %s: %s",
            source,
            catalog.preview(spark.table(f"{database}.{source}")).collect(),
        )

    counts = union_all(
        catalog.read_registered_lines(spark, database, source).agg(
            lit(source).alias("table_name"),
            expr("count(*) AS row_count"),
            expr(
                f"count_if(NOT {line_matches_sql(source, 'lenient')}) AS unmatched_lines"
            ),
        )
        for source in BASE_TABLE_SCHEMAS
    )
    saved_counts = save_parquet(counts, f"{output_dir}/table_counts")
    if not keep:
        catalog.drop_tables(spark, database, BASE_TABLE_SCHEMAS)
    return saved_counts


def run_batch(data: Dataset, output_dir: str, database: str) -> DataFrame:
    """Stage the raw text, re-register its tables with the strict profile, and overwrite the three TSV outputs.

    Returns the row count of each table and output. The run stops at the first failure, and the next
    run overwrites any partial output.
    """
    spark = data.spark
    paths = data.stage_text(f"{output_dir}/staged")
    catalog.create_database(spark, database, f"{output_dir}/warehouse")
    catalog.drop_tables(spark, database, paths)
    catalog.register_tables(spark, database, paths, "strict")

    outputs = {
        label: spark.table(f"{database}.{source}")
        for source, label in TABLE_LABELS.items()
    }
    outputs["avg_ratings"] = text_jobs.movie_mean_job(
        spark, paths["ratings"], output_dir, replace=True
    )
    outputs["top_movies"] = text_jobs.publish_top_movies(
        outputs["avg_ratings"], output_dir
    )
    outputs["cooccurrence"] = text_jobs.movie_cooccurrence_job(
        spark, paths["ratings"], output_dir
    )
    return row_counts(outputs, label="output")


def quarantine_lines(data: Dataset, output_dir: str) -> DataFrame:
    """Write every raw line rejected by any of the three readers to ``quarantine``, with the reason."""
    rejects = union_all(
        rejected_lines(data.lines(source), source) for source in BASE_TABLE_SCHEMAS
    )
    return save_parquet(rejects, f"{output_dir}/quarantine")
