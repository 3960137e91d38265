"""End-to-end warehouse build from the three raw files."""

from pyspark.sql import DataFrame

from reelvotes.plans.ingest import load_base_tables
from reelvotes.plans.layout_build import build_layouts
from reelvotes.plans.reporting import run_analyses, run_recommendations
from reelvotes.recommend.targets import named_users
from reelvotes.schemas import BASE_TABLE_SCHEMAS
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import save_all_parquet


def run_warehouse(
    data: Dataset,
    output_dir: str,
    users: DataFrame | None = None,
    database: str = "reelvotes",
) -> DataFrame:
    """Register and count the raw tables, build their layouts, write the ten analyses, and return recommendations.

    The text is parsed once, permissively, and written to ``parsed`` for all downstream stages. Recommendations
    are generated for ``users`` (user 1 by default). Rerunning overwrites every output, even after an interruption.
    """
    spark = data.spark
    load_base_tables(data, output_dir, database, keep=True)
    save_all_parquet(
        {
            f"{name}.parquet": spark.table(f"{database}.{name}")
            for name in BASE_TABLE_SCHEMAS
        },
        f"{output_dir}/parsed",
    )
    parsed = Dataset(spark, f"{output_dir}/parsed")
    build_layouts(parsed, f"{output_dir}/layouts", database)
    run_analyses(parsed, f"{output_dir}/analyses")
    return run_recommendations(
        parsed,
        named_users(spark) if users is None else users,
        f"{output_dir}/recommendations",
    )
