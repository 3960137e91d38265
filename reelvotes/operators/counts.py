"""Row counts. When a table is partitioned by the filter column, partition pruning limits the scan to one partition."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from reelvotes.functions.codes import age_group
from reelvotes.operators.joins import union_all
from reelvotes.operators.ranking import sort_columns
from reelvotes.operators.votes import count_by
from reelvotes.schemas import MAX_RATING


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return one row per table, with its name in the column ``label`` and its ``row_count``."""
    return union_all(
        table.agg(lit(name).alias(label), expr("count(*) AS row_count"))
        for name, table in tables.items()
    )


def count_for_rating(
    ratings: DataFrame, rating: int = MAX_RATING, name: str = "excellent_ratings"
) -> DataFrame:
    """Count the votes with the given rating."""
    return count_by(ratings.filter(col("rating") == rating), name=name)


def count_for_year(ratings_by_year: DataFrame, year: int = 2000) -> DataFrame:
    """Count the votes whose ``year_rated`` equals ``year``, as the column ``ratings_<year>``."""
    return count_by(
        ratings_by_year.filter(col("year_rated") == year), name=f"ratings_{year}"
    )


def age_profile_for_gender(users: DataFrame, gender: str = "F") -> DataFrame:
    """Count the user profiles that exactly match ``gender``, per age code."""
    age_counts = count_by(
        users.filter(col("gender") == gender), "age", name="num_users"
    )
    return age_counts.select("age", age_group(), "num_users").orderBy(
        *sort_columns(["age"])
    )
