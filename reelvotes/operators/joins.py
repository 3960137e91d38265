"""Join and union helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` table with a few rows per key.

    Spark broadcasts ``lookup`` if it is small at runtime, and otherwise splits the skewed partition
    across tasks. Two workarounds preserve that plan without changing the result:

    * Spark skips skew handling when the join shares a shuffle with an aggregate on the same key, the
      usual case here. Transforming the last key, a number or a string, forces a separate shuffle.
    * Facts compress so well that Spark may mistake them for the smaller side. It never broadcasts the
      left side of a left join, so an inner join is written as a left join and a filter.
    """
    *leading_keys, last_key = keys
    key_fn = "binary" if dict(facts.dtypes)[last_key] == "string" else "~"
    conditions = [
        *(f"{key} = found_{key}" for key in leading_keys),
        f"{key_fn}({last_key}) = {key_fn}(found_{last_key})",
    ]
    aliases = {key: f"found_{key}" for key in keys}
    joined = facts.join(
        lookup.withColumnsRenamed(aliases),
        expr(" AND ".join(conditions)),
        how.replace("inner", "left"),
    )
    if how == "inner":
        joined = joined.filter(
            f"{last_key} IS NOT NULL AND {last_key} <=> found_{last_key}"
        )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
