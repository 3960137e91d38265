"""Permissive reader for the ``::``-delimited files.

Each line is trimmed and split from the left, and extra fields are ignored. Ratings are read as doubles
to preserve half stars. Each job specifies its required fields and skips only the lines in which one
of them is missing or invalid.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvotes.sources.lines import simple_field_sql, read_lines


class NumericFormat(NamedTuple):
    """The regex that a trimmed numeric field must match, and the SQL type it is cast to."""

    pattern: str
    data_type: str


UNSIGNED_INT = NumericFormat("[0-9]{1,18}", "bigint")
SIGNED_INT = NumericFormat("-?[0-9]{1,9}", "int")
DECIMAL = NumericFormat(r"-?[0-9]+(\.[0-9]+)?", "double")
TEXT = None

FIELD_FORMATS = {
    "ratings": {
        "user_id": UNSIGNED_INT,
        "movie_id": UNSIGNED_INT,
        "rating": DECIMAL,
        "timestamp_val": UNSIGNED_INT,
    },
    "movies": {"movie_id": UNSIGNED_INT, "title": TEXT, "genres": TEXT},
    "users": {
        "user_id": UNSIGNED_INT,
        "gender": TEXT,
        "age": SIGNED_INT,
        "occupation": UNSIGNED_INT,
        "zipcode": TEXT,
    },
}

# A line is rejected if any of these fields is missing or invalid.
REQUIRED_FIELDS = {
    "ratings": ("user_id", "movie_id", "rating"),
    "movies": ("movie_id", "title", "genres"),
    "users": ("user_id", "gender", "age", "zipcode"),
}


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and tabs from ``expr``."""
    return rf"btrim({expr}, ' \t')"


def _is_simple_line_sql(source: str) -> str:
    """Return a SQL predicate for the common case: exactly the expected fields, unpadded and colon-free."""
    line_pattern = "::".join(
        "[^:]+" if fmt is TEXT else fmt.pattern
        for fmt in FIELD_FORMATS[source].values()
    )
    return rf"line RLIKE r'\A{line_pattern}(?<![ \t])\z'"


def _parse_field_sql(source: str, name: str) -> str:
    index = list(FIELD_FORMATS[source]).index(name)
    fmt = FIELD_FORMATS[source][name]
    raw_sql = f"get(fields, {index})"
    if fmt is TEXT:
        return f"if(fields IS NULL, {simple_field_sql(index)}, {raw_sql})"
    validated_sql = rf"regexp_extract({trim_sql(raw_sql)}, r'\A{fmt.pattern}\z', 0)"
    return f"try_cast(if(fields IS NULL, {simple_field_sql(index)}, {validated_sql}) AS {fmt.data_type})"


def with_parsed_fields(
    lines: DataFrame, source: str, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Add ``num_fields`` and the requested fields (default: all), with nulls for missing or invalid values.

    Input that already has these fields is returned unchanged, so several jobs can share one parse. Simple lines
    take a fast path; only the rest are split and validated field by field, which costs five times as much.
    """
    field_names = field_names or FIELD_FORMATS[source]
    if set(field_names) <= set(lines.columns):
        return lines
    field_exprs = [
        f"coalesce(array_size(fields), {len(FIELD_FORMATS[source])}) AS num_fields"
    ]
    field_exprs += [
        f"{_parse_field_sql(source, name)} AS {name}" for name in field_names
    ]
    # The generator blocks predicate pushdown, which would otherwise reparse the line for each filter condition.
    return (
        lines.selectExpr(
            "*",
            f"if({_is_simple_line_sql(source)}, NULL, split({trim_sql('line')}, '::')) AS fields",
        )
        .selectExpr("*", f"inline(array(struct({', '.join(field_exprs)})))")
        .drop("fields")
    )


def filter_parseable_lines(
    lines: DataFrame, source: str, *field_names: str
) -> DataFrame:
    """Add the requested fields and keep only the lines in which all of them parse."""
    return (
        with_parsed_fields(lines, source, field_names)
        .dropna(subset=list(field_names))
        .drop("num_fields")
    )


def parse_delimited_lines(lines: DataFrame, source: str) -> DataFrame:
    """Parse lines into typed rows, dropping those with a missing or invalid required field."""
    return (
        with_parsed_fields(lines, source)
        .dropna(subset=list(REQUIRED_FIELDS[source]))
        .select(*FIELD_FORMATS[source])
    )


def scan_delimited(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read the raw ``ratings``, ``movies`` or ``users`` file into typed rows, skipping malformed lines."""
    return parse_delimited_lines(read_lines(spark, path, source), source)


def rejection_reason(source: str) -> Column:
    """Return why :func:`parse_delimited_lines` rejects a row from :func:`with_parsed_fields`, or null if valid."""
    required = REQUIRED_FIELDS[source]
    min_fields = list(FIELD_FORMATS[source]).index(required[-1]) + 1
    any_required_null = " OR ".join(f"{name} IS NULL" for name in required)
    return F.expr(f"""CASE
        WHEN {trim_sql('line')} = '' THEN 'blank'
        WHEN num_fields < {min_fields} THEN 'short'
        WHEN {any_required_null} THEN 'bad_number' END""")
