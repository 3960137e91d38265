"""The two regex-based readers for the ``::``-delimited files.

Both return one row per line, with an all-null row for a line that does not fully match. ``lenient``
accepts any colon-free fields, so it rejects titles containing a colon. ``strict`` requires digits, so it
rejects hyphenated zip codes. The expressions are SQL strings because they are also used to define
catalog views.
"""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.schemas import BASE_TABLE_SCHEMAS, parse_column_types
from reelvotes.sources.lines import simple_field_sql, read_lines

# Line regexes by profile and source, with one capture group per column of the source's table.
LINE_PATTERNS = {
    "lenient": {
        "ratings": "([^:]+)::([^:]+)::([^:]+)::([^:]+)",
        "movies": "([^:]+)::([^:]+)::(.+)",
        "users": "([^:]+)::([^:]+)::([^:]+)::([^:]+)::(.+)",
    },
    "strict": {
        "ratings": "([0-9]+)::([0-9]+)::([0-9]+)::([0-9]+)",
        "movies": "([0-9]+)::(.*)::(.*)",
        "users": "([0-9]+)::([MF])::([0-9]+)::([0-9]+)::([0-9]+)",
    },
}


def _anchored_pattern_sql(source: str, profile: str) -> str:
    # Without (?s) and \z, Java treats characters such as Latin-1 0x85 as line terminators.
    return rf"r'(?s)\A{LINE_PATTERNS[profile][source]}\z'"


def line_matches_sql(source: str, profile: str) -> str:
    """Return a SQL predicate that checks whether ``line`` matches the profile's pattern."""
    return f"line RLIKE {_anchored_pattern_sql(source, profile)}"


def typed_field_sql(source: str, profile: str, name: str) -> str:
    """Return SQL that parses one column of the source's table from ``line``."""
    column_types = parse_column_types(BASE_TABLE_SCHEMAS[source])
    index = list(column_types).index(name)
    if column_types[name] == "string":
        value_sql = f"regexp_extract(line, {_anchored_pattern_sql(source, profile)}, {index + 1})"
    else:
        value_sql = f"try_cast({simple_field_sql(index)} AS {column_types[name]})"
        if profile == "lenient":
            # A cast alone would accept padded numbers.
            value_sql = rf"if({simple_field_sql(index)} RLIKE r'\A[+-]?[0-9]+\z', {value_sql}, NULL)"
    return f"if({line_matches_sql(source, profile)}, {value_sql}, NULL)"


def typed_columns_sql(source: str, profile: str) -> list[str]:
    """Return an aliased SQL expression for each column of the source's table."""
    return [
        f"{typed_field_sql(source, profile, name)} AS {name}"
        for name in parse_column_types(BASE_TABLE_SCHEMAS[source])
    ]


def scan_table(
    spark: SparkSession, path: str, source: str, profile: str = "lenient"
) -> DataFrame:
    """Read the raw ``ratings``, ``movies`` or ``users`` file into typed rows, one per line.

    In a matching line, an invalid or out-of-range number yields null in that column only.
    """
    return read_lines(spark, path, source).selectExpr(
        *typed_columns_sql(source, profile)
    )
