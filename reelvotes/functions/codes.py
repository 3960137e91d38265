"""Column expressions for validating ratings, decoding age codes and parsing titles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_extract, regexp_replace, trim

from reelvotes.schemas import AGE_BANDS, MAX_RATING, MIN_RATING


def has_valid_rating() -> Column:
    """Check that ``rating`` is on the one-to-five scale."""
    return expr(f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}")


def age_group() -> Column:
    """Map the ``age`` code to its label. Unknown and null codes default to the oldest band."""
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in AGE_BANDS.items())
    return expr(f"CASE age {cases} ELSE '{AGE_BANDS[max(AGE_BANDS)]}' END").alias(
        "age_group"
    )


def release_year() -> Column:
    """Extract the year in parentheses at the end of ``title``, or null if there is none."""
    return regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def normalized_title() -> Column:
    """Normalize case and whitespace in ``title`` to remove inconsistencies from manual entry."""
    return trim(regexp_replace(lower("title"), "[ \t\N{NO-BREAK SPACE}]+", " "))
