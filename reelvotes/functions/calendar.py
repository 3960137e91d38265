"""UTC calendar fields of ``timestamp_val``, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when, year

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799


def has_valid_time() -> Column:
    """Check that the timestamp falls in the years 1970-9999, which excludes values logged in milliseconds."""
    return expr(f"timestamp_val BETWEEN 0 AND {LAST_SECOND_OF_9999}")


def rating_date() -> Column:
    """Return the UTC date of a rating, or null if its timestamp is missing or invalid."""
    epoch_days = f"try_cast(timestamp_val DIV {SECONDS_PER_DAY} AS int)"
    return when(has_valid_time(), expr(f"date_from_unix_date({epoch_days})"))


def rating_year() -> Column:
    """Return the UTC year of a rating, or null if its timestamp is missing or invalid."""
    return year(rating_date())
