"""Means and standard deviations computed from additive partial aggregates.

Ratings are pre-aggregated before joins, so a mean is represented by three totals: ``votes`` (row count),
``rated`` (count of non-null ratings) and ``stars`` (sum of ratings).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit, replace

TOTAL_COLUMNS = ("votes", "rated", "stars")


def vote_totals() -> list[Column]:
    """Return aggregate expressions that compute the three totals from ``rating``."""
    return [
        expr("count(*) AS votes"),
        expr("count(rating) AS rated"),
        expr("sum(rating) AS stars"),
    ]


def sum_totals(weight: str = "1") -> list[Column]:
    """Return aggregate expressions that sum partial totals, weighting each row by the SQL expression ``weight``."""
    return [expr(f"sum({column} * {weight}) AS {column}") for column in TOTAL_COLUMNS]


def sum_of_squares() -> Column:
    """Return the additional ``squares`` aggregate required by :func:`population_stddev`."""
    return expr("sum(double(rating) * rating) AS squares")


def mean() -> Column:
    """Compute the mean rating from the totals, or null if there are no non-null ratings."""
    return expr("try_divide(stars, rated)")


def rounded_mean() -> Column:
    """Round the mean to two decimals, half away from zero: 33/8 gives 4.13."""
    return F.round(mean(), 2)


def population_stddev() -> Column:
    """Compute the population standard deviation from the totals.

    Sums of integer ratings are exact, so unlike a running variance this does not depend on row order.
    """
    return expr(
        "try_divide(sqrt(greatest(rated * squares - double(stars) * stars, 0)), rated)"
    )


def format_two_decimals(value: Column) -> Column:
    """Format ``value`` like ``printf``, rounding its exact binary value half to even: 33/8 gives '4.12'."""
    formatted = call_function("format_number", value, lit("0.00"))
    return replace(formatted, lit("\N{INFINITY}"), lit("Infinity"))


def printed_mean() -> Column:
    """Return the mean as a double, rounded to match the tab-separated outputs."""
    return format_two_decimals(mean()).cast("double")
