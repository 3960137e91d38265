"""Reports on the lines each reader rejects and the votes orphaned as a result. Row counts reveal neither."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from reelvotes.operators.joins import union_all
from reelvotes.operators.votes import count_by
from reelvotes.sources import delimited, patterns

# Foreign keys from the ratings to the other two sources.
JOIN_KEYS = {"movies": "movie_id", "users": "user_id"}


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """Return one row per line and reader profile that rejects it, with the reason, in a single scan."""
    reasons = {
        profile: F.expr(
            f"if({patterns.line_matches_sql(source, profile)}, NULL, 'no_match')"
        )
        for profile in patterns.LINE_PATTERNS
    }
    reasons["split"] = delimited.rejection_reason(source)
    structs = [
        struct(lit(name).alias("profile"), reason.alias("reason"))
        for name, reason in reasons.items()
    ]
    return (
        delimited.with_parsed_fields(lines, source, delimited.REQUIRED_FIELDS[source])
        .select("line", inline(array(*structs)))
        .filter("reason IS NOT NULL")
        .select(lit(source).alias("source"), "profile", "line", "reason")
    )


def _ids_per_reader(lines: DataFrame, source: str, count_col: str) -> DataFrame:
    """Count lines per reader ``profile`` and parsed movie or user ``id``, in a single scan."""

    def build_id_sql(profile: str, key: str) -> str:
        return (
            f"if(accepted, {key}, NULL)"
            if profile == "split"
            else patterns.typed_field_sql(source, profile, key)
        )

    id_exprs = {
        (profile, ref_source): build_id_sql(profile, key)
        for profile in (*patterns.LINE_PATTERNS, "split")
        for ref_source, key in JOIN_KEYS.items()
        if key in delimited.FIELD_FORMATS[source]
    }
    stack_args = ", ".join(
        f"'{profile}', '{ref_source}', {profile}_{ref_source}"
        for profile, ref_source in id_exprs
    )
    ids = (
        delimited.with_parsed_fields(lines, source, delimited.REQUIRED_FIELDS[source])
        .withColumn("accepted", delimited.rejection_reason(source).isNull())
        .selectExpr(
            *(
                f"{expr} AS {profile}_{ref_source}"
                for (profile, ref_source), expr in id_exprs.items()
            )
        )
        .selectExpr(f"stack({len(id_exprs)}, {stack_args}) AS (profile, source, id)")
    )
    return count_by(
        ids.filter("id IS NOT NULL"), "profile", "source", "id", name=count_col
    )


def votes_lost_by_reader(
    rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame
) -> DataFrame:
    """Count the votes with no matching id in ``movies`` or ``users``, per reader and source.

    One rejected line, such as a popular title containing a colon, drops all its votes from every
    downstream join. This makes it a better metric for choosing a reader than the rejected line count.
    """
    known_ids = union_all(
        [
            _ids_per_reader(movie_lines, "movies", "lines"),
            _ids_per_reader(user_lines, "users", "lines"),
        ]
    )
    return (
        _ids_per_reader(rating_lines, "ratings", "votes")
        .join(known_ids, ["profile", "source", "id"], "left")
        .groupBy("profile", "source")
        .agg(
            F.expr("sum(votes) AS num_ratings"),
            F.expr("sum(if(lines IS NULL, votes, 0)) AS lost_ratings"),
            F.expr("count_if(lines IS NULL) AS lost_ids"),
        )
    )
