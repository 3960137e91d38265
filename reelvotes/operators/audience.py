"""Dashboard tables built from cleaned data: ratings of one to five stars, allowed genres and one row per id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, zeroifnull

from reelvotes.functions.calendar import rating_date, has_valid_time
from reelvotes.functions.codes import has_valid_rating, release_year
from reelvotes.functions.means import sum_totals, mean, vote_totals
from reelvotes.operators.genres import known_genre_sets, known_genres
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import first_per_group, top_k_per_group
from reelvotes.operators.votes import count_by, latest_votes, movie_totals, valid_votes
from reelvotes.workspace import materialize


def audience_dashboard_cube(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, genre_names: DataFrame
) -> DataFrame:
    """Return vote count, exact distinct rater count and mean rating by genre, gender and age, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for gender and 1 for age. Each vote also
    counts once under a null genre, which represents all genres. Each user has one profile, so after
    aggregating by user and genre, even the distinct rater counts are additive.
    """
    user_genre_totals = (
        lookup_join(
            valid_votes(ratings), known_genre_sets(movies, genre_names), "movie_id"
        )
        .selectExpr(
            "user_id", "rating", "explode(array_append(genre_set, NULL)) AS genre"
        )
        .groupBy("user_id", "genre")
        .agg(*vote_totals())
    )
    profiles = first_per_group(
        users.select("user_id", "gender", "age"), ["user_id"], ["gender", "age"]
    )
    base_totals = (
        user_genre_totals.join(profiles, "user_id")
        .groupBy("genre", "gender", "age")
        .agg(*sum_totals(), expr("count(*) AS raters"))
    )
    grouping_sets = [
        ["genre", *dimensions]
        for dimensions in ([], ["gender"], ["age"], ["gender", "age"])
    ]
    subtotals = base_totals.groupingSets(grouping_sets, "genre", "gender", "age").agg(
        *sum_totals(),
        expr("sum(raters) AS num_users"),
        expr("grouping_id() AS summed_over"),
    )
    return subtotals.select(
        expr("int(summed_over) + if(genre IS NULL, 4, 0) AS level"),
        "genre",
        "gender",
        "age",
        expr("votes AS num_ratings"),
        "num_users",
        mean().alias("avg_rating"),
    )


def genre_monthly_trend(
    ratings: DataFrame, movies: DataFrame, genre_names: DataFrame
) -> DataFrame:
    """Return vote count, its month-over-month change, mean rating and 3-month rolling mean per genre and UTC month."""
    monthly_totals = (
        ratings.filter(has_valid_rating() & has_valid_time())
        .groupBy("movie_id", trunc(rating_date(), "month").alias("month_start"))
        .agg(*vote_totals())
        .join(known_genres(movies, genre_names), "movie_id")
        .groupBy("genre", "month_start")
        .agg(*sum_totals())
    )
    # Use range frames over calendar months so that months without votes are not skipped.
    month_window = Window.partitionBy("genre").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    previous_month = month_window.rangeBetween(-1, -1)
    trailing_3m = month_window.rangeBetween(-2, 0)
    return monthly_totals.select(
        "genre",
        "month_start",
        expr("votes AS num_ratings"),
        mean().alias("avg_rating"),
        (col("votes") - zeroifnull(F.sum("votes").over(previous_month))).alias(
            "ratings_change"
        ),
        (F.sum("stars").over(trailing_3m) / F.sum("votes").over(trailing_3m)).alias(
            "avg_rating_3m"
        ),
    )


def release_decade_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie counts, vote count and mean rating per decade, using the earliest year in each movie's titles."""
    release_years = (
        movies.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.min(release_year()).alias("year"))
    )
    return (
        release_years.join(
            movie_totals(ratings.filter(has_valid_rating())), "movie_id", "left"
        )
        .groupBy(expr("int(year DIV 10) * 10 AS decade"))
        .agg(
            expr("count(*) AS num_movies"),
            expr("count(votes) AS rated_movies"),
            expr("coalesce(sum(votes), 0) AS num_ratings"),
            expr("sum(stars) / sum(votes) AS avg_rating"),
        )
    )


def occupation_genre_profile(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    occupations: DataFrame,
    genre_names: DataFrame,
) -> DataFrame:
    """Return vote count and mean rating per occupation and genre. ``lift`` above 1 marks an overrepresented genre."""
    user_occupations = (
        users.join(occupations, "occupation", "left_semi")
        .groupBy("user_id")
        .agg(expr("min(occupation) AS occupation"))
    )
    totals = (
        lookup_join(valid_votes(ratings), user_occupations, "user_id")
        .groupBy("movie_id", "occupation")
        .agg(*vote_totals())
        .join(known_genres(movies, genre_names), "movie_id")
        .groupBy("occupation", "genre")
        .agg(*sum_totals())
    )
    # The window input is small: at most one row per known occupation and genre.
    occupation_share = "votes / sum(votes) OVER (PARTITION BY occupation)"
    overall_share = "sum(votes) OVER (PARTITION BY genre) / sum(votes) OVER ()"
    return totals.join(occupations, "occupation").select(
        "occupation",
        "occupation_name",
        "genre",
        expr("votes AS num_ratings"),
        mean().alias("avg_rating"),
        expr(f"({occupation_share}) / ({overall_share}) AS lift"),
    )


def weighted_top_movies_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    genre_names: DataFrame,
    prior_votes: int = 100,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average rating.

    Only each user's latest vote for a movie counts, and the prior adds ``prior_votes`` votes at the overall mean.
    """
    totals = materialize(movie_totals(latest_votes(ratings)))
    overall_mean = totals.selectExpr("sum(stars) / sum(votes)").scalar()
    weighted_rating = (col("stars") + prior_votes * overall_mean) / (
        col("votes") + prior_votes
    )
    scored = totals.select(
        "movie_id",
        expr("votes AS num_ratings"),
        mean().alias("avg_rating"),
        F.round(weighted_rating, 6).alias("weighted_rating"),
    )
    with_genres = scored.join(known_genres(movies, genre_names), "movie_id")
    return top_k_per_group(
        with_genres, ["genre"], ["-weighted_rating", "movie_id"], k
    ).select("genre", "rank", *scored.columns)


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Return monthly active users, vote count and retention per cohort, the UTC month of a user's first vote.

    Votes are pre-aggregated by user and month, so each window partition has at most one row per month.
    """
    dated_ratings = ratings.filter(col("user_id").isNotNull() & has_valid_time())
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_users = "max(active_users) OVER (PARTITION BY cohort_month)"
    return (
        count_by(
            dated_ratings.withColumn("month", trunc(rating_date(), "month")),
            "user_id",
            "month",
            name="votes",
        )
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy("cohort_month", expr(f"{months_since} AS months_since"))
        .agg(expr("count(*) AS active_users"), expr("sum(votes) AS num_ratings"))
        .selectExpr(
            "cohort_month",
            "months_since",
            f"{cohort_users} AS cohort_users",
            "active_users",
            "num_ratings",
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )
