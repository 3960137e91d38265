"""Reporting jobs that write each result table to its own Parquet directory, overwriting previous output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelvotes.operators import analyses, reports
from reelvotes.operators.joins import union_all
from reelvotes.operators.votes import movie_totals, user_favorites, user_totals
from reelvotes.plans.text_jobs import OUTPUTS, movie_mean_job
from reelvotes.recommend.by_genre import recommend_by_genre
from reelvotes.recommend.collaborative import recommend_collaborative
from reelvotes.session import run_concurrently
from reelvotes.sources import files
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.delimited import REQUIRED_FIELDS, with_parsed_fields
from reelvotes.sources.lines import read_lines
from reelvotes.sources.tsv import read_tsv
from reelvotes.workspace import (
    materialize,
    new_temp_path,
    save_parquet,
    save_all_parquet,
)

FAVORITES_VIEW = "user_favorites"


def run_analyses(data: Dataset, output_dir: str) -> dict[str, DataFrame]:
    """Write the ten rating analyses. They share three aggregates built from the same ratings file listing."""
    ratings = data.ratings
    movies = data.movies
    users = data.users
    summaries = {
        "by_movie": movie_totals(ratings),
        "by_user": user_totals(ratings),
        "by_audience": analyses.audience_totals(
            ratings, users, *analyses.PROFILE_COLUMNS
        ),
    }
    with data.sized_tasks():
        by_movie, by_user, by_audience = save_all_parquet(
            summaries, new_temp_path(data.spark, "summaries")
        ).values()
    results = {
        "top_rated_movies": analyses.top_rated_movies(by_movie, movies),
        "genre_rating_summary": analyses.genre_rating_summary(by_movie, movies),
        "activity_by_age": analyses.activity_by_age(by_user, users),
        "activity_by_gender": analyses.activity_by_gender(by_user, users),
        "controversial_movies": analyses.controversial_movies(by_movie, movies),
        "most_rated_movies": analyses.most_rated_movies(by_movie, movies),
        "genres_by_age": analyses.genres_by_age(by_audience, movies),
        "genres_by_gender": analyses.genres_by_gender(by_audience, movies),
        "most_active_users": analyses.most_active_users(by_user, users),
        "best_genres": analyses.best_genres(by_movie, movies),
    }
    return save_all_parquet(results, output_dir)


def run_summary_report(
    spark: SparkSession,
    raw_paths: Mapping[str, str],
    movie_means_path: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write the report tables from the three raw files and the movie mean job's output."""
    for name, path in {**raw_paths, "movie means": movie_means_path}.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"The report needs the {name} at {path}")
    ratings, movies, users = (
        read_lines(spark, raw_paths[source], source)
        for source in ("ratings", "movies", "users")
    )
    # Parse and materialize the ratings once: it is by far the largest file, and five tables read it.
    ratings = materialize(
        with_parsed_fields(ratings, "ratings", REQUIRED_FIELDS["ratings"]).select(
            *REQUIRED_FIELDS["ratings"]
        )
    )
    movie_means = read_tsv(spark, movie_means_path, OUTPUTS["avg_ratings"])
    tables = {
        "report_top_popular": reports.report_top_popular(movie_means, movies),
        "report_top_rated": reports.report_top_rated(movie_means, movies),
        "rating_distribution": reports.rating_distribution(ratings),
        "top_genres_by_votes": reports.top_genres_by_votes(ratings, movies),
        "votes_by_age": reports.votes_by_age(ratings, users),
        "gender_summary": reports.gender_summary(ratings, users),
        "headline_figures": reports.dataset_kpis(ratings, movies, users),
    }
    return save_all_parquet(tables, output_dir)


def run_report_from_raw(data: Dataset, output_dir: str) -> DataFrame:
    """Stage the raw text, compute mean ratings per movie, write the report, and return its KPIs."""
    paths = data.stage_text(f"{output_dir}/staged")
    movie_mean_job(data.spark, paths["ratings"], output_dir, replace=True)
    return run_summary_report(
        data.spark, paths, f"{output_dir}/avg_ratings", output_dir
    )["headline_figures"]


def create_favorites_view(ratings: DataFrame) -> DataFrame:
    """Create or replace the ``user_favorites`` temp view of ratings that count as likes."""
    spark = ratings.sparkSession
    spark.catalog.dropTempView(FAVORITES_VIEW)
    user_favorites(ratings).createOrReplaceTempView(FAVORITES_VIEW)
    return spark.table(FAVORITES_VIEW)


def run_recommendations(
    data: Dataset, target_users: DataFrame, output_dir: str
) -> DataFrame:
    """Create the favourites view and write collaborative and genre-based recommendations for each target user."""
    create_favorites_view(data.ratings)
    recommenders = {
        "collaborative": recommend_collaborative,
        "genre": recommend_by_genre,
    }

    def run_recommender(method: str) -> DataFrame:
        recs = recommenders[method](
            data.ratings, data.movies, target_users
        ).withColumnRenamed("user_id", "target_id")
        saved = save_parquet(recs, f"{output_dir}/{method}")
        return saved.select(
            lit(method).alias("method"),
            "target_id",
            "rank",
            *analyses.ENTRY_COLUMNS,
            "avg_rating",
        )

    return union_all(run_concurrently(data.spark, run_recommender, recommenders))
