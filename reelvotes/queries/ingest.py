"""Queries for raw file ingestion, table creation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelvotes.operators import quality, rejects
from reelvotes.operators.joins import union_all
from reelvotes.plans import ingest, snapshot, warehouse
from reelvotes.queries import sql_terms as sql
from reelvotes.queries.recommendations import RECOMMENDATION_RUN_SQL
from reelvotes.queries.text_jobs import (
    MOVIE_COOCCURRENCE_JOB_SQL,
    MOVIE_MEAN_JOB_SQL,
    TOP_MOVIES_JOB_SQL,
)
from reelvotes.schemas import BASE_TABLE_SCHEMAS, parse_column_types
from reelvotes.session import run_concurrently
from reelvotes.sources import delimited
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.patterns import LINE_PATTERNS, scan_table
from reelvotes.workspace import materialize, create_temp_database, new_temp_path

_TEXT = {"ratings": "rating_lines", "movies": sql.MOVIE_TEXT, "users": "user_lines"}


def _scan(spark: SparkSession, data_dir: str, source: str, profile: str) -> DataFrame:
    return scan_table(
        spark, Dataset(spark, data_dir).text_path(source), source, profile
    )


def _scan_sql(source: str, profile: str) -> str:
    columns = []
    for group_index, (name, data_type) in enumerate(
        parse_column_types(BASE_TABLE_SCHEMAS[source]).items(), start=1
    ):
        field = f"regexp_extract(line, '(?s)^{LINE_PATTERNS[profile][source]}$', {group_index})"
        is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
        is_parsable = (
            _matches_sql(source, profile) if data_type == "string" else is_integer
        )
        columns.append(
            f"CASE WHEN {is_parsable} THEN try_cast({field} AS {data_type}) END AS {name}"
        )
    return f"SELECT {', '.join(columns)} FROM {_TEXT[source]}"


def _matches_sql(source: str, profile: str) -> str:
    return f"regexp_full_match(line, '(?s){LINE_PATTERNS[profile][source]}')"


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ratings file with the lenient four-field regex."""
    return _scan(spark, data_dir, "ratings", "lenient")


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw movies file with the lenient regex, which does not match titles containing a colon."""
    return _scan(spark, data_dir, "movies", "lenient")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw users file with the lenient five-field regex."""
    return _scan(spark, data_dir, "users", "lenient")


def scan_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ratings file with the strict regex, which requires four integer fields."""
    return _scan(spark, data_dir, "ratings", "strict")


def scan_movies_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw movies file with the strict regex, which requires a numeric ID and allows colons in titles."""
    return _scan(spark, data_dir, "movies", "strict")


def scan_users_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw users file with the strict regex, which requires gender M or F and only digits elsewhere."""
    return _scan(spark, data_dir, "users", "strict")


SCAN_RATINGS_SQL = _scan_sql("ratings", "lenient")
SCAN_MOVIES_SQL = _scan_sql("movies", "lenient")
SCAN_USERS_SQL = _scan_sql("users", "lenient")
SCAN_RATINGS_STRICT_SQL = _scan_sql("ratings", "strict")
SCAN_MOVIES_STRICT_SQL = _scan_sql("movies", "strict")
SCAN_USERS_STRICT_SQL = _scan_sql("users", "strict")


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all three raw files with the delimited reader, which skips malformed lines and allows half-star ratings."""
    paths = run_concurrently(
        spark, Dataset(spark, data_dir).text_path, BASE_TABLE_SCHEMAS
    )
    return union_all(
        delimited.scan_delimited(spark, path, source).select(
            lit(source).alias("source"), "*"
        )
        for source, path in zip(BASE_TABLE_SCHEMAS, paths)
    )


SCAN_DELIMITED_SQL = f"""
SELECT 'ratings' AS source, user_id, movie_id, rating, timestamp_val FROM {sql.RATING_FIELDS}
WHERE {sql.IDS_NOT_NULL} AND rating IS NOT NULL
UNION ALL BY NAME
SELECT 'movies' AS source, movie_id, title, genres FROM {sql.MOVIE_FIELDS} WHERE movie_id IS NOT NULL AND len(f) >= 3
UNION ALL BY NAME
SELECT 'users' AS source, user_id, gender, age, occupation, zipcode FROM {sql.USER_FIELDS}
WHERE user_id IS NOT NULL AND age IS NOT NULL AND len(f) >= 5"""


def _rows_sql(source: str, profile: str) -> str:
    if profile == "split":
        return f"FROM ({SCAN_DELIMITED_SQL}) WHERE source = '{source}'"
    return _scan_sql(source, profile)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines rejected by each of the three readers and return them with the rejection reason."""
    return ingest.quarantine_lines(
        Dataset(spark, data_dir), new_temp_path(spark, "rejects")
    )


REJECTED_LINES_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{source}' AS source, '{profile}' AS profile, line, 'no_match' AS reason
        FROM {_TEXT[source]} WHERE NOT {_matches_sql(source, profile)}"""
        for profile in LINE_PATTERNS
        for source in BASE_TABLE_SCHEMAS
    ]
    + [
        f"""SELECT '{source}', 'split', line,
            CASE WHEN f = [''] THEN 'blank' WHEN len(f) < {min_fields} THEN 'short' ELSE 'bad_number' END
        FROM {fields} WHERE len(f) < {min_fields} OR {parse_failed}"""
        for source, fields, min_fields, parse_failed in [
            (
                "ratings",
                sql.RATING_FIELDS,
                3,
                "user_id IS NULL OR movie_id IS NULL OR rating IS NULL",
            ),
            ("movies", sql.MOVIE_FIELDS, 3, "movie_id IS NULL"),
            ("users", sql.USER_FIELDS, 5, "user_id IS NULL OR age IS NULL"),
        ]
    ]
)


def votes_lost_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per reader, the ratings an inner join would drop because no matching movie or user was parsed."""
    data = Dataset(spark, data_dir)
    return rejects.votes_lost_by_reader(
        data.lines("ratings"), data.lines("movies"), data.lines("users")
    )


VOTES_LOST_BY_READER_SQL = " UNION ALL ".join(
    f"""SELECT '{profile}' AS profile, '{source}' AS source, count(*) AS num_ratings,
        count(*) FILTER (known IS NULL) AS lost_ratings, count(DISTINCT {join_key}) FILTER (known IS NULL) AS lost_ids
    FROM ({_rows_sql("ratings", profile)})
    LEFT JOIN (SELECT DISTINCT {join_key}, true AS known FROM ({_rows_sql(source, profile)})) USING ({join_key})
    WHERE {join_key} IS NOT NULL HAVING count(*) > 0"""
    for profile in ("lenient", "strict", "split")
    for source, join_key in [("movies", "movie_id"), ("users", "user_id")]
)


def base_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three base tables over their text files, then list, preview, count and drop them."""
    return ingest.load_base_tables(
        Dataset(spark, data_dir),
        new_temp_path(spark, "base"),
        create_temp_database(spark, "base"),
    )


BASE_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS table_name, count(*) AS row_count,
        count(*) FILTER (NOT {_matches_sql(source, "lenient")}) AS unmatched_lines FROM {_TEXT[source]}"""
    for source in BASE_TABLE_SCHEMAS
)


def cluster_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline: load and count the base tables, then write movie means, top movies and co-occurrence."""
    return ingest.run_batch(
        Dataset(spark, data_dir),
        new_temp_path(spark, "batch"),
        create_temp_database(spark, "batch"),
    )


CLUSTER_BATCH_RUN_SQL = f"""
SELECT 'Films' AS output, count(*) AS row_count FROM movie_lines
UNION ALL SELECT 'Ratings', count(*) FROM rating_lines
UNION ALL SELECT 'Users', count(*) FROM user_lines
UNION ALL SELECT 'avg_ratings', count(*) FROM ({MOVIE_MEAN_JOB_SQL})
UNION ALL SELECT 'top_movies', count(*) FROM ({TOP_MOVIES_JOB_SQL})
UNION ALL SELECT 'cooccurrence', count(*) FROM ({MOVIE_COOCCURRENCE_JOB_SQL})"""


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in ratings, movies and users that violate each data dictionary rule."""
    data = Dataset(spark, data_dir)
    checks = quality.data_quality_audit(
        data.ratings, data.movies, data.users, data.occupations, data.genre_names
    )
    with data.sized_tasks():
        return materialize(checks)


DATA_QUALITY_AUDIT_SQL = f"""
SELECT 'rating_null_field' AS check_name, count(*) AS violations FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR timestamp_val IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'rating_repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE {sql.IDS_NOT_NULL}
UNION ALL SELECT 'rating_unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'rating_unknown_user', count(user_id) FROM ratings ANTI JOIN users USING (user_id)
UNION ALL SELECT 'movie_repeated_id', count(movie_id) - count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'movie_bad_genre', count(*) FROM movies
    WHERE genres IS NULL OR genres IN (SELECT genres FROM {sql.MOVIE_GENRES} ANTI JOIN genre_names USING (genre))
UNION ALL SELECT 'user_repeated_id', count(user_id) - count(DISTINCT user_id) FROM users
UNION ALL SELECT 'user_bad_gender', count(*) FROM users WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL SELECT 'user_bad_age', count(*) FROM users WHERE age IS NULL OR age NOT IN (1, 18, 25, 35, 45, 50, 56)
UNION ALL SELECT 'user_bad_occupation', count(*) FROM users ANTI JOIN occupations USING (occupation)
UNION ALL SELECT 'user_under_20_ratings', count(user_id) FROM users u
    WHERE (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id) < 20"""


def duplicate_catalogue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple IDs, with per-ID and combined rating counts."""
    data = Dataset(spark, data_dir)
    return quality.duplicate_catalogue_entries(data.movies, data.ratings)


DUPLICATE_CATALOGUE_ENTRIES_SQL = r"""
WITH entries AS (
    SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\x{A0}]+', ' ', 'g'), ' ') AS title_key, movie_id,
        (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS num_ratings
    FROM movies m WHERE movie_id IS NOT NULL)
SELECT title_key, movie_id, min(movie_id) OVER same AS first_movie_id, num_ratings,
    (sum(num_ratings) OVER same)::BIGINT AS combined_ratings
FROM entries WHERE title_key <> '' WINDOW same AS (PARTITION BY title_key) QUALIFY count(*) OVER same > 1"""


def clean_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned snapshot of the base tables with referential integrity and return each rating's status."""
    return snapshot.build_clean_snapshot(
        Dataset(spark, data_dir), new_temp_path(spark, "snapshot")
    )


CLEAN_SNAPSHOT_BUILD_SQL = r"""
WITH titles AS (
    SELECT movie_id, min(nullif(trim(regexp_replace(lower(title), '[ \t\x{A0}]+', ' ', 'g'), ' '), '')) AS title_key
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id),
clean AS (
    SELECT movie_id, if(title_key IS NULL, movie_id, min(movie_id) OVER (PARTITION BY title_key)) AS clean_movie_id
    FROM titles),
checked AS (
    SELECT ratings.*, clean_movie_id, CASE
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        WHEN clean_movie_id IS NULL THEN 'unknown_movie'
        WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user' END AS fault
    FROM ratings LEFT JOIN clean USING (movie_id))
SELECT * EXCLUDE fault, coalesce(fault, if(row_number() OVER same_vote = 1, 'kept', 'superseded')) AS status
FROM checked
WINDOW same_vote AS (PARTITION BY user_id, clean_movie_id, fault ORDER BY timestamp_val DESC, rating DESC, movie_id)"""


def warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw files: create tables and layouts, write analyses and recommend movies."""
    data = Dataset(spark, data_dir)
    return warehouse.run_warehouse(
        data,
        new_temp_path(spark, "warehouse"),
        data.target_users,
        create_temp_database(spark, "warehouse"),
    )


WAREHOUSE_RUN_SQL = f"""
WITH ratings AS ({SCAN_RATINGS_SQL}), movies AS ({SCAN_MOVIES_SQL})
FROM ({RECOMMENDATION_RUN_SQL})"""
