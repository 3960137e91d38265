"""DuckDB SQL fragments shared by the ``<NAME>_SQL`` reference queries.

The reference queries define the expected results and are written for clarity, not performance.
"""

UNSIGNED_INT_PATTERN = "[0-9]{1,18}"
SIGNED_INT_PATTERN = "-?[0-9]{1,9}"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing spaces and tabs from ``expr``."""
    return f"trim({expr}, ' ' || chr(9))"


def numeric_field_sql(field_index: int, pattern: str, data_type: str) -> str:
    """Return SQL that casts field ``field_index`` (1-based) of the split line ``f`` to a number, or null if invalid."""
    field = trim_sql(f"f[{field_index}]")
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {data_type}) END"


def rounded_mean_sql(column: str = "rating") -> str:
    """Return SQL for an integer column's mean, rounded half away from zero to two decimals using exact arithmetic."""
    total = f"sum({column})"
    count = f"nullif(count({column}), 0)"
    return f"(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


def rank_sql(order_by: str, partition_by: str = "") -> str:
    """Return a ``row_number()`` window expression aliased as ``rank``."""
    return f"(row_number() OVER ({partition_by and 'PARTITION BY ' + partition_by} ORDER BY {order_by}))::INT AS rank"


PRINTF_ROUNDED_MEAN = "printf('%.2f', sum(rating) / count(*))::DOUBLE"
VALID_TIME = "timestamp_val BETWEEN 0 AND 253402300799"
DAY_RATED = f"(DATE '1970-01-01' + (CASE WHEN {VALID_TIME} THEN timestamp_val // 86400 END)::INT)"
YEAR_RATED = f"year({DAY_RATED})::INT"
AGE_GROUP = """CASE age WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
    WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' ELSE '56+' END AS age_group"""

_LATIN_1 = "list_transform(regexp_extract_all(hex(line), '..'), lambda byte: chr(('0x' || byte)::INT))"
MOVIE_TEXT = f"(SELECT line_no, coalesce(array_to_string({_LATIN_1}, ''), '') AS line FROM movie_lines)"

_FIELDS = f"SELECT *, string_split({trim_sql('line')}, '::') AS f"
RATING_FIELDS = f"""(
    SELECT line, f, {numeric_field_sql(1, UNSIGNED_INT_PATTERN, "BIGINT")} AS user_id, {numeric_field_sql(2, UNSIGNED_INT_PATTERN, "BIGINT")} AS movie_id,
        {numeric_field_sql(3, DECIMAL_PATTERN, "DOUBLE")} AS rating, {numeric_field_sql(4, UNSIGNED_INT_PATTERN, "BIGINT")} AS timestamp_val
    FROM ({_FIELDS} FROM rating_lines))"""
MOVIE_FIELDS = f"""(
    SELECT line_no, line, f, {numeric_field_sql(1, UNSIGNED_INT_PATTERN, "BIGINT")} AS movie_id, f[2] AS title, f[3] AS genres
    FROM ({_FIELDS} FROM {MOVIE_TEXT}))"""
USER_FIELDS = f"""(
    SELECT line_no, line, f, {numeric_field_sql(1, UNSIGNED_INT_PATTERN, "BIGINT")} AS user_id, f[2] AS gender,
        {numeric_field_sql(3, SIGNED_INT_PATTERN, "INT")} AS age, {numeric_field_sql(4, UNSIGNED_INT_PATTERN, "BIGINT")} AS occupation, f[5] AS zipcode
    FROM ({_FIELDS} FROM user_lines))"""
LATEST_CATALOGUE = f"""(
    SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM {MOVIE_FIELDS}
    WHERE movie_id IS NOT NULL AND len(f) >= 3 ORDER BY movie_id, line_no DESC)"""

MOVIE_GENRES = "(SELECT *, unnest(string_split(genres, '|')) AS genre FROM movies)"
KNOWN_GENRES = f"(SELECT DISTINCT movie_id, genre FROM {MOVIE_GENRES} JOIN genre_names USING (genre))"

IDS_NOT_NULL = "user_id IS NOT NULL AND movie_id IS NOT NULL"
INTERACTIONS = f"(SELECT DISTINCT user_id, movie_id FROM ratings WHERE {IDS_NOT_NULL})"
LIKES = f"(SELECT DISTINCT user_id, movie_id FROM ratings WHERE {IDS_NOT_NULL} AND rating >= 4)"
ALL_RATINGS = "(FROM ratings UNION ALL SELECT user_id, movie_id, rating, timestamp_val FROM new_ratings)"


def latest_votes_sql(table: str) -> str:
    """Return a subquery that selects the latest valid rating per user and movie from ``table``."""
    return f"""(
        SELECT user_id, movie_id, rating, timestamp_val FROM {table} WHERE {IDS_NOT_NULL} AND rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp_val DESC, rating DESC) = 1)"""
