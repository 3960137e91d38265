"""Table schemas and allowed values from the data dictionary.

No table has a primary key. All columns in ratings, movies and users are nullable, and the tables
may contain duplicate rows and duplicate IDs.
"""

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, timestamp_val bigint"
NEW_RATINGS_SCHEMA = f"arrival_id bigint, arrived_at timestamp_ntz, {RATINGS_SCHEMA}"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
USERS_SCHEMA = (
    "user_id bigint, gender string, age int, occupation bigint, zipcode string"
)
TARGET_USERS_SCHEMA = "user_id bigint"
OCCUPATIONS_SCHEMA = "occupation bigint, occupation_name string"
GENRE_NAMES_SCHEMA = "genre string"

# Schemas of the three tables that are also delivered as raw text, keyed by source name.
BASE_TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
}

MIN_RATING = 1
MAX_RATING = 5
RATING_VALUES = range(MIN_RATING, MAX_RATING + 1)
MIN_LIKED_RATING = 4

GENDERS = ("M", "F")

# The age column holds an age band code, not an age in years.
AGE_BANDS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to data type."""
    return dict(column.split() for column in schema.split(","))
