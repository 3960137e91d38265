"""A small ratings dataset covering edge cases. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelvotes import schemas

_SCHEMAS = {
    **schemas.BASE_TABLE_SCHEMAS,
    "new_ratings": schemas.NEW_RATINGS_SCHEMA,
    "target_users": schemas.TARGET_USERS_SCHEMA,
    "occupations": schemas.OCCUPATIONS_SCHEMA,
    "genre_names": schemas.GENRE_NAMES_SCHEMA,
    "rating_lines": "line_no bigint, line string",
    "movie_lines": "line_no bigint, line binary",
    "user_lines": "line_no bigint, line string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

GENRES = ["Heist", "Kids' Tale", "Love Story", "Satire", "Space-Opera", "Unused"]
LOOKUP_TABLES = {
    "genre_names": [(genre,) for genre in GENRES],
    "occupations": [(code, f"trade {code}") for code in range(4)],
}

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
NEW_YEAR_2001 = 978_307_200
HOT_MOVIE, HOT_USER = 7, 3


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all dataset tables as Parquet. Omitted tables are empty, except lookup tables, which use default rows."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        column_types = schemas.parse_column_types(schema)
        records = [
            dict(zip(column_types, row))
            for row in {**LOOKUP_TABLES, **rows_by_table}.get(name, [])
        ]
        arrow_schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in column_types.items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def make_rating(user: int, movie: int, rating: int | None = None) -> tuple:
        return (
            user,
            movie,
            rating or rng.choice([1, 2, 3, 4, 4, 5, 5]),
            NEW_YEAR_2001 + rng.randint(-200, 500) * 86_400,
        )

    rows = [
        make_rating(user, movie)
        for user in range(1, 91)
        for movie in range(1, 46)
        if rng.random() < 0.95 - movie / 50
    ]
    rows += [make_rating(rng.randint(1, 90), HOT_MOVIE) for _ in range(1200)]
    rows += [make_rating(HOT_USER, movie, 5) for movie in range(1, 80)]
    # Three users who rated the same movies, plus one near-duplicate user.
    rows += [
        make_rating(user, movie, 2)
        for user in (201, 202, 203)
        for movie in range(50, 72)
    ]
    rows += [make_rating(204, movie, 3) for movie in range(52, 75)]
    # Likes graph: a path attached to the main connected component, a separate component, and an isolated edge.
    rows += [
        make_rating(300 + step, movie, 4)
        for step in range(4)
        for movie in (79 + step, 80 + step)
    ]
    rows += [
        make_rating(401, 900, 5),
        make_rating(402, 900, 4),
        make_rating(402, 901, 5),
        make_rating(403, 902, 10),
    ]
    rows += [
        make_rating(user, movie, 5)
        for user in (LARGEST_ID, SMALLEST_ID, -8, 0)
        for movie in (1, LARGEST_ID, -3)
    ]
    rows += [(None, None, None, None)] * 3 + [
        (None, 1, 5, 5),
        (1, None, 5, 5),
        (500, None, 4, None),
    ]
    rows += [
        (10, 46, None, 0),
        (11, 46, None, -1),
        (12, 47, -1, NEW_YEAR_2001),
        (13, 47, 0, NEW_YEAR_2001 - 1),
    ]
    rows += [
        (14, 48, 6, NEW_YEAR_2001 * 1000),
        (15, 48, 2**31 - 1, LARGEST_ID),
        (16, 48, 3, SMALLEST_ID),
    ]
    rows += [
        (17, 49, 2, None),
        (17, 49, 4, None),
        (18, 49, 5, None),
        (18, 49, 1, -5),
        (19, 49, 3, 253_402_300_799),
    ]
    return rows + rng.sample(rows, 60)


def _generate_new_ratings(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    start_ts = 1_071_705_600

    def make_rating() -> tuple:
        user = rng.randint(1, 100)
        movie = rng.randint(1, 50)
        rating = rng.randint(1, 5)
        return (
            user,
            movie,
            rating,
            start_ts + rng.randint(0, 12) * 86_400 + rng.randint(0, 7200),
        )

    rows = [make_rating() for _ in range(700)]
    rows += [
        (
            HOT_USER,
            HOT_MOVIE,
            rng.choice([5, None, 10]),
            start_ts + step * 1800 + step // 9,
        )
        for step in range(60)
    ]
    rows += (
        rng.sample(rows, 30)
        + rng.sample(ratings, 30)
        + [row for row in ratings if None in row]
    )
    rows += [
        (1, 1, 1, 0),
        (17, 49, 3, None),
        (18, 49, 2, -5),
        (2, 2, 5, start_ts * 1000),
        (99, 3, None, start_ts),
    ]
    arrival_times = [
        datetime(2003, 12, 18) + timedelta(hours=rng.randint(0, 330)) for _ in rows
    ]
    return [(9000 - i, arrival_times[i], *row) for i, row in enumerate(rows)]


def _generate_movies(rng: random.Random) -> list[tuple]:
    rows = [
        (
            movie,
            f"Film {movie} ({1930 + movie})",
            "|".join(rng.sample(GENRES[:-1], rng.randint(1, 3))),
        )
        for movie in range(1, 61)
        if movie not in (2, 8, 9, 11, 12, 13)
    ]
    return rows + [
        *rows[:2],
        (None, None, None),
        (None, "No id (1999)", "Heist"),
        (4, "Another title (1901)  ", "Satire|Satire"),
        (5, None, "Heist"),
        (8, " FILM\t 1 (1931) ", "heist| Satire||"),
        (9, "No genres (2001) reissue", None),
        (11, 'Café: "Noir" (1995)\n', ""),
        (12, " \t", "Heist"),
        (13, 'CAFÉ: "NOIR" (1995)\n', "Heist"),
        (LARGEST_ID, "\U0001f3ac (0007)", "Love Story"),
        (LARGEST_ID, "\N{FULLWIDTH TILDE} (1987)", "Love Story"),
        (777, "Unrated (2020)", "Space-Opera"),
    ]


def _generate_users(rng: random.Random) -> list[tuple]:
    rows = [
        (
            user,
            rng.choice("MF"),
            rng.choice([1, 18, 25, 56]),
            rng.randint(0, 4),
            f"{user:05d}",
        )
        for user in [*range(1, 80), 201, 204, 500, 600]
    ]
    return rows + [
        *rows[:3],
        (None, None, None, None, None),
        (None, "F", 25, 1, "no id"),
        (5, "X", 99, -1, ""),
        (6, None, 1, None, " padded\t"),
        (80, "f", 35, 2, 'a "quoted"\nline, \\ and\rmore'),
        (81, "F ", None, 3, "12345-6789"),
        (82, "", 45, 0, "#"),
        (83, "n/a=%", 50, 0, None),
        (84, "F", None, 0, "é" * 3000),
        (201, "F", None, 1, "1"),
        (SMALLEST_ID, "M", 18, 2, "0"),
    ]


_MALFORMED_LINES = [
    "",
    " ",
    " \t",
    "::",
    "::::",
    ":::::",
    "junk" * 900,
    "7",
    "7::",
    "id::name::kind::when::zip",
    "1,2,3,4",
]

EDGE_CASE_RATING_LINES = [
    "\N{BYTE ORDER MARK}1::2::3::4",
    "007::0007::4::978307200",
    " 1 ::\t2:: 3.5 :: 5 \t",
    "+1::-2::+3::-4",
    "1::2::3",
    "1::2",
    "1::2::::4",
    "1::2::3::4::5::6",
    "1:::2::3::4",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::4.::4",
    "1::2::1e1::4",
    "1::2::\N{ARABIC-INDIC DIGIT FOUR}::4",
    "1::2::3::4\u0085",
    "1::2::3 ",
    "1::2::3\N{LINE SEPARATOR}",
    "#1::2::0.5::2001-01-01",
    "1::x2::-1::978307200000",
    "1::90::2500::1",
    "1::91::-0.001::1",
    "1::92::2147483648::9223372036854775808",
    "999999999999999999::1000000000000000000::4.0::0",
    "000000000000000000001::2::5::1",
    *[
        f"{user}::93::{rating}::1"
        for user, rating in enumerate([5, 4, 4, 4, 4, 4, 4, 4])
    ],
]
EDGE_CASE_MOVIE_LINES = [
    "2::Beta: The Return (1992)::Heist",
    "3::Café \x85 Noir\xa0::Satire\x85",
    "4::No genre (1999)::",
    "5::::Heist",
    "8::A::B::Heist",
    "9::A:::B",
    "-6::Signed::Heist",
    ' 006 :: Padded :: Heist ||heist|Hei\tst|"Quoted\\|Heist ',
    "99999999999999999999::Too large::Satire",
    "7::Corrected (1937)::Satire|Satire",
    "61::Added (2004)::Heist",
]
EDGE_CASE_USER_LINES = [
    "2::M::25::12::55555-1234",
    "3::f::-025::x::",
    "4:: F :: 018 :: 1 ::0::extra",
    "5::F::old::1::1",
    "6::M::35",
    "8::F",
    "9::::1::1::1",
    "x::M::1234567890::1::1",
    "x::F::56::1::a:b",
    "10::M::99999999999::1::1",
]


def _number_and_shuffle_lines(rng: random.Random, lines: list) -> list[tuple]:
    first, *rest = [(3 * i + 1, line) for i, line in enumerate(lines)]
    return [first, *rng.sample(rest, len(rest))]


def _generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    ratings = _generate_ratings(rng)
    movies = _generate_movies(rng)
    users = _generate_users(rng)

    def to_raw_lines(rows: list[tuple]) -> list[str]:
        return ["::".join(map(str, row)) for row in rows] + _MALFORMED_LINES

    return {
        "ratings": ratings,
        "new_ratings": _generate_new_ratings(rng, ratings),
        "movies": movies,
        "users": users,
        "target_users": [
            (user,)
            for user in (
                1,
                1,
                2,
                HOT_USER,
                201,
                402,
                SMALLEST_ID,
                999,
                None,
                *range(20, 50),
            )
        ],
        "rating_lines": _number_and_shuffle_lines(
            rng, EDGE_CASE_RATING_LINES + to_raw_lines(ratings)
        ),
        "movie_lines": _number_and_shuffle_lines(
            rng,
            [
                line.encode("latin-1")
                for line in to_raw_lines(movies[:30]) + EDGE_CASE_MOVIE_LINES
            ],
        ),
        "user_lines": _number_and_shuffle_lines(
            rng, to_raw_lines(users[:70]) + EDGE_CASE_USER_LINES
        ),
    }


TABLES = _generate_tables()
