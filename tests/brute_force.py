"""Plain Python views of the ratings data, for verifying jobs that cannot be expressed in SQL."""

from collections import defaultdict

from tests.compare import fetch_sql_rows

Pair = tuple[int, int]


def ratings(data_dir: str) -> list[tuple]:
    """Return the ratings with non-null user and movie IDs."""
    return fetch_sql_rows(
        data_dir, "FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
    )


def load_interactions(data_dir: str) -> set[Pair]:
    """Return the distinct (user, movie) pairs in the ratings table."""
    return {(user, movie) for user, movie, _, _ in ratings(data_dir)}


def load_likes(data_dir: str) -> set[Pair]:
    """Return the (user, movie) pairs with a rating of at least 4 stars."""
    return {
        (user, movie)
        for user, movie, stars, _ in ratings(data_dir)
        if (stars or 0) >= 4
    }


def recency_key(timestamp: int | None) -> tuple[bool, int]:
    """Return a sort key that treats a null timestamp as the oldest."""
    return timestamp is not None, timestamp or 0


def load_latest_votes(data_dir: str) -> dict[Pair, tuple]:
    """Return the :func:`recency_key` and stars of the latest valid vote for each (user, movie) pair."""
    votes_by_pair = defaultdict(list)
    for user, movie, stars, timestamp in ratings(data_dir):
        if stars in range(1, 6):
            votes_by_pair[user, movie].append((recency_key(timestamp), stars))
    return {pair: max(votes) for pair, votes in votes_by_pair.items()}


def build_adjacency(pairs) -> tuple[dict[int, set], dict[int, set]]:
    """Return the user-to-movies and movie-to-users adjacency sets."""
    movies_by_user = defaultdict(set)
    users_by_movie = defaultdict(set)
    for user, movie in pairs:
        movies_by_user[user].add(movie)
        users_by_movie[movie].add(user)
    return movies_by_user, users_by_movie


def load_genre_sets(data_dir: str) -> dict[int, set[str]]:
    """Return each movie's genres, restricted to those in ``genre_names``."""
    allowed = {genre for (genre,) in fetch_sql_rows(data_dir, "FROM genre_names")}
    genres_by_movie = defaultdict(set)
    for movie, _, genres in fetch_sql_rows(data_dir, "FROM movies"):
        genres_by_movie[movie] |= allowed.intersection((genres or "").split("|"))
    return genres_by_movie


def load_target_users(data_dir: str) -> set[int]:
    """Return the non-null user IDs in ``target_users``."""
    return {
        user
        for (user,) in fetch_sql_rows(
            data_dir, "FROM target_users WHERE user_id IS NOT NULL"
        )
    }
