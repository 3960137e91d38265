"""Tests for sketch error bounds and similarity join completeness."""

from itertools import combinations

import pytest

from reelvotes.operators.lookalikes import lookalike_users
from reelvotes.operators.sketches import TRACKED_MOVIES, heavy_hitter_movies
from reelvotes.queries import estimates
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from tests import brute_force
from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_audience_reach_within_error_bounds(spark, data_dir):
    statement = f"""
        SELECT genre, {sql.YEAR_RATED} AS year, count(DISTINCT user_id)
        FROM ratings JOIN {sql.KNOWN_GENRES} USING (movie_id)
        WHERE user_id IS NOT NULL AND {sql.VALID_TIME} GROUP BY CUBE (genre, year)"""
    exact = {
        (genre, year): users
        for genre, year, users in fetch_sql_rows(data_dir, statement)
    }
    actual = collect_rows(estimates.approx_audience_reach(spark, data_dir))
    assert len(actual) == len(exact)
    assert {(genre, year): users for genre, year, users in actual} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_approx_activity_quantiles_within_error_bounds(spark, data_dir):
    actual = collect_rows(estimates.approx_activity_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (e, p) for e in ("movie", "user") for p in (10, 25, 50, 75, 90, 99)
    ]
    for entity, percentile, votes in actual:
        statement = f"SELECT count(*) FROM ratings WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id"
        counts = [n for (n,) in fetch_sql_rows(data_dir, statement)]
        assert votes in counts
        assert 100 * sum(n <= votes for n in counts) / len(counts) >= percentile - 0.1
        assert 100 * sum(n < votes for n in counts) / len(counts) <= percentile + 0.1


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    statement = f"""
        SELECT year, movie_id, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM (SELECT {sql.YEAR_RATED} AS year, movie_id FROM ratings WHERE movie_id IS NOT NULL AND {sql.VALID_TIME})
        GROUP BY year, movie_id"""
    actual = {
        (year, movie): votes
        for year, movie, votes in collect_rows(
            estimates.approx_heavy_movies(spark, data_dir)
        )
    }
    for year, movie, votes, total in fetch_sql_rows(data_dir, statement):
        if (year, movie) in actual:
            assert (
                votes >= 0.004 * total
                and abs(actual.pop((year, movie)) - votes) <= 0.001 * total
            )
        else:
            assert votes < 0.005 * total
    assert not actual


def test_heavy_hitters_within_error_bounds_when_sketch_overflows(spark):
    total = 100 * TRACKED_MOVIES
    movie_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 WHEN id % 260 = 2 THEN -3 ELSE id END AS movie_id"
    actual = {
        row[1]: row[2]
        for row in collect_rows(
            heavy_hitter_movies(
                spark.range(total).selectExpr(movie_id_expr, "0L AS timestamp_val")
            )
        )
    }
    assert actual == pytest.approx({-1: total / 200, -2: total / 50}, abs=0.001 * total)


@pytest.mark.parametrize(("min_jaccard", "min_movies"), [(1 / 3, 1), (0.6, 2)])
def test_lookalike_users_match_brute_force_at_custom_thresholds(
    spark, odd_dir, min_jaccard, min_movies
):
    user_movies, _ = brute_force.build_adjacency(brute_force.load_interactions(odd_dir))
    users = sorted(
        user for user, movies in user_movies.items() if len(movies) >= min_movies
    )
    pairs = [
        (
            a,
            b,
            len(user_movies[a] & user_movies[b]),
            len(user_movies[a] & user_movies[b]) / len(user_movies[a] | user_movies[b]),
        )
        for a, b in combinations(users, 2)
    ]
    actual_df = lookalike_users(
        Dataset(spark, odd_dir).ratings, min_jaccard, min_movies
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[3] >= min_jaccard])
