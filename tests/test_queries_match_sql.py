"""Check that queries match their reference SQL, where defined, and use no cross joins or row-wise Python UDFs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelvotes.queries import all_queries, get_reference_sql
from reelvotes.workspace import materialize
from tests.compare import assert_matches_sql, assert_scalable

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# Sort keys for queries that guarantee an output order. Nulls sort last.
SORT_KEYS = {
    "activity_by_age": lambda row: (row.age is None, row.age),
    "best_genres": lambda row: -row.avg_rating,
    "genres_by_age": lambda row: (row.age_group, -row.num_ratings),
    "genres_by_gender": lambda row: -row.male_ratings - row.female_ratings,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each is too small to saturate the cores."""

    def check_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, data_dir, get_reference_sql(QUERIES[name]))

    test_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(check_query, name, request.getfixturevalue(tables))
        for name, tables in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert_scalable(result_df)
    assert result_df.collect() == []


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_output_is_sorted(spark, medium_dir, name):
    keys = list(map(SORT_KEYS[name], QUERIES[name](spark, medium_dir).collect()))
    assert len(set(keys)) > 5 and keys == sorted(keys)


def test_detects_cross_join_in_materialized_plan(spark):
    with pytest.raises(AssertionError, match="the plan has a"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
