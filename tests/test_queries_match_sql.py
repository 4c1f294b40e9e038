"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from trunkline.queries import plain_sql
from trunkline.queries.catalog import QUERIES

SQL_STATEMENTS = plain_sql.load_statements()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected test cases' queries concurrently, since small queries leave most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["warehouse"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["warehouse"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, warehouse):
    expected = run_sql(request.getfixturevalue(warehouse), SQL_STATEMENTS[name])
    assert (
        expected.num_rows or warehouse == "empty_dir"
    ), "the input does not exercise this query"
    assert_same_rows(results[name, warehouse].result(), expected)
