"""The reports against results that were worked out by hand, and so share no misreading with SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.hospitals import write_source
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected examples' results. They run side by side, as one leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    folder = tmp_path_factory.mktemp("examples")

    def run(query):
        source_dir = write_source(folder / query.__name__, **EXAMPLES[query].tables)
        return collect_sorted_rows(
            query(spark, source_dir).filter(EXAMPLES[query].where)
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        selected = (item.callspec.params["query"] for item in tests)
        return {query: pool.submit(run, query) for query in selected}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_gives_the_rows_worked_out_by_hand(results, query):
    assert_same_rows(results[query].result(), EXAMPLES[query].expected)
