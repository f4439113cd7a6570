"""Check every exact query against its reference SQL on both sample and messy data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from careloom.plans import plain_sql as load_sql
from careloom.plans import queries as loads
from careloom.quality import queries as quality
from careloom.scratch import checkpoint
from careloom.vocabulary import queries as vocabulary
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.fixtures import MULTI_PARTITION_CONF, configured

EXACT_MATCH_IGNORING_IDS = {
    loads.condition_occurrence_load: load_sql.CONDITIONS,
    loads.procedure_occurrence_load: load_sql.PROCEDURES,
    loads.measurement_load: load_sql.MEASUREMENTS,
}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def source_dir(request, spark):
    with configured(
        spark, MULTI_PARTITION_CONF if request.param == "messy_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, source_dir):
    """Return a result lookup for the selected queries, run concurrently since one leaves most cores idle."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )

    def run_query(query):
        return checkpoint(query(spark, source_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in selected_queries}
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", EXACT_MATCH_IGNORING_IDS)
def test_facts_match_reference_sql_and_have_consecutive_ids(
    result_of, source_dir, query
):
    facts_df = result_of(query)
    id_column = facts_df.columns[0]
    assert_matches_sql(
        facts_df.drop(id_column), source_dir, EXACT_MATCH_IGNORING_IDS[query]
    )
    ids = [fact_id for (fact_id,) in collect_sorted_rows(facts_df, id_column)]
    assert ids == list(range(1, len(ids) + 1))
