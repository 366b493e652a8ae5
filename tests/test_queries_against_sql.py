"""Tests that each deterministic query matches its reference SQL on both standard and edge-case datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthbook.queries import learned
from hearthbook.queries.catalog import all_queries
from hearthbook.sources.inputs import LEDGER
from tests.support import assert_matches_sql, values

QUERIES = all_queries()

QUERIES_WITH_GENERATED_IDS = {
    "review_categorize_append",
    "ledger_incremental_load",
    "stream_ledger_load",
}

# Maps each ordered query to (sort column, descending).
SORTED_BY = {
    "subcategory_totals": ("amt_in_subcat_alltime", True),
    "taxonomy_totals": ("amt_in_subcat_alltime", True),
    "loan_account_rows": ("transaction_date", True),
    "loan_account_credits": ("transaction_date", True),
    "positive_expenses": ("amount", True),
    "sign_breakdown": ("cnt", True),
    "history_unmatched": ("transaction_date", False),
}


def get_reference_sql(query_name):
    module = QUERIES[query_name].__module__
    return (
        None
        if module == learned.__name__
        else getattr(importlib.import_module(f"{module}_sql"), query_name.upper(), None)
    )


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected queries concurrently, since each uses only one core on small tables."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(QUERIES[name], spark, data_dir)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, runs, name):
    result_df = runs[name].result()
    if name in QUERIES_WITH_GENERATED_IDS:
        new_ids = values(result_df, "row_id")
        assert len(set(new_ids)) == len(new_ids)
        assert min(new_ids) > max(values(LEDGER.read(spark, data_dir), "row_id"))
        result_df = result_df.drop("row_id")
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", SORTED_BY)
def test_ordered_queries_treat_null_as_greatest_value(spark, awkward_dir, name):
    column, descending = SORTED_BY[name]
    sort_keys = [
        (row[column] is None, row[column] or 0)
        for row in QUERIES[name](spark, awkward_dir).collect()
    ]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
