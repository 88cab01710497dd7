"""Tests running every query against sample data, handwritten edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import QUERIES, QUERIES_WITH_SQL, check_query, rows_of


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected checks in a thread pool, since a single check leaves most cores idle."""
    data_dirs = {"sample": data_root / "sf0.01", "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params.get("data"))
        for test in request.session.items
        if "checks" in test.fixturenames
    ]

    def run_check(name: str, dataset: str | None) -> None:
        if dataset:
            check_query(name, spark, data_dirs[dataset])
            return
        edge_case_df = QUERIES[name](spark, str(odd_dir))
        empty_input_df = QUERIES[name](spark, str(empty_dir))
        assert edge_case_df.dtypes == empty_input_df.dtypes
        assert (
            len(rows_of(edge_case_df))
            >= len(rows_of(empty_input_df))
            == int(name == "ask_answer")
        )

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_check, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(checks, name, data):
    checks[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_edge_cases_and_empty_tables(checks, name):
    checks[name, None].result()
