"""Run every named query on three exports and compare it with its DuckDB SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebell.catalog import discover_queries, load_sql_statements
from tests.awkward_export import write_edge_case_export, write_empty_export
from tests.builders import make_skew_session
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_export(edge_case_dir)
    write_empty_export(empty_dir)
    return {
        "sample": (spark, f"{data_root}/sf0.01"),
        "awkward": (make_skew_session(spark, rows_per_task=150), str(edge_case_dir)),
        "empty": (spark, str(empty_dir)),
    }


@pytest.fixture(scope="module")
def outcomes(request, exports):
    """Run all selected cases concurrently, since each one leaves most cores idle."""

    def check_query(name, export):
        session, data_dir = exports[export]
        result = QUERIES[name](session, data_dir)
        if name in STATEMENTS:
            assert_matches_sql(result, STATEMENTS[name], data_dir)
        else:
            assert (result.toArrow().num_rows == 0) == (export == "empty")

    cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in request.session.items
        if item.function is test_query_result
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_result(outcomes, name, export):
    outcomes[name, export].result()
