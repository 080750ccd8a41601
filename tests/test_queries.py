"""Compare each built-in query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from layerlake.queries import expected_sql
from layerlake.queries.index import all_queries
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name in QUERIES if expected_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir / "sf0.001",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a query on small tables leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), str(folders[tables])),
            name,
            folders[tables],
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_preserves_schema_on_empty_input(
    spark, folders, name
):
    populated_df, empty_df = (
        QUERIES[name](spark, str(folders[dataset])) for dataset in ("awkward", "empty")
    )
    assert populated_df.collect() != []
    assert empty_df.collect() == []
    assert populated_df.dtypes == empty_df.dtypes


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
