import pytest

from layerlake.llm import queries
from tests.support import run_sql, values


@pytest.mark.parametrize("name", ["nearest_embeddings", "exact_copies", "near_copies"])
def test_query_matches_reference_sql(spark, data_dir, name):
    tables_dir = data_dir / "sf0.01"
    result_df = getattr(queries, name)(spark, str(tables_dir))
    expected = run_sql(queries.expected_sql(name), tables_dir)
    assert result_df.dtypes == spark.createDataFrame(expected).dtypes
    assert values(result_df) == values(spark.createDataFrame(expected))
