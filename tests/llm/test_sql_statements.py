"""Tests that Spark queries match their reference SQL statements run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from offerlens.llm import queries
from tests.compare import assert_same_table


def run_sql(statement: str, data_dir: str):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.near_duplicate_groups])
def test_query_matches_reference_sql(spark, small_folder, query):
    assert_same_table(
        query(spark, small_folder),
        run_sql(queries.get_query_sql(query.__name__), small_folder),
    )
