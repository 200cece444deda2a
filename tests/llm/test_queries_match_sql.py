"""Test that corpus queries return the same columns and rows as their reference SQL, where defined."""

import duckdb
import pytest

from tests.support import assert_rows, collect_rows
from tillbook.llm import queries

SQL_BY_QUERY = {
    queries.line_dedup: queries.DEDUPLICATED_LINES_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.archived_pages: queries.PAGE_RECORDS_SQL,
    queries.near_duplicates: queries.DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names and len(expected) > 0
    assert_rows(result_df, collect_rows(expected))
