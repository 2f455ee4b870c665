"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from tests.reference import REFERENCE_QUERIES, duckdb_rows, same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    query, sql, tables = REFERENCE_QUERIES[name]
    found, expected = spark_rows(query(spark, tables_dir)), duckdb_rows(sql, tables_dir, tables)
    assert len(found) == len(expected)
    assert [pair for pair in zip(found, expected) if not same(*pair)] == []


_DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
               "BOOLEAN": "boolean", "DATE": "date", "DOUBLE[]": "array<double>",
               "INTEGER[]": "array<int>", "TIMESTAMP": "timestamp"}


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_query_schema_matches_reference_sql(spark, small_dir, name):
    import duckdb

    query, sql, tables = REFERENCE_QUERIES[name]
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    rel = con.sql(sql)
    expected = [(c, _DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in query(spark, small_dir).schema.fields]
    assert got == expected
