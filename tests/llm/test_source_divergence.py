import os
import zlib
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm import source_divergence as m

SCHEMA = "lang string, source string, text string, term string, n bigint"
#: Made-up texts.
ROWS = [
    ("en", "a", "The cat. the CAT, théâtre", "x", 1), ("en", "a", "the dog", None, None), ("en", "b", "the theatre cat", "x", 1),
    ("en", "b", "cat " * 5000 + "x" * 50_000, "x", 1), ("en", "c", None, "x", 1), ("en", None, "cat 12 the\x00dog", "x", 1),
    (None, "a", "dog dog", "x", 1), (None, "b", "dog", "x", 1), ("de", "a", "nur hier", "x", 1), ("de", "b", "", "x", 1),
    ("fr", "a", "seul seul seul", "x", 1)]


def expected(connection):
    return sorted(connection.sql(m.SOURCE_DIVERGENCE_SQL).fetchall())


def rows(df):
    return sorted(tuple(row) for row in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{tables_dir}/documents.parquet'")
    assert rows(m.run_source_divergence(spark, tables_dir)) == expected(connection)


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS + ROWS[:2], SCHEMA)
    connection = duckdb.connect()
    documents = docs.toPandas()
    assert len(documents) == len(ROWS) + 2
    connection.register("documents", documents)
    found = rows(m.source_divergence(docs.repartition(3)))
    assert found == expected(connection)
    assert {row[3] for row in found if row[2] == "pair" and row[0] == "de"} == {"a", "b"}
    assert all(row[4] == 0 for row in found if row[0] == "de")


def test_prefixes_discard_no_kept_term(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).na.fill("")
    counted = sorted(map(str, m.kept_terms(docs, 2, prefixes=()).drop("sources").collect()))
    assert counted
    for prefixes in [(1,), (1, 2, 3), (2, 50)]:
        assert sorted(map(str, m.kept_terms(docs, 2, prefixes).drop("sources").collect())) == counted


@pytest.mark.parametrize("keys", [1, 10**6])
def test_terms_are_looked_up_once_for_all_their_documents(monkeypatch, keys):
    # Made-up texts. "cat" is left in the bitmap, "dog" is not.
    docs = pa.RecordBatch.from_pydict({"lang": ["en"] * 20, "source": ["a", "b"] * 10, "text": ["cat dog cat"] * 20})
    bitmap = np.zeros(m.BITMAP_BITS // 8, dtype=np.uint8)
    bit = zlib.crc32(b"en\0cat") % m.BITMAP_BITS
    bitmap[bit >> 3] = 1 << (bit & 7)
    looked_up = []
    monkeypatch.setattr(m, "KEYS_COUNTED", keys)
    monkeypatch.setattr(m, "_left", lambda names, *rest, left=m._left: left(looked_up.extend(names) or names, *rest))
    found = pa.Table.from_batches(m._counted(SimpleNamespace(value=bitmap), 3, None)(iter([docs])))
    sums = found.group_by(["lang", "source", "term"]).aggregate([("documents", "sum"), ("n", "sum")]).sort_by("source").to_pydict()
    assert list(sums.values()) == [["en", "en"], ["a", "b"], [b"cat", b"cat"], [10, 10], [20, 20]]
    assert len(looked_up) == (4 if keys > 1 else 40)


def test_many_cells_and_flushes(spark, data_root, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    whole = rows(m.source_divergence(docs))
    monkeypatch.setattr(m, "CELL_ROWS", 500)
    monkeypatch.setattr(m, "ENTRIES_AT_ONCE", 100)
    assert rows(m.source_divergence(docs)) == whole


def test_empty_table(spark):
    assert m.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
