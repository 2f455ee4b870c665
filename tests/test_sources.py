"""Raw-line parsers against straightforward Python readers, and file round trips."""

import csv
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from parcelcast.functions import is_decimal, is_digits, to_decimal
from parcelcast.plans import raw_files, sparse
from parcelcast.schema import PROPERTY_COLUMNS, PROPERTY_SCHEMA, PROPERTY_TYPES
from parcelcast.sources.csv_files import read_csv, read_csv_text, write_csv
from parcelcast.sources.csv_lines import field_count
from parcelcast.sources.libsvm import (
    dense_features,
    parse_sparse_lines,
    read_sparse,
    valid_sparse_rows,
    write_sparse,
)

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _raw_lines(tables_dir, name):
    import duckdb

    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{tables_dir}/{name}.parquet'").fetchall()


def _clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _python_property_rows(tables_dir, typed):
    """The property lines read with Python's csv module, for comparison."""
    out, accepted = [], []
    for file_name, line_no, line in _raw_lines(tables_dir, "property_csv"):
        text = _clean(line)
        if text == "" or text.split(",")[0] == "parcelid":
            continue
        fields = next(csv.reader([text]))
        row = []
        for i, name in enumerate(PROPERTY_COLUMNS):
            v = fields[i] if i < len(fields) else None
            v = None if v == "" else v
            if typed and v is not None and PROPERTY_TYPES[name] == "double":
                v = float(v) if NUMBER.match(v) else None
            if typed and v is not None and PROPERTY_TYPES[name] == "bigint":
                v = int(v) if re.fullmatch(r"[0-9]+", v) else None
            row.append(v)
        out.append((file_name, line_no, *row))
        if len(fields) == 58 and re.fullmatch(r"[0-9]+", fields[0]):
            accepted.append(out[-1] if typed else None)
    return out, accepted


def _canon(rows):
    def one(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_property_text_scan_matches_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected, _ = _python_property_rows(d, typed=False)
    got = raw_files.run_scan_property_csv_text(spark, d).collect()
    assert _canon(got) == _canon(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_property_typed_scan_and_ingest_match_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected, accepted = _python_property_rows(d, typed=True)
    assert _canon(raw_files.run_scan_property_csv_typed(spark, d).collect()) == _canon(expected)
    assert _canon(raw_files.run_ingest_property_csv(spark, d).collect()) == _canon(accepted)


def test_ingest_reports_and_quarantines(spark, tmp_path):
    # Made-up export lines: a header with a byte-order mark, good rows, and broken ones.
    header = "\ufeffparcelid," + ",".join(PROPERTY_COLUMNS[1:])
    good = "11," + ",".join([""] * 57)
    quoted = '12,"a,b"' + "," * 56
    lines = [(1, header), (2, good + "\r"), (3, quoted), (4, "13,x,y"), (5, ""),
             (6, "x1" + "," * 57), (7, good + ",extra"), (8, "parcelid,again")]
    df = spark.createDataFrame([("f", n, t) for n, t in lines], "file_name string, line_no bigint, line string")
    report = raw_files.ingest_property_lines(df, str(tmp_path / "t"), str(tmp_path / "q"))
    assert report == {"accepted": 2, "rejected": 3, "skipped": 3}
    table = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(r.line_no for r in table.collect()) == [2, 3]
    assert table.where("line_no = 3").first().aircon == "a,b"
    quarantine = {r.line_no: r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert set(quarantine) == {4, 6, 7} and "fields" in quarantine[4]


def test_sale_line_validation(spark, tmp_path):
    # Made-up sale lines covering each rule.
    lines = ["parcelid,logerror,transactiondate", "1,0.5,2016-01-15", " 2 , -0.1 , 2016-02-29 ",
             "3,nan,2016-01-01", "4,0.1,2016-02-30", "5,0.1,07/04/2016", "123.0,0.1,2016-01-01",
             "6,0.1,2016-01-01,x", "", "7,0.0x,2016-01-01", "8,1e-2,2016-12-31\r"]
    df = spark.createDataFrame([("s", i, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    counts = raw_files.ingest_sale_lines(df, str(tmp_path / "s"), str(tmp_path / "q"))
    got = sorted((r.parcel_id, r.logerror, str(r.transaction_date))
                 for r in spark.read.parquet(str(tmp_path / "s")).collect())
    assert got == [(1, 0.5, "2016-01-15"), (2, -0.1, "2016-02-29"), (8, 0.01, "2016-12-31")]
    assert counts == {"accepted": 3, "rejected": 6, "skipped": 2}


def _python_sparse(line, slots=28):
    text = line.strip()
    if not text:
        return None
    tokens = text.split()
    try:
        if not NUMBER.match(tokens[0]):
            return "bad"
        idx, vals = [], []
        for t in tokens[1:]:
            i, v = t.split(":", 1)
            if not re.fullmatch(r"[0-9]+", i) or not NUMBER.match(v):
                return "bad"
            idx.append(int(i))
            vals.append(float(v))
    except ValueError:
        return "bad"
    if any(not 1 <= i <= slots for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
        return "bad"
    return float(tokens[0]), idx, vals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sparse_scan_matches_python_parser(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = []
    for f, n, line in _raw_lines(d, "libsvm_lines"):
        p = _python_sparse(line)
        if p not in (None, "bad"):
            expected.append((f, n, *p))
    got = raw_files.run_scan_libsvm_lines(spark, d).collect()
    assert _canon((r.file_name, r.line_no, r.label, r.slots, r.values) for r in got) == \
        _canon(expected)


def test_sparse_rejections(spark):
    lines = ["0.5 1:1 28:03", "0.5 2:1 1:1", "0.5 5:x", "0.5 0:1", "0.5 29:1", "nan 1:1",
             "1", "  ", "0.5\t1:2   3:4", "0.5 1:1 1:2", "0.5 1:1e999"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason is None) for r in parse_sparse_lines(df).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True,
                   8: True, 9: False, 10: False}
    valid = {r.line_no: (r.slots, r.values) for r in valid_sparse_rows(df).collect()}
    assert valid[0] == ([1, 28], [1.0, 3.0]) and valid[6] == ([], [])


def test_sparse_files_round_trip(spark, tmp_path):
    rows = [(0.5, [1, 3], [1.0754147e7, 0.0]), (-1e-4, [], []), (2.0, [28], [-3.5])]
    df = spark.createDataFrame(rows, "label double, slots array<int>, values array<double>")
    write_sparse(df, str(tmp_path / "out"))
    back = read_sparse(spark, str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_sparse(df, str(tmp_path / "out"))
    via_spark = spark.read.format("libsvm").option("numFeatures", 28).load(str(tmp_path / "out"))
    assert via_spark.count() == 3


def test_dense_features_fill_absent_slots(spark):
    df = spark.createDataFrame([([2, 4], [5.0, 6.0])], "slots array<int>, values array<double>")
    v = df.select(dense_features(F.col("slots"), F.col("values"), 5).alias("v")).first().v
    assert list(v) == [0.0, 5.0, 0.0, 6.0, 0.0]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up cells that stress quoting and null handling.
    text = [None, "", " padded ", "a,b", 'say "hi"', "ünïcode", "ＦＵＬＬ", "back\\slash", "NaN"]
    nums = [None, float("nan"), 1.0754147e7, -0.0, 1e-4, float("inf"), 3.0, 2.5, 0.1]
    rows = []
    for i, (t, x) in enumerate(zip(text, nums)):
        row = [None] * len(PROPERTY_COLUMNS)
        row[0], row[1], row[3] = i, t, x
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, PROPERTY_SCHEMA)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), PROPERTY_SCHEMA)
    assert _canon(back.collect()) == _canon(df.collect())
    with pytest.raises(Exception):
        write_csv(df, str(tmp_path / "csv"))
    write_csv(df, str(tmp_path / "csv"), replace=True)
    assert read_csv(spark, str(tmp_path / "csv"), PROPERTY_SCHEMA).count() == len(rows)
    as_text = read_csv_text(spark, str(tmp_path / "csv"), PROPERTY_COLUMNS).collect()
    assert sorted((r.id_parcel, r.aircon) for r in as_text) == sorted(
        (str(r[0]), r[1]) for r in rows)


def test_slot_categories_match_a_brute_force_count(spark, tiny_dir, small_dir):
    cats = sparse.run_index_vector_categories(spark, small_dir).collect()
    rows = sparse.training_lines(spark, small_dir, "libsvm_train").collect()
    values = {s: set() for s in range(1, 29)}
    for r in rows:
        given = dict(zip(r.slots, r.values))
        for s in range(1, 29):
            values[s].add(given.get(s, 0.0) + 0.0)
    for s in range(1, 29):
        mine = [c for c in cats if c.slot == s]
        if len(values[s]) <= 4:
            ordered = sorted(values[s], key=lambda v: (v != 0.0, v))
            assert {c.value: c.category for c in mine} == {v: i for i, v in enumerate(ordered)}
        else:
            assert len(mine) == 1 and not mine[0].categorical and mine[0].value is None


def test_sparse_scan_writes_rejected_lines(spark, tmp_path):
    lines = ["0.5 1:1", "0.5 2:1 1:1", "", "x 1:1"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    valid = raw_files.scan_sparse_lines(df, str(tmp_path / "rejects")).collect()
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [r.line_no for r in valid] == [0]
    assert sorted((r.line_no, r.reason is not None) for r in rejects) == [(1, True), (3, True)]


def test_training_table_report(spark, tmp_path):
    from parcelcast.plans.preparation import write_training_table

    # Made-up parcels and sales: one orphan sale and one parcel delivered twice.
    props = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id_parcel bigint, heating string")
    sales = spark.createDataFrame([(1, 0.1, "2016-01-01"), (3, 0.2, "2016-02-01")],
                                  "parcel_id bigint, logerror double, transaction_date string")
    report = write_training_table(props, sales, str(tmp_path / "t"))
    assert report == {"sales_without_parcel": 1, "parcels_with_several_rows": 1}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_line_breaks_survive_a_csv_round_trip(spark, tmp_path):
    schema = "a string, b string"
    rows = [("a\nb", "x"), ("a\rb", None), ("a\r\nb,\"c\"", ""), ("\n", "y")]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    found = read_csv(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, spark.createDataFrame(rows, schema).collect()))


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_a_line_terminator_is_no_part_of_a_number(spark, end):
    cell = spark.createDataFrame([("12" + end,)], "c string")
    assert cell.select(is_decimal("c"), to_decimal("c"), is_digits("c")).first() == (False, None, False)


def test_fields_are_counted_as_a_csv_reader_does(spark):
    lines = ['a,b', '6" x,7" y', '"a,b",c', '"a ""q, r"" b",c', 'x,"a,b', '"",""', 'a"b,c"d,e']
    found = spark.createDataFrame([(x,) for x in lines], "c string").select("c", field_count(F.col("c"))).collect()
    assert {r[0]: r[1] for r in found} == {x: len(next(csv.reader([x]))) for x in lines}
