"""Jobs that start from CSV exports, and outputs that are replaced as a whole."""

import csv
import math
import os

import pytest

from parcelcast.plans import exports
from parcelcast.schema import PROPERTY_COLUMNS, PROPERTY_SCHEMA
from parcelcast.sources.tables import read_table
from parcelcast.sources.text_lines import read_lines
from parcelcast.sources.versions import current_version, new_version


def written(folder, rows):
    """Export files with the given (file_name, line_no, line) rows."""
    os.makedirs(folder)
    for row in sorted(rows):
        with open(f"{folder}/{row.file_name}", "a", newline="", encoding="utf-8") as f:
            f.write(row.line + "\n")


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = {f"{name}.csv": [f"{name} {'x' * (i % 50)}é{i}" + "\r" * (i % 3 == 0) for i in range(size)] for name, size in (("a", 3000), ("b", 1), ("c", 700))}
    for name, own in lines.items():
        (tmp_path / name).write_bytes("\n".join(own).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in found) == sorted((name, i, line) for name, own in lines.items() for i, line in enumerate(own, 1))


def test_scores_start_from_files_and_from_tables(spark, tiny_dir, tmp_path):
    homes, sales = (read_table(spark, tiny_dir, name) for name in ("property_csv", "transaction_csv"))
    written(tmp_path / "homes", homes.collect())
    written(tmp_path / "sales", sales.collect())
    out = str(tmp_path / "out")
    scores = exports.score_export_files(spark, str(tmp_path / "homes"), str(tmp_path / "sales"), out, 7).collect()
    accepted = spark.read.parquet(f"{out}/properties.parquet")
    labels = [r.logerror for r in spark.read.parquet(f"{out}/transactions.parquet").collect()]
    assert len(scores) == accepted.select(*PROPERTY_COLUMNS).distinct().count()
    assert {r.id_parcel for r in scores} == {r.id_parcel for r in accepted.collect()}
    assert all(r.month == 7 and min(labels) <= r.prediction <= max(labels) for r in scores)
    for name in ("rejected_properties", "rejected_transactions"):
        rejected = spark.read.parquet(f"{out}/{name}")
        assert rejected.where("reason is null").count() == 0
    again = exports.run_score_from_csv_exports(spark, tiny_dir, 7)
    assert sorted(r.id_parcel for r in again.collect()) == sorted(r.id_parcel for r in scores)
    with pytest.raises(ValueError):
        exports.run_score_from_csv_exports(spark, tiny_dir, 13)


def _plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_refreshed_table_has_the_last_row_of_each_parcel(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    found = {r.id_parcel: tuple(map(_plain, r)) for r in exports.run_refresh_property_table(spark, tables_dir).collect()}
    old = read_table(spark, tables_dir, "properties").collect()
    last = {}
    for row in sorted(read_table(spark, tables_dir, "property_csv").collect()):
        fields = next(csv.reader([row.line.removeprefix("﻿").removesuffix("\r")]), [])
        if len(fields) == len(PROPERTY_COLUMNS) and fields[0].isascii() and fields[0].isdigit():
            last[int(fields[0])] = fields
    assert set(found) == {r.id_parcel for r in old} | set(last)
    zoning = PROPERTY_COLUMNS.index("zoning_property")
    assert all(found[p][-1] == "export" and found[p][zoning] == (fields[zoning] or None) for p, fields in last.items())
    order = lambda year: (0, 0) if year is None else (1, 0) if math.isnan(year) else (2, year)
    rivals = {}
    for row in old:
        rivals.setdefault(row.id_parcel, []).append(row)
    for parcel, rows in rivals.items():
        if parcel not in last:
            latest = max(order(r.tax_year) for r in rows)
            assert found[parcel][:-1] in [tuple(map(_plain, r)) for r in rows if order(r.tax_year) == latest]


def test_refreshing_again_changes_nothing(spark):
    # Made-up homes: repeated, with clashing years, and one that the export replaces.
    home = lambda parcel, year, total: (parcel, *[None] * 50, total, year, *[None] * 5)
    year = PROPERTY_COLUMNS.index("tax_year")
    rows = [home(1, 2015.0, 1.0), home(1, 2016.0, 2.0), home(1, None, 3.0), home(2, float("nan"), 4.0), home(2, None, 5.0), home(3, 2016.0, 6.0)]
    assert rows[0][year] == 2015.0
    props = spark.createDataFrame(rows, PROPERTY_SCHEMA)
    schema = "file_name string, line_no bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PROPERTY_SCHEMA)
    export = spark.createDataFrame([("b", 1, *home(3, 1.0, 8.0)), ("a", 9, *home(3, 1.0, 7.0)), ("b", 0, *home(4, 1.0, 9.0))], schema)
    once = exports.refreshed_properties(props, export)
    assert {(r.id_parcel, r.tax_total, r.source) for r in once.collect()} == {(1, 2.0, "table"), (2, 4.0, "table"), (3, 8.0, "export"), (4, 9.0, "export")}
    twice = exports.refreshed_properties(once.drop("source"), export)
    assert sorted(map(str, twice.drop("source").collect())) == sorted(map(str, once.drop("source").collect()))


def test_versions_are_switched_when_complete(spark, tmp_path):
    address = str(tmp_path / "job")
    assert current_version(spark, address) is None
    for n in range(4):
        with new_version(spark, address) as folder:
            spark.range(n + 1).write.mode("overwrite").parquet(folder)
        with pytest.raises(RuntimeError), new_version(spark, address) as folder:
            spark.range(99).write.mode("overwrite").parquet(folder)
            raise RuntimeError("stopped")
        assert spark.read.parquet(current_version(spark, address)).count() == n + 1
    assert sorted(os.listdir(address)) == ["0", "1", "versions"]
