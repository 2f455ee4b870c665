"""Streaming jobs: after a stop and a restart, results equal the batch computation."""

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.joins import sales_with_properties
from parcelcast.plans import final_model
from parcelcast.sources.csv_lines import classify_sale_lines
from parcelcast.sources.tables import properties, transactions
from parcelcast.streaming import ingest, sales
from parcelcast.streaming.sources import export_lines, sale_records


def _land_and_run(batches, landing, start):
    """Land the first half of the batches, run, land the rest, run again from the checkpoint."""
    half = len(batches) // 2
    for phase in (batches[:half], batches[half:]):
        for b in phase:
            b.write.mode("append").parquet(landing)
        for q in start():
            q.awaitTermination()


def _sale_batches(spark, tables_dir):
    sale_rows = transactions(spark, tables_dir)
    months = [r[0] for r in sale_rows.select(F.date_format("loaded_at", "yyyy-MM")).distinct()
              .orderBy(1).collect()]
    return [sale_rows.where(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1)
            for m in months]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_training_rows_stream_equals_batch_join(spark, tiny_dir, tmp_path):
    props = properties(spark, tiny_dir)
    out, ck, landing = (str(tmp_path / n) for n in ("out", "ck", "in"))
    _land_and_run(_sale_batches(spark, tiny_dir), landing, lambda: [
        sales.start_training_rows(sale_records(spark, landing), props, out, ck)])
    expected = sales_with_properties(props, transactions(spark, tiny_dir))
    assert _rows(spark.read.parquet(out)) == _rows(expected)


def test_scoring_stream_and_monitor_equal_batch_scoring(spark, tiny_dir, tmp_path):
    model, _ = final_model.final_model(spark, tiny_dir)
    props = properties(spark, tiny_dir)
    batches = _sale_batches(spark, tiny_dir)
    landing = str(tmp_path / "in")
    scored, monitor = str(tmp_path / "scored"), str(tmp_path / "monitor")
    _land_and_run(batches, landing, lambda: [
        sales.start_scoring(sale_records(spark, landing), props, model, scored,
                            str(tmp_path / "ck1")),
        sales.start_error_monitor(sale_records(spark, landing), props, model, monitor,
                                  str(tmp_path / "ck2"))])
    expected = sales.scored_records(transactions(spark, tiny_dir), props, model)
    assert _rows(spark.read.parquet(scored)) == _rows(expected)
    err = F.col("logerror") - F.col("prediction")
    by_month = {r.m: (r.n, r.mse, r.me) for r in expected.groupBy(
        F.date_format("loaded_at", "yyyy-MM").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
        F.avg(err).alias("me")).collect()}
    got = {r.load_month: (r.n, r.mse, r.mean_error) for r in spark.read.parquet(monitor).collect()}
    assert got.keys() == by_month.keys()
    for k, (n, mse, me) in by_month.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mse) and got[k][2] == pytest.approx(me)


def test_sale_line_stream_equals_batch_validation(spark, small_dir, tmp_path):
    # Made-up sale lines, split over three landing files.
    files = {
        "a.csv": ["parcelid,logerror,transactiondate", "1,0.5,2016-01-15", "bad line"],
        "b.csv": ["2,0.1,2016-02-30", "3,-0.2,2016-03-01\r"],
        "c.csv": ["\ufeffparcelid,logerror,transactiondate", "3,-0.2,2016-03-01", "", "4,nan,2016-01-01"],
    }
    batches = [spark.createDataFrame([(f, i + 1, t) for i, t in enumerate(lines)],
                                     "file_name string, line_no bigint, line string").coalesce(1)
               for f, lines in sorted(files.items())]
    landing, out, bad = (str(tmp_path / n) for n in ("in", "sales", "bad"))
    _land_and_run(batches, landing, lambda: ingest.start_sale_line_ingest(
        export_lines(spark, landing), out, bad, str(tmp_path / "ck")))
    got = sorted((r.file_name, r.line_no, r.parcel_id)
                 for r in ingest.read_ingested(spark, out).collect())
    assert got == [("a.csv", 2, 1), ("b.csv", 2, 3), ("c.csv", 2, 3)]
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    rejected = classify_sale_lines(everything).where("status = 'rejected'").count()
    assert ingest.read_ingested(spark, bad).count() == rejected == 3
    assert ingest.read_ingested(spark, out).columns == [
        "file_name", "line_no", "parcel_id", "logerror", "transaction_date"]


def test_keyed_property_table_gives_the_same_training_rows(spark, tiny_dir, tmp_path):
    props = sales.keyed_properties(properties(spark, tiny_dir))
    out, ck, landing = (str(tmp_path / n) for n in ("out", "ck", "in"))
    try:
        _land_and_run(_sale_batches(spark, tiny_dir), landing, lambda: [
            sales.start_training_rows(sale_records(spark, landing), props, out, ck)])
    finally:
        props.unpersist()
    expected = sales_with_properties(properties(spark, tiny_dir), transactions(spark, tiny_dir))
    assert _rows(spark.read.parquet(out)) == _rows(expected)


def test_keyed_properties_skips_the_layout_when_one_parcel_dominates(spark):
    # Made-up rows: parcel 7 holds most of the table.
    rows = [(7, float(i)) for i in range(60)] + [(i, 0.0) for i in range(1, 20)]
    props = spark.createDataFrame(rows, "id_parcel bigint, tax_year double")
    assert not sales.keyed_properties(props).is_cached
    even = spark.createDataFrame([(i, 0.0) for i in range(100)], "id_parcel bigint, tax_year double")
    keyed = sales.keyed_properties(even)
    assert keyed.is_cached
    keyed.unpersist()


def test_keyed_properties_are_sorted_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sales, "ROWS_PER_PARTITION", 50)
    homes = spark.range(999, -1, -1).select(F.col("id").alias("id_parcel"))
    keyed = sales.keyed_properties(homes)
    try:
        parts = [[r.id_parcel for r in part] for part in keyed.rdd.glom().collect()]
    finally:
        keyed.unpersist()
    assert len(parts) == 20
    assert all(part == sorted(part) for part in parts)
    assert sorted(i for part in parts for i in part) == list(range(1000))


def test_scoring_stream_with_a_dominant_parcel_equals_batch(spark, tiny_dir, tmp_path):
    model, _ = final_model.final_model(spark, tiny_dir)
    real = properties(spark, tiny_dir)
    hot_id = real.first().id_parcel
    # Made-up delivery: the first parcel's row copied 2000 times.
    copies = (real.where(F.col("id_parcel") == hot_id).limit(1)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("_copy"))
    props = real.unionByName(copies)
    landing = str(tmp_path / "in")
    _land_and_run(_sale_batches(spark, tiny_dir), landing, lambda: [
        sales.start_scoring(sale_records(spark, landing), props, model, str(tmp_path / "out"),
                            str(tmp_path / "ck"))])
    expected = sales.scored_records(transactions(spark, tiny_dir), props, model)
    assert _rows(spark.read.parquet(str(tmp_path / "out"))) == _rows(expected)
