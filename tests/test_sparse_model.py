"""The sparse-row model: split counts, error, and scoring every line."""

import math

from pyspark.sql import functions as F

from parcelcast.plans import raw_files, sparse
from parcelcast.sources.tables import read_table


def test_sparse_model_from_sparse_lines(spark, small_dir):
    report = sparse.run_sparse_forest_train_evaluate(spark, small_dir).first()
    train_rows = sparse.training_lines(spark, small_dir, "libsvm_train")
    assert report.total_rows == train_rows.count()
    assert report.train_rows + report.test_rows == report.total_rows
    assert abs(report.train_rows / report.total_rows - 0.7) < 0.1
    assert math.isfinite(report.test_rmse)

    scores = sparse.run_score_sparse_pieces(spark, small_dir)
    pieces = sparse.training_lines(spark, small_dir, "predict_piece")
    assert scores.count() == pieces.count()
    assert sorted(r[:2] for r in scores.collect()) == sorted(
        (r.file_name, r.line_no) for r in pieces.collect())
    lo, hi = train_rows.agg(F.min("label"), F.max("label")).first()
    p = scores.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_sparse_model_from_csv_lines(spark, small_dir):
    report = sparse.run_sparse_forest_from_csv(spark, small_dir).first()
    rows = sparse.run_build_sparse_training_file(spark, small_dir)
    assert report.total_rows == rows.count()
    assert report.train_rows + report.test_rows == report.total_rows
    scores = sparse.run_score_sparse_scoring_rows(spark, small_dir)
    pruned = raw_files.pruned_property_lines(read_table(spark, small_dir, "property_csv"))
    assert scores.count() == pruned.count()
    assert scores.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    from parcelcast.sources.models import load_model

    model = load_model(sparse._model_report(spark, small_dir, "csv")["model_path"])
    scored = model.transform(sparse.with_vectors(
        sparse.sparse_scoring_rows(read_table(spark, small_dir, "property_csv"))))
    alike = scored.groupBy("slots", "values").agg(F.countDistinct("prediction").alias("k"))
    assert alike.where("k > 1").count() == 0


def test_sparse_files_round_trip_on_the_table(spark, small_dir):
    written = raw_files.run_write_libsvm_files(spark, small_dir)
    given = raw_files.run_select_feature_columns(spark, small_dir)
    assert sorted(written.collect()) == sorted(given.collect())
