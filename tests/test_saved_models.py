"""Saved models are found again, and given up once their tables change."""

import pytest
from pyspark.sql import functions as F

from parcelcast.plans import final_model, model_selection
from parcelcast.sources.models import load_model, recorded_model
from parcelcast.sources.tables import properties, transactions


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """A copy of the smallest tables that a test may change."""
    properties(spark, f"{data_root}/sf0.001").write.parquet(f"{tmp_path}/properties.parquet")
    transactions(spark, f"{data_root}/sf0.001").write.parquet(f"{tmp_path}/transactions.parquet")
    return str(tmp_path)


def test_final_model_is_kept_until_the_tables_change(spark, tables):
    first = final_model.final_model_report(spark, tables)
    assert final_model.final_model_report(spark.newSession(), tables) == first
    again = final_model.run_final_forest_train(spark, tables).first()
    assert again.test_mse == first["test_mse"]
    assert final_model.final_model_report(spark, tables)["model_path"] != first["model_path"]
    sales = transactions(spark, tables).limit(200).toPandas()
    spark.createDataFrame(sales).write.mode("overwrite").parquet(f"{tables}/transactions.parquet")
    second = final_model.final_model_report(spark, tables)
    assert second["model_path"] != first["model_path"]
    assert second["total_rows"] <= 210 < first["total_rows"]


def test_chosen_model_scores_every_property_row(spark, tables):
    scores = model_selection.run_score_chosen_model_for_month(spark, tables, 3)
    assert scores.count() == properties(spark, tables).distinct().count()
    assert scores.where("month <> 3 or prediction is null or isnan(prediction)").isEmpty()
    path = recorded_model(spark, model_selection._chosen_address(spark, tables))["model_path"]
    rows = model_selection.selection_rows(properties(spark, tables), transactions(spark, tables))
    sold = load_model(path).transform(rows.where("transac = '2016-03'"))
    pairs = sold.select("id_parcel", F.col("prediction").alias("expected")).distinct()
    assert not pairs.isEmpty()
    assert pairs.join(scores, (pairs.id_parcel == scores.id_parcel) & (pairs.expected == scores.prediction), "left_anti").isEmpty()
    with pytest.raises(ValueError):
        model_selection.run_score_chosen_model_for_month(spark, tables, 13)
