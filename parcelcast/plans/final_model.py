"""The final model: month, parcel and prepared attributes of each sale, a 7-tree forest.

Rows are sales with a label and a month from 1 to 12, left-joined to the sold
parcel's property rows. The preparation (one shared category dictionary and the
numeric means) is learned on the training side of a keyed split only, and is
saved with the forest as one pipeline, so scoring applies exactly what training
learned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import month_of_year
from parcelcast.operators.cleaning import mean_imputer, with_means
from parcelcast.operators.dedup import distinct_rows
from parcelcast.operators.encoding import SharedVocabulary
from parcelcast.operators.evaluation import error_metrics
from parcelcast.operators.joins import left_join_splitting_hot_keys
from parcelcast.operators.models import (
    boosted_tree_summary,
    ensemble_nodes,
    forest_regressor,
    forest_tree_summary,
    gbt_regressor,
    model_text,
)
from parcelcast.operators.partitioning import kept_for_training
from parcelcast.operators.projection import check_month
from parcelcast.operators.split import keyed_split
from parcelcast.schema import CATEGORY_COLUMNS_TABLE_ORDER, NUMERIC_FEATURES_TABLE_ORDER
from parcelcast.sources.models import load_model, record_model, recorded_model, save_model, stage_path
from parcelcast.sources.tables import properties, tables_version, transactions
from parcelcast.workspace import lasting_folder, new_folder

CATEGORIES = CATEGORY_COLUMNS_TABLE_ORDER
NUMERICS = NUMERIC_FEATURES_TABLE_ORDER
SALE_COLUMNS = ["parcel_id", "logerror", "transaction_date", "loaded_at"]
# The split hashes the sale's identity, so copies, re-sends and corrections of one
# sale (same parcel and date, later loads or other labels) all fall on one side.
SPLIT_KEY = ["parcel_id", "transaction_date"]
MONTH_TEXT = r"^(0[1-9]|1[0-2])\z"
SPLIT_FRACTION = 0.7
SPLIT_SEED = 42
FOREST_SEED = 7


def code_col(c: str) -> str:
    return f"{c}__code"


def with_side(sales: DataFrame, fraction: float = SPLIT_FRACTION,
              seed: int = SPLIT_SEED) -> DataFrame:
    """Sales with their train/test side, keyed on the sale's own column values."""
    return keyed_split(sales, fraction, seed, cols=SPLIT_KEY)


def labelled_sales(props: DataFrame, sales: DataFrame, split: bool = False) -> DataFrame:
    """Sales with a label and a valid month, left-joined to their property rows.

    Columns: parcel_id, logerror, transaction_date, loaded_at, [side,] month, label,
    then the category and numeric attributes (null for unknown parcels).
    """
    s = sales.select(*[c for c in SALE_COLUMNS if c in sales.columns])
    if split:
        s = with_side(s)
    text = month_of_year("transaction_date")
    s = s.where(F.col("logerror").isNotNull() & text.rlike(MONTH_TEXT))
    s = s.withColumn("month", text.cast("int")).withColumn("label", F.col("logerror"))
    attrs = props.select(F.col("id_parcel").alias("_pid"), *CATEGORIES, *NUMERICS)
    return left_join_splitting_hot_keys(s, attrs, "parcel_id", "_pid").drop("_pid")


def preparation_stages(leading=("month", "parcel_id"), categories=CATEGORIES,
                       numerics=NUMERICS, features_col: str = "features") -> list:
    """Shared category codes, mean filling and vector assembly, as pipeline stages."""
    codes = [code_col(c) for c in categories]
    return [
        mean_imputer(numerics),
        SharedVocabulary(inputCols=list(categories), outputCols=codes),
        VectorAssembler(inputCols=[*leading, *codes, *numerics], outputCol=features_col),
    ]


def fit_preparation(stages: list, fit_rows: DataFrame) -> PipelineModel:
    """Fit preparation stages, keeping the fitting rows cached only while fitting.

    Each stage's fit is a pass over the rows; caching them spares recomputing
    their join for every pass.
    """
    fit_rows = fit_rows.persist()
    try:
        return Pipeline(stages=stages).fit(fit_rows)
    finally:
        fit_rows.unpersist()


def prepared_rows(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Rows with a ``features`` vector, the preparation learned on ``fit_rows``."""
    return fit_preparation(preparation_stages(), fit_rows).transform(rows)


def run_assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled 28-value feature arrays for every usable sale, preparation over all rows."""
    rows = labelled_sales(properties(spark, tables_dir), transactions(spark, tables_dir))
    out = prepared_rows(rows, rows)
    return out.select("parcel_id", "label", vector_to_array("features").alias("features"))


def run_keyed_train_test_split(spark: SparkSession, tables_dir: str,
                               fraction: float = SPLIT_FRACTION,
                               seed: int = SPLIT_SEED) -> DataFrame:
    """Every sale with its side, 'train' or 'test', from a seeded hash of its parcel and date."""
    sales = transactions(spark, tables_dir).select(*SALE_COLUMNS)
    return keyed_split(sales, fraction, seed, cols=SPLIT_KEY)


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_sales(properties(spark, tables_dir), transactions(spark, tables_dir),
                          split=True)


def run_prepare_holdout_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of both sides with codes and means learned on the training side only."""
    rows = holdout_rows(spark, tables_dir)
    out = prepared_rows(rows, rows.where(F.col("side") == "train"))
    return out.select("parcel_id", "side", "label",
                      vector_to_array("features").alias("features"))


# ---- the final forest ----------------------------------------------------------------

def final_forest_pipeline(num_trees: int = 7, max_depth: int = 8,
                          seed: int = FOREST_SEED) -> Pipeline:
    """The final model as one unfitted pipeline: preparation stages, then the forest."""
    return Pipeline(stages=[*preparation_stages(),
                            forest_regressor(num_trees, max_depth, seed)])


def train_final_forest(rows: DataFrame, model_path: str, num_trees: int = 7,
                       max_depth: int = 8, seed: int = FOREST_SEED, replace: bool = False) -> dict:
    """Fit the final forest on the 'train' rows, save it with its preparation, report error."""
    report = fit_final_forest(rows, num_trees, max_depth, seed)
    save_model(report["model"], model_path, replace)
    return report | {"model_path": model_path}


def fit_final_forest(rows: DataFrame, num_trees: int = 7, max_depth: int = 8, seed: int = FOREST_SEED) -> dict:
    """The final forest with its preparation, fitted on the 'train' rows, and its error on the 'test' rows.

    ``rows`` are those of ``labelled_sales(..., split=True)``. The preparation is
    fitted first and the prepared vectors are kept for the forest, whose repeated
    passes then read finished vectors instead of redoing the code lookups. A numeric
    column without any value in training is filled with 0.
    """
    rows = kept_for_training(rows)
    prep = Pipeline(stages=preparation_stages()).fit(with_means(rows.where(F.col("side") == "train"), NUMERICS))
    prepared = prep.transform(rows).select("side", "label", "features").persist()
    counts = prepared.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("side") == "train").alias("train"),
        F.avg(F.when(F.col("side") == "train", F.col("label"))).alias("train_mean"),
    ).first()
    rows.unpersist()
    forest = forest_regressor(num_trees, max_depth, seed).fit(
        prepared.where(F.col("side") == "train"))
    model = PipelineModel(stages=[*prep.stages, forest])
    scored = forest.transform(prepared.where(F.col("side") == "test"))
    err = F.col("label") - F.col("prediction")
    base = F.col("label") - F.lit(counts["train_mean"])
    metrics = scored.agg(F.avg(err * err).alias("mse"), F.avg(base * base).alias("base")).first()
    prepared.unpersist()
    return {
        "num_trees": num_trees, "max_depth": max_depth, "total_rows": counts["total"],
        "train_rows": counts["train"], "test_rows": counts["total"] - counts["train"],
        "test_mse": metrics["mse"], "baseline_mse": metrics["base"],
        "model": model,
    }


def _address(spark: SparkSession, tables_dir: str) -> str:
    return lasting_folder(spark, f"final_forest-{tables_version(spark, tables_dir, 'properties', 'transactions')}")


def new_final_model(spark: SparkSession, tables_dir: str) -> dict:
    """Train and save the final forest of these tables, in place of an earlier one; its figures and folder."""
    address = _address(spark, tables_dir)
    report = train_final_forest(holdout_rows(spark, tables_dir), new_folder(spark, "final_forest"))
    del report["model"]
    record_model(spark, report, address)
    return report


def final_model_report(spark: SparkSession, tables_dir: str) -> dict:
    """Figures and folder of the final forest of these tables, trained if there is none yet.

    Later sessions find it again, until a file of the tables changes.
    """
    return recorded_model(spark, _address(spark, tables_dir)) or new_final_model(spark, tables_dir)


def final_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The final model of these tables and the folder it was saved to."""
    path = final_model_report(spark, tables_dir)["model_path"]
    return load_model(path), path


def run_final_forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save the final forest; one row with its test error."""
    r = new_final_model(spark, tables_dir)
    return spark.createDataFrame(
        [(r["num_trees"], r["max_depth"], r["total_rows"], r["train_rows"], r["test_rows"],
          r["test_mse"], r["baseline_mse"])],
        "num_trees int, max_depth int, total_rows bigint, train_rows bigint, "
        "test_rows bigint, test_mse double, baseline_mse double")


def _prepared_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' rows with the final model's saved preparation applied, kept until ``unpersist``."""
    model, _ = final_model(spark, tables_dir)
    prep = PipelineModel(stages=model.stages[:-1])
    train = holdout_rows(spark, tables_dir).where(F.col("side") == "train")
    return kept_for_training(prep.transform(train).select("label", "features"))


def fit_forest(spark: SparkSession, tables_dir: str, num_trees: int = 7, max_depth: int = 8,
               seed: int = FOREST_SEED):
    """A regression forest fitted on the prepared training rows, for scoring and saving.

    With the final model's configuration the fit is exactly the final forest, so
    that forest is returned instead of being fitted a second time.
    """
    if (num_trees, max_depth, seed) == (7, 8, FOREST_SEED):
        model, _ = final_model(spark, tables_dir)
        return model.stages[-1]
    train = _prepared_train(spark, tables_dir)
    try:
        return forest_regressor(num_trees, max_depth, seed).fit(train)
    finally:
        train.unpersist()


def fit_boosted_trees(spark: SparkSession, tables_dir: str, iterations: int = 3,
                      seed: int = FOREST_SEED):
    """Gradient-boosted trees fitted on the prepared training rows, for scoring and saving."""
    train = _prepared_train(spark, tables_dir)
    try:
        return gbt_regressor(iterations, seed).fit(train)
    finally:
        train.unpersist()


def run_train_random_forest(spark: SparkSession, tables_dir: str, num_trees: int = 7,
                            max_depth: int = 8, seed: int = FOREST_SEED) -> DataFrame:
    """Fit a forest on the prepared training rows and describe each tree."""
    return forest_tree_summary(spark, fit_forest(spark, tables_dir, num_trees, max_depth, seed))


def run_train_boosted_trees(spark: SparkSession, tables_dir: str, iterations: int = 3,
                            seed: int = FOREST_SEED) -> DataFrame:
    """Fit boosted trees on the prepared training rows and describe each tree."""
    return boosted_tree_summary(spark, fit_boosted_trees(spark, tables_dir, iterations, seed))


def scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable sale of both sides with the final model's prediction."""
    model, _ = final_model(spark, tables_dir)
    return model.transform(holdout_rows(spark, tables_dir))


def run_predict_held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and prediction of every test-side sale."""
    scored = scored_holdout(spark, tables_dir).where(F.col("side") == "test")
    return scored.select("parcel_id", "label", "prediction")


def run_pair_predictions_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's prediction carried with its own parcel, side and label."""
    return scored_holdout(spark, tables_dir).select("parcel_id", "side", "label", "prediction")


def run_prediction_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, MSE and RMSE of the final model on the test side."""
    return error_metrics(run_predict_held_out(spark, tables_dir))


def run_describe_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of the saved final forest."""
    model, path = final_model(spark, tables_dir)
    nodes = ensemble_nodes(spark, model, stage_path(spark, path))
    return nodes.drop("tree_weight", "left_values", "unseen_left")


def run_print_forest_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final forest as nested if/else text, one row per line."""
    model, _ = final_model(spark, tables_dir)
    return model_text(spark, model)


# ---- scoring every property ----------------------------------------------------------

def scoring_input(props: DataFrame) -> DataFrame:
    """Distinct property rows, carrying the parcel number under the feature's name.

    Only rows of parcels delivered more than once are shuffled to remove copies.
    """
    return distinct_rows(props, "id_parcel").withColumn("parcel_id", F.col("id_parcel"))


def score_properties(model: PipelineModel, props: DataFrame, months) -> DataFrame:
    """(id_parcel, month, prediction) for every distinct property row and month.

    Category codes and means are applied once per property row; the months are
    then generated per row (no join), and only assembly and the trees run per month.
    """
    months = [check_month(m) for m in months]
    prep, assemble, forest = model.stages[:-2], model.stages[-2], model.stages[-1]
    prepared = PipelineModel(stages=prep).transform(scoring_input(props))
    per_month = prepared.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    scored = PipelineModel(stages=[assemble, forest]).transform(per_month)
    return scored.select("id_parcel", F.col("month").cast("int"), "prediction")


def write_month_scores(scores: DataFrame, path: str) -> None:
    """Write scores partitioned by month, replacing only the months being written.

    Rows are brought together by month first, so the number of files follows the output's size.
    """
    (scores.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def run_score_properties_for_month(spark: SparkSession, tables_dir: str,
                                   month: int = 1) -> DataFrame:
    """Predicted log error of every distinct property row for one month, written out."""
    check_month(month)
    model, _ = final_model(spark, tables_dir)
    path = new_folder(spark, "month_scores")
    score_properties(model, properties(spark, tables_dir), [month]).write.parquet(path)
    return spark.read.parquet(path).select("id_parcel", "month", "prediction")


def run_score_properties_for_months(spark: SparkSession, tables_dir: str,
                                    months=tuple(range(1, 13))) -> DataFrame:
    """Predictions for every distinct property row and each listed month."""
    model, _ = final_model(spark, tables_dir)
    path = new_folder(spark, "monthly_scores")
    write_month_scores(score_properties(model, properties(spark, tables_dir), months), path)
    return spark.read.parquet(path).select("id_parcel", F.col("month").cast("int"), "prediction")


def rescore_after_reload(spark: SparkSession, model: PipelineModel, saved_path: str,
                         props: DataFrame, out_path: str, month: int = 1) -> DataFrame:
    """Score with a freshly loaded copy of a saved model and check it against the original.

    Both models score the same rows in one pass, written with both predictions to
    ``out_path``; a row whose predictions differ, or a changed tree count or depth,
    fails the job. Returns (id_parcel, month, prediction) from the written table.
    """
    check_month(month)
    reloaded = load_model(saved_path)
    a, b = model.stages[-1], reloaded.stages[-1]
    if [t.depth for t in a.trees] != [t.depth for t in b.trees]:
        raise AssertionError("reloaded forest has different trees")
    rows = scoring_input(props).withColumn("month", F.lit(month))
    first = model.transform(rows)
    first = first.select(*props.columns, "month", F.col("prediction").alias("_before"))
    second = reloaded.transform(first.withColumn("parcel_id", F.col("id_parcel")))
    second.select("id_parcel", F.col("month").cast("int"), "prediction", "_before") \
        .write.parquet(out_path)
    checked = spark.read.parquet(out_path)
    differing = checked.where(~F.col("prediction").eqNullSafe(F.col("_before"))).count()
    if differing:
        raise AssertionError(f"{differing} predictions changed after reloading the model")
    return checked.select("id_parcel", "month", "prediction")


def run_reload_model_and_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved final model in a new session and verify identical predictions."""
    model, path = final_model(spark, tables_dir)
    fresh = spark.newSession()
    return rescore_after_reload(fresh, model, path, properties(fresh, tables_dir),
                                new_folder(spark, "rescored"), 1)


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

def _unknown(c: str) -> str:
    return f"coalesce(j.{c}, 'unknown')"


def _nan_safe_mean(c: str) -> str:
    return f"avg({c}) FILTER (WHERE NOT isnan({c}))"


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH s AS (
  SELECT parcel_id, logerror, CAST(substr(transaction_date, 6, 2) AS INTEGER) AS month
  FROM transactions
  WHERE logerror IS NOT NULL AND regexp_full_match(substr(transaction_date, 6, 2), '0[1-9]|1[0-2]')),
j AS (
  SELECT s.*, {', '.join(f'p.{c}' for c in CATEGORIES + NUMERICS)}
  FROM s LEFT JOIN properties p ON p.id_parcel = s.parcel_id),
vocab AS (
  SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT value FROM ({' UNION ALL '.join(f'SELECT {_unknown(c)} AS value FROM j j' for c in CATEGORIES)})))
SELECT j.parcel_id, j.logerror AS label,
  [CAST(j.month AS DOUBLE), CAST(j.parcel_id AS DOUBLE),
   {', '.join(f'CAST(v{i}.code AS DOUBLE)' for i in range(len(CATEGORIES)))},
   {', '.join(f'CASE WHEN j.{c} IS NULL OR isnan(j.{c}) THEN (SELECT {_nan_safe_mean(c)} FROM j) ELSE j.{c} END' for c in NUMERICS)}
  ] AS features
FROM j
{' '.join(f'LEFT JOIN vocab v{i} ON v{i}.value = {_unknown(c)}' for i, c in enumerate(CATEGORIES))}
"""


# ---- model insight -------------------------------------------------------------------

def feature_names() -> list[str]:
    """Names of the final model's 28 features, in vector order."""
    return ["month", "parcel_id", *CATEGORIES, *NUMERICS]


def run_forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the final forest (they sum to 1), for column pruning."""
    model, _ = final_model(spark, tables_dir)
    weights = model.stages[-1].featureImportances.toArray()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(feature_names(), weights))]
    return spark.createDataFrame(rows, "feature_index int, feature_name string, importance double")


def run_error_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the final model per month of sale: n, MSE and mean error."""
    test = scored_holdout(spark, tables_dir).where(F.col("side") == "test")
    err = F.col("label") - F.col("prediction")
    return test.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(err * err).alias("mse"),
                                     F.avg(err).alias("mean_error"))
