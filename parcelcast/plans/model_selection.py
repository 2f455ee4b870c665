"""Model selection: three forests and three boosted models compared on one split.

Rows are matched sales (inner join) with a label. Features, 28: the 27 columns
kept by name in table order (category columns as codes of one dictionary shared
with the sale's year-month, build_year and no_fip read as numbers, numeric gaps
mean-filled), then the year-month's code. Codes and means are learned on the
training side only and saved with the chosen model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import NUMBER, year_month
from parcelcast.operators.cleaning import NumericCodes, mean_imputer
from parcelcast.operators.encoding import SharedVocabulary
from parcelcast.operators.matching import with_possible_match
from parcelcast.operators.models import forest_regressor, gbt_regressor
from parcelcast.operators.partitioning import kept_for_training
from parcelcast.operators.projection import check_month
from parcelcast.operators.split import keyed_split
from parcelcast.plans.final_model import (
    SALE_COLUMNS,
    SPLIT_FRACTION,
    SPLIT_KEY,
    SPLIT_SEED,
    fit_preparation,
    scoring_input,
)
from parcelcast.schema import NUMERIC_CODE_COLUMNS, NUMERIC_FEATURES, PRUNED_BY_NAME
from parcelcast.sources.models import load_model, record_model, recorded_model, save_model
from parcelcast.sources.tables import properties, tables_version, transactions
from parcelcast.workspace import lasting_folder, new_folder

CATEGORIES = [c for c in PRUNED_BY_NAME
              if c not in NUMERIC_FEATURES and c not in NUMERIC_CODE_COLUMNS and c != "id_parcel"]
CATEGORIES_WITH_PERIOD = [*CATEGORIES, "transac"]
NUMERICS = [c for c in PRUNED_BY_NAME if c in NUMERIC_FEATURES or c in NUMERIC_CODE_COLUMNS]
FOREST_CONFIGS = [(3, 4), (5, 6), (7, 8)]
GBT_ITERATIONS = [3, 5, 7]
MODEL_SEED = 5


def _code(c: str) -> str:
    return f"{c}__code"


FEATURE_INPUTS = [
    _code(c) if c in CATEGORIES else c for c in PRUNED_BY_NAME
] + [_code("transac")]


def preparation_stages() -> list:
    return [
        NumericCodes(inputCols=NUMERIC_CODE_COLUMNS),
        mean_imputer(NUMERICS),
        SharedVocabulary(inputCols=CATEGORIES_WITH_PERIOD,
                         outputCols=[_code(c) for c in CATEGORIES_WITH_PERIOD]),
        VectorAssembler(inputCols=FEATURE_INPUTS, outputCol="features"),
    ]


def selection_rows(props: DataFrame, sales: DataFrame, split: bool = True) -> DataFrame:
    """Matched sales with a label: sale columns, [side,] transac, label and the 27 kept columns."""
    s = sales.select(*SALE_COLUMNS).where(F.col("logerror").isNotNull())
    if split:
        s = keyed_split(s, SPLIT_FRACTION, SPLIT_SEED, cols=SPLIT_KEY)
    s = s.withColumn("transac", year_month("transaction_date")).withColumn("label", F.col("logerror"))
    kept = with_possible_match(props.select(*PRUNED_BY_NAME), "id_parcel", s, "parcel_id")
    return s.join(kept, s["parcel_id"] == kept["id_parcel"], "inner")


def run_model_selection_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 selection features of every labelled matched sale, learned over all rows."""
    rows = selection_rows(properties(spark, tables_dir), transactions(spark, tables_dir), False)
    prepared = fit_preparation(preparation_stages(), rows).transform(rows)
    return prepared.select("id_parcel", vector_to_array("features").alias("features"), "label")


def _mse(scored: DataFrame, prediction: str) -> F.Column:
    err = F.col("label") - F.col(prediction)
    return F.avg(err * err)


def gbt_prefix_predictions(model, df: DataFrame, counts) -> DataFrame:
    """Predictions of the first k trees of a boosted model, for each k in ``counts``.

    Boosting without subsampling is deterministic, so the first k trees of a
    longer run are exactly the model a k-iteration run would fit.
    """
    out = df
    for i, tree in enumerate(model.trees[:max(counts)]):
        out = tree.copy().setPredictionCol(f"_tree_{i}").transform(out)
    weights = model.treeWeights
    for k in counts:
        out = out.withColumn(f"gbt_{k}", sum(F.col(f"_tree_{i}") * F.lit(weights[i])
                                             for i in range(k)))
    return out.drop(*[f"_tree_{i}" for i in range(max(counts))])


_results: dict[tuple[str, str, str], dict] = {}


def _version(spark: SparkSession, tables_dir: str) -> str:
    return tables_version(spark, tables_dir, "properties", "transactions")


def compare_candidates(spark: SparkSession, tables_dir: str) -> dict:
    """Fit all six candidates on one split and score each on its own test predictions."""
    key = (spark.sparkContext.applicationId, tables_dir, _version(spark, tables_dir))
    if key in _results:
        return _results[key]
    rows = selection_rows(properties(spark, tables_dir), transactions(spark, tables_dir)).persist()
    prep = Pipeline(stages=preparation_stages()).fit(rows.where(F.col("side") == "train"))
    prepared = kept_for_training(prep.transform(rows).select("side", "label", "features"))
    rows.unpersist()
    counts = prepared.agg(F.count(F.lit(1)).alias("total"),
                          F.count_if(F.col("side") == "train").alias("train")).first()
    train = prepared.where(F.col("side") == "train")
    test = prepared.where(F.col("side") == "test")

    # The candidates are independent: fit them concurrently so that their small jobs
    # share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=len(FOREST_CONFIGS) + 1) as pool:
        pending = {cfg: pool.submit(forest_regressor(cfg[0], cfg[1], MODEL_SEED).fit, train)
                   for cfg in FOREST_CONFIGS}
        pending_gbt = pool.submit(gbt_regressor(max(GBT_ITERATIONS), MODEL_SEED).fit, train)
        forests = {cfg: f.result() for cfg, f in pending.items()}
        gbt = pending_gbt.result()

    scored = gbt_prefix_predictions(gbt, test, GBT_ITERATIONS)
    for (trees, depth), model in forests.items():
        scored = model.copy().setPredictionCol(f"rf_{trees}_{depth}").transform(scored)
    aggs = [_mse(scored, f"rf_{t}_{d}").alias(f"rf_{t}_{d}") for t, d in FOREST_CONFIGS]
    aggs += [_mse(scored, f"gbt_{k}").alias(f"gbt_{k}") for k in GBT_ITERATIONS]
    aggs.append(F.count(F.lit(1)).alias("test_rows"))
    m = scored.agg(*aggs).first()
    prepared.unpersist()

    candidates = [("forest", f"trees={t},depth={d}", m[f"rf_{t}_{d}"], forests[(t, d)])
                  for t, d in FOREST_CONFIGS]
    for k in GBT_ITERATIONS:
        candidates.append(("gbt", f"iterations={k}", m[f"gbt_{k}"], k))
    result = {"prep": prep, "forests": forests, "gbt": gbt, "candidates": candidates,
              "metrics": m, "total": counts["total"], "train": counts["train"],
              "train_rows": train}
    _results[key] = result
    return result


def _with_model(prep: PipelineModel, model) -> PipelineModel:
    return PipelineModel(stages=[*prep.stages, model])


def run_forest_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE and row counts of the (3,4), (5,6) and (7,8) forests; saves the best."""
    r = compare_candidates(spark, tables_dir)
    rows = [(t, d, r["total"], r["train"], r["total"] - r["train"], r["metrics"][f"rf_{t}_{d}"])
            for t, d in FOREST_CONFIGS]
    best = min(FOREST_CONFIGS, key=lambda cfg: r["metrics"][f"rf_{cfg[0]}_{cfg[1]}"])
    save_model(_with_model(r["prep"], r["forests"][best]), new_folder(spark, "best_forest"))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, total_rows bigint, "
                                       "train_rows bigint, test_rows bigint, test_mse double")


def run_gbt_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE and row counts of boosted models with 3, 5 and 7 iterations."""
    r = compare_candidates(spark, tables_dir)
    rows = [(k, r["total"], r["train"], r["total"] - r["train"], r["metrics"][f"gbt_{k}"])
            for k in GBT_ITERATIONS]
    return spark.createDataFrame(rows, "iterations int, total_rows bigint, train_rows bigint, "
                                       "test_rows bigint, test_mse double")


def _chosen_address(spark: SparkSession, tables_dir: str) -> str:
    return lasting_folder(spark, f"chosen_model-{_version(spark, tables_dir)}")


def run_choose_model_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six candidates with their test MSE; the lowest is chosen and saved."""
    r = compare_candidates(spark, tables_dir)
    ranked = sorted(r["candidates"], key=lambda c: (c[2] if c[2] is not None else float("inf"),
                                                    c[0], c[1]))
    family, config, _, model = ranked[0]
    if family == "gbt" and model == max(GBT_ITERATIONS):
        model = r["gbt"]
    elif family == "gbt":
        # The same rows in the same places give the first trees of the measured model.
        model = gbt_regressor(model, MODEL_SEED).fit(r["train_rows"])
    path = new_folder(spark, "chosen_model")
    save_model(_with_model(r["prep"], model), path)
    record_model(spark, {"model_path": path}, _chosen_address(spark, tables_dir))
    rows = [(f, c, mse, (f, c) == (family, config)) for f, c, mse, _ in r["candidates"]]
    return spark.createDataFrame(rows, "family string, config string, test_mse double, "
                                       "chosen boolean")


def run_score_chosen_model_for_month(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Every distinct property row scored for one month by the saved winner of the comparison.

    Candidates are compared first if no winner is saved for these tables. The scores are written
    to a folder of their own, which the result reads (``DataFrame.inputFiles`` names it).
    """
    check_month(month)
    address = _chosen_address(spark, tables_dir)
    if recorded_model(spark, address) is None:
        run_choose_model_family(spark, tables_dir)
    model = load_model(recorded_model(spark, address)["model_path"])
    rows = scoring_input(properties(spark, tables_dir)).withColumn("transac", F.lit(f"2016-{month:02d}"))
    scores = model.transform(rows).select("id_parcel", F.lit(month).alias("month"), "prediction")
    path = new_folder(spark, "chosen_model_scores")
    scores.write.parquet(path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

def _stripped_number(c: str) -> str:
    t = f"regexp_replace(p.{c}, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN CAST({t} AS DOUBLE) END"


def _feature(c: str) -> str:
    if c in CATEGORIES:
        return f"CAST(v_{c}.code AS DOUBLE)"
    if c == "id_parcel":
        return "CAST(j.id_parcel AS DOUBLE)"
    return (f"CASE WHEN j.{c} IS NULL OR isnan(j.{c}) "
            f"THEN (SELECT avg({c}) FILTER (WHERE NOT isnan({c})) FROM j) ELSE j.{c} END")


MODEL_SELECTION_FEATURES_SQL = f"""
WITH j AS (
  SELECT t.logerror AS label, substr(t.transaction_date, 1, 7) AS transac,
    {', '.join(_stripped_number(c) + f' AS {c}' if c in NUMERIC_CODE_COLUMNS else f'p.{c}'
               for c in PRUNED_BY_NAME)}
  FROM transactions t JOIN properties p ON p.id_parcel = t.parcel_id
  WHERE t.logerror IS NOT NULL),
vocab AS (
  SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT value FROM ({' UNION ALL '.join(f"SELECT coalesce({c}, 'unknown') AS value FROM j" for c in CATEGORIES_WITH_PERIOD)})))
SELECT j.id_parcel,
  [{', '.join(_feature(c) for c in PRUNED_BY_NAME)}, CAST(v_transac.code AS DOUBLE)] AS features,
  j.label
FROM j
{' '.join(f"LEFT JOIN vocab v_{c} ON v_{c}.value = coalesce(j.{c}, 'unknown')" for c in CATEGORIES_WITH_PERIOD)}
"""
