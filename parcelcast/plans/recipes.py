"""Which way of preparing the features gives the better forest, judged on the same sales.

- ``final``: the 28 features of the final model.
- ``unpruned``: these and the other 31 property columns, prepared alike.
- ``selection``: the 28 features of the model comparison.
- ``sparse``: the 27 columns kept by position, then the month. Missing cells are 0, numeric text is its
  number, other text a code from one dictionary. Features with few values are categories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import is_decimal, is_finite, month_of_year, nan_to_null, strip_white, to_decimal
from parcelcast.operators.cleaning import codes_to_double, with_means
from parcelcast.operators.encoding import SharedVocabulary
from parcelcast.operators.matching import with_possible_match
from parcelcast.operators.models import forest_regressor
from parcelcast.operators.partitioning import kept_for_training
from parcelcast.plans import final_model, model_selection
from parcelcast.plans.sparse import slot_indexer
from parcelcast.schema import NUMERIC_CODE_COLUMNS, PROPERTY_COLUMNS, PROPERTY_TYPES, PRUNED_BY_POSITION
from parcelcast.sources.tables import properties, transactions

TEXTS = [c for c in PROPERTY_COLUMNS if PROPERTY_TYPES[c] == "string"]
NUMBERS = [c for c in PROPERTY_COLUMNS if PROPERTY_TYPES[c] == "double"]
SPARSE_TEXTS = [c for c in PRUNED_BY_POSITION if c in TEXTS]


def _prepared(rows: DataFrame, stages: list, numerics: list[str]) -> DataFrame:
    """``features`` of all rows, learned on the training side; a number never seen there is filled with 0."""
    train = with_means(rows.where("side = 'train'"), numerics) if numerics else rows.where("side = 'train'")
    return Pipeline(stages=stages).fit(train).transform(rows)


def _final(rows: DataFrame) -> DataFrame:
    return _prepared(rows, final_model.preparation_stages(), final_model.NUMERICS)


def _unpruned(rows: DataFrame) -> DataFrame:
    return _prepared(rows, final_model.preparation_stages(categories=TEXTS, numerics=NUMBERS), NUMBERS)


def _selection(rows: DataFrame) -> DataFrame:
    return _prepared(codes_to_double(rows, NUMERIC_CODE_COLUMNS), model_selection.preparation_stages(), model_selection.NUMERICS)


def _sparse(rows: DataFrame) -> DataFrame:
    # Cells that are missing or numbers bring no text into the dictionary but the token for missing ones.
    rows = rows.withColumns({f"{c}__text": F.when(~is_decimal(strip_white(c)), F.col(c)) for c in SPARSE_TEXTS})
    codes = SharedVocabulary(inputCols=[f"{c}__text" for c in SPARSE_TEXTS], outputCols=[f"{c}__code" for c in SPARSE_TEXTS])
    rows = _prepared(rows, [codes], [])
    cells = {c: F.when(F.col(c).isNull(), 0.0).otherwise(F.coalesce(to_decimal(strip_white(c)), F.col(f"{c}__code")))
             if c in SPARSE_TEXTS else F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in PRUNED_BY_POSITION}
    vector = VectorAssembler(inputCols=[*PRUNED_BY_POSITION, "month"], outputCol="raw_features")
    return _prepared(rows.withColumns(cells), [vector, slot_indexer()], [])


RECIPES = {"final": _final, "selection": _selection, "sparse": _sparse, "unpruned": _unpruned}


def compare_recipes(props: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per recipe: features, row counts, test_mse, baseline_mse and whether it is the best.

    Rows are sales with a finite label and a valid month, with each property row of their parcel. All
    recipes share one split and the final forest's settings. ``baseline_mse`` is that of predicting the
    mean training label. Fill values, codes and categories come from the training side.
    """
    sales = final_model.with_side(sales.select(*final_model.SALE_COLUMNS))
    month = month_of_year("transaction_date")
    sales = sales.where(is_finite("logerror") & month.rlike(final_model.MONTH_TEXT)).withColumns({
        "month": month.cast("int"), "label": F.col("logerror"), "transac": F.substring("transaction_date", 1, 7)})
    homes = with_possible_match(props.select(*PROPERTY_COLUMNS), "id_parcel", sales, "parcel_id")
    rows = sales.join(homes, F.col("parcel_id") == F.col("id_parcel")).persist()
    mean = F.avg(F.when(F.col("side") == "train", F.col("label")))
    total, train, mean = rows.agg(F.count("*"), F.count_if(F.col("side") == "train"), mean).first()

    found = []
    for name, prepare in RECIPES.items():
        prepared = kept_for_training(prepare(rows).select("side", "label", "features"))
        forest = forest_regressor(7, 8, final_model.FOREST_SEED).fit(prepared.where("side = 'train'"))
        scored = forest.transform(prepared.where("side = 'test'"))
        errors = scored.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)), F.avg(F.pow(F.col("label") - mean, 2))).first()
        found.append((name, forest.numFeatures, total, train, total - train, *errors))
        prepared.unpersist()
    rows.unpersist()
    best = min(found, key=lambda r: (r[5], r[0]))[0]
    return props.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in found],
        "recipe string, features int, total_rows bigint, train_rows bigint, test_rows bigint, "
        "test_mse double, baseline_mse double, best boolean")


def run_compare_feature_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final forest's test error with each way of preparing the data."""
    return compare_recipes(properties(spark, tables_dir), transactions(spark, tables_dir))
