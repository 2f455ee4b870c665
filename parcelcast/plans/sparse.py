"""Sparse-row recipe: raw lines to 28-slot sparse rows, slot indexing and a default forest.

Property lines are pruned by position; each non-empty field becomes a slot,
holding its number, or for text the code of a dictionary numbered by first
appearance over all fields. Sales add their month as slot 28. The model indexes
slots with at most four distinct values as categories and fits a 20-tree forest.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions import NUMBER, first_field, is_decimal, strip_bom, strip_white, to_decimal
from parcelcast.operators.encoding import MAX_BROADCAST_BYTES, dictionary_size
from parcelcast.operators.evaluation import error_metrics
from parcelcast.operators.models import forest_regressor
from parcelcast.operators.numbering import number_in_order
from parcelcast.operators.partitioning import kept_for_training
from parcelcast.operators.projection import check_month
from parcelcast.operators.split import keyed_split
from parcelcast.plans.raw_files import pruned_property_lines
from parcelcast.schema import PROPERTY_HEADER_FIRST_FIELD, PRUNED_BY_POSITION, SPARSE_SLOTS
from parcelcast.sources.libsvm import dense_features, valid_sparse_rows, write_sparse
from parcelcast.sources.models import load_model, save_model
from parcelcast.sources.tables import read_table, tables_version
from parcelcast.workspace import new_folder

log = logging.getLogger(__name__)

FIELDS = PRUNED_BY_POSITION
SPLIT_SEED = 42
FOREST_SEED = 11
SCORING_MONTH = 10


# ---- the token dictionary ------------------------------------------------------------

def _token_cells(pruned: DataFrame, fields=FIELDS) -> DataFrame:
    cells = pruned.select("file_name", "line_no",
                          F.posexplode(F.array(*fields)).alias("pos", "token"))
    return cells.where(F.col("token").isNotNull() & (F.col("token") != "")
                       & ~is_decimal(F.col("token")))


def mixed_cell_tokens(pruned: DataFrame, fields=FIELDS) -> DataFrame:
    """(token, code, file_name, line_no, position): text cells numbered by first appearance.

    Appearance order is file_name, then line_no, then field position. The first
    appearance of each token is found with a grouped ``min`` (partial in each
    task), then the tokens are numbered 1, 2, 3... without a single-task window.
    """
    first = (_token_cells(pruned, fields)
             .groupBy("token")
             .agg(F.min(F.struct("file_name", "line_no", "pos")).alias("first"))
             .select("token", "first.file_name", "first.line_no",
                     (F.col("first.pos") + 1).cast("int").alias("position")))
    return number_in_order(first, ["file_name", "line_no", "position"], "code", start=1)


def run_encode_mixed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the text cells of the pruned property lines, numbered by first appearance."""
    pruned = pruned_property_lines(read_table(spark, tables_dir, "property_csv"))
    return mixed_cell_tokens(pruned).select("token", "code", "file_name", "line_no", "position")


def property_slots(pruned: DataFrame, tokens: DataFrame, fields=FIELDS) -> DataFrame:
    """Pruned lines with ``_pairs``: (slot, value) for each non-empty field, ascending.

    The text cells of all fields are looked up in one join, in long form, and come back to their
    line as one map from text to code. Numbers never leave their line.
    """
    filled = F.filter(F.array(*fields), lambda cell: cell.isNotNull() & (cell != "") & ~is_decimal(cell))
    cells = pruned.select(F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
                          F.explode(F.array_distinct(filled)).alias("token"))
    lookup = tokens.select("token", "code")
    _, nbytes = dictionary_size(lookup.withColumnRenamed("token", "value"))
    coded = cells.join(F.broadcast(lookup) if nbytes <= MAX_BROADCAST_BYTES else lookup, "token")
    codes = coded.groupBy("_file", "_line").agg(
        F.map_from_entries(F.collect_set(F.struct("token", "code"))).alias("_codes"))
    same_line = F.col("file_name").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
    coded = pruned.join(codes, same_line, "left").drop("_file", "_line")
    pairs = []
    for i, c in enumerate(fields, start=1):
        cell = F.col(c)
        value = F.when(is_decimal(cell), cell.try_cast("double")).otherwise(
            F.col("_codes")[cell].cast("double"))
        pairs.append(F.when(cell.isNotNull() & (cell != ""),
                            F.struct(F.lit(i).alias("slot"), value.alias("value"))))
    return coded.withColumn("_pairs", F.filter(F.array(*pairs), lambda p: p.isNotNull())).drop("_codes")


def _with_month_slot(df: DataFrame, month: F.Column, slot: int = SPARSE_SLOTS) -> DataFrame:
    pairs = F.concat(F.col("_pairs"), F.array(F.struct(F.lit(slot).alias("slot"),
                                                       month.cast("double").alias("value"))))
    return df.withColumn("slots", F.transform(pairs, lambda p: p["slot"])).withColumn(
        "values", F.transform(pairs, lambda p: p["value"]))


# ---- sales side ----------------------------------------------------------------------

def sale_line_fields(lines: DataFrame) -> DataFrame:
    """Usable sale lines: three comma fields, a numeric label and a two-digit month."""
    text = strip_white("line")
    df = lines.withColumn("_text", text).where(
        (F.col("_text") != "")
        & (first_field(strip_bom(F.col("_text"))) != PROPERTY_HEADER_FIRST_FIELD))
    parts = F.split(F.col("_text"), ",", -1)
    month = F.substring(F.get(parts, 2), 6, 2)
    df = df.select("file_name", "line_no", parts.alias("_parts"), month.alias("_month"))
    return (df.where((F.size("_parts") == 3) & is_decimal(F.get("_parts", 1))
                     & F.col("_month").rlike(r"^[0-9]{2}\z"))
            .select("file_name", "line_no", F.get("_parts", 0).alias("sale_parcel"),
                    to_decimal(F.get("_parts", 1)).alias("label"),
                    F.col("_month").cast("double").alias("month")))


def sparse_training_rows(property_lines: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """One labelled sparse row per pair of a usable sale line and a property line.

    Sale and property match when their first fields are the same text; repeated
    lines on either side multiply.
    """
    pruned = pruned_property_lines(property_lines)
    props = property_slots(pruned, mixed_cell_tokens(pruned)).select(
        F.col("file_name").alias("prop_file_name"), F.col("line_no").alias("prop_line_no"),
        F.col("id_parcel").alias("_parcel_text"), "_pairs")
    sales = sale_line_fields(sale_lines)
    joined = sales.join(props, sales["sale_parcel"] == props["_parcel_text"], "inner")
    out = _with_month_slot(joined, F.col("month"))
    return out.select("file_name", "line_no", "prop_file_name", "prop_line_no", "label",
                      "slots", "values")


def sparse_scoring_rows(property_lines: DataFrame, month: int = SCORING_MONTH) -> DataFrame:
    """One unlabelled sparse row per pruned property line, with the month in slot 28."""
    check_month(month)
    pruned = pruned_property_lines(property_lines)
    rows = property_slots(pruned, mixed_cell_tokens(pruned))
    out = _with_month_slot(rows, F.lit(month))
    return out.select("file_name", "line_no", F.col("id_parcel").alias("parcel"),
                      F.lit(0.0).alias("label"), "slots", "values")


def run_build_sparse_training_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled sparse row per matched sale line, written as Parquet and as sparse text."""
    rows = sparse_training_rows(read_table(spark, tables_dir, "property_csv"),
                                read_table(spark, tables_dir, "transaction_csv"))
    path = new_folder(spark, "sparse_training")
    rows.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_sparse(written, f"{path}_text", replace=True)
    return written


def run_build_sparse_scoring_file(spark: SparkSession, tables_dir: str,
                                  month: int = SCORING_MONTH) -> DataFrame:
    """One unlabelled sparse row per property line with the scoring month, written out."""
    rows = sparse_scoring_rows(read_table(spark, tables_dir, "property_csv"), month)
    path = new_folder(spark, "sparse_scoring")
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    write_sparse(written, f"{path}_text")
    return written.select("file_name", "line_no", "label", "slots", "values")


# ---- the sparse-row model ------------------------------------------------------------

def with_vectors(rows: DataFrame) -> DataFrame:
    """Rows with a dense 28-slot ``raw_features`` vector (absent slots 0.0)."""
    return rows.withColumn("raw_features", dense_features(F.col("slots"), F.col("values"),
                                                          SPARSE_SLOTS))


def slot_indexer(max_categories: int = 4) -> VectorIndexer:
    """Slots with at most ``max_categories`` values become categories; unseen ones are kept."""
    return VectorIndexer(maxCategories=max_categories, handleInvalid="keep",
                         inputCol="raw_features", outputCol="features")


def sparse_pipeline(seed: int = FOREST_SEED) -> Pipeline:
    return Pipeline(stages=[slot_indexer(), forest_regressor(20, 5, seed, subset="auto")])


def train_sparse_model(rows: DataFrame, model_path: str, seed: int = SPLIT_SEED) -> dict:
    """Split the rows, fit slot indexing and the forest on one side, RMSE on the other."""
    rows = keyed_split(with_vectors(rows), 0.7, seed, cols=["label", "slots", "values"])
    rows = kept_for_training(rows)
    train = rows.where(F.col("side") == "train")
    model = sparse_pipeline().fit(train)
    save_model(model, model_path)
    counts = rows.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("side") == "train").alias("train")).first()
    metrics = error_metrics(model.transform(rows.where(F.col("side") == "test"))).first()
    rows.unpersist()
    return {"total_rows": counts["total"], "train_rows": counts["train"],
            "test_rows": counts["total"] - counts["train"], "test_rmse": metrics["rmse"],
            "model_path": model_path}


def _report_frame(spark: SparkSession, r: dict) -> DataFrame:
    return spark.createDataFrame(
        [(r["total_rows"], r["train_rows"], r["test_rows"], r["test_rmse"])],
        "total_rows bigint, train_rows bigint, test_rows bigint, test_rmse double")


def training_lines(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "libsvm_lines")
    return valid_sparse_rows(lines.where(F.col("file_name").startswith(prefix)), SPARSE_SLOTS)


_trained: dict[tuple[str, str, str, str], dict] = {}


def _model_report(spark: SparkSession, tables_dir: str, source: str) -> dict:
    names = ["libsvm_lines"] if source == "libsvm" else ["property_csv", "transaction_csv"]
    key = (spark.sparkContext.applicationId, tables_dir, source, tables_version(spark, tables_dir, *names))
    if key not in _trained:
        if source == "libsvm":
            rows = training_lines(spark, tables_dir, "libsvm_train")
        else:
            rows = sparse_training_rows(read_table(spark, tables_dir, "property_csv"),
                                        read_table(spark, tables_dir, "transaction_csv"))
        _trained[key] = train_sparse_model(rows, new_folder(spark, f"sparse_model_{source}"))
    return _trained[key]


def sparse_model(spark: SparkSession, tables_dir: str, source: str) -> tuple[PipelineModel, str]:
    """The sparse-row model trained on 'libsvm' or 'csv' lines, and the folder it was saved to."""
    path = _model_report(spark, tables_dir, source)["model_path"]
    return load_model(path), path


def run_index_vector_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: categorical or not, and the category index of each categorical value."""
    rows = with_vectors(training_lines(spark, tables_dir, "libsvm_train"))
    indexer = slot_indexer().fit(rows)
    maps = indexer.categoryMaps
    out = []
    for slot in range(1, SPARSE_SLOTS + 1):
        cats = maps.get(slot - 1)
        if cats is None:
            out.append((slot, False, None, None))
        else:
            out += [(slot, True, float(v), int(i)) for v, i in cats.items()]
    return spark.createDataFrame(out, "slot int, categorical boolean, value double, category int")


def run_sparse_forest_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit slot indexing and a 20-tree forest on sparse training lines; test RMSE."""
    return _report_frame(spark, _model_report(spark, tables_dir, "libsvm"))


def run_score_sparse_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid scoring line with the saved sparse-row model and write the result."""
    model, _ = sparse_model(spark, tables_dir, "libsvm")
    rows = with_vectors(training_lines(spark, tables_dir, "predict_piece"))
    path = new_folder(spark, "sparse_piece_scores")
    model.transform(rows).select("file_name", "line_no", "prediction").write.parquet(path)
    return spark.read.parquet(path)


def run_sparse_forest_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse-row model trained on rows built from the raw property and sale lines."""
    return _report_frame(spark, _model_report(spark, tables_dir, "csv"))


def run_score_sparse_scoring_rows(spark: SparkSession, tables_dir: str,
                                  month: int = SCORING_MONTH) -> DataFrame:
    """Score every raw property line for one month with the model trained from CSV lines."""
    model, _ = sparse_model(spark, tables_dir, "csv")
    rows = with_vectors(sparse_scoring_rows(read_table(spark, tables_dir, "property_csv"), month))
    path = new_folder(spark, "sparse_line_scores")
    model.transform(rows).select("file_name", "line_no", "parcel", "prediction").write.parquet(path)
    return spark.read.parquet(path)



# ---- reference SQL (DuckDB, over views named after the tables) -----------------------

_NUMBER = NUMBER


def _pruned_sql() -> str:
    from parcelcast.plans.raw_files import PRUNE_PROPERTY_LINES_BY_POSITION_SQL
    return PRUNE_PROPERTY_LINES_BY_POSITION_SQL


def _token_sql() -> str:
    cells = " UNION ALL ".join(
        f"SELECT file_name, line_no, {i} AS position, {c} AS token FROM pruned"
        for i, c in enumerate(FIELDS, start=1))
    return f"""
pruned AS ({_pruned_sql()}),
cells AS ({cells}),
firsts AS (
  SELECT token, file_name, line_no, position FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY file_name, line_no, position) AS rn
    FROM cells
    WHERE token IS NOT NULL AND token <> '' AND NOT regexp_full_match(token, '{_NUMBER}'))
  WHERE rn = 1),
tokens AS (
  SELECT token, CAST(row_number() OVER (ORDER BY file_name, line_no, position) AS INTEGER) AS code,
         file_name, line_no, CAST(position AS INTEGER) AS position
  FROM firsts)"""


ENCODE_MIXED_CELLS_SQL = f"WITH {_token_sql()} SELECT * FROM tokens"


def _slot_pairs(month_expr: str) -> str:
    pairs = []
    for i, c in enumerate(FIELDS, start=1):
        value = (f"CASE WHEN regexp_full_match(r.{c}, '{_NUMBER}') THEN CAST(r.{c} AS DOUBLE) "
                 f"ELSE CAST(k{i}.code AS DOUBLE) END")
        pairs.append(f"CASE WHEN r.{c} IS NOT NULL AND r.{c} <> '' "
                     f"THEN {{'slot': {i}, 'value': {value}}} END")
    pairs.append(f"{{'slot': {SPARSE_SLOTS}, 'value': CAST({month_expr} AS DOUBLE)}}")
    return "list_filter([" + ", ".join(pairs) + "], lambda x: x IS NOT NULL)"


def _token_joins() -> str:
    return " ".join(f"LEFT JOIN tokens k{i} ON k{i}.token = r.{c}"
                    for i, c in enumerate(FIELDS, start=1))


BUILD_SPARSE_SCORING_FILE_SQL = f"""
WITH {_token_sql()},
rows AS (
  SELECT r.file_name, r.line_no, {_slot_pairs(str(SCORING_MONTH))} AS pairs
  FROM pruned r {_token_joins()})
SELECT file_name, line_no, CAST(0 AS DOUBLE) AS label,
       list_transform(pairs, lambda x: CAST(x.slot AS INTEGER)) AS slots,
       list_transform(pairs, lambda x: x.value) AS "values"
FROM rows
"""

BUILD_SPARSE_TRAINING_FILE_SQL = f"""
WITH {_token_sql()},
sale_lines AS (
  SELECT file_name, line_no,
    string_split(regexp_replace(line, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g'), ',') AS p
  FROM transaction_csv),
sales AS (
  SELECT file_name, line_no, p[1] AS parcel, CAST(p[2] AS DOUBLE) AS label,
         substr(p[3], 6, 2) AS month
  FROM sale_lines
  WHERE NOT (len(p) = 1 AND p[1] = '')
    AND split_part(CASE WHEN starts_with(p[1], chr(65279)) THEN substr(p[1], 2) ELSE p[1] END,
                   ',', 1) <> 'parcelid'
    AND len(p) = 3 AND regexp_full_match(p[2], '{_NUMBER}')
    AND regexp_full_match(substr(p[3], 6, 2), '[0-9]{{2}}')),
rows AS (
  SELECT s.file_name, s.line_no, r.file_name AS prop_file_name, r.line_no AS prop_line_no,
         s.label, {_slot_pairs('s.month')} AS pairs
  FROM sales s JOIN pruned r ON r.id_parcel = s.parcel {_token_joins()})
SELECT file_name, line_no, prop_file_name, prop_line_no, label,
       list_transform(pairs, lambda x: CAST(x.slot AS INTEGER)) AS slots,
       list_transform(pairs, lambda x: x.value) AS "values"
FROM rows
"""
