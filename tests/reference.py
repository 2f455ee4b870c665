"""Comparing a query's rows with the rows of its reference SQL run by DuckDB."""

import math

from parcelcast.plans import coverage, final_model, inspection, model_selection, preparation, raw_files, sparse

# (query function, reference SQL, tables the SQL reads)
REFERENCE_QUERIES = {
    "shared_vocabulary": (preparation.run_shared_vocabulary,
                          preparation.SHARED_VOCABULARY_SQL, ["properties"]),
    "encode_categories_shared": (preparation.run_encode_categories_shared,
                                 preparation.ENCODE_CATEGORIES_SHARED_SQL, ["properties"]),
    "fill_unknown_categories": (preparation.run_fill_unknown_categories,
                                preparation.FILL_UNKNOWN_CATEGORIES_SQL, ["properties"]),
    "fill_numeric_means": (preparation.run_fill_numeric_means,
                           preparation.FILL_NUMERIC_MEANS_SQL, ["properties"]),
    "cast_codes_to_double": (preparation.run_cast_codes_to_double,
                             preparation.CAST_CODES_TO_DOUBLE_SQL, ["properties"]),
    "drop_property_columns_by_name": (preparation.run_drop_property_columns_by_name,
                                      preparation.DROP_PROPERTY_COLUMNS_BY_NAME_SQL,
                                      ["properties"]),
    "drop_property_columns_by_position": (preparation.run_drop_property_columns_by_position,
                                          preparation.DROP_PROPERTY_COLUMNS_BY_POSITION_SQL,
                                          ["properties"]),
    "set_scoring_month": (preparation.run_set_scoring_month,
                          preparation.SET_SCORING_MONTH_SQL, ["properties"]),
    "sale_period_columns": (preparation.run_sale_period_columns,
                            preparation.SALE_PERIOD_COLUMNS_SQL, ["transactions"]),
    "reduce_sale_dates_to_month": (preparation.run_reduce_sale_dates_to_month,
                                   preparation.REDUCE_SALE_DATES_TO_MONTH_SQL, ["transactions"]),
    "join_sales_to_properties_left": (preparation.run_join_sales_to_properties_left,
                                      preparation.JOIN_SALES_TO_PROPERTIES_LEFT_SQL,
                                      ["properties", "transactions"]),
    "build_training_table": (preparation.run_build_training_table,
                             preparation.BUILD_TRAINING_TABLE_SQL, ["properties", "transactions"]),
    "clean_training_rows": (preparation.run_clean_training_rows,
                            preparation.CLEAN_TRAINING_ROWS_SQL, ["properties", "transactions"]),
    "count_input_rows": (inspection.run_count_input_rows, inspection.COUNT_INPUT_ROWS_SQL,
                         ["properties", "transactions"]),
    "distinct_category_values": (inspection.run_distinct_category_values,
                                 inspection.DISTINCT_CATEGORY_VALUES_SQL, ["properties"]),
    "numeric_column_means": (inspection.run_numeric_column_means,
                             inspection.NUMERIC_COLUMN_MEANS_SQL, ["properties"]),
    "property_column_profile": (inspection.run_property_column_profile,
                                inspection.PROPERTY_COLUMN_PROFILE_SQL, ["properties"]),
    "correlation_screen": (inspection.run_correlation_screen, inspection.CORRELATION_SCREEN_SQL,
                           ["properties", "transactions"]),
    "preview_properties": (inspection.run_preview_properties, inspection.PREVIEW_PROPERTIES_SQL,
                           ["properties"]),
    "assemble_feature_vectors": (final_model.run_assemble_feature_vectors,
                                 final_model.ASSEMBLE_FEATURE_VECTORS_SQL,
                                 ["properties", "transactions"]),
    "model_selection_features": (model_selection.run_model_selection_features,
                                 model_selection.MODEL_SELECTION_FEATURES_SQL,
                                 ["properties", "transactions"]),
    "ingest_transaction_csv": (raw_files.run_ingest_transaction_csv,
                               raw_files.INGEST_TRANSACTION_CSV_SQL, ["transaction_csv"]),
    "prune_property_lines_by_position": (raw_files.run_prune_property_lines_by_position,
                                         raw_files.PRUNE_PROPERTY_LINES_BY_POSITION_SQL,
                                         ["property_csv"]),
    "export_properties_csv": (raw_files.run_export_properties_csv,
                              raw_files.EXPORT_PROPERTIES_CSV_SQL, ["properties"]),
    "encode_mixed_cells": (sparse.run_encode_mixed_cells, sparse.ENCODE_MIXED_CELLS_SQL,
                           ["property_csv"]),
    "build_sparse_training_file": (sparse.run_build_sparse_training_file,
                                   sparse.BUILD_SPARSE_TRAINING_FILE_SQL,
                                   ["property_csv", "transaction_csv"]),
    "latest_sale_records": (preparation.run_latest_sale_records,
                            preparation.LATEST_SALE_RECORDS_SQL, ["transactions"]),
    "training_coverage": (coverage.run_training_coverage, coverage.TRAINING_COVERAGE_SQL, ["properties", "transactions"]),
    "build_sparse_scoring_file": (sparse.run_build_sparse_scoring_file,
                                  sparse.BUILD_SPARSE_SCORING_FILE_SQL, ["property_csv"]),
}


def normalise(v, digits=9):
    """A comparable form of one value: floats to ``digits`` significant digits, NaN as text."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    return v


def same(a, b):
    """Whether two values are equal, numbers up to the order in which they were summed."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b


def spark_rows(df, digits=9):
    return sorted((tuple(normalise(v, digits) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql, tables_dir, tables, digits=9):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)
