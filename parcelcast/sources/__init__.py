"""Reading and writing: Parquet tables, raw CSV export lines, CSV files with
headers, sparse-format text, saved pipelines and job reports."""
