"""Physical plans: no Python in the hot path, pushed-down scans, bounded job counts."""

from parcelcast.operators.cleaning import fill_mean
from parcelcast.plans import final_model, inspection, preparation, raw_files, sparse
from parcelcast.schema import NUMERIC_FEATURES
from parcelcast.sources.tables import properties


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_run_without_python_evaluation(spark, tiny_dir):
    for df in [
        preparation.run_clean_training_rows(spark, tiny_dir),
        preparation.run_encode_categories_shared(spark, tiny_dir),
        inspection.run_property_column_profile(spark, tiny_dir),
        inspection.run_correlation_screen(spark, tiny_dir),
        raw_files.run_scan_property_csv_typed(spark, tiny_dir),
        raw_files.run_scan_libsvm_lines(spark, tiny_dir),
        sparse.run_encode_mixed_cells(spark, tiny_dir),
        final_model.run_assemble_feature_vectors(spark, tiny_dir),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(preparation.run_cast_codes_to_double(spark, tiny_dir))
    assert "ReadSchema: struct<id_parcel:bigint,quality:string,no_fip:string,build_year:string>" in plan


def test_mean_fill_is_one_aggregation_pass(spark, tiny_dir):
    props = properties(spark, tiny_dir).select("id_parcel", *NUMERIC_FEATURES)
    tracker = spark.sparkContext.statusTracker()
    group = "mean-fill-jobs"
    spark.sparkContext.setJobGroup(group, "count jobs")
    fill_mean(props, NUMERIC_FEATURES[:2]).count()
    few = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup(group + "-all", "count jobs")
    fill_mean(props, NUMERIC_FEATURES).count()
    many = len(tracker.getJobIdsForGroup(group + "-all"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert many == few


def test_vocabulary_lookup_is_broadcast(spark, tiny_dir):
    plan = _plan(preparation.run_encode_categories_shared(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_command_line_runs_a_job(spark, tiny_dir, tmp_path, capsys):
    from parcelcast.__main__ import main
    from parcelcast.jobs import batch_jobs

    assert len(batch_jobs()) >= 58
    assert main(["run", "count_input_rows", "--tables", tiny_dir, "--output",
                 str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert main(["list"]) == 0
    assert "build_training_table" in capsys.readouterr().out


def test_outputs_go_below_the_checkpoint_folder(spark):
    from parcelcast.workspace import new_folder, shared_root

    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_folder(spark, "job"), new_folder(spark, "job")
    assert a.startswith(root + "/job-") and a != b


def test_command_line_runs_a_stream(spark, tiny_dir, tmp_path):
    from parcelcast.__main__ import main
    from parcelcast.sources.tables import transactions

    landing = str(tmp_path / "landing")
    transactions(spark, tiny_dir).write.parquet(landing)
    args = ["stream", "training", "--landing", landing, "--tables", tiny_dir,
            "--output", str(tmp_path / "rows"), "--checkpoint", str(tmp_path / "ck")]
    assert main(args) == 0
    first = spark.read.parquet(str(tmp_path / "rows")).count()
    assert first > 0
    assert main(args) == 0  # a rerun over the same files adds nothing
    assert spark.read.parquet(str(tmp_path / "rows")).count() == first


def test_command_line_ingests_sale_lines(spark, small_dir, tmp_path):
    from parcelcast.__main__ import main
    from parcelcast.plans.raw_files import run_ingest_transaction_csv
    from parcelcast.sources.tables import read_table
    from parcelcast.streaming.ingest import read_ingested

    landing = str(tmp_path / "landing")
    read_table(spark, small_dir, "transaction_csv").write.parquet(landing)
    args = ["stream", "ingest", "--landing", landing, "--output", str(tmp_path / "sales"),
            "--quarantine", str(tmp_path / "bad"), "--checkpoint", str(tmp_path / "ck")]
    assert main(args) == 0
    assert main(args) == 0  # nothing new has landed: nothing is added
    got = sorted(tuple(r) for r in read_ingested(spark, str(tmp_path / "sales")).collect())
    assert got == sorted(tuple(r) for r in run_ingest_transaction_csv(spark, small_dir).collect())


def test_command_line_passes_job_parameters(spark, tiny_dir, tmp_path):
    from parcelcast.__main__ import main

    assert main(["run", "preview_properties", "--tables", tiny_dir, "--param", "n=5",
                 "--output", str(tmp_path / "p")]) == 0
    assert spark.read.parquet(str(tmp_path / "p")).count() == 5
    assert main(["run", "set_scoring_month", "--tables", tiny_dir, "--param", "month=10",
                 "--output", str(tmp_path / "m")]) == 0
    assert {r.transac for r in spark.read.parquet(str(tmp_path / "m")).collect()} == {10}


def test_command_line_monitors_model_error(spark, tiny_dir, tmp_path):
    from parcelcast.__main__ import main
    from parcelcast.plans.final_model import final_model, labelled_sales
    from parcelcast.sources.tables import properties, transactions

    model, model_path = final_model(spark, tiny_dir)
    landing = str(tmp_path / "landing")
    transactions(spark, tiny_dir).write.parquet(landing)
    assert main(["stream", "monitor", "--landing", landing, "--tables", tiny_dir,
                 "--model", model_path, "--output", str(tmp_path / "monitor"),
                 "--checkpoint", str(tmp_path / "ck")]) == 0
    months = spark.read.parquet(str(tmp_path / "monitor")).collect()
    scored = model.transform(labelled_sales(properties(spark, tiny_dir),
                                            transactions(spark, tiny_dir))).count()
    assert sum(r.n for r in months) == scored
