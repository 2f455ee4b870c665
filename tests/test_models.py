"""Training, scoring and model description: value oracles and laws."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from parcelcast.operators.models import ensemble_nodes, forest_regressor, gbt_regressor
from parcelcast.plans import final_model, model_selection
from parcelcast.sources.models import stage_path
from parcelcast.sources.tables import properties


def _stump_data(spark):
    # Made-up rows: one binary feature and labels with known group means.
    rows = [(float(i % 2), 0.1 * (i % 7) + (1.0 if i % 2 else -1.0)) for i in range(400)]
    df = spark.createDataFrame(rows, "x double, label double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    means = {r.x: r.m for r in df.groupBy("x").agg(F.avg("label").alias("m")).collect()}
    return df, means


def test_stump_forest_predicts_group_means(spark):
    df, means = _stump_data(spark)
    model = forest_regressor(3, 1, seed=1, subset="all", bootstrap=False).fit(df)
    for r in model.transform(df).select("x", "prediction").distinct().collect():
        assert r.prediction == pytest.approx(means[r.x])


def test_stump_boosting_predicts_group_means(spark):
    df, means = _stump_data(spark)
    model = gbt_regressor(3, seed=1, max_depth=1).fit(df)
    for r in model.transform(df).select("x", "prediction").distinct().collect():
        assert r.prediction == pytest.approx(means[r.x], abs=1e-9)


def test_boosted_prefixes_equal_shorter_runs(spark, tiny_dir):
    train = final_model._prepared_train(spark, tiny_dir).select("label", "features")
    long_run = gbt_regressor(7, seed=3).fit(train)
    short_run = gbt_regressor(3, seed=3).fit(train)
    got = model_selection.gbt_prefix_predictions(long_run, train, [3])
    got = short_run.transform(got).select("gbt_3", "prediction").collect()
    assert all(r.gbt_3 == pytest.approx(r.prediction, abs=1e-12) for r in got)


def test_forest_laws(spark, tiny_dir):
    a = final_model.run_train_random_forest(spark, tiny_dir, num_trees=5, max_depth=4, seed=9)
    b = final_model.run_train_random_forest(spark, tiny_dir, num_trees=5, max_depth=4, seed=9)
    rows = a.collect()
    assert [r.tree_id for r in rows] == list(range(5))
    assert all(r.depth <= 4 and r.nodes == 2 * r.leaves - 1 for r in rows)
    assert rows == b.collect()


def test_boosting_laws(spark, tiny_dir):
    rows = final_model.run_train_boosted_trees(spark, tiny_dir, iterations=4).collect()
    assert [r.tree_id for r in rows] == [0, 1, 2, 3]
    assert [r.weight for r in rows] == [1.0, 0.1, 0.1, 0.1]
    assert all(r.depth <= 3 for r in rows)
    train = final_model._prepared_train(spark, tiny_dir).select("label", "features")
    model = gbt_regressor(4, seed=final_model.FOREST_SEED).fit(train)
    scored = model_selection.gbt_prefix_predictions(model, train, [1, 2, 3, 4])
    errs = scored.agg(*[F.avg((F.col("label") - F.col(f"gbt_{k}")) ** 2).alias(str(k))
                        for k in (1, 2, 3, 4)]).first()
    assert errs["1"] >= errs["2"] >= errs["3"] >= errs["4"]


def test_final_forest_report_and_held_out_laws(spark, tiny_dir):
    r = final_model.run_final_forest_train(spark, tiny_dir).first()
    assert (r.num_trees, r.max_depth) == (7, 8)
    assert r.train_rows + r.test_rows == r.total_rows and r.test_rows > 0
    assert math.isfinite(r.test_mse) and math.isfinite(r.baseline_mse)
    held = final_model.run_predict_held_out(spark, tiny_dir).collect()
    assert len(held) == r.test_rows
    train = final_model.holdout_rows(spark, tiny_dir).where("side = 'train'")
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert all(math.isfinite(h.prediction) and lo <= h.prediction <= hi for h in held)
    m = final_model.run_prediction_error_metrics(spark, tiny_dir).first()
    assert m.n == r.test_rows and m.mse == pytest.approx(r.test_mse)


def test_nodes_walk_to_the_models_prediction(spark, tiny_dir):
    model, path = final_model.final_model(spark, tiny_dir)
    nodes = ensemble_nodes(spark, model, stage_path(spark, path)).collect()
    trees = {}
    for n in nodes:
        trees.setdefault(n.tree_id, {})[n.node_id] = n
    assert len(trees) == 7
    for tree in trees.values():
        children = {c for n in tree.values() if not n.is_leaf for c in (n.left_child, n.right_child)}
        assert len(set(tree) - children) == 1  # one root
    scored = model.transform(final_model.holdout_rows(spark, tiny_dir)).select(
        vector_to_array("features").alias("x"), "prediction").limit(200).collect()
    for row in scored:
        total = 0.0
        for tree in trees.values():
            node = tree[0]
            while not node.is_leaf:
                node = tree[node.left_child if row.x[node.feature] <= node.threshold
                            else node.right_child]
            total += node.prediction
        assert total / len(trees) == pytest.approx(row.prediction, rel=1e-9, abs=1e-12)


def test_pairing_survives_repartitioning(spark, tiny_dir):
    model, _ = final_model.final_model(spark, tiny_dir)
    rows = final_model.holdout_rows(spark, tiny_dir)
    a = model.transform(rows).select("parcel_id", "side", "label", "prediction").collect()
    b = model.transform(rows.repartition(7).orderBy(F.rand(5))).select(
        "parcel_id", "side", "label", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_training_side_features_do_not_depend_on_test_rows(spark, tiny_dir):
    rows = final_model.holdout_rows(spark, tiny_dir)
    train = rows.where("side = 'train'")
    changed = rows.withColumn("heating", F.when(F.col("side") == "test", F.lit("ZZZ-made-up"))
                              .otherwise(F.col("heating")))
    changed = changed.withColumn("area_lot", F.when(F.col("side") == "test", F.lit(1e12))
                                 .otherwise(F.col("area_lot")))
    a = final_model.prepared_rows(rows, train).where("side = 'train'")
    b = final_model.prepared_rows(changed, changed.where("side = 'train'")).where("side = 'train'")
    key = ["parcel_id", "loaded_at", "transaction_date", "logerror"]
    fa = sorted((tuple(r[:4]), tuple(r[4])) for r in a.select(*key, vector_to_array("features")).collect())
    fb = sorted((tuple(r[:4]), tuple(r[4])) for r in b.select(*key, vector_to_array("features")).collect())
    assert fa == fb


def test_scores_cover_every_property_and_month(spark, tiny_dir):
    one = final_model.run_score_properties_for_month(spark, tiny_dir, month=3)
    props = properties(spark, tiny_dir)
    distinct = props.distinct().count()
    assert one.count() == distinct
    assert {r.id_parcel for r in one.collect()} == {r.id_parcel for r in props.collect()}
    every = final_model.run_score_properties_for_months(spark, tiny_dir)
    assert every.count() == 12 * distinct
    march = sorted(every.where("month = 3").collect())
    assert march == sorted(one.collect())
    train = final_model.holdout_rows(spark, tiny_dir).where("side = 'train'")
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    p = every.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi
    with pytest.raises(ValueError):
        final_model.run_score_properties_for_month(spark, tiny_dir, month=13)


def test_reloaded_model_scores_identically(spark, tiny_dir):
    out = final_model.run_reload_model_and_rescore(spark, tiny_dir)
    assert out.count() == properties(spark, tiny_dir).distinct().count()


def test_model_choice(spark, tiny_dir):
    rows = model_selection.run_choose_model_family(spark, tiny_dir).collect()
    assert len(rows) == 6 and sum(r.chosen for r in rows) == 1
    chosen = [r for r in rows if r.chosen][0]
    assert chosen.test_mse == min(r.test_mse for r in rows)
    forests = model_selection.run_forest_model_selection(spark, tiny_dir).collect()
    assert len({(r.total_rows, r.train_rows, r.test_rows) for r in forests}) == 1
    assert all(r.train_rows + r.test_rows == r.total_rows for r in forests)


def test_feature_importance_and_error_by_month(spark, tiny_dir):
    imp = final_model.run_forest_feature_importance(spark, tiny_dir).collect()
    assert len(imp) == 28 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.feature_name for r in imp][:2] == ["month", "parcel_id"]
    by_month = final_model.run_error_by_sale_month(spark, tiny_dir).collect()
    overall = final_model.run_prediction_error_metrics(spark, tiny_dir).first()
    assert sum(r.n for r in by_month) == overall.n
    assert sum(r.n * r.mse for r in by_month) / overall.n == pytest.approx(overall.mse)


def test_final_forest_learns_a_clear_signal_on_held_out_rows(spark, tmp_path):
    import random

    from parcelcast.schema import NUMERIC_FEATURES, PROPERTY_COLUMNS, PROPERTY_SCHEMA

    # Made-up parcels and sales: the label depends on heating and on the garage area.
    rnd = random.Random(11)
    props, sales_rows = [], []
    for pid in range(1, 1501):
        row = dict.fromkeys(PROPERTY_COLUMNS)
        row["id_parcel"] = pid
        row["heating"] = rnd.choice(["CENTRAL", "FLOOR", None])
        for c in NUMERIC_FEATURES:
            row[c] = float(rnd.randint(0, 1000))
        props.append(tuple(row[c] for c in PROPERTY_COLUMNS))
        base = {"CENTRAL": 0.2, "FLOOR": -0.2, None: 0.0}[row["heating"]]
        for _ in range(2):
            label = base + (0.1 if row["area_garage"] > 500 else -0.1) + rnd.gauss(0, 0.01)
            day = f"2016-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}"
            sales_rows.append((pid, label, day, None))
    props_df = spark.createDataFrame(props, PROPERTY_SCHEMA)
    sales_df = spark.createDataFrame(
        sales_rows, "parcel_id bigint, logerror double, transaction_date string, loaded_at timestamp")
    rows = final_model.labelled_sales(props_df, sales_df, split=True)
    report = final_model.train_final_forest(rows, str(tmp_path / "model"))
    assert report["test_rows"] > 500
    assert report["test_mse"] < 0.2 * report["baseline_mse"]


def test_versions_of_one_sale_share_a_side(spark, small_dir):
    split = final_model.run_keyed_train_test_split(spark, small_dir)
    sides = split.groupBy("parcel_id", "transaction_date").agg(
        F.countDistinct("side").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_trees_do_not_depend_on_how_rows_arrive(spark):
    from pyspark.ml.linalg import Vectors

    from parcelcast.operators.models import forest_regressor
    from parcelcast.operators.partitioning import spread_for_training

    rows = [(float(i % 7), Vectors.dense(float(i % 13), float(i % 5), float(i))) for i in range(600)]
    texts = set()
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows[::-1] if parts == 3 else rows, ["label", "features"]).repartition(parts)
        texts.add(forest_regressor(3, 4, 5).fit(spread_for_training(df)).toDebugString.split("\n", 1)[1])
    assert len(texts) == 1


def test_copies_of_a_row_are_dealt_out_evenly(spark):
    from parcelcast.operators.partitioning import spread_for_training

    rows = [(float(i), None) for i in range(60_000)] + [(0.5, "copy")] * 30_000
    layouts = []
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "label double, text string").repartition(parts)
        spread = spread_for_training(df).withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in spread.groupBy("part").count().collect()]
        assert sum(sizes) == len(rows) and max(sizes) < 2 * len(rows) / len(sizes)
        assert spread.where("text = 'copy'").count() == 30_000
        layouts.append(sorted(map(tuple, spread.groupBy("part", "label").count().where("label < 50").collect())))
    assert layouts[0] == layouts[1]
