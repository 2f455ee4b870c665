"""Contributions add up to the prediction and follow from the forest's nodes."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from parcelcast.plans.explanations import explained_scores, run_explain_property_scores
from parcelcast.plans.final_model import final_model, run_describe_tree_nodes, run_score_properties_for_month, scoring_input
from parcelcast.sources.tables import properties


def followed(nodes, x):
    """Base and contributions of one feature vector, by walking every tree."""
    trees = {}
    for n in nodes:
        trees.setdefault(n.tree_id, {})[n.node_id] = n
    base, moved = 0.0, [0.0] * len(x)
    for tree in trees.values():
        node = tree[0]
        base += node.prediction / len(trees)
        while not node.is_leaf:
            child = tree[node.left_child if x[node.feature] <= node.threshold else node.right_child]
            moved[node.feature] += (child.prediction - node.prediction) / len(trees)
            node = child
    return base, moved


def test_contributions_follow_the_trees(spark, tiny_dir):
    rows = run_explain_property_scores(spark, tiny_dir, 3).collect()
    assert all(r.base + sum(r.contributions) == pytest.approx(r.prediction, abs=1e-9) for r in rows)
    assert len({r.base for r in rows}) == 1 and {r.month for r in rows} == {3}
    scores = run_score_properties_for_month(spark, tiny_dir, 3).collect()
    assert sorted((r.id_parcel, r.prediction) for r in rows) == sorted((r.id_parcel, r.prediction) for r in scores)

    model, path = final_model(spark, tiny_dir)
    nodes = run_describe_tree_nodes(spark, tiny_dir).collect()
    once = properties(spark, tiny_dir).dropDuplicates(["id_parcel"]).orderBy("id_parcel").limit(100).persist()
    vectors = PipelineModel(stages=model.stages[:-1]).transform(scoring_input(once).withColumn("month", F.lit(3)))
    vectors = {r.id_parcel: r.x for r in vectors.select("id_parcel", vector_to_array("features").alias("x")).collect()}
    for r in explained_scores(model, path, once, 3).collect():
        base, moved = followed(nodes, vectors[r.id_parcel])
        assert r.base == pytest.approx(base, abs=1e-9) and r.contributions == pytest.approx(moved, abs=1e-9)


def test_month_outside_the_year(spark, tiny_dir):
    with pytest.raises(ValueError):
        run_explain_property_scores(spark, tiny_dir, 13)
