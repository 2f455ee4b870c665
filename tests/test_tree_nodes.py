"""Node tables are enough to follow every prediction, category splits and tree weights included."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from parcelcast.operators.models import ensemble_nodes, forest_regressor, gbt_regressor
from parcelcast.plans import tree_nodes
from parcelcast.plans.sparse import slot_indexer, sparse_model, training_lines, with_vectors
from parcelcast.sources.models import save_model, stage_path


def by_tree(nodes):
    trees = {}
    for n in nodes:
        trees.setdefault(n.tree_id, {})[n.node_id] = n
    return trees


def goes_left(node, value, known):
    if node.threshold is not None:
        return value <= node.threshold
    return value in node.left_values if value in known[node.feature] else node.unseen_left


def followed(trees, x, known):
    total = 0.0
    for tree in trees.values():
        children = {c for n in tree.values() if not n.is_leaf for c in (n.left_child, n.right_child)}
        (root,) = set(tree) - children
        node = tree[root]
        while not node.is_leaf:
            node = tree[node.left_child if goes_left(node, x[node.feature], known) else node.right_child]
        total += node.tree_weight * node.prediction
    return total


def values_seen(indexer):
    return {feature: set(numbers) for feature, numbers in indexer.categoryMaps.items()}


@pytest.mark.parametrize("regressor", [lambda: forest_regressor(6, 5, subset="all"), lambda: gbt_regressor(4)])
def test_category_splits_lead_to_the_prediction(spark, tmp_path, regressor):
    # Made-up rows: the label depends on which of four unordered values the first feature has.
    effect = {-3.0: 5.0, 0.0: -1.0, 2.5: 4.0, 9.0: 0.0}
    rows = [([v, float(i % 37), float(i % 2)], effect[v] + i % 37 / 40 + i % 2) for i in range(400) for v in effect]
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("raw_features", array_to_vector("x"))
    model = Pipeline(stages=[slot_indexer(), regressor()]).fit(df)
    path = save_model(model, str(tmp_path / "model"))
    nodes = ensemble_nodes(spark, model, stage_path(spark, path)).collect()
    assert any(n.left_values and len(n.left_values) == 2 for n in nodes)
    asked = [([v, w, u],) for v in (*effect, 1.0, -8.0) for w in (0.0, 20.0, 99.0) for u in (0.0, 1.0, 7.0)]
    asked = spark.createDataFrame(asked, "x array<double>").withColumn("raw_features", array_to_vector("x"))
    trees, known = by_tree(nodes), values_seen(model.stages[0])
    for row in model.transform(asked).select("x", "prediction").collect():
        assert followed(trees, row.x, known) == pytest.approx(row.prediction, rel=1e-9, abs=1e-12)


def test_nodes_of_the_saved_models(spark, tiny_dir):
    nodes = tree_nodes.run_describe_indexed_and_boosted_trees(spark, tiny_dir).collect()
    sparse, boosted = (by_tree(n for n in nodes if n.model == name) for name in ("sparse", "boosted"))
    assert len(sparse) == 20 and {n.tree_weight for tree in sparse.values() for n in tree.values()} == {0.05}
    assert [tree[0].tree_weight for _, tree in sorted(boosted.items())] == [1.0, 0.1, 0.1]
    model, _ = sparse_model(spark, tiny_dir, "libsvm")
    rows = with_vectors(training_lines(spark, tiny_dir, "predict_piece"))
    known = values_seen(model.stages[0])
    for row in model.transform(rows).orderBy(F.xxhash64("file_name", "line_no")).limit(200).collect():
        assert followed(sparse, row.raw_features, known) == pytest.approx(row.prediction, rel=1e-9, abs=1e-12)
