"""Tree-ensemble regressors and their descriptions.

Training is ``pyspark.ml``: the split search runs as distributed aggregations of
binned feature statistics, so only the trees reach the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def forest_regressor(num_trees: int = 7, max_depth: int = 8, seed: int = 42,
                     max_bins: int = 32, subset: str = "onethird",
                     features_col: str = "features", label_col: str = "label",
                     bootstrap: bool = True) -> RandomForestRegressor:
    """Random-forest regression with variance impurity."""
    return RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="variance",
        featureSubsetStrategy=subset, seed=seed, bootstrap=bootstrap,
        featuresCol=features_col, labelCol=label_col,
    )


def gbt_regressor(iterations: int = 3, seed: int = 42, max_depth: int = 3,
                  step_size: float = 0.1, max_bins: int = 32,
                  features_col: str = "features", label_col: str = "label") -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(
        maxIter=iterations, maxDepth=max_depth, stepSize=step_size, maxBins=max_bins,
        lossType="squared", seed=seed, featuresCol=features_col, labelCol=label_col,
    )


def ensemble_of(model) -> RandomForestRegressionModel | GBTRegressionModel:
    """The tree ensemble inside a fitted pipeline (or the model itself)."""
    if isinstance(model, PipelineModel):
        return model.stages[-1]
    return model


def forest_tree_summary(spark: SparkSession, model) -> DataFrame:
    """One row per tree: tree_id, depth, node and leaf counts."""
    trees = ensemble_of(model).trees
    rows = [(i, t.depth, t.numNodes, (t.numNodes + 1) // 2) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree_id int, depth int, nodes int, leaves int")


def boosted_tree_summary(spark: SparkSession, model) -> DataFrame:
    """One row per tree in boosting order: tree_id, weight, depth and node count."""
    ens = ensemble_of(model)
    rows = [(i, float(w), t.depth, t.numNodes)
            for i, (t, w) in enumerate(zip(ens.trees, ens.treeWeights))]
    return spark.createDataFrame(rows, "tree_id int, weight double, depth int, nodes int")


def model_text(spark: SparkSession, model) -> DataFrame:
    """The ensemble printed as nested if/else text, one row per line."""
    lines = ensemble_of(model).toDebugString.splitlines()
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, text string")


def ensemble_nodes(spark: SparkSession, model, saved_ensemble_path: str) -> DataFrame:
    """One row per node of every tree of a fitted and saved model, enough to follow its predictions.

    ``model`` is a tree ensemble or a pipeline that ends in one, and ``saved_ensemble_path`` the folder
    that holds the ensemble's node data. A prediction is the sum over the trees of ``tree_weight``
    times the value of the leaf reached. Inner nodes have the 0-based ``feature`` and both children.
    A numeric split has a ``threshold``, and values up to it go left. A category split has
    ``left_values``, the feature's own values that go left, and ``unseen_left``, whether values that
    the indexer has not met do. What does not apply is null.
    """
    ensemble = ensemble_of(model)
    share = len(ensemble.trees) if isinstance(ensemble, RandomForestRegressionModel) else 1
    weights = spark.createDataFrame([(i, float(w) / share) for i, w in enumerate(ensemble.treeWeights)],
                                    "tree_id int, tree_weight double")
    known = spark.createDataFrame(list(_indexed_values(model).items()), "feature int, known array<double>")

    node = F.col("nodeData")
    inner, split = node["leftChild"] >= 0, node["split"]
    by_category = inner & (split["numCategories"] >= 0)
    nodes = spark.read.parquet(f"{saved_ensemble_path.rstrip('/')}/data").select(
        F.col("treeID").cast("int").alias("tree_id"),
        node["id"].cast("int").alias("node_id"),
        (~inner).alias("is_leaf"),
        F.when(inner, split["featureIndex"]).cast("int").alias("feature"),
        F.when(inner & ~by_category, split["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(by_category, split["leftCategoriesOrThreshold"]).alias("_left"),
        F.when(by_category, split["numCategories"]).alias("_categories"),
        F.when(inner, node["leftChild"]).cast("int").alias("left_child"),
        F.when(inner, node["rightChild"]).cast("int").alias("right_child"),
        node["prediction"].cast("double").alias("prediction"))

    # Unseen values get the number after the last known one. A split that was made without that
    # number sends it to the side that has more categories.
    met = F.filter("_left", lambda c: c < F.size("known"))
    values = F.when(F.col("known").isNull(), F.col("_left")).otherwise(
        F.transform(met, lambda c: F.get("known", c.cast("int"))))
    unseen = F.size("known")
    unseen_left = F.when(unseen < F.col("_categories"), F.array_contains("_left", unseen.cast("double"))).otherwise(
        F.size("_left") > F.floor(F.col("_categories") / 2))
    nodes = nodes.join(F.broadcast(weights), "tree_id").join(F.broadcast(known), "feature", "left")
    return nodes.select(
        "tree_id", "tree_weight", "node_id", "is_leaf", "feature", "threshold",
        F.when(F.col("_left").isNotNull(), F.array_sort(values)).alias("left_values"),
        F.when(F.col("_left").isNotNull() & F.col("known").isNotNull(), unseen_left).alias("unseen_left"),
        "left_child", "right_child", "prediction")


def _indexed_values(model) -> dict[int, list[float]]:
    """Per feature that the pipeline's indexer made a category: its values in the order of their numbers."""
    stages = model.stages if isinstance(model, PipelineModel) else []
    return {int(feature): [float(value) for value, _ in sorted(numbers.items(), key=lambda item: item[1])]
            for stage in stages if isinstance(stage, VectorIndexerModel)
            for feature, numbers in stage.categoryMaps.items()}
