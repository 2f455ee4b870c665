"""Why the final forest predicts what it predicts: the share of each feature in every home's score."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.models import ensemble_nodes
from parcelcast.operators.projection import check_month
from parcelcast.plans.final_model import feature_names, final_model, scoring_input
from parcelcast.sources.models import stage_path
from parcelcast.sources.tables import properties
from parcelcast.workspace import new_folder


def leaf_changes(tree: list[Row], width: int) -> tuple[float, list[list[float]]]:
    """A tree's mean label at its root, and for each leaf how much every feature changed it on the way.

    Leaves come in the order of their node numbers, which is how a forest numbers them.
    """
    nodes = {n.node_id: n for n in tree}
    root = min(nodes)
    leaves, waiting = {}, [(root, [0.0] * width)]
    while waiting:
        at, changes = waiting.pop()
        node = nodes[at]
        if node.is_leaf:
            leaves[at] = changes
            continue
        for child in (node.left_child, node.right_child):
            further = list(changes)
            further[node.feature] += nodes[child].prediction - node.prediction
            waiting.append((child, further))
    return nodes[root].prediction, [changes for _, changes in sorted(leaves.items())]


def mean_changes(trees: list[np.ndarray]):
    """A column function from the leaf reached in every tree to the mean change by each feature."""

    @F.arrow_udf("array<double>")
    def mean(leaves: pa.Array) -> pa.Array:
        reached = leaves.flatten().to_numpy(zero_copy_only=False).astype(int).reshape(len(leaves), len(trees))
        total = sum(changes[reached[:, i]] for i, changes in enumerate(trees)) / len(trees)
        ends = np.arange(len(leaves) + 1, dtype=np.int32) * trees[0].shape[1]
        return pa.ListArray.from_arrays(ends, total.ravel())

    return mean


def explained_scores(model: PipelineModel, model_path: str, props: DataFrame, month: int) -> DataFrame:
    """(id_parcel, month, prediction, base, contributions) for every distinct property row.

    ``base`` is what the forest expects of any home. On a home's way through a tree every split
    moves the mean label; the move is credited to the feature split on. ``contributions`` holds each
    feature's moves, averaged over the trees, in the order of the feature vector, so base and
    contributions add up to the prediction.

    The moves belong to the leaf reached, so they are worked out once per leaf, and each home looks up
    its leaves. That table is as small as the forest, so every task has it.
    """
    check_month(month)
    spark, forest, width = props.sparkSession, model.stages[-1], len(feature_names())
    nodes = ensemble_nodes(spark, model, stage_path(spark, model_path)).orderBy("tree_id", "node_id").collect()
    trees = [leaf_changes(list(tree), width) for _, tree in groupby(nodes, key=lambda n: n.tree_id)]

    rows = PipelineModel(stages=model.stages[:-1]).transform(scoring_input(props).withColumn("month", F.lit(month)))
    rows = forest.transform(rows, {forest.leafCol: "leaves"}).select(
        "id_parcel", "month", "prediction", vector_to_array("leaves").alias("leaves"))
    base = sum(root for root, _ in trees) / len(trees)
    contributions = mean_changes([np.array(leaves) for _, leaves in trees])("leaves")
    return rows.select("id_parcel", "month", "prediction", F.lit(base).alias("base"), contributions.alias("contributions"))


def run_explain_property_scores(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Every home's predicted log error for one month, split into the 28 features' contributions; written out."""
    check_month(month)
    model, model_path = final_model(spark, tables_dir)
    path = new_folder(spark, "explained_scores")
    scores = explained_scores(model, model_path, properties(spark, tables_dir), month)
    scores.write.parquet(path)
    return spark.read.schema(scores.schema).parquet(path)
