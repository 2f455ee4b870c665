"""Every node of the models that `final_model.run_describe_tree_nodes` does not cover."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.models import ensemble_nodes
from parcelcast.plans.final_model import fit_boosted_trees
from parcelcast.plans.sparse import sparse_model
from parcelcast.sources.models import save_model, stage_path
from parcelcast.workspace import new_folder


def run_describe_indexed_and_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of the sparse-row forest ('sparse') and of the boosted trees ('boosted').

    See `ensemble_nodes` for how to follow a prediction through them.
    """
    forest, forest_path = sparse_model(spark, tables_dir, "libsvm")
    boosted = PipelineModel(stages=[fit_boosted_trees(spark, tables_dir)])
    boosted_path = save_model(boosted, new_folder(spark, "boosted_trees"))
    named = [ensemble_nodes(spark, model, stage_path(spark, path)).select(F.lit(name).alias("model"), "*")
             for name, model, path in (("sparse", forest, forest_path), ("boosted", boosted, boosted_path))]
    return named[0].unionByName(named[1])
