"""Convert fold models' trees to and from node tables through MLlib's Parquet model format."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlift.functions.text import string_array_literal
from sessionlift.models.histograms import MISSING, NODE_DTYPE
from sessionlift.storage.files import create_json
from sessionlift.storage.scratch import scratch_path, scratch_scope, create_small_df

_SAVED_NODE_SQL = """struct(
    int(id) AS id,
    prediction,
    greatest(try_divide(squares, rows) - prediction * prediction, 0D) AS impurity,
    array(rows, rows * prediction, squares) AS impurityStats,
    bigint(rows) AS rawCount,
    IF(left = id, -1D, gain) AS gain,
    int(IF(left = id, -1, left)) AS leftChild,
    int(IF(left = id, -1, right)) AS rightChild,
    struct(
        int(IF(left = id, -1, feature)) AS featureIndex,
        IF(left = id, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def build_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[np.ndarray],
    num_features: int,
) -> GBTRegressionModel:
    """Build an MLlib model from depth-first node arrays, using the estimator's params."""

    def build_metadata(class_name: str, params: Mapping[str, Any]) -> dict[str, Any]:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return {
            **header,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": num_features,
        }

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_params = {
        name: value
        for name, value in params.items()
        if hasattr(DecisionTreeRegressor, name)
    }
    tree_metadata = json.dumps(
        build_metadata("DecisionTreeRegressionModel", tree_params)
    )
    metadata_rows = [
        (tree_id, tree_metadata, float(tree["weight"][0]))
        for tree_id, tree in enumerate(trees)
    ]
    nodes = np.concatenate(trees)
    tree_sizes = list(map(len, trees))
    id_columns = {
        "tree": np.arange(len(trees)).repeat(tree_sizes),
        "id": np.concatenate(list(map(np.arange, tree_sizes))),
    }
    nodes_df = spark.createDataFrame(
        pa.table(id_columns | {name: nodes[name] for name in NODE_DTYPE.names})
    ).coalesce(1)
    with scratch_scope(spark):
        path = scratch_path(spark)
        nodes_df.selectExpr("int(tree) AS treeID", _SAVED_NODE_SQL).write.parquet(
            f"{path}/data"
        )
        create_small_df(spark, metadata_rows, "_1 int, _2 string, _3 double").coalesce(
            1
        ).write.parquet(f"{path}/treesMetadata")
        create_json(
            spark,
            f"{path}/metadata/part",
            build_metadata("GBTRegressionModel", params) | {"numTrees": len(trees)},
        )
        return GBTRegressionModel.load(path)


def extract_trees(
    spark: SparkSession, model: GBTRegressionModel, path: str | None = None
) -> list[np.ndarray]:
    """Extract each tree's splits, predictions and weight in the format that :func:`build_mllib_model` accepts.

    ``path`` is the location of the saved model. If omitted, the model is first saved to a scratch path.
    """
    column_exprs = {
        "feature": "greatest(split.featureIndex, 0)",
        "threshold": "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "left": "IF(leftChild < 0, id, leftChild)",
        "right": "IF(leftChild < 0, id, rightChild)",
        "prediction": "prediction",
    }
    with scratch_scope(spark):
        if path is None:
            model.save(path := scratch_path(spark))
        saved_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        table = saved_df.select(
            "treeID",
            "id",
            *(F.expr(sql).alias(name) for name, sql in column_exprs.items()),
        ).toArrow()
    table, nodes = table.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ), np.zeros(len(table), NODE_DTYPE)
    for name in column_exprs:
        nodes[name] = table[name].to_numpy()
    nodes["weight"] = np.take(model.treeWeights, table["treeID"].to_numpy())
    return np.split(nodes, np.flatnonzero(table["id"].to_numpy() == 0)[1:])


def read_tree_nodes(
    spark: SparkSession,
    model_dir: str,
    step_sizes: Mapping[int, float],
    features: Sequence[str],
) -> DataFrame:
    """Read each node's split, row count, contribution to the prediction, ``squared_error`` and split ``gain``.

    Each tree's ``id`` is depth-first from 0, so a split's left child is ``id + 1`` and its right child is ``right_id``.
    ``step_sizes`` maps each fold to the weight of its trees after the first. MLlib fits the first tree to the label
    at weight 1 and the others to twice the residual, so their statistics are converted to errors of the ensemble.
    """
    saved_df = spark.read.parquet(
        *(f"{model_dir}/fold-{fold}/data" for fold in step_sizes)
    )
    fold = F.regexp_extract("_metadata.file_path", r"/fold-(\d+)/data/[^/]+$", 1).cast(
        "int"
    )
    nodes_df = saved_df.select(
        fold.alias("fold"), (F.col("treeID") + 1).alias("tree"), "nodeData.*"
    )

    is_first_tree = F.col("tree") == 1
    is_split = F.col("leftChild") >= 0
    row_count = F.col("impurityStats")[0]
    step_size = F.create_map(
        *(F.lit(value) for entry in step_sizes.items() for value in entry)
    )[F.col("fold")]
    weight = F.when(is_first_tree, 1.0).otherwise(step_size)
    residual_scale = F.when(is_first_tree, 1.0).otherwise(0.5)
    mean_residual = (residual_scale - weight) * F.col("prediction")
    # MLlib stores an impurity of -1 for a leaf with no valid split, so derive the variance from impurityStats.
    variance = F.greatest(
        F.try_divide(F.col("impurityStats")[2], row_count) - F.col("prediction") ** 2,
        F.lit(0.0),
    )
    threshold = F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0))
    return nodes_df.select(
        "fold",
        "tree",
        "id",
        F.col("rightChild").alias("right_id"),
        F.get(
            string_array_literal(features),
            F.when(is_split, F.col("split.featureIndex")),
        ).alias("feature"),
        threshold.alias("threshold"),
        (threshold >= MISSING).alias("missing_left"),
        row_count.cast("long").alias("sessions"),
        (weight * F.col("prediction")).alias("node_value"),
        (row_count * (residual_scale**2 * variance + mean_residual**2)).alias(
            "squared_error"
        ),
        F.when(
            is_split, row_count * F.col("gain") * weight * (2 * residual_scale - weight)
        )
        .otherwise(0.0)
        .alias("gain"),
    )


def number_nodes(nodes_df: DataFrame) -> DataFrame:
    """Replace MLlib's depth-first ``id`` with the heap index ``node``: the root is 1 and n has children 2n and 2n + 1."""

    def get_next_node(node: Column, is_split: Column) -> Column:
        # In preorder, a leaf is followed by the right sibling of its nearest ancestor (or self) that is a left child.
        return F.when(is_split, 2 * node).otherwise(
            F.call_function("div", node + 1, (node + 1).bitwiseAND(-node - 1))
        )

    preceding_window = (
        Window.partitionBy("fold", "tree")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_flags = F.collect_list(F.col("feature").isNotNull()).over(preceding_window)
    numbered_df = nodes_df.withColumn("id", split_flags).withColumn(
        "id", F.aggregate("id", F.lit(1).cast("long"), get_next_node)
    )
    return numbered_df.withColumnRenamed("id", "node").drop("right_id")
