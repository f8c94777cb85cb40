"""Convert trained trees to MLlib's saved random forest format for inference and persistence."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from touchline.model.dataset import OUTCOMES
from touchline.model.histogram_trees import Tree, majority_class
from touchline.session import create_report_df, create_temp_dir

_NODE_DDL = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_LEAF_SPLIT_FIELDS = (-1.0, -1, -1, (-1, [], -1))


def as_forest(
    spark: SparkSession,
    trees: Sequence[Tree],
    bounds: list[list[float]],
    params: dict[str, Any],
) -> RandomForestClassificationModel:
    """Build an MLlib random forest from `trees`, their upper bin `bounds` and MLlib `params`."""

    def build_metadata(model_type: str, uid: str, param_map: dict[str, Any]) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        metadata |= {"uid": uid, "timestamp": 0, "sparkVersion": spark_version}
        sizes = {
            "numFeatures": len(bounds),
            "numClasses": len(OUTCOMES),
            "numTrees": len(trees),
        }
        return json.dumps(
            metadata | sizes | {"paramMap": param_map, "defaultParamMap": {}}
        )

    model_dir = create_temp_dir(spark)
    spark_version = spark.version
    forest_metadata_df = create_report_df(
        spark, [[build_metadata("RandomForest", "forest", params)]], "value string"
    )
    forest_metadata_df.coalesce(1).write.text(f"{model_dir}/metadata")
    tree_metadata = [
        (tree_id, build_metadata("DecisionTree", f"tree_{tree_id}", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    tree_metadata_df = create_report_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree, bounds)
    ]
    create_report_df(spark, node_rows, _NODE_DDL).coalesce(1).write.parquet(
        f"{model_dir}/data"
    )
    return RandomForestClassificationModel.load(model_dir)


def _iter_node_rows(tree: Tree, bounds: list[list[float]]) -> Iterator[tuple]:
    """Yield the pruned tree's nodes as MLlib node rows, parents first."""
    splits, class_counts = tree.pruned()
    node_ids = {node: node_id for node_id, node in enumerate(sorted(class_counts))}
    for node, node_id in node_ids.items():
        counts, row_count, split_fields = (
            class_counts[node],
            sum(class_counts[node]),
            _LEAF_SPLIT_FIELDS,
        )
        entropy = -sum(
            count / row_count * math.log2(count / row_count)
            for count in counts
            if count
        )
        if split := splits.get(node):
            split_data = (split.input, [bounds[split.input][split.bin]], -1)
            split_fields = (
                split.gain,
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split_data,
            )
        yield (
            node_id,
            majority_class(counts),
            entropy,
            counts,
            row_count,
            *split_fields,
        )
