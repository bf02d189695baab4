"""Convert fitted trees to an MLlib model via its persistence format, so that scoring and saving run in the JVM."""

import json
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from shelfcast.models.growing import Tree
from shelfcast.sources import files
from shelfcast.sources.scratch import create_temp_dir, working_scope

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
        leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_features: int,
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Build an MLlib model from ``trees`` with the params of ``estimator``.

    The node values already include the learning rate. Impurity is not stored.
    """
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(class_name: str, **extra: object) -> str:
        base = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**base, "timestamp": 0, "paramMap": {}, "defaultParamMap": {}, **extra}
        )

    tree_fields = {
        "metadata": build_metadata("DecisionTreeRegressionModel"),
        "weights": 1.0,
    }
    tree_rows = [{"treeID": tree_id, **tree_fields} for tree_id in range(len(trees))]
    node_rows = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _to_node_records(tree)
    ]
    model_metadata = build_metadata(
        "GBTRegressionModel",
        paramMap=params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    with working_scope(spark):
        model_dir = create_temp_dir(spark, "trees")
        files.write_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        for name, rows, schema in (
            ("treesMetadata", tree_rows, _TREE_SCHEMA),
            ("data", node_rows, _NODE_SCHEMA),
        ):
            spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(
                1
            ).write.parquet(f"{model_dir}/{name}")
        return GBTRegressionModel.read().session(spark).load(model_dir)


def _to_node_records(tree: Tree) -> list[dict[str, object]]:
    return [
        {
            "id": node_id,
            "prediction": value,
            "impurity": math.nan,
            "impurityStats": [row_count, row_count * value, math.nan],
            "rawCount": int(row_count),
            "gain": gain,
            "leftChild": left,
            "rightChild": left + 1 if left >= 0 else -1,
            "split": {
                "featureIndex": feature_index,
                "leftCategoriesOrThreshold": [threshold],
                "numCategories": -1,
            },
        }
        for node_id, (
            row_count,
            value,
            gain,
            threshold,
            feature_index,
            left,
            *_,
        ) in enumerate(tree.tolist())
    ]
