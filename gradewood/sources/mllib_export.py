"""Export a forest as an MLlib pipeline that any program can read with ``PipelineModel.load``."""

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.cluster import run_concurrently
from gradewood.forest import Forest
from gradewood.functions.arrow import list_array_to_matrix
from gradewood.schema import NODE_SCHEMA
from gradewood.sources.tables import create_local_df, get_overwrite_writer

# Maps internal feature names to their external spelling, where the two differ.
EXPORTED_NAMES = {"ph": "pH"}

_ASSEMBLER = "vecAssembler_readings"
_SCALER = "stdScal_readings"
_FOREST = "rfc_grades"


def write_pipeline(forest: Forest, path: str) -> None:
    """Write the assembler, scaler and forest stages, overwriting any previous export.

    The pipeline metadata is written last, so an interrupted first export cannot be loaded.
    """
    spark = forest.nodes.sparkSession

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_fields: int
    ) -> str:
        save_info = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        stage = {"uid": uid, "paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}"}
            | save_info
            | stage
            | extra_fields
        )

    def write_metadata(directory: str, metadata: str) -> None:
        get_overwrite_writer(
            create_local_df(spark, [(metadata,)], "value string")
        ).text(f"{directory}/metadata")

    stage_dirs = [
        f"{path}/stages/{i}_{uid}"
        for i, uid in enumerate([_ASSEMBLER, _SCALER, _FOREST])
    ]
    input_cols = [EXPORTED_NAMES.get(name, name) for name in forest.features]
    assembler_params = {"inputCols": input_cols, "outputCol": "readings"}
    scaler_params = {
        "inputCol": "readings",
        "outputCol": "features",
        "withMean": True,
        "withStd": True,
    }
    num_trees, max_depth = forest.size
    tree_params = {"impurity": "gini", "maxDepth": max_depth}
    model_dims = {
        "numFeatures": len(input_cols),
        "numClasses": forest.num_classes,
        "numTrees": num_trees,
    }
    stage_metadata = [
        build_metadata("feature.VectorAssembler", _ASSEMBLER, assembler_params),
        build_metadata("feature.StandardScalerModel", _SCALER, scaler_params),
        build_metadata(
            "classification.RandomForestClassificationModel",
            _FOREST,
            tree_params | {"numTrees": num_trees},
            **model_dims,
        ),
    ]
    tree_metadata = build_metadata(
        "classification.DecisionTreeClassificationModel", "dtc_grades", tree_params
    )
    tree_metadata_df = spark.range(0, num_trees, 1, 1).select(
        F.expr("int(id) AS treeID"),
        F.lit(tree_metadata).alias("metadata"),
        F.expr("1D AS weights"),
    )
    scaler_stats = {"std": forest.scaler.std, "mean": forest.scaler.mean}
    scaler_df = spark.range(0, 1, 1, 1).select(
        *[
            array_to_vector(F.lit(list(values))).alias(name)
            for name, values in scaler_stats.items()
        ]
    )
    dfs_by_path = {
        f"{stage_dirs[1]}/data": scaler_df,
        f"{stage_dirs[2]}/data": _to_mllib_nodes(forest.nodes),
        f"{stage_dirs[2]}/treesMetadata": tree_metadata_df,
    }
    run_concurrently(
        spark,
        lambda target: get_overwrite_writer(dfs_by_path[target]).parquet(target),
        list(dfs_by_path),
    )
    run_concurrently(
        spark,
        lambda stage: write_metadata(*stage),
        list(zip(stage_dirs, stage_metadata)),
    )
    pipeline_params = {"stageUids": [_ASSEMBLER, _SCALER, _FOREST]}
    write_metadata(
        path, build_metadata("PipelineModel", "pipeline_grades", pipeline_params)
    )


def _to_mllib_nodes(nodes: DataFrame) -> DataFrame:
    """Convert nodes to MLlib's format. Like MLlib's loader, each task holds one tree at a time."""
    stats_schema = "prediction double, weight double, impurity double, gain double"
    preorder_df = nodes.groupBy("tree_no").applyInArrow(
        _renumber_preorder, f"{NODE_SCHEMA}, {stats_schema}"
    )
    return preorder_df.selectExpr(
        "tree_no AS treeID",
        """struct(
            node_no AS id, prediction, impurity, class_counts AS impurityStats,
            ceil(weight) AS rawCount, gain, left_no AS leftChild, right_no AS rightChild,
            struct(feature_no AS featureIndex,
                   slice(array(threshold), 1, int(feature_no >= 0)) AS leftCategoriesOrThreshold,
                   -1 AS numCategories) AS split) AS nodeData""",
    )


def _renumber_preorder(tree: pa.Table) -> pa.Table:
    """Renumber a tree's nodes in preorder and add prediction, weight, Gini impurity and gain."""
    row_by_node = {
        node_no: row for row, node_no in enumerate(tree["node_no"].to_pylist())
    } | {-1: -1}
    left, right = (
        [row_by_node[n] for n in tree[child_col].to_pylist()]
        for child_col in ("left_no", "right_no")
    )
    preorder, stack = [], [row_by_node[0]]
    while stack:
        preorder.append(row := stack.pop())
        if left[row] >= 0:
            stack += [right[row], left[row]]
    # Append a sentinel so that a leaf's child index of -1 still maps to -1.
    new_ids = np.append(np.argsort(preorder), -1).astype(np.int32)

    counts = list_array_to_matrix(tree["class_counts"].combine_chunks())
    weight = counts.sum(axis=1)
    impurity = 1 - ((counts / weight[:, None]) ** 2).sum(axis=1)
    child_impurity = (
        weight[left] * impurity[left] + weight[right] * impurity[right]
    ) / weight
    columns = {
        "node_no": new_ids[:-1],
        "left_no": new_ids[left],
        "right_no": new_ids[right],
        "prediction": counts.argmax(axis=1).astype(float),
        "weight": weight,
        "impurity": impurity,
        "gain": np.where(new_ids[left] >= 0, impurity - child_impurity, -1),
    }
    return pa.table(dict(zip(tree.column_names, tree.columns)) | columns).take(preorder)
