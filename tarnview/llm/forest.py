"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, col, expr, lit

from tarnview.folders import get_scratch_folder


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are SQL expressions mapping feature columns to a positive-class probability."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        trees: int,
        depth: int,
        seed: int,
    ) -> Forest:
        """Train on numeric ``feature_cols`` and a boolean ``label_col``. These columns must not contain nulls."""
        spark = train_df.sparkSession
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
        )
        model = classifier.fit(
            assembled_df.select(
                "features", col(label_col).cast("double").alias("label")
            )
        )
        with get_scratch_folder(spark).temporary() as folder:
            model.save((folder / "model").path)
            node_rows = (
                spark.read.parquet((folder / "model" / "data").path)
                .select("treeID", "nodeData.*")
                .collect()
            )
        nodes = {(node.treeID, node.id): node for node in node_rows}
        return cls(
            tuple(
                _tree_to_sql(nodes, tree_id, 0, feature_cols)
                for tree_id in range(trees)
            )
        )

    def probability(self) -> Column:
        """Return the positive-class probability, averaged over all trees.

        Using a higher-order function makes Spark interpret the trees instead of generating one huge method.
        """
        tree_probabilities = expr(f"array({', '.join(self.trees)})")
        return aggregate(tree_probabilities, lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_cols: Sequence[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child, feature_cols)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({feature_cols[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
