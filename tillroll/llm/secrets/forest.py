"""A random forest trained with MLlib and compiled to a single SQL expression.

The expression scores a text's candidates without exploding their array, so redaction needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillroll.errors import TillrollError
from tillroll.scratch import materialize

TREES = 41
DEPTH = 10

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL templates that return 0 or 1, with a ``{features}`` placeholder for the feature array."""

    trees: tuple[str, ...]

    def vote_share(self, features_col: str) -> str:
        """Return SQL for the fraction of trees that predict 1 for the array named ``features_col``."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}D".format(
            features=features_col
        )


def fit_forest(
    examples: DataFrame,
    max_examples: int,
    num_trees: int = TREES,
    max_depth: int = DEPTH,
) -> Forest:
    """Train on up to ``max_examples`` rows with a ``features`` array and a boolean ``label``.

    Rows are sampled and ordered by content hash, so the model does not depend on input order or partitioning.
    """
    sample_df = materialize(
        materialize(examples).orderBy(xxhash64("features", "label")).limit(max_examples)
    )
    if sample_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
        raise TillrollError("training needs both real secrets and false alarms")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    train_df = sample_df.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    return Forest(
        tuple(
            _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString))
            for tree in classifier.fit(train_df).trees
        )
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from the preorder iterator ``nodes`` and convert it to SQL."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return str(int(float(prediction)))
    return f"IF({{features}}[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
