"""Decision-tree classification of labelled examples with Spark ML.

Examples are rows ``(id, label, <feature columns>)``.  The train/test split is
a hash of the id, so it is repeatable and independent of partitioning; the
tree is Spark ML's distributed ``DecisionTreeClassifier``.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions.hashing import md5_bucket

#: Answer-statistics features, in model order.
ANSWER_FEATURES = ["answerer_reputation", "word_count", "question_answer_count",
                   "question_score", "asker_reputation"]


#: Training rows per partition.
TREE_ROWS = 100_000


def answer_examples(answer_stats: DataFrame, labelled: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """``(answer_id, label, <features>)`` and the columns ``also`` from answer statistics.

    Redelivered copies (same ``answer_id``) count once; rows with a null
    feature are dropped, and with ``labelled`` so are rows without quality.
    """
    cols = ["answer_id", F.col("quality").alias("label"), *ANSWER_FEATURES, *also]
    df = answer_stats.select(*cols)
    cond = F.lit(True)
    for c in ANSWER_FEATURES:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("label").isNotNull() if labelled else F.col("label").isNull())
    return df.where(cond).dropDuplicates(["answer_id"])


def split_train_test(df: DataFrame, key: str, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_train``: ``md5_bucket(key, seed) < 100 * fraction``.

    Every row's side depends only on its key, so the two sides are disjoint,
    cover all rows, and do not move when rows are added.
    """
    return df.withColumn("is_train", md5_bucket(key, seed) < F.lit(int(round(fraction * 100))))


def _label_with_classes(df: DataFrame, label: str, num_classes: int) -> DataFrame:
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": "_label"}}
    return df.withColumn("_label", F.col(label).cast("double").alias("_label", metadata=meta))


def fit_tree(train: DataFrame, features: list[str] | str, label: str = "label",
             num_classes: int = 3, max_depth: int = 5, max_bins: int = 32,
             impurity: str = "gini", seed: int = 42) -> PipelineModel:
    """Fit a tree on all-continuous features.

    ``features`` is a list of numeric columns or one ``array<double>``
    column.  The class count is fixed through the label metadata rather than
    inferred from the labels present.
    """
    tree = DecisionTreeClassifier(labelCol="_label", featuresCol="_features",
                                  predictionCol="_prediction", maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=seed)
    data = _label_with_classes(_assemble(_in_fixed_order(train, features, label), features), label, num_classes)
    model = tree.fit(data)
    return PipelineModel(stages=[model])


def _in_fixed_order(train: DataFrame, features: list[str] | str, label: str) -> DataFrame:
    """The training columns, dealt out and sorted by their values.

    Split points are chosen on a sample of rows that follows the order of rows
    and partitions; with a fixed order the same rows always give the same tree.
    """
    columns = [label, *([features] if isinstance(features, str) else features)]
    partitions = max(1, math.ceil(train.count() / TREE_ROWS))
    return train.select(*columns).repartition(partitions, *columns).sortWithinPartitions(*columns)


def _assemble(df: DataFrame, features: list[str] | str) -> DataFrame:
    if isinstance(features, str):
        return df.withColumn("_features", array_to_vector(F.col(features)))
    return VectorAssembler(inputCols=features, outputCol="_features").transform(df)


def tree_of(model: PipelineModel) -> DecisionTreeClassificationModel:
    """The fitted tree inside a model from :func:`fit_tree`."""
    return model.stages[-1]


def predict(model: PipelineModel, df: DataFrame, features: list[str] | str) -> DataFrame:
    """``df`` with a double ``prediction`` column."""
    out = tree_of(model).transform(_assemble(df, features))
    return out.drop("_features", "rawPrediction", "probability").withColumnRenamed(
        "_prediction", "prediction")


def error_rate(predictions: DataFrame, label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """One row ``(test_rows, misclassified, error_rate)``; the rate is null
    without rows."""
    agg = predictions.agg(F.count(F.lit(1)).alias("test_rows"),
                          F.sum((F.col(label) != F.col(prediction)).cast("long")).alias("m"))
    return agg.select(F.col("test_rows").cast("long"),
                      F.coalesce("m", F.lit(0)).cast("long").alias("misclassified"),
                      F.try_divide(F.col("m").cast("double"), F.col("test_rows")).alias("error_rate"))


def cross_validate(train: DataFrame, features: list[str], depths: list[int], folds: int,
                   label: str = "label") -> list[tuple[int, int, float | None]]:
    """``(depth, rows, error rate)`` for each of ``depths``.

    Rows are predicted by a tree trained on the other folds, by their ``fold``
    from 0 on.  Folds without rows, or without others to learn from, are left out.
    """
    held = {row["fold"] for row in train.select("fold").distinct().collect()}
    results = []
    for depth in depths:
        rows = wrong = 0
        for fold in range(folds):
            if fold in held and len(held) > 1:
                model = fit_tree(train.where(F.col("fold") != fold), features, label, max_depth=depth)
                result = error_rate(predict(model, train.where(F.col("fold") == fold), features), label).first()
                rows, wrong = rows + result["test_rows"], wrong + result["misclassified"]
        results.append((depth, rows, wrong / rows if rows else None))
    return results


def describe_tree(model: PipelineModel, feature_names: list[str]) -> dict:
    """Size, depth and the learned rules with feature names filled in."""
    tree = tree_of(model)
    text = tree.toDebugString.partition("\n")[2]  # the first line names this very fit

    def name(m: re.Match) -> str:
        i = int(m.group(1))
        return feature_names[i] if i < len(feature_names) else m.group(0)

    rules = re.sub(r"feature (\d+)", name, text)
    return {"num_nodes": int(tree.numNodes), "depth": int(tree.depth), "rules": rules}


def save_tree(model: PipelineModel, path: str) -> None:
    """Save the model folder (Spark ML format)."""
    model.write().save(path)


def load_tree(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_tree`."""
    return PipelineModel.load(path)
