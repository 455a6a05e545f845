import random

import pytest
from pyspark.sql import functions as F

from arcflow.operators import classify as c
from arcflow_rows import rows

FEATURES = ["f0", "f1", "f2", "f3", "f4"]


def _planted(spark, n=600, seed=3):
    """Examples whose class follows a rule a depth-2 tree can express."""
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        f = [rnd.randint(1, 5), rnd.randint(0, 9), rnd.randint(-3, 3), rnd.random(), rnd.randint(0, 9)]
        label = 0 if f[0] <= 2 else (1 if f[1] <= 4 else 2)
        data.append((i, float(label), *[float(x) for x in f]))
    return spark.createDataFrame(data, "id long, label double, " + ", ".join(f"{x} double" for x in FEATURES))


def test_split_is_repeatable_and_near_seventy_percent(spark):
    df = spark.range(0, 5000).select("id")
    a = rows(c.split_train_test(df, "id").where("is_train"), "id")
    b = rows(c.split_train_test(df.repartition(7), "id").where("is_train"), "id")
    assert a == b
    assert 0.66 < len(a) / 5000 < 0.74


def test_tree_recovers_planted_rule(spark):
    df = c.split_train_test(_planted(spark), "id")
    model = c.fit_tree(df.where("is_train"), FEATURES)
    pred = c.predict(model, df.where(~F.col("is_train")), FEATURES)
    assert pred.where(F.col("label") != F.col("prediction")).count() == 0
    err = c.error_rate(pred).first()
    assert err["misclassified"] == 0 and err["error_rate"] == 0.0
    info = c.describe_tree(model, FEATURES)
    assert info["depth"] == 2 and info["num_nodes"] == 5
    assert "f0" in info["rules"] and "f1" in info["rules"]


def test_error_rate_counts_wrong_rows_and_is_null_when_empty(spark):
    p = spark.createDataFrame([(0.0, 0.0), (1.0, 2.0), (2.0, 2.0), (1.0, 0.0)],
                              "label double, prediction double")
    r = c.error_rate(p).first()
    assert (r["test_rows"], r["misclassified"]) == (4, 2) and r["error_rate"] == pytest.approx(0.5)
    assert c.error_rate(p.limit(0)).first()["error_rate"] is None


def test_three_classes_even_when_training_sees_two(spark):
    df = _planted(spark).where("label < 2")
    model = c.fit_tree(df, FEATURES, num_classes=3)
    assert c.tree_of(model).numClasses == 3


def test_save_and_load_predict_the_same(spark, tmp_dir):
    df = _planted(spark)
    model = c.fit_tree(df, FEATURES)
    c.save_tree(model, f"{tmp_dir}/model")
    loaded = c.load_tree(f"{tmp_dir}/model")
    a = rows(c.predict(model, df, FEATURES), "id", "prediction")
    b = rows(c.predict(loaded, df, FEATURES), "id", "prediction")
    assert a == b


def test_array_features_column(spark):
    df = _planted(spark).select("id", "label", F.array(*FEATURES).alias("features"))
    model = c.fit_tree(df, "features")
    pred = c.predict(model, df, "features")
    assert pred.where(F.col("label") != F.col("prediction")).count() == 0


def test_the_tree_does_not_depend_on_partitions(spark):
    data = spark.range(12000).selectExpr("id", "hash(id) % 1000 / 7.0 as a", "hash(id, 1) % 1000 / 3.0 as b") \
        .selectExpr("*", "cast(pmod(cast(a * 3 + b as int) + id % 5, 3) as int) as label")
    rules = {c.describe_tree(c.fit_tree(data.repartition(n), ["a", "b"]), ["a", "b"])["rules"] for n in (1, 4, 16)}
    assert len(rules) == 1
