"""Answer-quality classification jobs.

Examples come from answer statistics: one per distinct ``answer_id`` with a
quality label and all five features present.  The split is the md5 bucket of
the answer id (seed 42, 70% training), the model a Gini decision tree of
depth 5 with 32 bins over the five features as continuous values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.hashing import md5_bucket
from arcflow.operators import classify as c
from arcflow.operators.history import author_history
from arcflow.session import new_work_dir
from arcflow.sinks.text import write_scalar, write_small_text
from arcflow.sources.labeled import parse_labeled
from arcflow.sources.tables import follows, table

FEATURES = c.ANSWER_FEATURES


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = c.answer_examples(table(spark, data_dir, "answer_stats"))
    return c.split_train_test(examples, "answer_id")


def _fit(spark: SparkSession, data_dir: str):
    split = _split(spark, data_dir).cache()
    model = c.fit_tree(split.where("is_train"), FEATURES)
    return model, split


def _as_int(df: DataFrame) -> DataFrame:
    return df.select("answer_id", F.col("label").cast("int").alias("label"),
                     F.col("prediction").cast("int").alias("prediction"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(answer_id, is_train)`` for every labelled example."""
    return _split(spark, data_dir).select("answer_id", "is_train")


def tree_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted quality of every test example."""
    model, split = _fit(spark, data_dir)
    return _as_int(c.predict(model, split.where(~F.col("is_train")), FEATURES))


def tree_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, misclassified rows and the error rate of the tree."""
    return c.error_rate(tree_fit_predict(spark, data_dir))


def tree_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: node count, depth and the learned rules."""
    model, _ = _fit(spark, data_dir)
    info = c.describe_tree(model, FEATURES)
    return spark.createDataFrame([(info["num_nodes"], info["depth"], info["rules"])],
                                 "num_nodes int, depth int, rules string")


def tree_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions of the tree after a save to a folder and a reload."""
    model, split = _fit(spark, data_dir)
    folder = model_dir or new_work_dir(spark, "answer-tree")
    c.save_tree(model, folder)
    loaded = c.load_tree(folder)
    return _as_int(c.predict(loaded, split.where(~F.col("is_train")), FEATURES))


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` test predictions with the lowest answer ids."""
    return tree_fit_predict(spark, data_dir).orderBy("answer_id").limit(n)


def score_unlabelled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted quality of answers that have no label."""
    model, _ = _fit(spark, data_dir)
    unlabelled = c.answer_examples(table(spark, data_dir, "answer_stats"), labelled=False)
    return (c.predict(model, unlabelled, FEATURES)
            .select("answer_id", F.col("prediction").cast("int").alias("prediction")))


def answer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quality class: test rows, correct predictions and the class name."""
    pred = tree_fit_predict(spark, data_dir)
    per_class = pred.groupBy(F.col("label").alias("quality")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("correct"))
    levels = table(spark, data_dir, "quality_levels").select("quality", "name")
    return (levels.join(per_class, "quality", "left")
            .select(F.col("quality").cast("int"), "name",
                    F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                    F.coalesce("correct", F.lit(0)).cast("long").alias("correct")))


def answer_quality_tree_job(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """From raw labelled lines: parse (quarantining bad lines), split,
    train, predict, write ``(label,prediction)`` lines, write a preview, the
    error rate and the rules, and save the model."""
    folder = work_dir or new_work_dir(spark, "answer-tree-job")
    parsed = parse_labeled(table(spark, data_dir, "answer_lines"))
    parsed.quarantine.write.parquet(f"{folder}/quarantine")
    examples = c.split_train_test(parsed.rows, "id").cache()
    model = c.fit_tree(examples.where("is_train"), "features")
    pred = c.predict(model, examples.where(~F.col("is_train")), "features") \
        .select("id", "label", "prediction")
    (pred.select(F.concat(F.lit("("), F.col("label").cast("string"), F.lit(","),
                          F.col("prediction").cast("string"), F.lit(")")).alias("line"))
     .write.text(f"{folder}/predictions"))
    write_small_text(spark, f"{folder}/preview.txt",
                     "".join(f"{row.id}\t{row.label}\t{row.prediction}\n" for row in pred.orderBy("id").limit(15).collect()))
    err = c.error_rate(pred).first()
    info = c.describe_tree(model, [f"f{i + 1}" for i in range(5)])
    write_scalar(spark, {"test_rows": err["test_rows"], "misclassified": err["misclassified"],
                         "error_rate": err["error_rate"]}, f"{folder}/error")
    write_scalar(spark, {"rules": info["rules"].replace("\n", " | ")}, f"{folder}/rules")
    c.save_tree(model, f"{folder}/model")
    return pred


def answer_author_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer with its author's followers, follows and earlier answers at that time."""
    answers = table(spark, data_dir, "answer_stats").select("answer_id", "answerer_id", "posted_at")
    return author_history(answers.dropDuplicates(["answer_id"]), follows(spark, data_dir))


def answer_tree_tuning_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Error rates of trees of several depths, and the test error of the best one.

    Each depth is judged on the training examples by five-fold cross-validation;
    the tree of the best depth is trained on all of them and saved to a folder.
    """
    examples = _split(spark, data_dir).withColumn("fold", md5_bucket("answer_id", buckets=5)).persist()
    train, test = examples.where("is_train"), examples.where("not is_train")
    tuned = c.cross_validate(train, FEATURES, depths=[1, 3, 5, 7, 9], folds=5)
    if all(rate is None for _, _, rate in tuned):  # nothing to learn from
        best, test_error = None, None
    else:
        best = min((rate, depth) for depth, _, rate in tuned if rate is not None)[1]
        model = c.fit_tree(train, FEATURES, max_depth=best)
        c.save_tree(model, model_dir or new_work_dir(spark, "tuned-answer-tree"))
        test_error = c.error_rate(c.predict(model, test, FEATURES)).first()["error_rate"]
    examples.unpersist()
    return spark.createDataFrame(
        [(depth, rows, rate, depth == best, test_error if depth == best else None) for depth, rows, rate in tuned],
        "max_depth int, validated bigint, error_rate double, chosen boolean, test_error double")


def answer_tree_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year but the first, the error rate of a tree trained on the answers of all earlier years."""
    examples = c.answer_examples(table(spark, data_dir, "answer_stats"), also=("posted_at",))
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / 86_400_000_000).cast("int"))  # in UTC
    examples = examples.withColumn("year", F.year(day)).persist()
    counts = sorted(map(tuple, examples.groupBy("year").count().collect()))
    trained, rows = 0, []
    for year, tested in counts:
        if trained:
            model = c.fit_tree(examples.where(F.col("year") < year), FEATURES)
            result = c.error_rate(c.predict(model, examples.where(F.col("year") == year), FEATURES)).first()
            rows.append((year, trained, tested, result["error_rate"]))
        trained += tested
    examples.unpersist()
    return spark.createDataFrame(rows, "year int, trained bigint, tested bigint, error_rate double")
