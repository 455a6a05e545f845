"""Text writers for counts, paths and rank state.

Each writer produces a folder of part files.  Line formats:

* ``tsv``:   ``id<TAB>value``, each file sorted by the id as text
* ``tuple``: ``(id,value)``
* ``csv``:   ``id,value`` with no header and no quoting
* rank state: ``page score link1 link2 ...``; a dangling page ends in a blank
* edges: ``follower,followee``; labelled examples: ``id,label,f1 f2 ...``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STYLES = ("tsv", "tuple", "csv")

#: Length-two paths in one stored file at most.
PATHS_PER_FILE = 10_000_000


def format_rows(df: DataFrame, key: str, value: str, style: str = "tsv") -> DataFrame:
    """One ``line`` per row in the given style, plus the key as text."""
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    k = F.col(key).cast("string")
    v = F.col(value).cast("string")
    if style == "tsv":
        line = F.concat(k, F.lit("\t"), v)
    elif style == "tuple":
        line = F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))
    else:
        line = F.concat(k, F.lit(","), v)
    return df.select(k.alias("_key"), line.alias("line"))


def write_rows(df: DataFrame, path: str, key: str, value: str, style: str = "tsv",
               sort_by_key_text: bool | None = None) -> None:
    """Write ``key``/``value`` rows as text lines in ``style``.

    For ``tsv`` (by default) each part file is sorted by the key's text, so
    ``12852`` precedes ``22``; sorting happens within partitions and needs no
    extra shuffle.
    """
    lines = format_rows(df, key, value, style)
    if sort_by_key_text is None:
        sort_by_key_text = style == "tsv"
    if sort_by_key_text:
        lines = lines.sortWithinPartitions(F.col("_key").cast("binary"))
    lines.select("line").write.mode("errorifexists").text(path)


def write_rank_state(state: DataFrame, path: str, id_col: str = "id",
                     score_col: str = "score", links_col: str = "links") -> None:
    """Write ``page score links`` lines; a page without links ends in a blank.

    Scores are written with Java's shortest round-trip double format, so
    reading the line back gives the same double.
    """
    line = F.concat(F.col(id_col).cast("string"), F.lit(" "),
                    F.col(score_col).cast("string"), F.lit(" "),
                    F.array_join(F.transform(links_col, lambda x: x.cast("string")), " "))
    state.select(line.alias("line")).write.mode("errorifexists").text(path)


def write_paths(paths: DataFrame, path: str) -> None:
    """Write ``src,mid,dst`` headerless CSV lines with quoting off.

    Paths far outnumber the links and repeat their ids, so the files are compressed.
    A compressed file is read by one task, so none holds more than :data:`PATHS_PER_FILE`.
    """
    (paths.select("src", "mid", "dst").write.mode("errorifexists")
     .option("compression", "gzip").option("maxRecordsPerFile", PATHS_PER_FILE)
     .option("header", "false").option("quote", "\u0000").option("escape", "\u0000")
     .option("quoteAll", "false").option("escapeQuotes", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_edges(edges: DataFrame, path: str, src: str = "src", dst: str = "dst") -> None:
    """Write one ``follower,followee`` line per edge row, repeats kept."""
    line = F.concat(F.col(src).cast("string"), F.lit(","), F.col(dst).cast("string"))
    edges.select(line.alias("line")).write.mode("errorifexists").text(path)


def write_labeled(examples: DataFrame, path: str) -> None:
    """Write ``id,label,f1 f2 ...`` lines from ``(id, label, features)``.

    Numbers use Java's shortest round-trip double format, so reading the
    lines back gives the same label and features.
    """
    line = F.concat(F.col("id").cast("string"), F.lit(","), F.col("label").cast("string"),
                    F.lit(","), F.array_join(F.transform("features", lambda x: x.cast("string")), " "))
    examples.select(line.alias("line")).write.mode("errorifexists").text(path)


def write_scalar(spark: SparkSession, values: dict[str, object], path: str) -> None:
    """Write named scalars as ``name<TAB>value`` lines in one file."""
    rows = [(k, str(v)) for k, v in values.items()]
    (spark.createDataFrame(rows, "name string, value string").coalesce(1)
     .select(F.concat_ws("\t", "name", "value").alias("line"))
     .write.mode("errorifexists").text(path))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a report or a carried scalar) through the
    Hadoop file system of ``path``, without running a Spark job."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written text folder back as one ``line`` per row."""
    return spark.read.text(path).select(F.col("value").alias("line"))


#: Line shape of each style, splitting at the last separator (the value is a
#: number, the key may contain the separator).
_ROW_PATTERNS = {"tsv": r"^(.*)\t([^\t]*)$", "tuple": r"^\((.*),([^,]*)\)$",
                 "csv": r"^(.*),([^,]*)$"}


def read_rows(spark: SparkSession, path: str, key: str, value: str,
              style: str = "tsv") -> DataFrame:
    """Read lines written by :func:`write_rows` back as text ``key`` and
    ``value`` columns."""
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    pattern = _ROW_PATTERNS[style]
    lines = read_text_lines(spark, path)
    return lines.select(F.regexp_extract("line", pattern, 1).alias(key),
                        F.regexp_extract("line", pattern, 2).alias(value))
