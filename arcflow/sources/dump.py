"""Readers and parsers for exported follower files.

An export is text with one ``follower,followee`` pair per line, or several
pairs per line separated by white space.  Parsers take a DataFrame of lines
(``line_id``, ``line`` and optionally ``file``, ``line_no``) and return typed
rows plus a quarantine of the input they could not use, each row carrying the
``line_id`` it came from.  Ids stay exact text: case, blanks, leading zeros
and non-ASCII digits are kept, so ``0123`` and ``123`` are different ids.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.text import (
    drop_trailing_cr,
    drop_trailing_empty_fields,
    field,
    is_blank,
    split_fields,
    whitespace_tokens,
)

#: An id that can be read as a decimal integer for an id cap.
INTEGER_ID_PATTERN = r"^[+-]?[0-9]+\z"


class Parsed(NamedTuple):
    """Rows a parser could use, and the quarantined rest with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file, line)``.

    ``line_id`` is unique and increases with the position inside each file
    split; it identifies quarantined lines.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("file"),
                    F.col("value").alias("line")))


def read_edges(spark: SparkSession, path: str, multi: bool = False) -> Parsed:
    """Read exported edge files at ``path`` into text edges and a quarantine:
    one pair per line, or with ``multi`` several blank-separated pairs."""
    lines = read_lines(spark, path)
    return multi_pair_edges(lines) if multi else single_pair_edges(lines)


def csv_fields(lines: DataFrame, columns: int = 3) -> DataFrame:
    """Read lines as headerless CSV with string columns ``_c0 .. _c<n-1>``.

    Empty and white-space-only lines are skipped and one trailing CR is
    dropped.  Every comma separates: there is no quoting, trimming or type
    inference.  Missing fields are null and an empty field is ``""``; fields
    beyond ``columns`` are dropped.
    """
    fields = split_fields(drop_trailing_cr("line"))
    return (lines.where(~is_blank("line"))
            .select("line_id", *[field(fields, i).alias(f"_c{i}") for i in range(columns)]))


def single_pair_edges(lines: DataFrame) -> Parsed:
    """One ``src,dst`` pair per line.

    Blank lines are skipped.  After dropping one trailing CR the line is split
    at commas (empty fields kept, no trimming); field 0 is ``src`` and field 1
    is ``dst``, later fields are ignored.  A line with fewer than two fields
    goes to the quarantine as ``missing_field``, one with an empty ``src`` or
    ``dst`` as ``empty_id``.
    """
    fields = split_fields(drop_trailing_cr("line"))
    extra = [c for c in ("file", "line_no") if c in lines.columns]
    parsed = (lines.where(~is_blank("line"))
              .select("line_id", *extra, "line",
                      field(fields, 0).alias("src"), field(fields, 1).alias("dst"),
                      F.size(fields).alias("_n")))
    reason = (F.when(F.col("_n") < 2, F.lit("missing_field"))
              .when((F.col("src") == "") | (F.col("dst") == ""), F.lit("empty_id")))
    tagged = parsed.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select("line_id", "src", "dst")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "line_id", *extra, "line", "reason")
    return Parsed(rows, quarantine)


def multi_pair_edges(lines: DataFrame) -> Parsed:
    """Several white-space-separated ``src,dst`` tokens per line.

    Lines are cut at runs of blank, tab, CR, LF and FF; empty tokens are
    ignored, so blank lines yield nothing.  Each token is split at commas:
    field 0 is ``src``, field 1 is ``dst``.  ``pos`` is the 1-based position of
    the token in its line.  Tokens with a missing or empty id are quarantined.
    """
    tokens = lines.select("line_id", F.posexplode(whitespace_tokens("line")).alias("pos", "token"))
    fields = split_fields("token")
    parsed = tokens.select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token",
                           field(fields, 0).alias("src"), field(fields, 1).alias("dst"))
    bad = F.col("src").isNull() | F.col("dst").isNull() | (F.col("src") == "") | (F.col("dst") == "")
    tagged = parsed.withColumn(
        "reason", F.when(F.col("dst").isNull(), F.lit("missing_field"))
        .when(bad, F.lit("empty_id")))
    rows = tagged.where(F.col("reason").isNull()).select("line_id", "pos", "src", "dst")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "pos", "token", "reason")
    return Parsed(rows, quarantine)


def followee_tokens(lines: DataFrame, multi: bool) -> Parsed:
    """The followee (field 1) of every line, or of every token of a line.

    Fields are those of Java's ``split``: trailing empty fields are dropped.
    A line (or token) without a non-empty field 1 is quarantined; nothing is
    trimmed, so ``a,b c,d`` read one-per-line has followee ``b c``.  With
    ``multi`` the line is first cut into tokens at white space and blank lines
    yield nothing; otherwise one trailing CR is dropped and blank lines are
    quarantined like any other line without a followee.
    """
    if multi:
        units = lines.select("line_id", F.explode(whitespace_tokens("line")).alias("unit"))
    else:
        units = lines.select("line_id", drop_trailing_cr("line").alias("unit"))
    dst = field(drop_trailing_empty_fields("unit"), 1)
    tagged = units.select("line_id", "unit", dst.alias("id"))
    good = F.col("id").isNotNull() & (F.col("id") != "")
    rows = tagged.where(good).select("line_id", "id")
    quarantine = (tagged.where(~good)
                  .select("line_id", F.col("unit").alias("text"),
                          F.lit("no_followee").alias("reason")))
    return Parsed(rows, quarantine)


def cap_text_ids(parsed: Parsed, max_id: int | None, inclusive: bool) -> Parsed:
    """Apply a numeric id cap to text edges.

    With no cap nothing changes.  Otherwise an edge is kept only if both ids
    read as decimal integers are ``< max_id`` (``<=`` when ``inclusive``);
    edges with a non-integer id are added to the quarantine as
    ``non_integer_id``.  Kept ids stay the original text (``007`` stays
    ``007``).
    """
    if max_id is None:
        return parsed
    edges = parsed.rows
    src_n = F.when(F.col("src").rlike(INTEGER_ID_PATTERN), F.expr("try_cast(src AS BIGINT)"))
    dst_n = F.when(F.col("dst").rlike(INTEGER_ID_PATTERN), F.expr("try_cast(dst AS BIGINT)"))
    numeric = edges.withColumn("_s", src_n).withColumn("_d", dst_n)
    ok = F.col("_s").isNotNull() & F.col("_d").isNotNull()
    cap = F.lit(int(max_id))
    within = (F.col("_s") <= cap) & (F.col("_d") <= cap) if inclusive else \
        (F.col("_s") < cap) & (F.col("_d") < cap)
    kept = numeric.where(ok & within).drop("_s", "_d")
    rejected = (numeric.where(~ok)
                .select("line_id", F.concat_ws(",", "src", "dst").alias("text"),
                        F.lit("non_integer_id").alias("reason")))
    quarantine = parsed.quarantine.select(
        "line_id", F.col(_text_col(parsed.quarantine)).alias("text"), "reason")
    return Parsed(kept, quarantine.unionByName(rejected))


def _text_col(df: DataFrame) -> str:
    for name in ("line", "token", "text", "unit"):
        if name in df.columns:
            return name
    raise ValueError("quarantine has no text column")
