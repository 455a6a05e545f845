"""Lines that many documents repeat: menus, footers, licence notes.

Each line is compared by its key: the line without white space at both ends, with A-Z
as a-z.  Only hashes of the keys, 128 bits each, are shuffled to count documents; the
texts are cut in place at the positions found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from arcflow.llm.groups import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHITE = " \t\n\x0b\f\r"
#: Keys that hold more than this share of all repeated lines are looked up in a broadcast table.
#: There are fewer such keys than one over the share.
HOT_SHARE = 1e-4


def line_key(line: Column) -> Column:
    """What makes two lines the same."""
    bare = F.btrim(line, F.lit(_WHITE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _without(text: Column, cut: Column) -> Column:
    """``text`` without the lines at the ascending positions ``cut``: the runs between them, joined again."""
    def kept(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), cut, F.array(F.size(lines)))
        runs = F.transform(F.sequence(F.lit(1), F.size(cut) + 1), lambda i: F.slice(
            lines, F.element_at(ends, i) + 2, F.element_at(ends, i + 1) - F.element_at(ends, i) - 1))
        return F.array_join(F.flatten(runs), "\n")

    # The one-element array splits the text once, not once for each run.
    return F.element_at(F.transform(F.array(F.split(text, "\n")), kept), 1)


def drop_repeated_lines(documents: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``documents`` without the lines that ``least_documents`` or more of them hold.

    Only lines with a key of ``least_chars`` characters or more are dropped, and the
    document with the largest ``doc_id`` keeps them.  Adds ``n_lines``, the lines before,
    and ``n_dropped``; input columns of these names are replaced, all others pass
    unchanged.  A null or empty text is one empty line and stays as it is.  Rows that
    repeat a ``doc_id`` count as one document, and each loses its own lines.  Rows
    without ``doc_id`` are not counted and keep all lines.
    """
    of_key = ["key_1", "key_2"]
    # Rows that share a doc_id are told apart by their texts.
    version = F.xxhash64("text")
    lines = written(
        documents.where("doc_id is not null")
        .select("doc_id", version.alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.char_length("line") >= least_chars).withColumn("line", line_key(F.col("line")))
        .where(F.char_length("line") >= least_chars)
        .select("doc_id", "version", "at", F.xxhash64("line").alias("key_1"), F.xxhash64(F.lit(1), "line").alias("key_2")),
        "long-lines")
    repeated = written(
        lines.select(*of_key, "doc_id").distinct().groupBy(*of_key)
        .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")).where(F.col("n_documents") >= least_documents),
        "repeated-lines")
    many = (repeated.agg(F.sum("n_documents")).first()[0] or 0) * HOT_SHARE
    hot = repeated.where(F.col("n_documents") > many).select(*of_key, "keeper")
    rest = repeated.where(F.col("n_documents") <= many).select(*of_key, F.col("keeper").alias("other_keeper"))
    looked_up = lines.join(F.broadcast(hot), of_key, "left")
    found = (looked_up.where("keeper is not null").select("doc_id", "version", "at", "keeper")
             .unionAll(looked_up.where("keeper is null").join(rest, of_key).select("doc_id", "version", "at", "other_keeper")))
    cuts = (found.where("doc_id <> keeper").groupBy("doc_id", "version")
            .agg(F.array_sort(F.collect_set("at")).alias("cut")))

    passed = [f"`{c}`" for c in documents.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    whole = documents.select(F.struct(*passed).alias("passed"), "doc_id", "text", version.alias("version"))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("cut")))
    columns = [text.alias(c) if c.lower() == "text" else F.col("passed")[c].alias(c)
               for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    return whole.join(cuts, ["doc_id", "version"], "left").select(
        *columns, F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"))
