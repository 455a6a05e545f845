"""URL filtering by mined association rules.

URLs with a known verdict are transactions of tokens (host parts, path parts,
query names).  FP-growth finds the token combinations that go with a verdict;
rules that pass the support and confidence limits are matched to the other URLs
through an inverted index from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from arcflow.llm.groups import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and its ``verdict`` to rows with ``host`` and ``path``; null where none fits.

    ``rules`` are pairs like ``("block", "example.org/es/")``.  A rule fits its host
    and all subdomains if the path starts with its own; the longest wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for outcome, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, outcome).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL with ``host`` and ``path``: host parts and suffixes, every
    directory, the file ending and query names.  File names are left out: they number pages."""
    labels = F.split(F.col("host"), r"\.")
    folders = F.split(F.regexp_extract("path", r"^(/.*)/.", 1), "/")
    ending = F.regexp_extract("path", r"\.([A-Za-z]{1,5})$", 1)
    names = F.regexp_extract_all(url, F.lit(r"[?&]([A-Za-z_]+)="), F.lit(1))
    tokens = F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
        F.transform(folders, lambda x: F.concat(F.lit("dir:"), x)),
        F.array(F.concat(F.lit("site:"), F.substring_index("host", ".", -2)), F.concat(F.lit("end:"), ending)),
        F.transform(F.coalesce(names, F.array().cast("array<string>")), lambda x: F.concat(F.lit("query:"), x)))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda x: ~x.endswith(":"))))


def mine_rules(known: DataFrame, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Rules from ``tokens`` to ``verdict``: ``rule_id, antecedent, verdict, confidence, support``.

    A rule is dropped if one on all but one of its tokens is at least as sure, as it
    then never decides a URL.
    """
    marked = known.select(F.array_append("tokens", F.concat(F.lit("verdict="), F.col("verdict"))).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(marked)
    rules = written(model.associationRules.where(F.element_at("consequent", 1).startswith("verdict="))
                    .select(F.array_sort("antecedent").alias("antecedent"),
                            F.substring(F.element_at("consequent", 1), len("verdict=") + 1, 100).alias("verdict"),
                            "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("antecedent").alias("part"), "verdict", F.col("confidence").alias("sure"))
    parts = F.transform("antecedent", lambda token: F.array_except("antecedent", F.array(token)))
    idle = (rules.select("antecedent", "verdict", "confidence", F.explode(parts).alias("part"))
            .join(shorter, ["part", "verdict"]).where("confidence <= sure").select("antecedent", "verdict"))
    return (rules.join(idle, ["antecedent", "verdict"], "left_anti")
            .select(F.xxhash64("antecedent", "verdict").alias("rule_id"), "antecedent", "verdict", "confidence", "support"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest verdict for each distinct array ``tokens``, where any rule matches."""
    index = rules.select(F.explode("antecedent").alias("token"), "rule_id", F.size("antecedent").alias("needed"),
                         F.col("verdict").alias("mined"), "confidence", "support")
    matched = (token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "rule_id", "needed", "mined", "confidence", "support").count()
               .where(F.col("count") == F.col("needed")))
    return matched.groupBy("tokens").agg(F.max_by("mined", F.struct("confidence", "support", "mined")).alias("mined"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow",
               support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    Written rules decide where one fits; the URLs they decide are what the mined
    rules are learned from, which decide the rest.  URLs that match no rule, null
    ones included, get ``default``.  Input columns of these names are replaced.
    """
    split = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = apply_rules(split, rules).withColumn("__tokens__", url_tokens(F.col("url")))
    tokens = F.col("__tokens__").alias("tokens")
    mined = mine_rules(judged.where(F.col("verdict").isNotNull()).select(tokens, "verdict"), support, confidence)
    open_sets = judged.where(F.col("verdict").isNull()).select(tokens).distinct()
    verdicts = match_rules(open_sets, mined).toDF("__tokens__", "__mined__")
    return (judged.join(verdicts, "__tokens__", "left")
            .withColumn("verdict", F.coalesce("verdict", "__mined__", F.lit(default))).drop("__tokens__", "__mined__"))
