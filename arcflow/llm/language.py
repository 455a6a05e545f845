"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams (one to three
letters, word boundaries included) in order of frequency.  A document's own most
frequent n-grams are compared with each profile by out-of-place distance: the
sum of the differences in rank, with a fixed penalty for absent n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from arcflow.llm.batches import append_columns

#: Ranks compared per document and kept per language.
TOP = 300
#: Letters that get a code of their own; the codes of three letters fit 30 bits.
ALPHABET = 1000


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    letters: np.ndarray  # code point -> code; 0 for no letter
    grams: np.ndarray  # sorted n-gram codes of all profiles
    ranks: np.ndarray  # per n-gram and language: its rank, or TOP if absent


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _letters(sample: list[str]) -> np.ndarray:
    """A code for each letter, the most frequent ones of the sample apart, all others 1."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=np.int32, count=0x110000)
    counts = np.zeros(0x110000, dtype=np.int64)
    for text in sample:
        np.add.at(counts, _code_points(text), 1)
    counts[table == 0] = 0
    common = np.argsort(-counts, kind="stable")[:ALPHABET]
    common = common[counts[common] > 0]
    table[common] = np.arange(2, len(common) + 2)
    return table


def _top_grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Codes of the ``TOP`` most frequent n-grams, most frequent first, ties by code."""
    codes = letters[_code_points(" " + text + " ")]
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]  # one boundary between words
    one = codes[codes > 0]
    if not len(one):
        return one
    two = codes[:-1] * 1024 + codes[1:]
    three = two[:-1] * 1024 + codes[2:]
    inner = codes[1:-1] > 0  # a boundary may stand at either end, not within
    grams, counts = np.unique(np.concatenate([one, two, three[inner]]), return_counts=True)
    if len(grams) > TOP:
        least = np.partition(counts, len(counts) - TOP)[len(counts) - TOP]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:TOP]


def train_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Profiles from pairs of text and language."""
    letters = _letters([text for text, _ in sample])
    languages = tuple(sorted({language for _, language in sample}))
    profiles = [_top_grams(" ".join(t for t, own in sample if own == language), letters)
                for language in languages]
    grams = np.unique(np.concatenate([np.zeros(0, dtype=np.int32), *profiles]))
    ranks = np.full((len(grams), len(languages)), TOP, dtype=np.int32)
    for k, profile in enumerate(profiles):
        ranks[np.searchsorted(grams, profile), k] = np.arange(len(profile))
    return LanguageModel(languages, letters, grams, ranks)


def fit_languages(documents: DataFrame, per_language: int = 400, longest: int = 200_000) -> LanguageModel:
    """Learn from at most about ``per_language`` documents of each non-null ``lang``."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    unit = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("profile")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, per_language / count)).otherwise(share)
    rows = known.where((unit < share) & (F.length("text") <= longest)).select("doc_id", "text", "lang").collect()
    return train_languages([(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))])


def _distances(text: str, model: LanguageModel) -> np.ndarray | None:
    """Mean out-of-place distance to each language, 0 to 1; None without letters."""
    own = _top_grams(text, model.letters)
    if not len(own):
        return None
    at = np.searchsorted(model.grams, own)
    at[at == len(model.grams)] = 0
    known = model.grams[at] == own
    place = np.arange(len(own))[:, None]
    apart = np.where(known[:, None], np.abs(model.ranks[at] - place), TOP)
    apart[model.ranks[at] == TOP] = TOP
    return apart.mean(axis=0) / TOP


def identify_language(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1 less the distance to that language).

    Texts that are null or hold no letter get ``und`` with score 0, as does every
    text if the model knows no language.  Of equally near languages the first by
    name wins.
    """
    def prepare():
        def compute(texts):
            found, scores = [], []
            for text in texts:
                apart = _distances(text.decode(), model) if text and model.languages else None
                best = None if apart is None else int(apart.argmin())
                found.append("und" if best is None else model.languages[best])
                scores.append(0.0 if best is None else float(1 - apart[best]))
            return [found, scores]
        return compute

    return append_columns(documents, "text", keep, "lang_pred string, score double", prepare)
