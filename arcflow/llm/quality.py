"""Text quality from compression: which of two dictionaries explains a text better.

One zstandard dictionary is trained on good texts and one on bad texts.  A text
is compressed with each; the normalised difference of the two sizes, together
with the compression ratio (repetition), is calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from arcflow.llm.batches import append_columns
from arcflow.llm.calibration import fit_logistic, labelled_sample, probability

#: Texts are compressed in blocks of this many bytes, so that a long text is
#: judged by the dictionaries throughout, not by its own earlier parts.
BLOCK = 4096
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def _features(texts: list[bytes | None], good: zstandard.ZstdCompressor,
              bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: normalised size difference, positive if good text explains it better; ratio."""
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        if text:
            blocks = _blocks(text)
            by_good = sum(len(good.compress(b)) for b in blocks)
            by_bad = sum(len(bad.compress(b)) for b in blocks)
            out[i] = 10 * (by_bad - by_good) / (by_bad + by_good), min(by_good, by_bad) / len(text)
    return out


def train_quality(sample: list[tuple[str, int]]) -> QualityModel | None:
    """Dictionaries from one half of the labelled texts, calibration from the other.

    Returns None if either class has too few texts to learn from.
    """
    texts = [(t.encode(), y) for t, y in sample if t]
    halves = texts[::2], texts[1::2]
    dictionaries = []
    for value in (1, 0):
        blocks = [b for t, y in halves[0] if y == value for b in _blocks(t)]
        if len(blocks) < 16 or not any(y == value for _, y in halves[1]):
            return None
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
        except zstandard.ZstdError:  # too little text for a trained dictionary: use the text itself
            trained = b"".join(blocks)[-DICTIONARY_BYTES:]
        dictionaries.append(trained)
    good, bad = dictionaries
    weights = fit_logistic(_features([t for t, _ in halves[1]], _compressor(good), _compressor(bad)),
                           np.array([y for _, y in halves[1]]))
    return QualityModel(good, bad, tuple(weights))


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel | None:
    """Learn from at most about ``per_class`` texts of each class of ``labels.quality``."""
    return train_quality(labelled_sample(documents, labels, "quality", per_class))


def score_quality(documents: DataFrame, model: QualityModel | None, threshold: float = 0.3,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored.  Null and empty texts get the score of a text that
    neither dictionary explains and that does not compress; without a model
    every score is 0.5.
    """
    def prepare():
        if model is None:
            return lambda texts: [[0.5] * len(texts), [int(0.5 >= threshold)] * len(texts)]
        good, bad, weights = _compressor(model.good), _compressor(model.bad), np.array(model.weights)

        def compute(texts):
            scores = probability(weights, _features(texts, good, bad))
            return [scores.tolist(), (scores >= threshold).astype(int).tolist()]
        return compute

    return append_columns(documents, "text", keep, "score double, predicted int", prepare)
