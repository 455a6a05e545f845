"""Toxicity by a weighted finite-state pattern grammar.

Insulting words and stems are learned from labelled texts.  A clause that holds
one is read by a cascade of small transducers (negation, reported speech, target,
threat), each of which passes the words on and scales the weight of the insults
that stand in its context.  What is scored is thus a matched clause, not a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from heapq import heapify, heappop, heapreplace

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from arcflow.llm.batches import append_columns
from arcflow.llm.calibration import fit_logistic, labelled_sample, probability

#: Words that give a clause its context, in English, German, French and Spanish.
NEGATION = "not no never nicht kein keine nie pas jamais ni nunca".split()
REPORTED = "said says called wrote sagte schrieb nannte dit écrit dijo escribió".split()
TARGET = "you your he she they du dich ihr tu toi vous eres usted ustedes".split()
THREAT = "kill hurt destroy strangle töten umbringen tuer matar matarte".split()

#: A stem counts as insulting if this share of the texts that hold it is toxic,
#: and if so many toxic texts hold it.
PRECISION, SUPPORT = 0.995, 6
#: So many different preceding words make it certain.
CONTEXTS = 25
STEM_LENGTHS = range(3, 9)
#: Weight of a threat against a target, in the units of the insults' log odds.
THREAT_WEIGHT = 3.0

#: Bytes of lower-cased text: clause ends become ".", other separators blanks.
_CLAUSES = bytes(46 if chr(c) in ".!?;:\n" else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_SHORT_NOT = re.compile("n['\u2019]t\\b")


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, word class) to (next state, factor); other words change nothing.

    The factor scales the weight of the word that takes the arc.  A clause is read
    from its end if what decides on a word stands behind it.
    """
    arcs: dict[tuple[int, str], tuple[int, float]]
    from_end: bool = False

    def run(self, path: list[tuple[str, float]]) -> list[tuple[str, float]]:
        state, out, step = 0, [], -1 if self.from_end else 1
        for kind, weight in path[::step]:
            state, factor = self.arcs.get((state, kind), (state, 1.0))
            out.append((kind, weight * factor))
        return out[::step]


#: Negation reaches up to the next insult or threat, reported speech to the end of the
#: clause.  A threat counts only if its target follows.
GRAMMAR = (
    Transducer({(0, "negation"): (1, 1.0), (1, "insult"): (0, 0.6), (1, "threat"): (0, 0.3)}),
    Transducer({(0, "reported"): (1, 1.0), (1, "insult"): (1, 0.7), (1, "threat"): (1, 0.7)}),
    Transducer({(0, "target"): (1, 1.0), (1, "insult"): (1, 1.3)}),
    Transducer({(0, "threat"): (0, 0.0), (0, "target"): (1, 1.0), (1, "threat"): (0, THREAT_WEIGHT)}, from_end=True),
)


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]  # insulting stems, and whole words that end in "$", with their log odds
    weights: tuple[float, ...]


def _normal(text: str) -> str:
    """One character per byte, so that offsets are plain.  "n't" is read as "not"."""
    return "." + _SHORT_NOT.sub(" not", text.lower()).encode().translate(_CLAUSES).decode("latin-1") + "."


class ClauseScorer:
    """Sums the weights of the clauses of a text that the grammar matches."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.context = {_normal(word)[1:-1]: kind for kind, words in (
            ("negation", NEGATION), ("reported", REPORTED), ("target", TARGET), ("threat", THREAT)) for word in words}
        self.stems = {_normal(stem.rstrip("$"))[1:-1] + "$" * stem.endswith("$"): w for stem, w in stems.items()}
        self.longest = max(map(len, self.stems), default=0)
        self.triggers = ahocorasick.Automaton()
        for word in [*self.stems, *(w for w, kind in self.context.items() if kind == "threat")]:
            for before in " .":
                self.triggers.add_word(before + word.rstrip("$"), True)
        self.triggers.make_automaton()

    def _word(self, word: str) -> tuple[str, float]:
        weight = self.stems.get(word + "$", 0.0)
        for n in range(1, min(len(word), self.longest) + 1):
            weight = max(weight, self.stems.get(word[:n], 0.0))
        if weight:
            return "insult", weight
        kind = self.context.get(word, "other")
        return kind, float(kind == "threat")

    def clause(self, words: list[str]) -> float:
        path = [self._word(word) for word in words]
        for transducer in GRAMMAR:
            path = transducer.run(path)
        return sum(weight for _, weight in path)

    def score(self, text: str) -> float:
        normal, done, total = _normal(text), 0, 0.0
        for end, _ in self.triggers.iter(normal):
            if end > done:
                start, done = normal.rfind(".", 0, end) + 1, normal.find(".", end)
                total += self.clause(normal[start:done].split())
        return total


def _feature(totals: list[float]) -> np.ndarray:
    return np.log1p(np.array(totals, dtype=float))[:, None]


def _stems(text: str) -> dict[str, bytes]:
    """Stems and whole words of a text, each with a word that stands before it."""
    words = text.lower().encode().translate(_CLAUSES).replace(b".", b" ").split()
    return {stem: before for before, raw in zip([b"", *words[:-1]], words, strict=False) for w in [raw.decode()]
            for stem in [*(w[:n] for n in STEM_LENGTHS if n <= len(w)), w + "$"]}


def learn_stems(sample: list[tuple[str, int]]) -> dict[str, float]:
    """Stems that mark toxic texts, each with its log odds.

    Stems are tried by the number of toxic texts that none taken before explains,
    the longest of equals first.  One is taken if it explains enough of them, or if
    it stands after many different words; words that only come along with an
    insult, as in copies of one text, do neither.
    """
    texts = Counter(y for _, y in sample)
    share = texts[1] / max(texts[0], 1)  # as if there were as many toxic as other texts
    toxic: dict[str, dict[int, bytes]] = {}
    for i, (text, label) in enumerate(sample):
        if label:
            for stem, before in _stems(text).items():
                toxic.setdefault(stem, {})[i] = before
    toxic = {stem: own for stem, own in toxic.items() if len(own) >= SUPPORT}
    other = Counter(stem for text, label in sample if not label for stem in _stems(text).keys() & toxic.keys())
    toxic = {s: own for s, own in toxic.items() if len(own) >= PRECISION * (len(own) + other[s] * share)}
    gains = [(-len(own), -len(stem), stem) for stem, own in toxic.items()]
    heapify(gains)
    stems: dict[str, float] = {}
    explained: set[int] = set()
    while gains:
        _, length, stem = gains[0]
        gain = len(toxic[stem].keys() - explained)
        if (-gain, length, stem) != gains[0]:  # counted before others were taken
            heapreplace(gains, (-gain, length, stem))
            continue
        heappop(gains)
        if any(stem.startswith(taken) or taken.startswith(stem) for taken in stems):
            continue
        if gain >= SUPPORT / 2 or len(set(toxic[stem].values())) >= CONTEXTS:
            explained |= toxic[stem].keys()
            stems[stem] = math.log((len(toxic[stem]) + 0.5) / (other[stem] * share + 0.5))
    return stems


def train_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel | None:
    """Stems and the calibration of clause weights; None if a class is missing."""
    if len({y for _, y in sample}) < 2:
        return None
    stems = learn_stems(sample)
    scorer = ClauseScorer(stems)
    weights = fit_logistic(_feature([scorer.score(t) for t, _ in sample]), np.array([y for _, y in sample]))
    return ToxicityModel(stems, tuple(weights))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel | None:
    """Learn from at most about ``per_class`` texts of each class of ``labels.toxic``."""
    return train_toxicity(labelled_sample(documents, labels, "toxic", per_class))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.7,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored, however long, and each row on its own, so rows that repeat
    get the same score.  Null and empty texts get the score of a text without a match;
    without a model every score is 0.
    """
    def prepare():
        if model is None:
            return lambda texts: [[0.0] * len(texts), [int(threshold <= 0)] * len(texts)]
        scorer, weights = ClauseScorer(model.stems), np.array(model.weights)

        def compute(texts):
            scores = probability(weights, _feature([scorer.score(t.decode()) if t else 0.0 for t in texts]))
            return [scores.tolist(), (scores >= threshold).astype(int).tolist()]
        return compute

    return append_columns(documents, "text", keep, "score double, predicted int", prepare)
