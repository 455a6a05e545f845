"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from arcflow.llm.phrases import PhraseTrie, mine_phrases


def plain(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    frequent = {key: n for key, n in counts.items() if n >= least}
    found = []
    for (lang, phrase), a in frequent.items():
        if len(phrase) == 1 or any(
                own == lang and n >= a and len(longer) > len(phrase)
                and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                for (own, longer), n in frequent.items()):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang]))
    found.sort()
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, n in found:
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def test_collocations_match_a_plain_count(spark):
    draw = random.Random(5)
    vocabulary = ["new", "York", "the", "The", "ÉTÉ", "été", "of", "\x1cx", "中", "in", "a", "'s"]
    rows = [(None, None), ("de", ""), ("fr", "..,"), ("en", "new york " * 3000)]
    for _ in range(400):
        text = "".join(draw.choice([*vocabulary, "new York city hall"]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", " \n", ","])
                       for _ in range(draw.randint(1, 40)))
        rows.append((draw.choice(["en", "de", None, "und"]), text))
    rows += rows[-50:]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int")
    for least, longest, top in ((20, 5, 15), (60, 3, 1000)):
        found = mine_phrases(frame, least, longest, top).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in found] == plain(rows, least, longest, top)
        assert len({r["lang"] for r in found}) == 3
    assert mine_phrases(frame.limit(0)).count() == 0


def test_a_trie_that_bursts_and_spills_loses_nothing():
    draw = random.Random(6)
    trie, expected, spilled = PhraseTrie(burst=4, most=50), Counter(), Counter()
    runs = []
    for _ in range(3000):
        key = draw.choice(["en", "de"]), " ".join(draw.choices("abcde", k=draw.randint(1, 4))).encode()
        expected[key] += 2
        trie.add(*key, 2)
        if trie.size > trie.most:
            runs += trie.spill(trie.most // 2)
            assert trie.size <= trie.most // 2
    for lang, run in [*runs, *trie.spill()]:
        assert run == sorted(run) and len({phrase.split()[0] for phrase, _ in run}) == 1
        for phrase, n in run:
            spilled[lang, phrase] += n
    assert spilled == expected and trie.size == 0
