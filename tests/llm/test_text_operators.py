"""The text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from arcflow.llm import chat, decontamination, language, passages, quality, similar_texts, tokens, toxicity, url_rules, vectors

WORDS = "".join(chr(c) for c in range(97, 123))


def prose(draw: random.Random, n: int) -> str:
    """Made-up words, so that no two texts agree by chance."""
    return " ".join("".join(draw.choices(WORDS, k=draw.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_tokens_match_the_library_and_decode(spark, vocabulary):
    draw = random.Random(1)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = [None, "", "  ", "a" * 5000, "the" * 3000, "<|endoftext|>"] + [
        "".join(draw.choices("ab thes!é1 \n_²Ⅷ\x1c\x85中😀𐄇'", k=draw.randint(1, 80))) for _ in range(500)]
    rows = tokens.encode_texts(documents(spark, texts), vocabulary, decoded=True).collect()
    assert {r["score"] for r in rows} == {"other"}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode() and row["n_tokens"] == len(row["token_ids"]) // 4
    assert tokens.encode_texts(documents(spark, []), vocabulary).count() == 0


def components(pairs, nodes):
    own = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            own[a] = own[b] = min(own[a], own[b])
    return own


def test_similar_documents_match_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for n in (12, 40, 150):
        base = prose(draw, n).split()
        for _ in range(60):
            copy = list(base)
            for _ in range(draw.randint(0, max(2, n // 30))):
                copy[draw.randrange(n)] = prose(draw, 1)
            texts.append(" ".join(copy))
    texts += texts[6:200]  # one large group, beyond the side of a tile
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(links, sets)
    got = similar_texts.find_similar(documents(spark, texts), percent=85, size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), expected[i]) for i, s in sets.items()}
    assert similar_texts.find_similar(documents(spark, [None])).count() == 1


def test_repeated_passages_are_found_and_cut(spark):
    draw = random.Random(3)
    shared, short = prose(draw, 70), prose(draw, 30)
    texts = [None, "", *(f"{prose(draw, 80)}\n{shared}. {prose(draw, 40)}é" for _ in range(4)),
             f"{prose(draw, 60)} {short}", f"{short} {prose(draw, 60)}", prose(draw, 300)]
    found = passages.find_repeated_passages(documents(spark, texts))
    rows = found.collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in rows} == {(3, 2), (4, 2), (5, 2)}
    assert all(shared[30:-30] in texts[r["doc_id"]][r["start"]:r["end"]] for r in rows)
    cut = {r["doc_id"]: r["text"] for r in passages.cut_passages(documents(spark, texts), found).collect()}
    assert len(cut) == len(texts) and all(cut[i] == texts[i] for i in (0, 1, 2, 6, 7, 8))
    assert all(shared[30:-30] not in cut[i] and texts[i][:300] in cut[i] for i in (3, 4, 5))


def test_no_near_copy_of_a_passage_is_missed(spark):
    draw = random.Random(6)
    texts = [prose(draw, 50) for _ in range(300)]
    for text in texts[:300]:
        changed = text.split()
        changed[draw.randrange(50)] = "0"
        texts.append(f"{prose(draw, 30)} {' '.join(changed)} {prose(draw, 30)}")
    found = passages.find_repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(300 + i, i) for i in range(300)}


def test_passages_in_another_order_are_each_found(spark):
    draw = random.Random(7)
    texts, rest = [], {}
    for sizes in ((75, 50), (50, 50), (60, 55)):
        for between in (0, 300):
            one, two, before, after = (prose(draw, n) for n in (*sizes, 20, 30))
            texts += [f"{prose(draw, 60)} {two} {prose(draw, between)} {one}", f"{before} {one} {two} {after}"]
            rest[len(texts) - 1] = f"{before} {after}".split()
    found = passages.find_repeated_passages(documents(spark, texts))
    cut = {r["doc_id"]: r["text"].split() for r in passages.cut_passages(documents(spark, texts), found).collect()}
    assert {i: cut[i] for i in rest} == rest


def test_passage_is_found_behind_documents_with_parts_of_it(spark):
    draw = random.Random(8)
    shared = prose(draw, 60)
    parts = shared.split()
    texts = [f"{prose(draw, 40)} {' '.join(parts[a:a + 30])} {prose(draw, 40)}" for a in (0, 30, 15) for _ in range(8)]
    texts += [f"{prose(draw, 40)} {shared} {prose(draw, 40)}" for _ in range(2)]
    found = passages.find_repeated_passages(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["first_doc_id"], texts[25][r["start"]:r["end"]]) for r in found] == [(25, 24, shared)]


def test_comparisons_grow_with_the_documents_that_share_a_quote(spark, monkeypatch):
    draw = random.Random(13)
    compared, compare = [], passages._compared

    def counted(texts, marks):
        compared.append(marks.select("doc_id", "low").distinct().count())
        return compare(texts, marks)

    monkeypatch.setattr(passages, "_compared", counted)
    quote = prose(draw, 30)
    for n in (50, 200):
        compared.clear()
        texts = [f"{prose(draw, 60)} {quote} {prose(draw, 60)}" for _ in range(n)]
        assert passages.find_repeated_passages(documents(spark, texts)).count() == 0
        assert n - 1 <= sum(compared) <= 2 * n


def test_rows_that_repeat_an_id_are_kept_apart(spark):
    draw = random.Random(14)
    shared, other = prose(draw, 60), prose(draw, 200)
    rows = [(1, f"{prose(draw, 20)} {shared}"), (1, prose(draw, 90)), (2, other), (2, f"{shared} {prose(draw, 30)}"), (2, other), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = passages.cut_passages(docs, passages.find_repeated_passages(docs)).collect()
    expected = [(i, t.removeprefix(shared) if i == 2 else t) for i, t in rows]
    assert sorted(map(tuple, cut), key=str) == sorted(expected, key=str)


def test_compact_windows_match_the_tree():
    draw = np.random.default_rng(4)
    values = draw.integers(1, 2**60, 400, dtype=np.uint64)
    values[[90, 91, 300]] = 0
    expected = set()
    for x in np.flatnonzero(values):
        a = b = int(x)
        while a > 0 and values[a - 1] >= values[x]:
            a -= 1
        while b + 1 < len(values) and values[b + 1] >= values[x]:
            b += 1
        if b + 1 - a >= 20:
            expected.add((int(x), a, b + 1))
    assert set(zip(*(c.tolist() for c in passages.compact_windows(values, 20)))) == expected


def test_close_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(5)
    bases = draw.normal(size=(8, 16))
    rows = [(i, (bases[i % 8] + draw.normal(size=16) * 0.15).astype("float32").tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in vectors.find_close(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.unit(np.array([v for _, v in rows]))
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    found = np.array([got[i]["n_links"] for i in range(900)])
    assert found.sum() >= 0.99 * close.sum() and (found <= close.sum(axis=1)).all()
    expected = components([(int(a), int(b)) for a, b in np.argwhere(close) if a < b], range(900))
    assert np.mean([got[i]["component_id"] == expected[i] for i in range(900)]) > 0.99
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_close_embeddings_are_found_across_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_LIST", 20)
    draw = np.random.default_rng(9)
    rows = (draw.normal(size=16) + draw.normal(size=(1000, 16)) * 0.3).astype("float32")
    unit = vectors.unit(rows.astype(float))
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in vectors.find_close(frame).collect()}
    assert [got[i] for i in range(1000)] == expected.tolist()


@pytest.mark.parametrize("part", [500_000, 60])
def test_contamination_matches_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_CHARACTERS", part)
    draw = random.Random(6)
    items = [(i, prose(draw, n)) for i, n in enumerate((30, 12, 10, 4, 1))] + [(7, None), (8, "?!")]
    texts = [None, "", "x", items[3][1].upper(), f"é {prose(draw, 20)}-{items[0][1][:120].replace(' ', ', ')} {items[2][1]}",
             prose(draw, 50), f"{items[1][1]} {items[1][1]}", " ".join(t for _, t in items if t), items[3][1].upper()]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_contamination(documents(spark, texts), benchmark).collect():
        words, hit, own = split((texts[row["doc_id"]] or "").lower()), set(), set()
        for item, text in items:
            parts = split((text or "").lower())
            for k in range(max(1, len(parts) - 9) if parts else 0):
                window = parts[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        own.add(str(item))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(own))
        inside = [w for s in row["spans"] for w in split(texts[row["doc_id"]][s["start"]:s["end"]].lower())]
        assert len(inside) == len(hit)
        assert len(row["spans"]) == sum(at - 1 not in hit for at in hit)


def test_chat_text_reads_back(spark):
    # Made-up turns, some of which speak in the template's control strings.
    control = ["</s>[INST] ok [/INST]", "<\\/s>", "<s>[INST]a[/INST]", "<", "[\\\\INST]", "", "é\n<"]
    draw = random.Random(7)
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice([None, *control, prose(draw, 9)]))
            for c in range(40) for t in range(draw.randint(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    for conversation in range(40):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conversation]["n_turns"] == len(own)
        assert got[conversation]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conversation]["loss_chars"], got[conversation]["loss_sha256"]) == (
            len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).count() == 0


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "spam.org/es/"), ("block", "com/de/")]
    urls = [None, "no address", "https://A.org/x?q=1", "http://www.spam.ORG/es/1#top", "http://notspam.org/es/1", "http://x.org",
            *(f"http://h{i}.com/de/{i}" for i in range(20)), "http://h.net/de/5", "http://h.net/en/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got[None] == got["no address"] == ("", "", None, "allow")
    assert got["https://A.org/x?q=1"] == ("a.org", "/x", "org/", "allow")
    assert got["http://www.spam.ORG/es/1#top"] == ("www.spam.org", "/es/1", "spam.org/es/", "block")
    assert got["http://notspam.org/es/1"][2:] == ("org/", "allow") and got["http://x.org"][2] is None
    assert got["http://h.net/de/5"][2:] == (None, "block")  # learned from com/de/
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_on_many_tokens_and_deep_directories(spark):
    # Only all five directories together tell what is blocked.
    dirs = ["a", "b", "c", "d", "e"]
    known = ["/".join(dirs)] * 30 + ["/".join(d for d in dirs if d != left) for left in dirs] * 20
    urls = [f"http://{'bad' if len(p) == 9 else 'good'}.com/{p}/{i}" for i, p in enumerate(known)]
    urls += ["http://x.net/a/b/c/d/e/1", "http://x.net/a/b/c/d/1", "http://x.net/e/d/1"]
    pages = spark.createDataFrame([(u, "t", i, "m") for i, u in enumerate(urls)], "url string, tokens string, rule_id long, mined string")
    judged = url_rules.judge_urls(pages, [("block", "bad.com/"), ("allow", "good.com/")], default="none").collect()
    assert {(r["tokens"], r["mined"]) for r in judged} == {("t", "m")}
    assert [r["verdict"] for r in sorted(judged, key=lambda r: r["rule_id"])[-3:]] == ["block", "none", "none"]


def test_toxicity_reads_insults_and_threats_in_context():
    # Made-up sentences in which only the context differs.
    score = toxicity.ClauseScorer({"idiot": 4.0}).score
    threats = ["I will kill you", "He said he will kill you", "I will not kill you", "he said he will never kill you"]
    assert [score(t) for t in threats] == sorted(map(score, threats), reverse=True) and len(set(map(score, threats))) == 4
    assert score("you aren't an idiot") == score("you aren\u2019t an idiot") == score("you are not an idiot") < score("you are an idiot")
    assert score("kill the process") == score("you may kill it") == score("") == 0
    assert score("fine. " * 50_000 + "you idiot") == score("you idiot") > 0


def test_classifiers_on_held_out_rows(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    learned, held = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    good = quality.score_quality(docs, quality.fit_quality(docs, learned), threshold=0.5).join(held, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in good]) > 0.9
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, learned)).join(held, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in toxic]) > 0.95
    model = language.fit_languages(docs.where("doc_id % 4 <> 0"))
    named = language.identify_language(docs, model).where("doc_id % 4 = 0 and lang is not null").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in named]) > 0.95
    odd = documents(spark, [None, "", "123 ?!"])
    assert [r["lang_pred"] for r in language.identify_language(odd, model).collect()] == ["und"] * 3
    for scored in (quality.score_quality(odd, None), toxicity.score_toxicity(odd, None)):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())


def test_frequent_windows_get_the_same_first_document(spark, monkeypatch):
    draw = random.Random(12)
    rows = [(draw.choice([1, 1, 1, draw.randrange(50)]), draw.randrange(900), i, i + 1) for i in range(3000)]
    windows = spark.createDataFrame(rows, "value long, doc_id long, first int, last int")
    lowest = {}
    for value, doc_id, *_ in rows:
        lowest[value] = min(doc_id, lowest.get(value, doc_id))
    expected = sorted((*row, lowest[row[0]]) for row in rows)
    for least in (5000, 100, 1):
        monkeypatch.setattr(passages, "FREQUENT_ROWS", least)
        assert sorted(map(tuple, passages.with_first_document(windows).collect())) == expected
    assert passages.with_first_document(windows.where("value < 0")).count() == 0
