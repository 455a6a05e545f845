"""Passages that repeat across documents, found by compact windows over min-hashes.

For each of three hash functions a Cartesian tree over a text's shingles tells for every
subsequence which shingle has the lowest value.  Where the windows of all three trees
overlap, the three lowest shingles are the signature of the subsequences inside.  Two
passages that are similar enough have a run of consecutive words in common, and thus a
signature.

Each document is compared word for word with the first one that has the same signature.
Where the two part, the next shingle is a new mark: documents that part from the first one
in the same way may have a passage in common that the first one lacks, so they are compared
with each other.  Documents that only share a short quote part in different ways and are
done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arcflow.llm.groups import map_groups, written
from arcflow.llm.shingles import mix, shingles, words

#: Words of the shortest passage, words per shingle, and the least similarity.
PASSAGE, SHINGLE, SIMILARITY = 50, 5, 0.8
#: Shingles in the subsequences that have a signature.  Of the 46 shingles of a passage, 41 must
#: be shared.  That leaves room for one changed word, so 21 in a row are shared at least.
RUN = 21
#: Values are frequent from this many rows on, or from this share of all rows on if that is
#: more; fewer values than one over the share can be.
FREQUENT_ROWS, FREQUENT_VALUES = 10_000, 10_000
#: Parts that the rows of a frequent value are dealt to.
PARTS = 200
#: Documents that are compared with the same first one in one go.
PARTNERS = 64
#: One document in so many is read to see which values are frequent.
SHOWN = 16
#: Shingles of texts that are treated together.
TOGETHER = 250_000

SPAN = PASSAGE - SHINGLE + 1
_SEEDS = (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0x5851F42D4C957F2D)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def compact_windows(values: np.ndarray, width: int, reach: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian tree of ``values`` that span ``width`` or more: position, first, last + 1.

    Values of 0 are borders that no window crosses.  Windows are followed at least
    ``reach`` values to each side, or to their ends.
    """
    if len(values) < width:
        return (np.zeros(0, dtype=np.int64),) * 3
    lowest = _sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, dtype=values.dtype)
    at = np.flatnonzero((_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == values) & (values > 0))
    own, first, last = values[at], at.copy(), at + 1
    tables = [values]
    while 2 << len(tables) - 1 <= min(len(values), reach or len(values)):
        step = 1 << len(tables) - 1
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    for level in range(len(tables) - 1, -1, -1):
        step, table = 1 << level, tables[level]
        left = first - step
        first = np.where((left >= 0) & (table[np.maximum(left, 0)] >= own), left, first)
        fits = last + step <= len(values)
        last = np.where(fits & (table[np.where(fits, last, 0)] >= own), last + step, last)
    return at, first, last


def signatures(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, position of the first of its three shingles, and how far the last lies behind.

    There is one for every stretch of ``values`` in which the same three shingles are the
    lowest of each subsequence of ``RUN`` shingles.
    """
    trees = []
    for seed in _SEEDS:
        own = np.where(values > 0, mix(values ^ np.uint64(seed)) | np.uint64(1), np.uint64(0))
        at, first, last = compact_windows(own, RUN, RUN)
        # The subsequences with this lowest shingle start from the one number to the other.
        trees.append((at, np.maximum(first, at - RUN + 1), np.minimum(at, last - RUN)))
    starts = np.unique(np.concatenate([first for _, first, _ in trees]))
    lowest, inside = [], np.ones(len(starts), dtype=bool)
    for at, first, last in trees:
        node = np.searchsorted(first, starts, side="right") - 1
        inside &= (node >= 0) & (starts <= last[node])
        lowest.append(at[node])
    places = np.stack(lowest)[:, inside]
    begin = places.min(axis=0)
    signature = np.zeros(places.shape[1], dtype=np.uint64)
    for place in places:
        signature = mix(signature ^ values[place]) + (place - begin).astype(np.uint64)
    return mix(signature), begin, places.max(axis=0) - begin


def _mark_rows(ids: list, versions: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Signatures of several texts, laid end to end with borders between them."""
    lengths = np.array([len(s) + 1 for s in sets])
    starts = np.cumsum(lengths) - lengths
    values, at, reach = signatures(np.concatenate([part for s in sets for part in (s | np.uint64(1), np.zeros(1, dtype=np.uint64))]))
    own = np.searchsorted(starts, at, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(values.view(np.int64)), pa.array(ids).take(pa.array(own)), pa.array(versions, type=pa.int32()).take(pa.array(own)),
         pa.array((at - starts[own]).astype(np.int32)), pa.array(reach.astype(np.int32))],
        names=["value", "doc_id", "version", "at", "reach"])


def _versions(documents: DataFrame) -> DataFrame:
    """``doc_id, version, text``; ``version`` tells rows apart that repeat a ``doc_id``."""
    return documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")


def marks_of(documents: DataFrame) -> DataFrame:
    """``value, doc_id, version, at, reach``: the signatures of each text of ``_versions``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, sets, size = [], [], [], 0
            for key, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          batch.column(2).cast(pa.binary()).to_pylist(), strict=True):
                hashes = words(text)[0]
                if len(hashes) >= PASSAGE:
                    ids.append(key)
                    versions.append(version)
                    sets.append(shingles(hashes, SHINGLE))
                    size += len(hashes)
                if size >= TOGETHER:
                    yield _mark_rows(ids, versions, sets)
                    ids, versions, sets, size = [], [], [], 0
            if ids:
                yield _mark_rows(ids, versions, sets)

    return documents.mapInArrow(run, "value long, doc_id long, version int, at int, reach int")


def _likeness(shared: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Shared shingles over all shingles of two stretches; the other one is a passage's length at least."""
    return shared / (own + np.maximum(other, SPAN) - shared)


def _alike(place: np.ndarray, same: np.ndarray) -> list[tuple[int, int, float]]:
    """Stretches of shingles, first and last + 1, that are similar to where ``place`` puts them."""
    def around(first: int, last: int) -> tuple[int, int, float]:
        hit = first + np.flatnonzero(same[first:last])
        near = place[hit]
        return int(hit[0]), int(hit[-1]) + 1, float(_likeness(len(hit), max(hit[-1] + 1 - hit[0], SPAN), near.max() + 1 - near.min()))

    counts = np.concatenate([[0], np.cumsum(same)])
    spread = (_sliding(np.where(same, place, -1), SPAN, np.maximum) + 1
              - _sliding(np.where(same, place, np.iinfo(np.int64).max), SPAN, np.minimum))
    good = np.flatnonzero(_likeness(counts[SPAN:] - counts[:-SPAN], SPAN, spread) >= SIMILARITY)
    found = []
    for run in np.split(good, np.flatnonzero(np.diff(good) > SPAN) + 1) if len(good) else ():
        whole = around(run[0], run[-1] + SPAN)
        if whole[2] >= SIMILARITY:
            found.append(whole)
            continue
        # The stretch as a whole is not alike: its parts are, between the places where the texts part.
        for part in np.split(run, np.flatnonzero(np.diff(run) > 1) + 1):
            whole = around(part[0], part[-1] + SPAN)
            found += [whole] if whole[2] >= SIMILARITY else [around(i, i + SPAN) for i in (*part[::SPAN // 2], part[-1])]
    return found


class Source:
    """The shingles of a text that others are compared with, ready to be looked up."""

    def __init__(self, text: bytes) -> None:
        self.shingles = shingles(words(text)[0], SHINGLE)
        self.order = np.argsort(self.shingles, kind="stable")
        self.ranked = self.shingles[self.order]
        #: Sorts by shingle, then by position.
        self.keys = np.searchsorted(self.ranked, self.ranked) * len(self.ranked) + self.order


def shared_passages(text: bytes, source: Source, marks: list[tuple[int, int]]) -> tuple[
        list[tuple[int, int, int, float]], list[tuple[int, int, bool]]]:
    """The passages around marks that ``source`` has too, and where the texts part around each mark.

    ``marks`` are a shingle's number and how many shingles further on the mark ends.
    Passages are start and end in characters, words and similarity.  Places to go on from
    are the hash and number of a shingle that ``source`` lacks, and whether its mark has no
    passage yet.
    """
    hashes, starts, ends = words(text)
    own, other, order, ranked, keys = shingles(hashes, SHINGLE), source.shingles, source.order, source.ranked, source.keys
    size = len(other)
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
    left, right = np.searchsorted(ranked, own), np.searchsorted(ranked, own, side="right")
    # Only marks in a stretch with enough shingles that are anywhere in the other text can lie in a passage.
    counts = np.concatenate([[0], np.cumsum(right > left)])
    enough = np.flatnonzero(_likeness(counts[SPAN:] - counts[:-SPAN], SPAN, SPAN) >= SIMILARITY)
    first, reach = np.array(marks).T
    hopeful = np.searchsorted(enough, first + reach + 1 - SPAN) < np.searchsorted(enough, first, side="right")
    known: list[tuple[int, int, float]] = []
    tried = set()

    def alike(shift: int, reach: int) -> list[tuple[int, int, float]]:
        """Stretches that lie ``shift`` further on in the other text, give or take ``reach``."""
        expected = np.arange(len(own)) + shift
        after = np.searchsorted(keys, left * size + np.clip(expected, 0, size - 1))
        above, below = (order[np.clip(i, left, np.maximum(right - 1, left)).clip(max=size - 1)] for i in (after, after - 1))
        place = np.where(np.abs(above - expected) < np.abs(below - expected), above, below)
        return _alike(place, (right > left) & (np.abs(place - expected) <= reach))

    def around(at: int, reach: int) -> tuple[int, int, float] | None:
        return next((s for s in known if s[0] <= at and at + reach < s[1]), None)

    lacking = np.flatnonzero(right == left)
    nearest = np.searchsorted(lacking, first)
    found, parting = set(), set()
    for (at, reach), possible, after in zip(marks, hopeful.tolist(), nearest.tolist(), strict=True):
        if possible and not around(at, reach):
            places = order[left[at]:right[at]]
            places = places[places + reach < size]
            shifts = (places[other[places + reach] == own[at + reach]] - at).tolist()
            for attempt in ((shift, reach) for reach in (2 * PASSAGE, SHINGLE) for shift in shifts):
                if attempt not in tried:
                    tried.add(attempt)
                    known += alike(*attempt)
                    if around(at, reach):
                        break
        stretch = around(at, reach)
        if stretch:
            found.add((int(characters[starts[stretch[0]]]), int(characters[ends[stretch[1] + SHINGLE - 2]]),
                       stretch[1] - stretch[0] + SHINGLE - 1, stretch[2]))
        near = lacking[max(after - 1, 0):after + 1]
        near = near[np.abs(near - at) < SPAN]
        if not stretch and len(near):
            # Near copies may part right here from each other too; a chosen shingle further away may still be shared.
            wide = lacking[np.searchsorted(lacking, at - SPAN):np.searchsorted(lacking, at + SPAN)]
            near = np.append(near, wide[own[wide].argmin()])
        parting |= {(int(own[i].view(np.int64)), int(i), stretch is None) for i in near}
    return sorted(found), sorted(parting)


def with_first_document(windows: DataFrame, sample: DataFrame | None = None, later: bool = False) -> DataFrame:
    """``windows`` with ``low``, the smallest ``doc_id`` that has the same ``value``; if ``later``, without the rows of ``low``.

    A passage that a large share of all documents holds makes values with very many
    rows.  A sketch finds those, over ``sample`` if given, which only has to show what is
    frequent.  Their rows are dealt to many tasks, and the smallest ids of all parts are
    put together afterwards.  Every other value has too few rows to matter.
    """
    sketch = F.expr(f"approx_top_k(value, {FREQUENT_VALUES}, {10 * FREQUENT_VALUES})")
    top, rows = (windows if sample is None else sample).agg(sketch, F.count("*")).first()
    frequent = [r["item"] for r in top or () if r["count"] >= max(FREQUENT_ROWS, rows / FREQUENT_VALUES)]
    if not frequent:
        found = windows.withColumn("low", F.min("doc_id").over(Window.partitionBy("value")))
        return written(found.where("doc_id > low"), "shared-marks") if later else found
    part = F.when(F.col("value").isin(frequent), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    parts = windows.withColumn("part", part).withColumn("low", F.min("doc_id").over(Window.partitionBy("value", "part")))
    parts = written(parts.where("doc_id > low or part is not null") if later else parts, "marks-in-parts")
    lows = parts.where("part is not null").groupBy("value").agg(F.min("low").alias("lowest"))
    found = (parts.join(F.broadcast(lows), "value", "left").withColumn("low", F.coalesce("lowest", "low")).drop("lowest", "part"))
    return found.where("doc_id > low") if later else found


def _compared(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Compares the document of each mark with ``low``, once for all marks that both share.

    The documents to compare with the same ``low`` come together in groups of about
    ``PARTNERS``, so its text is sent and prepared once for each group.
    Rows with ``n_words`` are passages, as in :func:`find_repeated_passages`; the others are
    marks to go on from, with ``value``, ``at`` and ``open``.
    """
    pairs = written(marks.groupBy("doc_id", "version", "low").agg(F.collect_set(F.struct("at", "reach")).alias("marks")), "passage-pairs")
    many = pairs.groupBy("low").agg(F.ceil(F.count("*") / PARTNERS).alias("groups")).where("groups > 1")
    group = F.xxhash64("low", F.pmod(F.xxhash64("doc_id"), F.coalesce("groups", F.lit(1))))
    later = pairs.join(many, "low", "left").select(F.col("doc_id").alias("id"), "version", "low", group.alias("group"), "marks")
    # A first document whose id repeats is all of its texts.
    first = later.select("low", "group").distinct().select(
        F.col("low").alias("id"), F.lit(None).cast("int").alias("version"), "low", "group", F.lit(None).cast(later.schema["marks"].dataType).alias("marks"))
    sides = (texts.select(F.col("doc_id").alias("id"), F.col("version").alias("text_version"), "text").join(later.unionAll(first), "id")
             .where("version is null or version = text_version").drop("text_version"))

    def handle(table: pa.Table) -> list[tuple]:
        ids, versions, lows, shared = (table.column(c).to_pylist() for c in ("id", "version", "low", "marks"))
        own = table.column("text").cast(pa.binary()).to_pylist()
        sources: dict[int, set[bytes]] = {}
        for low, text, given in zip(lows, own, shared, strict=True):
            if given is None:
                sources.setdefault(low, set()).add(text)
        prepared = {low: Source(b"\n".join(sorted(parts))) for low, parts in sources.items()}
        compared = {(key, version, low): (text, given) for key, version, low, text, given in zip(ids, versions, lows, own, shared, strict=True)
                    if given is not None}
        rows = []
        for pair, (text, given) in compared.items():
            found, parting = shared_passages(text, prepared[pair[2]], sorted((m["at"], m["reach"]) for m in given))
            rows += [(*pair, *passage, None, None, None) for passage in found]
            rows += [(*pair, None, None, None, None, *place) for place in parting]
        return rows

    return written(map_groups(sides, "group", handle, "doc_id long, version int, first_doc_id long, start long, end long, "
                              "n_words long, similarity double, value long, at int, open boolean"), "compared-texts")


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, nearly or exactly.

    Returns ``doc_id, version, first_doc_id, start, end, n_words, similarity``, with
    character offsets in the text of ``doc_id``; ``first_doc_id`` is the smallest id found
    with that passage.
    ``version`` tells rows apart that repeat a ``doc_id`` with another text; they are never
    compared with each other.  Documents without such a passage, rows without ``doc_id``,
    null and short texts give no rows.
    """
    texts = _versions(documents)
    shown = marks_of(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHOWN)) == 0))
    marks = with_first_document(marks_of(texts), shown, later=True)
    passages = None
    while not marks.isEmpty():
        compared = _compared(texts, marks)
        found = compared.where("n_words is not null").select("doc_id", "version", "first_doc_id", "start", "end", "n_words", "similarity")
        passages = found if passages is None else passages.unionAll(found)
        # The next marks are shared by documents that part from the same first document in the same way.
        parting = (compared.where("n_words is null").withColumn("value", F.xxhash64("first_doc_id", "value"))
                   .groupBy("value", "doc_id", "version", "at").agg(F.max("open").alias("open"), F.lit(0).alias("reach")))
        marks = written(with_first_document(parting, later=True).where("open").drop("open"), "open-marks")
    if passages is None:
        return marks.select("doc_id", "version", F.col("low").alias("first_doc_id"), *(
            F.lit(None).cast(kind).alias(name) for name, kind in
            (("start", "long"), ("end", "long"), ("n_words", "long"), ("similarity", "double"))))
    first = F.min(F.struct("first_doc_id", "n_words", "similarity")).alias("first")
    return passages.groupBy("doc_id", "version", "start", "end").agg(first).select(
        "doc_id", "version", "first.first_doc_id", "start", "end", "first.n_words", "first.similarity")


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the given passages of their ``text``; ``n_chars``, if there, is counted anew.

    Documents of which only white space is left are dropped.
    """
    spans = passages.groupBy("doc_id", F.col("version").alias("__version__")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__spans__"))
    text = F.expr("""aggregate(__spans__, struct(cast(0 as bigint) as at, '' as kept),
        (done, span) -> struct(greatest(done.at, span.end) as at,
            concat(done.kept, substring(text, cast(done.at + 1 as int), cast(greatest(span.start - done.at, 0) as int))) as kept),
        done -> concat(done.kept, substring(text, cast(done.at + 1 as int))))""")
    versions = documents.withColumn("__version__", F.hash("text"))
    joined = versions.join(spans.hint("merge"), ["doc_id", "__version__"], "left").withColumn("text", F.when(F.col("__spans__").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("__spans__").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(documents.schema["n_chars"].dataType)))
    return joined.where("__spans__ is null or text rlike '\\\\S'").select(*documents.columns)
