"""Byte-level BPE encoding and decoding with a rank queue.

Adjacent pairs of parts wait in one bucket per merge rank.  A hierarchical bitmap
of the non-empty buckets yields the lowest rank by three find-first-set steps.
Buckets hold positions in a linked list of parts; a position whose pair has
changed since is stale and skipped.  The short pre-tokens of many texts lie end to
end in one such list, where a bucket merges in all of them at once; a long
pre-token has a list of its own and takes about n log n steps for n bytes.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arcflow.llm.batches import append_columns

#: Pre-tokens above this many bytes are merged on their own.
LONG = 64
#: Pre-tokens whose ids a task remembers; when full, the memory starts anew.
REMEMBERED = 150_000
#: Characters of text that are split and merged together.
TOGETHER = 3_000_000
#: Tokens up to this many bytes are decoded by one table lookup for all.
NARROW = 16
NO_RANK = np.iinfo(np.int32).max


def _pattern(last: int) -> re.Pattern:
    digits = "".join(c for c in map(chr, range(last + 1)) if unicodedata.category(c) in ("No", "Nl"))
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_{digits}]+| ?[\d{digits}]+"
                      rf"| ?(?:[^\w{space}]|_)+|[{space}]+(?![^{space}])|[{space}]+")


def splitter() -> Callable[[str], list[str]]:
    """Splits a text into pre-tokens: contractions, then runs of letters, digits and
    other characters with an optional leading blank, then white space (its last
    blank goes to a following word).  Letters and digits are the Unicode classes L
    and N.  Character sets beyond the 16-bit range are slow, so only texts that
    reach beyond it are split with the full set of digits."""
    plain, full = _pattern(0xFFFF).findall, _pattern(sys.maxunicode).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if beyond(text) else plain(text)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their ranks, which are also their ids."""
    ranks: dict[bytes, int]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that join to a token: sorted keys, and the ranks of the results."""
        get = self.ranks.get
        found = {left << 32 | right: rank for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if (left := get(token[:cut])) is not None and (right := get(token[cut:])) is not None}
        keys = np.fromiter(found, dtype=np.int64, count=len(found))
        order = np.argsort(keys)
        return keys[order], np.fromiter(found.values(), dtype=np.int32, count=len(found))[order]

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], NO_RANK)


def read_vocabulary(path: str) -> Vocabulary:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class RankQueue:
    """Buckets of waiting items by rank, and a three-level bitmap of those that hold any."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def push(self, rank: int, item) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(item)
            return
        self.buckets[rank] = [item]
        word, group = rank >> 6, rank >> 12
        self.low[word] = self.low.get(word, 0) | 1 << (rank & 63)
        self.middle[group] = self.middle.get(group, 0) | 1 << (word & 63)
        self.top |= 1 << group

    def pop(self) -> tuple[int, list]:
        """The lowest rank and all items of its bucket."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.low[word] ^= bits & -bits
        if not self.low[word]:
            self.middle[group] ^= 1 << (word & 63)
            if not self.middle[group]:
                self.top ^= 1 << group
        return rank, self.buckets.pop(rank)

    def __bool__(self) -> bool:
        return self.top != 0


def merge_long(piece: bytes, vocabulary: Vocabulary) -> bytes:
    """The packed ids of one pre-token: the leftmost pair of the lowest rank merges until none is left."""
    get, n, queue = vocabulary.ranks.get, len(piece), RankQueue()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = [get(piece[i:i + 2]) for i in range(n - 1)] + [None]
    for i, rank in enumerate(waiting):
        if rank is not None:
            queue.push(rank, i)
    while queue:
        rank, positions = queue.pop()
        positions.sort()
        for k, i in enumerate(positions):
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = waiting[i] = None
            changed = [i] if end < n else []
            if end < n:
                before[end] = i
            if before[i] >= 0:
                changed.append(before[i])
            sooner = False
            for j in changed:
                new = waiting[j] = get(piece[j:after[after[j]]])
                if new is not None:
                    queue.push(new, j)
                    sooner |= new <= rank
            if sooner:  # it goes before the rest of this bucket
                for j in positions[k + 1:]:
                    queue.push(rank, j)
                break
    ids, i = [], 0
    while i < n:
        ids.append(vocabulary.ranks[piece[i:after[i]]])
        i = after[i]
    return np.array(ids, dtype="<u4").tobytes()


def merge_together(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The packed ids of each pre-token, all merged in one linked list.

    Pre-tokens don't touch, so a bucket merges once in each of them at a time.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    n, lengths = len(data), np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    ends = np.cumsum(lengths)
    starts, owner = ends - lengths, np.repeat(np.arange(len(pieces)), lengths)
    ids = np.append(vocabulary.single[data], -1)  # the part at n stands for the edge of a pre-token
    after, before = np.append(np.arange(1, n + 1), n), np.arange(-1, n)
    after[ends - 1], before[starts] = n, n
    waiting = vocabulary.pair_ranks(ids, ids[after])
    queue = RankQueue()

    def push(positions: np.ndarray) -> None:
        ranks = waiting[positions]
        positions, ranks = positions[ranks != NO_RANK], ranks[ranks != NO_RANK]
        if len(ranks):
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
                queue.push(rank, positions[a:b])

    push(np.arange(n))
    while queue:
        rank, found = queue.pop()
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = np.sort(at[waiting[at] == rank])
        if len(at) > 1:
            own = owner[at]
            later = np.append(False, own[1:] == own[:-1])
            if later.any():
                queue.push(rank, at[later])
                at = at[~later]
        gone = after[at]
        end = after[gone]
        ids[at], ids[gone], after[at], before[end] = rank, -1, end, at
        waiting[gone] = NO_RANK
        changed = np.concatenate([at, before[at]])
        waiting[changed] = vocabulary.pair_ranks(ids[changed], ids[after[changed]])
        push(changed)
    left = ids[:n] >= 0
    packed = ids[:n][left].astype("<u4").tobytes()
    cuts = [0, *(4 * np.cumsum(np.add.reduceat(left, starts, dtype=np.int64))).tolist()]
    return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Encoder:
    """Texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.split = vocabulary, splitter()
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        short = []
        for piece in pieces:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONG:
                self.known[piece] = merge_long(data, self.vocabulary)
            else:
                short.append((piece, data))
        if short:
            merged = merge_together([data for _, data in short], self.vocabulary)
            self.known.update(zip((piece for piece, _ in short), merged, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        out, first = [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= TOGETHER):
                size += len(texts[last])
                last += 1
            split = [self.split(text) for text in texts[first:last]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(set().union(*split).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
            first = last
        return out


class Decoder:
    """Packed ids to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        size = max(vocabulary.ranks.values()) + 1
        self.tokens, self.lengths = [b""] * size, np.zeros(size, dtype=np.int64)
        self.narrow = np.zeros((size, NARROW), dtype=np.uint8)
        for token, rank in vocabulary.ranks.items():
            self.tokens[rank], self.lengths[rank] = token, len(token)
            self.narrow[rank, :len(token)] = np.frombuffer(token[:NARROW], dtype=np.uint8)
        self.used = np.arange(NARROW) < self.lengths[:, None]

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, dtype="<u4")
        if not len(ids) or self.lengths[ids].max() > NARROW:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.narrow[ids][self.used[ids]].tobytes()


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text",
                 keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text as packed little-endian unsigned
    32-bit integers, and ``n_tokens``.  Null and empty texts have no tokens.

    With ``decoded``, also add the bytes that the ids decode to, in the same pass.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)

        def compute(texts):
            packed = encoder.encode([(t or b"").decode() for t in texts])
            columns = [pa.array(packed, type=pa.binary()), [len(p) // 4 for p in packed]]
            return columns + [pa.array(map(decoder.decode, packed), type=pa.binary())] * decoded
        return compute

    return append_columns(documents, text_column, keep,
                          "token_ids binary, n_tokens long" + ", decoded binary" * decoded, prepare)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes that ``token_ids`` stand for; empty for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        decoder = Decoder(shared.value)
        return lambda packed: [pa.array([decoder.decode(p or b"") for p in packed], type=pa.binary())]

    return append_columns(encoded, "token_ids", keep, "decoded binary", prepare)
