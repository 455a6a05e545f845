"""Chat formatting by columnar byte assembly.

Conversations become training text with marked turns.  A batch of turns is laid
out at once: segment lengths give cumulative offsets, and headers, texts and ends
are copied into one preallocated buffer.  Control strings inside texts are escaped
reversibly, so a formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: A turn is ``<s>[INST]role[/INST]text</s>``.
OPEN, MIDDLE, END = b"<s>[INST]", b"[/INST]", b"</s>"
#: A control string gets a backslash after its first character; one that already
#: has backslashes there gets one more.
_ESCAPE = r"([<\[])(\\*/?(?:s>|INST\]))"
_UNESCAPE = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

#: Bytes of turns that are laid out together.
TOGETHER = 4_000_000


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), pattern=_ESCAPE, replacement=r"\1\\\2")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than strings) and the bytes of an array of strings."""
    strings = pa.concat_arrays([strings.cast(pa.large_string())])
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return offsets, np.frombuffer(data or b"", dtype=np.uint8)


def assemble(segments: list[pa.Array | bytes], count: int) -> pa.Array:
    """One string per row: its segments in order; bytes stand for the same segment in each row."""
    parts = []
    for segment in segments:
        if isinstance(segment, bytes):
            parts.append((np.zeros(count, dtype=np.int64), np.full(count, len(segment)),
                          np.frombuffer(segment, dtype=np.uint8)))
        else:
            offsets, data = _bytes_of(segment)
            parts.append((offsets[:-1], np.diff(offsets), data))
    lengths = np.column_stack([length for _, length, _ in parts])
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if count else 0, dtype=np.uint8)
    for k, (starts, length, data) in enumerate(parts):
        within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(ends[:, k] - length, length) + within] = data[np.repeat(starts, length) + within]
    offsets = np.concatenate([[0], ends[:, -1]]) if count else np.zeros(1, dtype=np.int64)
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, part, loss``: the formatted turns, each conversation's in order.

    Rows of a conversation lie together in one partition, sorted by turn (null
    first), then role and text; joined, its ``part`` strings are the training text.
    ``loss`` is true where the text between header and end counts towards the loss:
    the assistant's.  Null roles and texts count as empty.  Conversations pass
    through as streams, so even a very long one takes little memory.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            cuts = np.searchsorted(size, np.arange(TOGETHER, (size[-1] if len(size) else 0) + TOGETHER, TOGETHER))
            for a, b in zip([0, *cuts + 1], [*cuts + 1, len(size)], strict=True):
                some = batch.slice(a, max(b - a, 0))
                if some.num_rows:
                    text = assemble([OPEN, escape(some.column("role")), MIDDLE, escape(some.column("text")), END],
                                    some.num_rows)
                    loss = pc.fill_null(pc.equal(some.column("role"), "assistant"), False)
                    yield pa.RecordBatch.from_arrays([some.column("conv_id"), text.cast(pa.string()), loss],
                                                     names=["conv_id", "part", "loss"])

    return ordered.mapInArrow(run, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, part string, loss boolean")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds, read back from it.

    Takes the rows of ``format_turns`` as they lie.  ``turns_sha256`` covers role
    and text of each turn, each followed by a line end; ``loss_sha256`` and
    ``loss_chars`` the text that counts towards the loss.
    """
    schema = (f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> tuple:
            n, turns, loss_chars, loss, chars = state
            return current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        names, types = [], []
        for batch in batches:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            rows = []
            for key, part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or key != current:
                    if state is not None:
                        rows.append(closed())
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[4] += len(part)
                for role, text in read_turns(part):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    if counts:
                        state[2] += len(text)
                        state[3].update(text.encode())
            if rows:
                yield packed(rows)
        if state is not None:
            yield packed([closed()])

    return parts.mapInArrow(run, schema)
