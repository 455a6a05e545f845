"""Repeated lines against a plain version."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from arcflow.llm.lines import drop_repeated_lines

UPPER = {i: i + 32 for i in range(65, 91)}


def plain(rows, least_chars=40, least_documents=5):
    """The kept text, lines before and dropped lines of each ``(doc_id, text)``."""
    def key(line):
        return re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate(UPPER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(holders[key(line)]) < least_documents
                or doc_id == max(holders[key(line)])]
        out.append((doc_id, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_repeated_lines_match_a_plain_version(spark):
    draw = random.Random(4)
    common = [c * n for c in "aÀ中" for n in (39, 40, 41)] + ["All rights reserved, whatever they may turn out to be"]
    rows = [(None, common[1]), (None, None), (1000, None), (1001, ""), (1002, "\n\n"), (1003, "x" * 100_000 + "\n" + common[1])]
    for i in range(60):
        lines = []
        for _ in range(draw.randint(1, 12)):
            line = draw.choice([*common, "short", "", str(draw.random()) * 4])
            lines.append(draw.choice(["", " ", "\t\r"]) + draw.choice([line, line.upper() if line.isascii() else line]) + draw.choice(["", "\x0b "]))
        rows.append((i, "\n".join(lines)))
    # Redelivered rows, the second with another text.
    rows += [rows[10], (11, common[1] + "\n" + common[4]), (12, "\n".join([common[1]] * 3))]
    frame = spark.createDataFrame([(*row, "kept", 7) for row in rows], "doc_id long, text string, version string, N_Lines int")
    found = drop_repeated_lines(frame)
    assert found.columns == ["doc_id", "text", "version", "n_lines", "n_dropped"]
    assert sorted([(r[0], r[1], r[3], r[4]) for r in found.collect()], key=repr) == plain(rows)
    assert any(r[3] for r in plain(rows))
    assert drop_repeated_lines(frame.limit(0)).count() == 0
