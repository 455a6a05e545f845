"""Readers: parquet tables, raw text lines and the parsers of their formats."""

from arcflow.sources.dump import (
    Parsed,
    cap_text_ids,
    csv_fields,
    followee_tokens,
    multi_pair_edges,
    read_lines,
    single_pair_edges,
)
from arcflow.sources.labeled import parse_labeled
from arcflow.sources.rank_state import parse_rank_state, read_rank_state
from arcflow.sources.tables import (
    account_ids,
    accounts,
    follow_edges,
    follows,
    table,
)

__all__ = [
    "Parsed", "cap_text_ids", "csv_fields", "followee_tokens", "multi_pair_edges",
    "read_lines", "single_pair_edges", "parse_labeled",
    "parse_rank_state", "read_rank_state", "account_ids", "accounts",
    "follow_edges", "follows", "table",
]
