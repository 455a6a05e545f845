"""Writers for the line formats of the counting, path and PageRank jobs."""

from arcflow.sinks.text import (
    format_rows,
    read_text_lines,
    write_paths,
    write_rank_state,
    write_rows,
    write_scalar,
)

__all__ = ["format_rows", "read_text_lines", "write_paths", "write_rank_state",
           "write_rows", "write_scalar"]
