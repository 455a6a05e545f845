"""Column expressions shared by the readers and operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so it stays inside whole-stage code generation.
"""

from arcflow.functions.text import (
    BLANK_LINE_PATTERN,
    DECIMAL_NUMBER_PATTERN,
    WHITESPACE_RUN_PATTERN,
    drop_trailing_cr,
    drop_trailing_empty_fields,
    field,
    is_blank,
    split_fields,
    whitespace_tokens,
)
from arcflow.functions.hashing import md5_bucket
from arcflow.functions.numeric import truncate_decimals

__all__ = [
    "BLANK_LINE_PATTERN",
    "DECIMAL_NUMBER_PATTERN",
    "WHITESPACE_RUN_PATTERN",
    "drop_trailing_cr",
    "drop_trailing_empty_fields",
    "field",
    "is_blank",
    "split_fields",
    "whitespace_tokens",
    "md5_bucket",
    "truncate_decimals",
]
