"""Column expressions shared by the jobs; all are native Spark expressions."""

from eventworks.functions.text import (
    as_bigint,
    as_int,
    extract_year,
    fixed_width,
    is_integer_text,
    merge_counts,
    parse_id_list,
    space_fields,
    split_key_value,
    stamp_message,
    strip_marker,
    whitespace_tokens,
)

__all__ = [
    "as_bigint",
    "as_int",
    "extract_year",
    "fixed_width",
    "is_integer_text",
    "merge_counts",
    "parse_id_list",
    "space_fields",
    "split_key_value",
    "stamp_message",
    "whitespace_tokens",
]
