"""Text parsing helpers: tokens, delimited fields and safe integer parsing.

Raw text is never cast directly: ANSI casts fail on bad input, and lenient casts
silently truncate "1.5" to 1.  A field is an integer only when it is an optional sign
followed by digits and fits the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = "[ \\t\\n\\r\\f\\x0B]+"
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def as_bigint(c: Column | str) -> Column:
    """Integer text to bigint; anything else (or out of range) gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def as_int(c: Column | str) -> Column:
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; NULL text gives an empty array."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ASCII_WHITESPACE)
    return F.filter(parts, lambda t: t != "")


def space_fields(c: Column | str) -> Column:
    """Trailing spaces removed, then split at every single space; an empty line has no fields."""
    stripped = F.regexp_replace(_col(c), " +$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def parse_id_list(c: Column | str, drop: int | None = None) -> Column:
    """Comma-joined id text to an array of bigint, in order, repeats kept.

    Elements are trimmed; empty or non-integer elements are dropped, and so is the
    ``drop`` sentinel when given.  The text ``null`` gives NULL.
    """
    c = _col(c)
    ids = F.transform(F.split(c, ",", -1), lambda e: as_bigint(F.trim(e)))
    keep = (lambda x: x.isNotNull()) if drop is None else (lambda x: x.isNotNull() & (x != F.lit(drop)))
    return F.when(c.isNull() | (c == "null"), F.lit(None).cast("array<bigint>")).otherwise(F.filter(ids, keep))


def split_key_value(c: Column | str, sep: str = " ") -> tuple[Column, Column]:
    """Key before the first ``sep`` and the rest; without ``sep`` the value is empty."""
    import re

    parts = F.split(_col(c), re.escape(sep), 2)
    return parts[0], F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))


def fixed_width(c: Column | str, layout: dict[str, tuple[int, int, str]]) -> list[Column]:
    """Typed columns from zero-based [start, end) character ranges; integers may be signed."""
    out = []
    for name, (start, end, typ) in layout.items():
        piece = F.substring(_col(c), start + 1, end - start)
        value = F.when(is_integer_text(piece), piece.try_cast(typ)) if typ in ("int", "bigint") else piece
        out.append(value.alias(name))
    return out


def strip_marker(c: Column | str, marker: str = ">>>") -> Column:
    """Removes every occurrence of a literal marker."""
    import re

    return F.regexp_replace(_col(c), re.escape(marker), "")


def stamp_message(c: Column | str, ts: Column | None = None, prefix: str | None = None, suffix: str | None = None) -> Column:
    """``<epoch millis>-body`` when ``ts`` is given, else the body wrapped in fixed text."""
    body = _col(c)
    if ts is not None:
        return F.concat_ws("-", F.unix_millis(ts).cast("string"), body)
    return F.concat(F.lit(prefix or ""), body, F.lit(suffix or ""))


def extract_year(c: Column | str, default: int = 1900) -> Column:
    """Last four characters as a year; anything unreadable gives ``default``."""
    text = _col(c)
    tail = F.substring(text, -4, 4)
    return F.when((F.length(text) >= 4) & tail.rlike("^[0-9]{4}$"), tail.cast("int")).otherwise(F.lit(default))


def merge_counts(a: Column | str, b: Column | str) -> Column:
    """Two word-count maps merged by adding counts per key."""
    return F.map_zip_with(_col(a), _col(b), lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
