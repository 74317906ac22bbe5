"""Finds licences and rights statements in texts with ordered signature rules.

A text becomes its words in lower case.  Rules whose keyword is among them are tried; most
texts have none.  A finding that lies within that of a rule of the same or a better priority
is dropped, so "GNU General Public License version 3" is one licence and not three.  The
phrases of ``BASE`` are reported wherever they stand, also within other findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import use_small_batches
from eventworks.llm.license_rules import RULES
from eventworks.llm.plain_words import parts, plain
from eventworks.tables import read_table

BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


@dataclass(frozen=True)
class Rule:
    priority: int
    keyword: bytes
    label: str
    pattern: re.Pattern[bytes]


def parse_rules(lines: str) -> dict[bytes, list[tuple[int, Rule]]]:
    """Rules with their number, by keyword; a line is "priority keyword label pattern"."""
    found: dict[bytes, list[tuple[int, Rule]]] = {}
    for number, line in enumerate(lines.strip().splitlines()):
        priority, keyword, label, pattern = line.split(" ", 3)
        rule = Rule(int(priority), keyword.encode(), label, re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])"))
        found.setdefault(rule.keyword, []).append((number, rule))
    return found


_RULES = parse_rules(RULES)
_BASE_RULES = parse_rules("\n".join(f"0 {phrase.split()[-1]} {label} {phrase}" for label, phrase in BASE.items()))
_KEYWORDS = _RULES.keys() | _BASE_RULES.keys()


def _outermost(found: list[tuple[int, int, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Drops (start, -end, priority, number, label) within one of the same or a better priority."""
    reach: dict[int, int] = {}
    for start, end, priority, _, label in sorted(found):
        if max((e for p, e in reach.items() if p <= priority), default=-1) < -end:
            yield start, -end, label
        reach[priority] = max(reach.get(priority, -1), -end)


def find_licenses(text: bytes | None) -> tuple[int, list[dict]]:
    """Number of words, and each finding with its label and its first and last word (end exclusive)."""
    words = re.sub(rb"  +", b" ", plain(text)).strip(b" ")
    if not words:
        return 0, []
    present: set[bytes] = set()
    for part in parts(words):
        present.update(_KEYWORDS & set(part.split()))
    count = words.count(b" ") + 1
    if not present:
        return count, []
    base = [(m.start(), m.end(), rule.label, True) for k in present for _, rule in _BASE_RULES.get(k, ()) for m in rule.pattern.finditer(words)]
    other = [(m.start(), -m.end(), rule.priority, n, rule.label) for k in present for n, rule in _RULES.get(k, ()) for m in rule.pattern.finditer(words)]
    found = sorted([*base, *((*f, False) for f in _outermost(other))])
    if not found:
        return count, []
    spaces = [m.start() for m in re.finditer(b" ", words)] if len(found) > 50 else None

    def word(at: int) -> int:
        return words.count(b" ", 0, at) if spaces is None else bisect_left(spaces, at)

    return count, [{"label": label, "start": word(start), "end": word(end) + 1, "base": is_base} for start, end, label, is_base in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scanned = [find_licenses(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
        counts, found = zip(*scanned, strict=True) if scanned else ((), ())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, FOUND)], ["doc_id", "n_words", "licenses"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``licenses`` for every row of ``docs``.

    ``licenses`` lists label, first word and word after the last (from 0) of each finding in
    order; ``base`` marks the phrases of ``BASE``.  Null and empty texts have no words and
    no findings.  Whole texts are scanned, whatever their length.  Only ``doc_id`` and
    ``text`` are read, and repeated rows or ids are each scanned for themselves.
    """
    use_small_batches(docs.sparkSession)
    schema = "doc_id long, n_words long, licenses array<struct<label: string, start: long, end: long, base: boolean>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, schema)


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """One line a document: places of the base phrases, all labels, and a score.

    The score grows with the number of words of the longest finding: n / (n + 2), and 0
    without one, so a whole sentence of a licence counts more than a mere name.
    """
    found = F.col("licenses")
    base = F.filter(found, lambda f: f["base"])
    longest = F.array_max(F.transform(found, lambda f: f["end"] - f["start"]))
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        _labels(base).alias("base_labels"), _labels(found).alias("labels"),
        F.coalesce(longest / (longest + 2), F.lit(0.0)).alias("score"),
    )


def license_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and rights statements named in each document."""
    return summarise_licenses(scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"])))
