"""Finding secrets in texts with Spark's own functions only.

Three patterns find assigned passwords and keys, access keys and hexadecimal digests.  On
top of them, long strings without blanks are candidates for keys of unknown format: the
Shannon entropy of a sliding window is followed along the string, changed at each step by
the one character that leaves and the one that enters, and the string is a secret if the
highest value exceeds the limit of its character class.  Strings on an allow-list, such as
UUIDs and placeholders, are let through.

Positions count code points and ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 6
# The counted forms find the same strings as "any length, then drop the short ones",
# because a run that is too short as a whole has no part that is long enough.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_DIGEST = r"(?<![0-9a-f])[0-9a-f]{24,}+"

WINDOW = 20
#: A run of 20 or more key characters with a digit and a letter in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Character classes, narrowest first, with the least bits per character of a secret.
ENTROPY_LIMITS = [("[0-9a-f]+|[0-9A-F]+", 3.2), ("[0-9a-z]+|[0-9A-Z]+", 3.7), (".+", 3.9)]
ALLOWED = [
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUID
    "(?i).*(example|placeholder|changeme|x{6}|0{8}|12345678).*",
    r"[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-].*",  # time stamps
]

KINDS = ("assign", "access", "hex", "entropy")
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep: Column) -> Column:
    """Spans of the non-overlapping matches for which ``keep``, an array beside them, is true.

    The text between matches and the matches alternate, so their lengths add up to positions.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    steps = F.arrays_zip(between.alias("gap"), lengths.alias("size"), keep.alias("keep"))
    none = F.array().cast(_SPAN)

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.coalesce(s["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(F.coalesce(s["keep"], F.lit(False)), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(_SPAN).alias("found"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of ``string``.

    With n occurrences of each character in a window of w, the entropy is
    log2(w) - sum(n * log2 n) / w.  Only the two characters that change their number alter
    the sum, so each step adds and subtracts their terms.  Shorter strings give NULL.
    """
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def number(part: Column, c: Column) -> Column:
        return F.size(F.filter(part, lambda x: x == c))

    def first(chars: Column) -> Column:
        head = F.slice(chars, 1, window)
        return F.aggregate(F.array_distinct(head), F.lit(0.0), lambda total, c: total + F.get(term, number(head, c)))

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            kept = F.slice(chars, i + 1, window - 1)
            gone, new = number(kept, F.get(chars, i - 1)), number(kept, F.get(chars, i + window - 1))
            total = state["total"] - F.get(term, gone + 1) + F.get(term, gone) - F.get(term, new) + F.get(term, new + 1)
            return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

        start = F.struct(first(chars).alias("total"), first(chars).alias("least"))
        moves = F.filter(F.sequence(F.lit(0), F.size(chars) - window), lambda i: i > 0)
        return F.aggregate(moves, start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    # One element, so that the string is cut into characters once.
    slid = F.get(F.transform(F.array(F.split(string, "")), slide), 0)
    return F.when(F.length(string) >= window, slid)


def _is_random(string: Column) -> Column:
    limit = F.lit(ENTROPY_LIMITS[-1][1])
    for pattern, least in reversed(ENTROPY_LIMITS[:-1]):
        limit = F.when(string.rlike(f"^(?:{pattern})$"), F.lit(least)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^(?:{pattern})$")
    return ~allowed & (window_entropy(string) >= limit)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secret_spans``: array of (start, kind, end), sorted; ``kind`` indexes ``KINDS``.

    Spans of different kinds may overlap.  Null and empty texts get an empty array, and a
    column ``secret_spans`` that ``docs`` already had is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def every(pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)), lambda _: F.lit(True))

    values = F.regexp_extract_all(whole, F.lit(ASSIGNED), F.lit(1))
    candidates = F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))
    found = F.concat(
        _spans(whole, ASSIGNED, "assign", F.transform(values, lambda v: F.length(v) >= ASSIGNED_LEAST)),
        _spans(whole, ACCESS_KEY, "access", every(ACCESS_KEY)),
        _spans(whole, HEX_DIGEST, "hex", every(HEX_DIGEST)),
        _spans(whole, CANDIDATE, "entropy", F.transform(candidates, _is_random)),
    )
    return docs.withColumn("secret_spans", F.array_sort(found))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping spans become one mark.

    Texts without a secret, null ones included, stay as they are.
    """
    original = F.col(text)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(original, state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], F.array(kept, F.lit(mark)))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(original, state["at"] + 1, F.length(original)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cleaned = F.aggregate("secret_spans", start, step, finish)
    return find_secrets(docs, text).withColumn(text, F.when(F.size("secret_spans") > 0, cleaned).otherwise(original)).drop("secret_spans")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where."""
    found = find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter(spans, lambda s: s["kind"] < KINDS.index("entropy"))
    patterns, rest = KINDS[: KINDS.index("entropy")], KINDS[KINDS.index("entropy") :]
    digest = F.sha2(span_list(by_pattern), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, patterns), digest, span_list(spans).alias("spans"), *map(count, rest))
