"""Resampling against a version that lists every feature and sorts all scores."""

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import pytest

from eventworks.llm import plain_words
from eventworks.llm.resampling import BUCKETS, feature_buckets, highest_threshold, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return crc32(feature.encode()) % BUCKETS


def brute(docs, target, percent=5):
    source = Counter(bucket(f) for _, t in docs for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])
    s_all, t_all = source.total() + BUCKETS, wanted.total() + BUCKETS
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_equals_brute_force_on_the_tables(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    target = spark.read.parquet(os.path.join(sf_small, "benchmark.parquet"))
    got = sorted(map(tuple, resample(docs, target).collect()))
    assert got == brute([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()])


def test_parts_of_a_long_text_give_the_same_features(monkeypatch):
    text = "Ünï Code-words, AND 12 numbers! \t\n x " * 40
    whole = sorted(map(bucket, features(text)[1]))
    monkeypatch.setattr(plain_words.parts, "__defaults__", (7,))
    found = list(feature_buckets(text.encode()))
    assert len(found) > 50 and sum(n for n, _ in found) == features(text)[0]
    assert sorted(b for _, part in found for b in part.tolist()) == whole


@pytest.mark.parametrize("wanted", [1, 2, 5, 6, 1000])
def test_threshold_is_the_nth_highest_value(spark, wanted):
    values = [-(10**12), 5, 5, 5, 7, 10**9] + list(range(-500, 494))
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert highest_threshold(rows, rows["v"], wanted) == sorted(values, reverse=True)[wanted - 1]


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, None, "a"), (2, "", "a"), (None, text, "b"), (3, "one Two", "c"), (4, text * 2000, "d")] + [(i, text, "e") for i in range(5, 45)] + [(44, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    empty = docs.limit(0)
    got = resample(docs, empty).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["n_features"] for i in (1, 2, 3)] == [0, 0, 3] and by_id[1]["weight"] == 0
    assert by_id[None]["score"] is None and by_id[None]["rank"] is None
    assert sorted(r["rank"] for r in got if r["rank"])[:2] == [1, 2]
    assert resample(empty, docs).count() == 0
