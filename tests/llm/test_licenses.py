"""Licence findings: phrases against a word-by-word search, rules by example."""

import os
import re

import pytest

from eventworks.llm.licenses import BASE, _RULES, find_licenses, parse_rules, scan_licenses, summarise_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for label, phrase in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_base_phrases_equal_word_search(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    got = {r["doc_id"]: r for r in summarise_licenses(scan_licenses(docs)).collect()}
    assert len(got) == docs.count()
    for row in docs.collect():
        found = got[row["doc_id"]]
        assert tuple(found[1:6]) == brute(row["text"])
        assert {*found["base_labels"].split(",")} - {""} <= {*found["labels"].split(",")} and 0 <= found["score"] <= 1


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Released under the MIT License.", ["mit"]),
        ("Wir gehen mit Lizenz und Apache-Hubschrauber.", []),
        ("the GNU General Public License, version 3.", ["gpl", "gpl-3.0"]),
        ("GNU Lesser General Public License", ["gpl", "lgpl"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("MIT license or Apache License 2.0", ["apache-2.0", "mit"]),
        ("© 2021 Someone. Alle Rechte vorbehalten", ["copyright", "reserved"]),
        ("general public licenses, ccc by", []),
        ("", []),
    ],
)
def test_rules_by_example(text, labels):
    assert sorted({f["label"] for f in find_licenses(text.encode())[1]}) == labels


def test_every_keyword_is_needed_by_its_pattern():
    # A word is needed if the pattern still holds it once all optional groups are gone.
    for keyword, rules in _RULES.items():
        for _, rule in rules:
            pattern = rule.pattern.pattern.decode()
            while (shorter := re.sub(r"\((?!\?)[^()]*\)\?", "", pattern)) != pattern:
                pattern = shorter
            assert keyword.decode() in pattern, rule
    assert sum(map(len, _RULES.values())) > 200


def test_containment_follows_priority(monkeypatch):
    from eventworks.llm import licenses

    rules = parse_rules("2 b wide a b c d\n1 b inner b c\n3 b name b\n2 b twin a b c d")
    monkeypatch.setattr(licenses, "_RULES", rules)
    monkeypatch.setattr(licenses, "_KEYWORDS", rules.keys())
    assert [(f["label"], f["start"], f["end"]) for f in find_licenses(b"x A b, c d b")[1]] == [("wide", 1, 5), ("inner", 2, 4), ("name", 5, 6)]


def test_odd_rows(spark):
    long = "word " * 300_000 + "All rights reserved. " * 60
    rows = [(1, None, "x"), (None, "CC BY", "x"), (2, "", "x"), (2, long, "x"), (3, "!?", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = [tuple(r) for r in summarise_licenses(scan_licenses(docs)).collect()]
    assert got[0] == (1, 0, 0, None, None, "", "", 0.0) and got[2][1:] == got[4][1:] == got[0][1:]
    assert got[1] == (None, 2, 1, 0, 0, "cc-by", "cc-by", 0.5)
    assert got[3][:6] == (2, 300_180, 60, 300_000, 300_177, "reserved")
    assert scan_licenses(docs.limit(0)).count() == 0
