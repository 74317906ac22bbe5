"""The manifest against trees built row by row in plain Python."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from eventworks.llm import manifest
from eventworks.llm.manifest import build_manifest, follow_proof, proof_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for every node the digests beside it on the way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p - p % 3
            beside[i] += [n for j, n in enumerate(nodes[first : first + 3], first) if j != p]
            at[i] = p // 3
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault("" if row[1] is None else "x" + row[1], []).append(row)
    order = sorted(groups, key=str.encode)
    built = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for g in order}
    root, above = tree([built[g][0] for g in order])
    found = {}
    for i, g in enumerate(order):
        for row, beside in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), built[g][1], strict=True):
            found[row] = (leaf(row), built[g][0], root, H(*beside, *above[i]))
    return found


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", row_digest("doc_id", "source", "lang", "n_chars", F.upper("text")))
    built = build_manifest(docs.withColumn("text_again", F.col("text")), keep=["received", "text_again"])
    built = built.withColumn("same", follow_proof(F.col("leaf"), F.col("proof")) == F.col("root"))
    built = built.withColumn("changed", follow_proof(F.col("received"), F.col("proof")) == F.col("root"))
    got = sorted((r["leaf"], r["subroot"], r["root"], r["p"], r["same"], r["changed"] == (r["text_again"] in (None, ""))) for r in built.withColumn("p", proof_digest(F.col("proof"))).collect())
    want = expected(rows)
    assert got == sorted((*want[r], True, True) for r in rows)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 4}, {"a": 1, None: 1, "b": 2}, {"a": 1, "é": 10, "": 3, None: 28, "z": 243, "y": 244}])
def test_roots_and_proofs_equal_plain_trees(spark, sizes):
    rows = [(i * 7 % 1009, source, "en" if i % 3 else None, i, f"text {i}") for source, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_tall_trees_and_many_groups(spark, monkeypatch):
    monkeypatch.setattr(manifest, "SPAN", 100)
    check(spark, [(i, "big" if i % 2 else f"s{i}", "en", None, f"t{i}") for i in range(1500)])


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, "a", None, 0, ""), (1, "a", None, 0, "x" * 300_000), (1, "a", None, 0, "other text"), (2, "a", "é", 5, "naïve\n")]
    check(spark, rows)
    repeated = build_manifest(spark.createDataFrame([rows[4]] * 5, SCHEMA))
    assert repeated.count() == 5 and repeated.select("root").distinct().count() == 1
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table_verifies(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    built = build_manifest(docs)
    assert built.count() == docs.count()
    assert built.where(follow_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
