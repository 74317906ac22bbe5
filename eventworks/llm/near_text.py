"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find.

A document is its set of distinct five-word shingles.  SuperMinHash gives each shingle a
random order of the signature's slots: the slot that comes first may get a rank in [0, 1),
the next one in [1, 2), and so on, and every slot keeps its lowest rank.  As the ranks of
one shingle are spread over all slots, signatures vary less than with independent hashes;
and as soon as all slots of a document are below a step's ranks, later steps are skipped.

1. One pass over the texts makes signatures.  Equal sets become one class.
2. Classes that agree in a whole band of slots meet.  Inside such a group, classes with
   similar signatures are joined into probable groups by union-find.
3. The full sets of each probable group are compared, and only true links count.

Groups of any size are compared in blocks (see ``common.in_blocks``).  A block returns a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import Forest, byte_slices, in_blocks, saved, use_small_batches, whole_groups
from eventworks.llm.components import components
from eventworks.llm.words import mix, split_words
from eventworks.tables import read_table

SLOTS = 256
BAND = 7
WORDS = 5
#: By so much a signature's estimate may fall short of the similarity; over five standard deviations.
SLACK = 0.12
BLOCK = 512
BLOCK_BYTES = 4 << 20
_STEPS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts in a row, sorted in each, and each text's number.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    found = split_words(texts)
    n, text = len(found.hashes), found.text
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    total, length = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int64)
    for k in range(min(words, n)):
        factor = mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1)
        own = text[k:] == text[: n - k]
        total[: n - k] += np.where(own, found.hashes[k:] * factor, np.uint64(0))
        length[: n - k] += own
    first = np.concatenate([[True], text[1:] != text[:-1]])
    use = (length == words) | first
    hashes, text = mix(total + length.astype(np.uint64))[use], text[use]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets), np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))


def super_minhash(hashes: np.ndarray, sizes: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signatures of sets given like the result of ``shingle_sets``; one row per set.

    A rank is its step in the upper bits and 24 random ones below.  The order of the slots
    is j -> a * j + b modulo their number, a power of two, with a and b from the shingle.
    """
    ranks = np.full(len(sizes) * slots, 0xFFFFFFFF, dtype=np.uint32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seeds = mix(hashes)
    a, b = (seeds >> np.uint64(8) | np.uint64(1)).astype(np.int64) & (slots - 1), seeds.astype(np.int64) & (slots - 1)
    for j in range(slots):
        random = (mix(seeds + _STEPS[j]) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(ranks, owner * slots + (a * j + b & slots - 1), random | np.uint32(j << 24))
        if j < 8 or j % 8 == 0:
            open_sets = ranks.reshape(-1, slots).max(axis=1) >= (j + 1) << 24
            left = open_sets[owner]
            if not left.any():
                break
            if not left.all():
                owner, seeds, a, b = owner[left], seeds[left], a[left], b[left]
    return ranks.reshape(-1, slots)


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch["text"], 1 << 19):
                hashes, sizes = shingle_sets(texts, words)
                ranks = super_minhash(hashes, sizes)
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(s)))]) for s in (1, 2)]
                prints = np.stack([s[ends] - s[ends - sizes] for s in sums], axis=1)
                bands = ranks[:, : SLOTS // BAND * BAND].astype(np.uint64).reshape(len(sizes), -1, BAND)
                keys = mix((bands * (mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1))).sum(axis=2) + np.arange(bands.shape[1], dtype=np.uint64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(done, len(texts)),
                        "n_shingles": pa.array(sizes),
                        "set_print": pa.array([p.tobytes() for p in prints], pa.binary()),
                        "bands": pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64())),
                        "signature": pa.array([r.tobytes() for r in ranks.astype(np.uint8)], pa.binary()),
                    }
                )
                done += len(texts)

    return sign


def _forest_rows(ids: np.ndarray, links: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    a = np.concatenate([np.full(len(js), ids[i]) for i, js in links]) if links else np.zeros(0, np.int64)
    b = np.concatenate([ids[js] for _, js in links]) if links else np.zeros(0, np.int64)
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _alike(least: float):
    """Links within blocks of signatures: the share of equal slots is at least ``least``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "block_a", "block_b"]):
            ids, part = table["doc_id"].to_numpy(), table["part"].to_numpy()
            signs = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(len(ids), SLOTS)
            links = []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                own, forest = signs[lo:hi], Forest(hi - lo)
                crossing = part[lo] != part[lo:hi].max() or part[lo:hi].min() != part[lo]
                for i in range(hi - lo - 1):
                    apart = np.flatnonzero(forest.root[i + 1 :] != forest.root[i]) + i + 1
                    if crossing:
                        apart = apart[part[lo + apart] != part[lo + i]]
                    if apart.size:
                        near = apart[(own[apart] == own[i]).mean(axis=1) >= least]
                        links.append((lo + i, lo + forest.join(i, near)))
            yield _forest_rows(ids, links)

    return find


def _linked(similarity: float, words: int):
    """Links within blocks of whole texts: shared shingles are at least that part of all shingles."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["probable", "block_a", "block_b"]):
            ids, part = table["doc_id"].to_numpy(), table["part"].to_numpy()
            links = []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                hashes, sizes = shingle_sets(table["text"].slice(lo, hi - lo).combine_chunks(), words)
                distinct, members = np.unique(hashes, return_inverse=True)
                ends, forest = np.cumsum(sizes), Forest(hi - lo)
                crossing = len(np.unique(part[lo:hi])) > 1
                own = np.zeros(len(distinct), dtype=bool)
                for i in range(hi - lo - 1):
                    if (forest.root[i + 1 :] == forest.root[i]).all():
                        continue
                    mine = members[ends[i] - sizes[i] : ends[i]]
                    own[mine] = True
                    shared = np.add.reduceat(own[members[ends[i] :]], ends[i:-1] - ends[i], dtype=np.int64)
                    own[mine] = False
                    union = sizes[i] + sizes[i + 1 :] - shared
                    near = np.flatnonzero(shared * 1000 >= union * round(similarity * 1000)) + i + 1
                    if crossing:
                        near = near[part[lo + near] != part[lo + i]]
                    links.append((lo + i, lo + forest.join(i, near)))
            yield _forest_rows(ids, links)

    return find


def near_duplicates(docs: DataFrame, similarity: float = 0.85, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets' Jaccard similarity is at least
    ``similarity``, 0.8 or more; ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the document that has it.  Texts that are null or have no word are linked
    with nothing.  Rows with a null ``doc_id`` are kept, without a component.  A ``doc_id``
    on several rows is placed by each row's own text.  Only ``doc_id`` and ``text`` are read.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_print binary, bands array<long>, signature binary"
    signed = saved(texts.mapInArrow(_sign(words), schema), "signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = saved(filled.groupBy("set_print").agg(F.min("doc_id").alias("first_id")), "text-classes")
    firsts = filled.join(classes.select("set_print", F.col("first_id").alias("doc_id")), ["set_print", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    firsts = saved(firsts.select("doc_id", "bands", "signature"), "first-texts")

    # Bands of like documents hold the same members again and again; one of each is enough.
    banded = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("doc_id")
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("x"), F.sum(mark % 1_000_003).alias("s"), F.min("doc_id").alias("m")
    )
    buckets = buckets.where("n > 1").groupBy("n", "x", "s", "m").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    members = banded.join(buckets, "bucket").join(firsts.select("doc_id", "signature"), "doc_id")
    alike = in_blocks(members, "bucket", "doc_id", BLOCK).select("bucket", "block_a", "block_b", "part", "doc_id", "signature")
    probable = saved(components(alike.mapInArrow(_alike(similarity - SLACK), "a long, b long")), "probable-groups")

    grouped = texts.join(probable.select(F.col("vertex").alias("doc_id"), F.col("component").alias("probable")), "doc_id").dropDuplicates(["doc_id"])
    sizes = saved(grouped.select("probable", F.octet_length("text").alias("bytes")), "group-sizes").groupBy("probable").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    whole = in_blocks(grouped.join(sizes, "probable"), "probable", "doc_id", BLOCK, "bytes", BLOCK_BYTES)
    links = whole.select("probable", "block_a", "block_b", "part", "doc_id", "text").mapInArrow(_linked(similarity, words), "a long, b long")
    groups = components(links)

    placed = classes.join(groups.withColumnRenamed("vertex", "first_id"), "first_id", "left").select("set_print", F.coalesce("component", "first_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_print")).alias("set_print"))
    component = F.coalesce("component", "doc_id")
    return found.join(placed, "set_print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the one with the smallest id is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
