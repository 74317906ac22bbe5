"""Importance resampling: draw documents so that they resemble a target collection.

Runs of one to three words are hashed to a fixed number of buckets.  A bucket's gain is the
logarithm of how much likelier it is in the target than in the documents; a document's
weight is the sum of its features' gains.  Random numbers that depend on the document's id
alone turn "draw with a probability that follows the weight" into "take the highest scores".
The lowest score that is drawn is found by bisection with exact counts over the written
scores, so that no task and no machine ever holds or sorts all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import ranked, saved, use_small_batches
from eventworks.llm.plain_words import parts, plain
from eventworks.tables import read_table

BUCKETS = 10_000
#: Thresholds that one job counts at once; 15 halve the interval four times.
MARKS = 15


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text its number of words and the buckets of the features that end in it.

    The checksum of a run goes on from that of the run without its last word.
    """
    seen = pair = single = 0
    for part in parts(plain(text)):
        found, words = [], part.split()
        for word in words:
            tail = b" " + word
            if seen > 1:
                found.append(crc32(tail, pair))
            if seen:
                pair = crc32(tail, single)
                found.append(pair)
            single = crc32(word)
            found.append(single)
            seen += 1
        yield len(words), np.array(found, dtype=np.int64) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch["text"].cast(pa.large_binary()))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in _texts(batch):
            for _, buckets in feature_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    filled = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": filled, "features": total[filled]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of the column ``text`` in each bucket; a task hands on one line for each bucket."""
    counted = texts.select("text").mapInArrow(_tally, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.collect():  # at most BUCKETS rows
        total[row["bucket"]] = row["features"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for i, text in enumerate(_texts(batch)):
                for count, buckets in feature_buckets(text):
                    words[i] += count
                    features[i] += len(buckets)
                    weights[i] += gains[buckets].sum()
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": words, "n_features": features, "weight": weights})

    return weigh


def highest_threshold(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest integer that at least ``wanted`` of the values reach, by exact counts."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = -((low - high) // (MARKS + 1))
        marks = [m for m in range(low + step, low + step * MARKS + 1, step) if m <= high]
        counts = rows.agg(*[F.count_if(value >= m) for m in marks]).first()
        reached = [m for m, count in zip(marks, counts, strict=True) if count >= wanted]
        missed = marks[len(reached) :]
        low, high = (reached or [low])[-1], missed[0] - 1 if missed else high
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words and an id, ``percent`` in a hundred
    (rounded down) are drawn, those with the highest scores, ties to the smaller id; ``rank``
    counts them from 1 and is null for all others.  Rows with the same id and text have the
    same score and are drawn together, even if that makes the draw larger.  A null or empty
    text has no features and weight 0; a null id has no score.  Whole texts count, whatever
    their length.  With an empty ``target`` all buckets are equally likely in it.  Only
    ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target`` are read.
    """
    use_small_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = texts.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    lift = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = saved(weighed.withColumn("score", F.col("weight") + lift), "scores")

    fit = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    wanted = percent * fit.count() // 100
    drawn = F.lit(False)
    if wanted:
        cut = highest_threshold(fit, F.col("score"), wanted)
        tied = fit.where(F.col("score") == cut)
        # ~id falls as the id grows, without leaving the range of a long.
        smaller = F.bitwise_not("doc_id")
        last = highest_threshold(tied, smaller, wanted - fit.where(F.col("score") > cut).count())
        above = (F.col("score") > cut) | ((F.col("score") == cut) & (smaller >= last))
        drawn = F.coalesce((F.col("n_words") >= least_words) & above, F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score"]
    chosen = ranked(scored.where(drawn).select(columns), "rank", F.col("score").desc(), F.col("doc_id").asc())
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return chosen.select(*columns, (F.col("rank") + 1).alias("rank")).unionByName(rest)


def resample_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that most resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["text"]))
