"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and runs of one to three characters are hashed into a fixed number
of buckets.  Spark counts the buckets per language over all labelled texts; the matrix of
log probabilities (languages x buckets) has a fixed size and is broadcast, and Arrow
batches are scored in numpy by adding the rows that a text's n-grams select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import byte_slices, held_out, use_small_batches
from eventworks.tables import read_table

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"
#: Characters from which on a text is held to the next limit of likelihood.
LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1024)
MARGIN = 2.5
#: Bytes of text whose n-grams are held at once, at some 100 bytes for each.
SLICE = 1 << 17
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint64)
_NOT_LETTERS = np.array([chr(c).isalpha() is False for c in range(128)])


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray
    """One row per bucket and one column per language; a last row of zeros for no n-gram."""
    prior: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, shape (characters, 3), and the position at which each text starts.

    Every text is followed by two blanks that start no n-gram, so none spans two texts.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(t + "  " for t in lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered)) + 2
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    letters = np.where((codes < 128) & _NOT_LETTERS[np.minimum(codes, 127)], 32, codes).astype(np.uint64)
    out = np.empty((len(codes), LONGEST), dtype=np.int64)
    value = np.zeros(len(codes), dtype=np.uint64)
    for n in range(LONGEST):
        value = value * _FACTORS[0] + np.concatenate([letters[n:], np.full(n, 32, dtype=np.uint64)]) + np.uint64(n + 1)
        mixed = (value ^ (value >> np.uint64(15))) * _FACTORS[1]
        out[:, n] = ((mixed ^ (mixed >> np.uint64(23))) * _FACTORS[2] >> np.uint64(9)) % np.uint64(BUCKETS)
    ends = starts + lengths
    out[ends - 1] = BUCKETS
    out[ends - 2] = BUCKETS
    return out, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of each language over all texts of a task, one row per language and bucket."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        frame = pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].to_pylist()})
        for lang, texts in frame.groupby("lang")["text"]:
            total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
            for part in byte_slices(pa.array(texts, pa.string()), SLICE):
                total += np.bincount(ngram_buckets(part.to_pylist())[0].ravel(), minlength=BUCKETS + 1)
    for lang, total in totals.items():
        used = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int32), "n": total[used]})


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows where either is null are left out.

    All labelled texts are counted.  Without any labelled row the model knows no language and
    every prediction is ``und``.
    """
    use_small_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), dtype=np.float32), np.zeros(0))
    counted = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = {l: i for i, l in enumerate(languages)}
    np.add.at(counts, (counted["bucket"].to_numpy(int), counted["lang"].map(column).to_numpy(int)), counted["n"].to_numpy(float))
    log_prob = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32)
    prior = np.log(np.array([totals[l] for l in languages]) / sum(totals.values()))
    return LanguageModel(languages, log_prob, prior)


def score_texts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text and its posterior probability."""
    buckets, starts = ngram_buckets(texts)
    points = model.log_prob[buckets[:, 0]]
    for n in range(1, LONGEST):
        points = points + model.log_prob[buckets[:, n]]
    total = np.add.reduceat(points, starts, axis=0, dtype=np.float64) + model.prior
    best = total.argmax(axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return best, 1.0 / odds.sum(axis=1)


def text_fit(texts: list[str], model: LanguageModel, best: np.ndarray) -> np.ndarray:
    """Mean log probability of each text's n-grams in the language ``best``."""
    buckets, starts = ngram_buckets(texts)
    language = np.repeat(best, np.diff(np.append(starts, len(buckets))))
    total = np.add.reduceat(model.log_prob[buckets, language[:, None]].sum(axis=1, dtype=np.float64), starts)
    return total / np.maximum(1, np.add.reduceat((buckets < BUCKETS).sum(axis=1), starts))


def _length_class(texts: list[str]) -> np.ndarray:
    return np.searchsorted(LENGTHS, np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), side="right").clip(1) - 1


def least_fits(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """The ``text_fit`` that texts of a language almost always reach: a row per length, a column per language.

    ``labelled`` has texts that the model has not learned from; all of them count.  Short
    texts vary more, so beginnings of each of ``LENGTHS`` are looked at.  The limit lies five
    standard deviations below the median, and at least ``MARGIN``, as texts on other subjects
    use other words.  The deviation is taken from the quartile, so that odd texts among the
    labelled ones do not lower the limit.  A length that fewer than 20 texts of a language
    reach has the limit of the length before it, or none.
    """
    use_small_batches(labelled.sparkSession)
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    known = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isin(model.languages)).select("lang", F.substring("text", 1, LENGTHS[-1]).alias("text"))

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {l: i for i, l in enumerate(shared.value.languages)}
        for batch in batches:
            start = 0
            for part in byte_slices(batch["text"], SLICE):
                texts = part.to_pylist()
                languages = np.array([column[l] for l in batch["lang"].slice(start, len(texts)).to_pylist()])
                start += len(texts)
                for k, length in enumerate(LENGTHS):
                    long = [i for i, t in enumerate(texts) if len(t) >= length]
                    if long:
                        fit = text_fit([texts[i][:length] for i in long], shared.value, languages[long])
                        yield pa.RecordBatch.from_pydict({"language": languages[long], "length": np.full(len(long), k), "fit": fit.round(3)})

    # Rounded, the values are few, however many texts there are.
    counted = known.mapInArrow(fits, "language long, length long, fit double").groupBy("language", "length", "fit").count()
    quartiles = counted.groupBy("language", "length").agg(F.sum("count").alias("texts"), F.percentile("fit", [0.25, 0.5], F.col("count")).alias("at"))
    limits = np.full((len(LENGTHS), len(model.languages)), -np.inf)
    for r in quartiles.where("texts >= 20").collect():
        low, middle = r["at"]
        limits[r["length"], r["language"]] = middle - max(5 * (middle - low) / 0.6745, MARGIN)
    for k in range(1, len(LENGTHS)):
        limits[k] = np.where(np.isinf(limits[k]), limits[k - 1], limits[k])
    return limits


def identify_language(docs: DataFrame, model: LanguageModel, least: np.ndarray | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) from the column ``text``.

    A text that is null, empty or without any letter gets ``und`` and 0, and so does one
    whose n-grams are less likely than ``least`` (see ``least_fits``) in the best language.
    Equal texts get equal answers; columns of these two names that ``docs`` already had are
    replaced.
    """
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    per_slice = max(1 << 14, (1 << 20) // max(4, len(model.languages)))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        known, langs, scores = shared.value, [], []
        for part in byte_slices(texts, per_slice):
            read = [t or "" for t in part.to_pylist()]
            best, score = score_texts(read, known)
            fits = np.ones(len(read), dtype=bool) if least is None else text_fit(read, known, best) >= least[_length_class(read), best]
            langs += [known.languages[i] if fit else UNDETERMINED for i, fit in zip(best, fits, strict=True)]
            score = np.where(fits, score, 0.0)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # A deterministic function would run a second time, in a worker of its own, for a filter on its result.
    return docs.withColumn("lang_pred", predict.asNondeterministic()("text")).withColumns(
        {
            "lang_pred": F.when(readable, F.col("lang_pred")["lang"]).otherwise(F.lit(UNDETERMINED)),
            "lang_score": F.when(readable, F.col("lang_pred")["score"]).otherwise(F.lit(0.0)),
        }
    )


def identify_language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
