"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

A lexicon is learned first: words and word beginnings that are much more frequent in toxic
texts than in others.  A text is then described by numbers only: how densely lexicon terms
occur, how near they stand to a second-person pronoun, and the rates of capitals,
punctuation and obfuscated words.  Boosted trees learn from texts that the lexicon has not
seen, and isotonic regression turns their output into probabilities on further ones.

Together the three learn from all labelled texts, each text serving one of them; every text
is read whole for its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import held_out, saved, use_small_batches
from eventworks.tables import read_table

THRESHOLD = 0.3
#: Up to so many labels, some 100 MB in memory, are sent to all executors.
BROADCAST_LABELS = 2_000_000
STEM_LENGTHS = (3, 4, 5, 6)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer ti tus usted ustedes vosotros".split()
)
NEAR = 6
_WORD = re.compile(r"[^\W_]+")
#: A word with digits or signs among its letters, as in id1ot, f@ke or i.d.i.o.t
_OBFUSCATED = re.compile(r"[^\W\d_](?:[0-9@$!*.]+[^\W\d_]+){1,}")
_PLAIN = str.maketrans("013457@$!", "oieastasi", "*.")
FEATURES = (
    "lexicon_density", "lexicon_weight", "lexicon_hits", "distinct_terms", "near_second_person",
    "capitals", "punctuation", "exclamations", "obfuscated", "obfuscated_hits", "words",
)


@lru_cache(10_000)
def terms(word: str) -> list[str]:
    """The word and its beginnings, marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n)]


class Lexicon(dict):
    """Weight of each word: that of its strongest known term, else 0; remembers what it has seen."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 100_000:
            self.clear()
        self[word] = weight = max((self.weights.get(t, 0.0) for t in terms(word)), default=0.0)
        return weight


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The numbers named in ``FEATURES``; all zero for an empty text."""
    words = _WORD.findall(text.lower())
    n, size = max(1, len(words)), max(1, len(text))
    weights = np.fromiter(map(lexicon.__getitem__, words), dtype=np.float64, count=len(words))
    hits = np.flatnonzero(weights)
    near = 0
    if hits.size:
        you = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if you.size:
            at = np.searchsorted(you, hits)
            gap = np.minimum(np.abs(you[np.minimum(at, you.size - 1)] - hits), np.abs(you[np.maximum(at - 1, 0)] - hits))
            near = int((gap <= NEAR).sum())
    hidden = [w.lower().translate(_PLAIN) for w in _OBFUSCATED.findall(text)]
    codes = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    capitals = int(((codes >= 65) & (codes <= 90)).sum())
    signs = int(((codes > 32) & (codes < 48) | (codes > 57) & (codes < 65) | (codes > 90) & (codes < 97) | (codes > 122) & (codes < 127)).sum())
    return [
        100.0 * hits.size / n, 100.0 * float(weights.sum()) / n, float(min(hits.size, 50)), float(min(50, len({words[i] for i in hits[:5000]}))), 100.0 * near / n,
        capitals / size, signs / size, text.count("!") / size, 100.0 * len(hidden) / n, float(min(50, sum(lexicon[w] > 0 for w in hidden))), float(np.log1p(len(words))),
    ]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            counts[label].update({t for w in set(_WORD.findall(text.lower())) for t in terms(w)})
        clean, toxic = counts
        found = list(clean | toxic)
        yield pa.RecordBatch.from_pydict({"term": found, "clean": [clean[t] for t in found], "toxic": [toxic[t] for t in found]})


def learn_lexicon(labelled: DataFrame, size: int = 2000) -> dict[str, float]:
    """Up to ``size`` terms that surely mark toxic texts, with the log of the odds they raise.

    ``labelled`` has ``text`` and ``label``.  A term counts if the lower end of its log odds
    ratio's 95 % interval is above 1, which rare words cannot reach by chance.
    """
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return {}
    counted = labelled.mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    cells = [F.col("toxic") + 0.5, F.lit(bad + 0.5) - F.col("toxic"), F.col("clean") + 0.5, F.lit(good + 0.5) - F.col("clean")]
    odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    sure = odds - 1.96 * F.sqrt(sum((1 / c for c in cells), F.lit(0.0)))
    best = counted.where(F.col("toxic") >= 3).withColumns({"odds": odds, "sure": sure}).where("sure > 1").orderBy(F.desc("sure"), "term").limit(size)
    return {r["term"]: r["odds"] for r in best.select("term", "odds").collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    use_small_batches(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Lexicon(weights.value)
        for texts in batches:
            yield pa.array([text_features(t.as_py() or "", known) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("toxicity_features", array_to_vector(describe("text")))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``label`` and ``weight`` (1) of all documents with a label and a text.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not; other rows are left out).  Up to
    ``BROADCAST_LABELS`` of them are sent to the documents; more are joined by a shuffle.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return docs.select("doc_id", "text").where("text is not null").join(labels, "doc_id").select("text", "label", F.lit(1.0).alias("weight"))


def train_toxicity_model(labelled: DataFrame, rounds: int = 20, seed: int = 5) -> ToxicityModel:
    """Learn from all texts of ``labelled``, which has the columns of ``labelled_texts``.

    Two fifths of the texts serve the lexicon, two fifths the trees, the rest calibration.
    With fewer than two labels the model only knows the base rate.
    """
    use_small_batches(labelled.sparkSession)
    known = saved(labelled.withColumn("part", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(5))), "labelled-texts")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel({}, None, None, float(totals.get(1, 0) > 0))
    lexicon = learn_lexicon(known.where("part < 2"))
    rest = saved(_with_features(known.where("part >= 2"), lexicon).drop("text"), "toxicity-features")
    fit, check = rest.where("part < 4"), rest.where("part = 4")
    if fit.select("label").distinct().count() < 2:
        fit = rest
    trees = GBTClassifier(featuresCol="toxicity_features", labelCol="label", maxIter=rounds, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=seed).fit(fit)
    if check.select("label").distinct().count() < 2:
        check = rest
    scored = _raw_scores(check, trees)
    calibration = IsotonicRegression(featuresCol="toxicity_raw", labelCol="label", weightCol="weight").fit(scored)
    return ToxicityModel(lexicon, trees, calibration, totals[1] / (totals[0] + totals[1]))


def _raw_scores(described: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    plain = trees.copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol("toxicity_probability")
    return plain.transform(described).withColumn("toxicity_raw", F.get(vector_to_array("toxicity_probability"), 1)).drop("toxicity_probability")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the column ``text`` is toxic.

    Null texts are scored like empty ones.  A column ``toxicity`` that ``docs`` already had
    is replaced; other columns stay.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.base_rate))
    raw = _raw_scores(_with_features(docs.drop("toxicity"), model.lexicon), model.trees)
    scored = model.calibration.copy().setPredictionCol("toxicity").transform(raw)
    return scored.withColumn("toxicity", F.least(F.greatest("toxicity", F.lit(0.0)), F.lit(1.0))).drop("toxicity_features", "toxicity_raw")


def score_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity_model(labelled_texts(docs, labels.where(~held_out(F.col("doc_id")))))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
