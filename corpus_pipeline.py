"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the Spark session, the documents that the
step before it left, and the folder of input tables, and returns a DataFrame.  All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import held_out, saved
from eventworks.llm.language import UNDETERMINED, identify_language, least_fits, train_language_model
from eventworks.llm.near_text import near_duplicates
from eventworks.llm.packing import VOCABULARY, pack_documents
from eventworks.llm.secrets import redact_secrets
from eventworks.llm.toxicity import THRESHOLD, labelled_texts, score_toxicity, train_toxicity_model
from eventworks.tables import read_table

#: Least Jaccard similarity of the five-word shingles of near duplicates.
SIMILARITY = 0.8
#: Up to so many ids of dropped documents, some 100 MB in memory, are sent to all executors.
BROADCAST_IDS = 2_000_000


def _text_apart(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, whose other names then clash with none of a stage's own."""
    return docs.select("text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of ``THRESHOLD`` or more.

    The model learns from ``labels``.  Null and empty texts stay, and so do all where the
    labels known are all alike, as nothing then tells toxic texts apart.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity_model(labelled_texts(docs, labels.where(~held_out(F.col("doc_id")))))
    if model.trees is None:
        return docs
    scored = score_toxicity(_text_apart(docs), model)
    return scored.where((F.col("toxicity") < THRESHOLD) | (F.coalesce("text", F.lit("")) == "")).select("row.*")


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents in no recognisable language, and fill in ``lang`` where it is null.

    A text goes if it is null, has no letter, is less likely in every learned language than
    labelled texts are, or no learned language is likelier than all others together.  Where
    nothing can be learned, all documents stay.
    """
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    least = least_fits(docs.where(held_out(F.col("doc_id"))), model)
    found = identify_language(docs, model, least).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") > 0.5))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents are near duplicates if at least ``SIMILARITY`` of their shingles are the same.
    Documents without a word are no duplicates and stay.  Of rows that share an id one stays.
    """
    found = saved(near_duplicates(docs, similarity=SIMILARITY).select("doc_id", "kept"), "duplicate-decisions")
    dropped = saved(found.where(~F.col("kept")).select("doc_id").distinct(), "dropped-ids")
    # Few ids go to the documents; otherwise the documents, whole texts, are shuffled to the ids.
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark and count the characters anew; no document goes."""
    masked = redact_secrets(_text_apart(docs))
    size = F.coalesce(F.length("text"), F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": size}
    return masked.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of power-of-two lengths; see ``eventworks.llm.packing``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to what the one before it has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
