"""Chat logs, shards and the corpus pipeline on small made-up tables."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from eventworks.llm import chat, sharding
from tests.llm.test_texts import table


def test_logs_fold_into_final_messages_and_back(spark):
    # Made-up chat events with control strings in them.
    tricky = "a\\|b <|end|> \\<|turn|> \\"
    events = [
        (1, 1, 1, "delta", "user", "Hi "), (1, 1, 2, "delta", None, "there"),
        (1, 2, 1, "delta", "assistant", "bad"), (1, 2, 2, "regenerate", None, tricky), (1, 2, 3, "delta", None, "!"),
        (1, 3, 1, "delta", "assistant", "old"), (1, 3, 2, "edit", None, None),
        (None, 1, 1, None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    formatted = chat.format_conversations(chat.final_messages(log))
    got = {r["conv_id"]: r for r in formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_spans(F.col("formatted")).alias("spans")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "Hi there"), ("assistant", tricky + "!"), ("assistant", "")]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]
    learned = [got[1]["formatted"][s["start"] : s["end"]] for s in got[1]["spans"]]
    assert [x.replace("\\\\", "\0").replace("\\|", "|").replace("\0", "\\") for x in learned] == [tricky + "!", ""]


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for bits, dimensions in ((3, 2), (2, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = np.argsort(place := sharding.hilbert_index(cells, bits))
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_every_row_once(spark):
    docs = table(spark, ["same"] * 40 + ["é" * i for i in range(30)] + [None, ""]).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 5)))
    rows = sharding.assign_shards(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(72))
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(9)) for s in slots)
    assert {r["size"] for r in rows if r["doc_id"] >= 70} == {1}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_of_each_group(spark, sf_small):
    import corpus_pipeline as pipeline

    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    kept = pipeline.drop_near_duplicates(spark, docs.unionByName(docs.limit(20)), sf_small)
    assert kept.columns == docs.columns
    assert kept.count() == kept.select("doc_id").distinct().count() == kept.select("text").distinct().count()
    masked = pipeline.mask_secrets(spark, docs, sf_small)
    assert masked.count() == docs.count() and masked.where("n_chars <> length(text)").count() == 0
    assert pipeline.run(spark, sf_small).select("doc_id").distinct().count() <= kept.count()
