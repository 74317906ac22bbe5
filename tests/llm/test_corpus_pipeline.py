"""Stages of the corpus pipeline on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_in_no_learned_language_go(spark):
    english, german = "the cat and the dog went over there with them".split(), "der hund und die katze gingen mit ihnen über das feld".split()
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(w, k=12)), lang) for _ in range(200) for w, lang in ((english, "en"), (german, "de"))]
    clean = ["the dog went there", "die katze und der hund", "the cat"]
    # The last of these is random letters, made up for the test.
    unknown = ["Это предложение написано на русском языке.", "Αυτή η πρόταση είναι γραμμένη στα ελληνικά.", "この文章は日本語で書かれています。", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200))]
    rows += [(t, None) for t in clean + unknown]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate(rows)], SCHEMA)
    left = {r["doc_id"]: r["lang"] for r in pipeline.drop_unreadable(spark, docs, "").collect()}
    assert left.keys() == set(range(403))
    assert [left[i] for i in range(400, 403)] == ["en", "de", "en"]


@pytest.mark.parametrize("broadcast_ids", [0, pipeline.BROADCAST_IDS])
def test_copies_with_four_fifths_in_common_go(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(pipeline, "BROADCAST_IDS", broadcast_ids)
    words = [f"w{i}" for i in range(200)]
    changed = ["new" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]  # 176 of 216 shingles are shared
    docs = spark.createDataFrame([(i, " ".join(t), "en", "web", 0) for i, t in enumerate([words, changed, words[::-1]])], SCHEMA)
    assert sorted(r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_clashing_names_and_labels_of_one_kind(spark, tmp_path):
    # Made-up texts; the additional columns have names that the operators use themselves.
    texts = ["you are all fools", "a quiet day", "", None] * 8
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    for name in ("secret_spans", "toxicity_raw", "toxicity", "label"):
        docs = docs.withColumn(name, F.lit("kept"))
    for kinds in ([1], [0, 1]):
        labels = spark.createDataFrame([(i, 1, kinds[i % len(kinds)], "x") for i in range(32)], "doc_id long, quality int, toxic int, label string")
        labels.write.mode("overwrite").parquet(str(tmp_path / "labels.parquet"))
        left = pipeline.drop_toxic(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and left.where("coalesce(text, '') = ''").count() == 16
        assert left.count() == 32 or len(kinds) == 2
        masked = pipeline.mask_secrets(spark, left, str(tmp_path))
        assert masked.columns == docs.columns and masked.where("secret_spans = 'kept' and toxicity = 'kept'").count() == left.count()
