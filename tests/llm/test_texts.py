"""Text operators on small made-up texts, odd rows included."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventworks.llm import language, packing, secrets, sentence_pieces, toxicity
from eventworks.llm.common import in_blocks
from eventworks.llm.near_text import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long"


def table(spark, texts, first=0):
    """Documents with an additional column, n, whose name operators also use inside."""
    return spark.createDataFrame([(first + i, t, "en", "web", len(t or ""), 7) for i, t in enumerate(texts)], SCHEMA)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    for base in texts[:6]:
        for edits in (0, 1, 2, 3, 4, 5):
            changed = base.split()
            for at in rng.sample(range(200), edits):
                changed[at] = "new"
            texts.append(" ".join(changed).upper() if edits == 2 else "\t".join(changed))
    texts += [None, "", " \n", None, "one two", "ONE  two", "one two three"]
    got = {r["doc_id"]: r for r in near_duplicates(table(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < len(texts) - 20
    for i in range(len(texts)):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), group[i], group[i] == i)
    assert near_duplicates(table(spark, [])).count() == 0


def test_every_pair_of_a_split_group_meets_once(spark):
    members = spark.range(50).select(F.lit(1).alias("group"), F.col("id").alias("item"), F.lit(50).alias("n"))
    met = {}
    for r in in_blocks(members, "group", "item", 10).collect():
        met.setdefault((r["block_a"], r["block_b"]), []).append((r["item"], r["part"]))
    pairs = [(i, j) for (a, b), rows in met.items() for i, p in rows for j, q in rows if i < j and (a == b or p != q)]
    assert sorted(pairs) == [(i, j) for i in range(50) for j in range(i + 1, 50)]


def test_packed_pieces_give_back_the_token_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = [None, "", "Hello, World | again|", "a b c " * 900, "naïve 漢字   x", "<|endoftext|> A <|ENDOFTEXT|> a", "x<|ENDOFTEXT|>y x<|endoftext|>y"]
    pieces = packing.pack_documents(table(spark, texts), path, sequence=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r["start"], r["length"], r["ids"]) for r in pieces if r["doc_id"] == i)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert b"".join(p[2] for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p[0] for p in own] == [sum(p[1] for p in own[:k]) for k in range(len(own))]
        assert all(p[1] <= 64 and p[1] & (p[1] - 1) == 0 for p in own)
    assert len({r["sequence_id"] for r in pieces}) == len(pieces)
    assert packing.pack_documents(table(spark, []), path).count() == 0


def test_words_driven_out_of_the_table_are_encoded_anew(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    monkeypatch.setattr(packing, "PLACES", 8)
    monkeypatch.setattr(packing, "REMEMBERED", 300)
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    for i in range(30):
        text = " ".join(f"word{j % 40} w{i * j}" for j in range(60))
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets_are_found_and_masked(spark):
    # None of these keys is real; they are made up for the test.
    texts = [
        'é password = "hunter2secret" end', "TOKEN:abc", "AKIA" + "Q7" * 9, "x" + "0123456789abcdef" * 2, None, "",
        "key Zq8RtY2uPw5LkJ3hGf7DsA9xCv1B", "id 123e4567-e89b-12d3-a456-426614174000",
    ]
    found = secrets.find_secrets(table(spark, texts)).orderBy("doc_id")
    spans = [r[0] for r in found.select(secrets.span_list(F.col("secret_spans"))).collect()]
    assert spans[0] == "assign:2:27"
    assert spans[1] == "" and spans[4:6] == ["", ""] and spans[7] == ""
    assert "access:0:22" in spans[2] and "hex:1:33" in spans[3] and spans[6] == "entropy:4:32"
    masked = [r["text"] for r in secrets.redact_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == 'é [SECRET]" end' and masked[4:6] == [None, ""] and masked[6] == "key [SECRET]"


def test_entropy_of_sliding_windows(spark):
    from collections import Counter
    from math import log2

    strings = ["abcdefghij" * 3, "aaaaaaaaaaaaaaaaaaaaaabc", "a1B2c3D4e5F6g7H8i9J0kLmN", "short"]
    got = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.window_entropy(F.col("s")).alias("e")).collect()
    for r in got:
        windows = [Counter(r["s"][i : i + secrets.WINDOW]) for i in range(len(r["s"]) - secrets.WINDOW + 1)]
        wanted = max((-sum(n / secrets.WINDOW * log2(n / secrets.WINDOW) for n in w.values()) for w in windows), default=None)
        assert r["e"] == (None if wanted is None else pytest.approx(wanted, abs=1e-9))


def test_pieces_decode_to_the_text_and_are_the_best_path(spark):
    pieces = sentence_pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))
    texts = ["Hello world!", "  two  blanks ", "naïve 漢字 \U0001f600\n\tx", None, "", "a" * 300, "Hello world!"]
    got = sentence_pieces.decode_ids(sentence_pieces.encode_texts(table(spark, texts), pieces), pieces).orderBy("doc_id").collect()
    assert [r["decoded"] for r in got] == [t or "" for t in texts]
    scores = {r["piece"]: r["score"] for r in pieces.where("piece is not null").collect()}
    by_id = {r["id"]: r["score"] for r in pieces.collect()}
    word = "▁extraordinarily"
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max(best[s] + scores.get(word[s:end], float("-inf")) for s in range(end))
    ids = sentence_pieces.encode_words(spark.createDataFrame([(word,)], "word string"), pieces).first()["ids"]
    assert sum(by_id[i] for i in ids) == pytest.approx(best[-1])


def test_blocks_of_texts_do_not_change_their_pieces(spark):
    pieces = sentence_pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))
    docs = table(spark, ["the cat sat", None, "", "on the mat " * 40, "the cat sat", "a cat, a mat"])
    docs = docs.union(docs)
    whole, split = (sorted((r["doc_id"], r["ids"]) for r in sentence_pieces.encode_texts(docs, pieces, size).collect()) for size in (1 << 20, 50))
    assert whole == split
    assert len(whole) == 12 and whole[0][1] == whole[8][1] != []


def test_texts_are_encoded_where_they_are_read(spark):
    pieces = sentence_pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))
    encoded = sentence_pieces.encode_texts(table(spark, ["the cat sat", None, "x" * 5000]), pieces)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert [len(r["ids"]) > 0 for r in encoded.orderBy("doc_id").collect()] == [True, False, True]


def test_unknown_and_null_ids_decode_to_nothing(spark):
    pieces = sentence_pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))
    cat = sentence_pieces.encode_words(spark.createDataFrame([("▁cat",)], "word string"), pieces).first()["ids"]
    lists = spark.createDataFrame([(0, [None, *cat, 10**6, -1]), (1, None), (2, [])], "doc_id long, ids array<int>")
    for rows in (lists, lists.where("doc_id > 0")):
        assert {r["doc_id"]: r["decoded"] for r in sentence_pieces.decode_ids(rows, pieces).collect()} == {r["doc_id"]: {0: "cat", 1: None, 2: ""}[r["doc_id"]] for r in rows.collect()}


def test_languages_of_unseen_texts(spark):
    english, german = "the cat and the dog went over there with them".split(), "der hund und die katze gingen mit ihnen über das feld".split()
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(w, k=12)), lang, None, None, 0) for i in range(60) for w, lang in ((english, "en"), (german, "de"))]
    model = language.train_language_model(spark.createDataFrame(rows, SCHEMA))
    texts = ["the dog went there", "die katze und der hund", None, "", "123 !?", "über" * 5000]
    got = language.identify_language(table(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r["lang_score"] <= 1 for r in got)
    nothing = language.train_language_model(table(spark, []))
    assert language.identify_language(table(spark, ["x"]), nothing).first()["lang_pred"] == "und"


def test_filtered_texts_are_scored_once(spark):
    docs = table(spark, ["the cat", "a dog", None])
    found = language.identify_language(docs, language.train_language_model(docs)).where("lang_pred <> 'und' and lang_score > 0.5")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("ArrowEvalPython", plan)) == 1
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1]


def test_all_texts_count_for_a_language(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(8)) for _ in range(4000)]
    docs = spark.createDataFrame([(i, t, "en", None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    model = language.train_language_model(docs)
    counts = np.bincount(language.ngram_buckets(texts)[0].ravel(), minlength=language.BUCKETS + 1)[: language.BUCKETS] + 0.5
    assert np.allclose(model.log_prob[:-1, 0], np.log(counts / counts.sum()), atol=1e-4)
    low, middle = np.quantile(language.text_fit([t[:16] for t in texts if len(t) >= 16], model, np.zeros(sum(len(t) >= 16 for t in texts), dtype=int)), [0.25, 0.5])
    least = language.least_fits(docs, model)
    assert least[1, 0] == pytest.approx(middle - max(5 * (middle - low) / 0.6745, language.MARGIN), abs=0.01)
    assert least[-1, 0] == least[3, 0]


@pytest.mark.parametrize("broadcast_labels", [0, toxicity.BROADCAST_LABELS])
def test_all_labelled_texts_are_learned_from(spark, monkeypatch, broadcast_labels):
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", broadcast_labels)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") != 7, F.format_string("text %d", "id")).alias("text"))
    labels = spark.range(16_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") >= 5, F.col("id") % 2).alias("label"))
    found = toxicity.labelled_texts(docs, labels).groupBy("label").agg(F.count_distinct("text").alias("texts"), F.sum("weight").alias("weight"))
    assert sorted(map(tuple, found.collect())) == [(0, 7997, 7997.0), (1, 7997, 7997.0)]


def test_learning_languages_holds_few_ngrams_at_once():
    texts = ["all of these short texts are in one batch"] * 50_000
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    (found,) = language._count(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(found["n"].to_pylist()) == 3 * len("".join(texts))
    assert peak < 40 << 20


def test_toxicity_of_unseen_texts(spark):
    # Made-up insults stand for toxic texts.
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=30)
        if i % 3 == 0:
            words[5:5] = ["you", rng.choice(["blorgface", "zigwit"]), "!"]
        rows.append((" ".join(words), int(i % 3 == 0), 1.0))
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, label int, weight double"))
    texts = [" ".join(rng.choices(plain, k=30)) for _ in range(10)] + ["you zigwit ! " + " ".join(rng.choices(plain, k=28)) for _ in range(10)] + [None, ""]
    scores = [r["toxicity"] for r in toxicity.score_toxicity(table(spark, texts), model).orderBy("doc_id").collect()]
    assert max(scores[:10]) < toxicity.THRESHOLD <= min(scores[10:20])
    assert scores[20] == scores[21] and all(0 <= s <= 1 for s in scores)
    none = toxicity.train_toxicity_model(spark.createDataFrame([], "text string, label int, weight double"))
    assert toxicity.score_toxicity(table(spark, ["x"]), none).first()["toxicity"] == 0
