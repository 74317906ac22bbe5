"""SentencePiece encoding and decoding by the best path through a lattice of pieces.

A text is cut into words where no piece of the vocabulary can span the cut.  The pieces
found in a word are the edges of a lattice between its characters, and the path with the
highest sum of scores (Viterbi) gives the word's ids.  Characters without a piece become
their UTF-8 bytes, so every text can be encoded and decoding gives it back.

The vocabulary has a fixed size and is sent to all tasks.  A task takes texts up to a bounded
size at a time and encodes each distinct word among them once; texts are not shuffled.

The scores of unigram models are log probabilities, and the result is the one the model
defines.  Merge-based models only rank their pieces; by Zipf's law the logarithm of the rank
takes the place of a probability.  Their result is a valid encoding of the same text, but not
always the sequence that merging would reach.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from eventworks.llm.common import byte_slices, use_small_batches
from eventworks.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
BLANK = "▁"
#: Blanks lead a run of letters or a run of other characters; no piece holds both kinds.
WORDS = rf"{BLANK}*+[\p{{L}}\p{{M}}]++|{BLANK}*+[^\p{{L}}\p{{M}}{BLANK}]++|{BLANK}++"
#: Score of a character that has no piece; below any path of pieces.
UNKNOWN = -1e12
#: Bytes of texts, as words, that a task holds at a time.
BLOCK = 16 << 20
#: Bytes of distinct words whose lattices are laid out at a time.
SLICE = 1 << 17
#: Stands behind every word; no character has this number.
WORD_END = 0x1FFFFF


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``piece``, ``id``, ``score`` and ``bytes`` (hexadecimal) of each entry; ``piece`` is null for single bytes.

    A vocabulary has a fixed size, some ten thousand entries, whatever the corpus.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ranked = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type == TrainerSpec.BPE
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, 0.0, piece[3:5]))
        elif model.is_control(i) or model.is_unknown(i):
            rows.append((None, i, 0.0, ""))
        else:
            score = model.get_score(i)
            rows.append((piece, i, -math.log(2 - score) if ranked else score, piece.encode().hex()))
    return spark.createDataFrame(rows, "piece string, id int, score double, bytes string")


def split_words(text: Column) -> Column:
    """The words of a text, blanks made visible and one put in front; empty for null and empty texts."""
    marked = F.concat(F.lit(BLANK), F.replace(text, F.lit(" "), F.lit(BLANK)))
    return F.when(F.length(text) > 0, F.regexp_extract_all(marked, F.lit(WORDS), F.lit(0))).otherwise(F.array().cast("array<string>"))


class Lattice:
    """Finds the best pieces of many words at once.

    Pieces are kept as a tree of characters: ``keys`` holds a node and the next character,
    ``child`` the node they lead to.  Edge 0 stands for no piece and edge 1 for a character
    without one; node n ends the piece of edge ``edge_of[n]``.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int]) -> None:
        nodes: dict[int, int] = {}
        ends = {}
        for edge, (piece, _, _) in enumerate(pieces, 2):
            node = 0
            for c in piece:
                node = nodes.setdefault(node << 21 | ord(c), len(nodes) + 1)
            ends[node] = edge
        keys = np.fromiter(nodes, dtype=np.int64, count=len(nodes))
        order = np.argsort(keys)
        self.keys, self.child = keys[order], order + 1
        self.edge_of = np.zeros(len(nodes) + 1, dtype=np.int32)
        self.edge_of[list(ends)] = list(ends.values())
        self.id = np.array([-1, -1, *(i for _, i, _ in pieces)], dtype=np.int32)
        self.score = np.array([-np.inf, UNKNOWN, *(score for _, _, score in pieces)])
        self.longest = max(len(piece) for piece, _, _ in pieces)
        self.byte_ids = np.array(byte_ids, dtype=np.int32)

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """Edges by the position at which they end; the longest come first."""
        edges = np.zeros((len(codes), self.longest), dtype=np.int32)
        inside = np.flatnonzero(codes != WORD_END)
        edges[inside + 1, -1] = 1
        at, node = inside, np.zeros(len(inside), dtype=np.int64)
        for size in range(1, self.longest + 1):
            key = node << 21 | codes[at + size - 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[place] == key
            at, node = at[found], self.child[place[found]]
            whole = self.edge_of[node] > 0
            edges[at[whole] + size, -size] = self.edge_of[node[whole]]
        return edges

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and the number of ids of each; no word is empty."""
        codes = np.frombuffer("".join(w + " " for w in words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        codes[ends] = WORD_END
        edges = self._edges(codes)
        # Scores of the best paths up to each position; a row of ``before`` has those of the positions before it.
        total = np.zeros(len(codes) + self.longest)
        before = np.lib.stride_tricks.sliding_window_view(total, self.longest)
        size = np.zeros(len(codes), dtype=np.int64)
        by_length = starts[np.argsort(-lengths, kind="stable")]
        longer = len(words) - np.cumsum(np.bincount(lengths))
        for done in range(lengths.max()):
            at = by_length[: longer[done]] + done + 1
            scores = before[at] + self.score[edges[at]]
            best = scores.argmax(axis=1)
            total[at + self.longest] = scores[np.arange(len(at)), best]
            size[at] = self.longest - best
        chosen = np.zeros(len(codes), dtype=np.int32)
        at, first = ends, starts
        while at.size:
            start = at - size[at]
            chosen[start] = edges[at, -size[at]]
            more = start > first
            at, first = start[more], first[more]
        # A character without a piece takes as many ids as it has bytes.
        unknown = chosen == 1
        width = (chosen > 0) + unknown * ((codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF))
        ids = np.repeat(self.id[chosen], width)
        octets = codes[unknown].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, width)] = self.byte_ids[np.frombuffer(octets, dtype=np.uint8)]
        return ids, np.add.reduceat(width, starts)

    def encode_lists(self, texts: pa.ListArray) -> pa.ListArray:
        """Ids of texts, each given as the list of its words."""
        words = texts.flatten().dictionary_encode()
        found = [self.encode(part) for part in byte_slices(words.dictionary, SLICE)]
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *(i for i, _ in found)])
        ends = np.cumsum(np.concatenate([[0], *(n for _, n in found)]))
        per_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)).take(words.indices)
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(texts).to_numpy())])
        return pa.ListArray.from_arrays(per_word.offsets.take(pa.array(cuts)), per_word.values)


def _shared_lattice(pieces: DataFrame) -> Broadcast[Lattice]:
    rows = pieces.collect()
    byte_ids = [r["id"] for r in sorted((r for r in rows if r["piece"] is None and r["bytes"]), key=lambda r: r["bytes"])]
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary has no pieces for single bytes")
    known = [(r["piece"], r["id"], r["score"]) for r in rows if r["piece"] is not None]
    return pieces.sparkSession.sparkContext.broadcast(Lattice(known, byte_ids))


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``ids`` to ``words``, whose column ``word`` is not empty."""
    lattice = _shared_lattice(pieces)

    @F.arrow_udf("array<int>")
    def encode(lists: pa.Array) -> pa.Array:
        return lattice.value.encode_lists(lists)

    return words.withColumn("ids", encode(F.array("word")))


def encode_texts(docs: DataFrame, pieces: DataFrame, block_bytes: int = BLOCK) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; null and empty texts have no ids.

    Repeated rows are encoded as often as they occur.  A text longer than ``block_bytes`` is
    encoded like any other.
    """
    use_small_batches(docs.sparkSession)
    lattice = _shared_lattice(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.nbytes
            if held and (batch is None or size >= block_bytes):
                block = pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
                for part in block.to_batches():
                    yield pa.RecordBatch.from_arrays([part["doc_id"], lattice.value.encode_lists(part["words"])], ["doc_id", "ids"])

    split = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    return split.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, pieces: DataFrame, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; control pieces and null ids give nothing.

    The sign for a blank, U+2581, comes back as a blank also where the text held the sign.
    """
    octets = {r["id"]: bytes.fromhex(r["bytes"]) for r in pieces.select("id", "bytes").collect()}
    table = pieces.sparkSession.sparkContext.broadcast([octets.get(i, b"") for i in range(max(octets) + 2)])

    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(table.value, pa.binary())
        for lists in batches:
            each = pc.fill_null(lists.flatten(), -1)
            # Null and unknown ids take the last entry, which is empty.
            each = pc.if_else(pc.and_(pc.greater_equal(each, 0), pc.less(each, len(known))), each, len(known) - 1)
            found = known.take(each)
            cuts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            ends = np.frombuffer(found.buffers()[1], dtype=np.int32)[: len(found) + 1][cuts]
            texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), found.buffers()[2]]).cast(pa.string())
            shown = pc.utf8_slice_codeunits(pc.replace_substring(texts, BLANK, " "), 1)
            yield pc.if_else(lists.is_valid(), shown, None)

    return encoded.withColumn("decoded", join(ids))


def encode_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the length and checksum of the text that they decode to."""
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), pieces), pieces)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.length("decoded").alias("decoded_chars"), F.crc32("decoded").alias("decoded_crc32"))
