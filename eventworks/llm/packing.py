"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many whole
sequences as fit, then one piece for each binary digit of the rest.  Every piece is a
sequence of its own.  Batches are made of sequences of one length, so nothing is padded and
no sequence holds tokens of two documents.  Documents are independent of each other, hence
nothing is shuffled and a long or repeated document burdens no other task.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventworks.llm.common import byte_slices, use_small_batches
from eventworks.llm.words import Words, split_words
from eventworks.tables import read_table

SEQUENCE = 4096
END = 2
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker keeps, at about 30 bytes each.
REMEMBERED = 500_000
#: Places of the table that finds a word's ids.
PLACES = 1 << 21
#: A sign with an id of its own, set between words that are encoded together.
BETWEEN = "|"


class WordEncoder:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer drops white space, never joins across it and ignores case, but for control
    strings such as ``<|endoftext|>``.  A text's ids are those of its words in order, and
    each distinct word is encoded once.  A word's hash names two places in a table, one of
    which leads to its ids; a word that others have driven out is encoded anew.  Beyond
    ``REMEMBERED`` words the table starts empty, which bounds the memory and changes no
    result.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        (self.between,) = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # Entry 0 stands for no word.
        self.places = np.zeros(PLACES, dtype=np.int32)
        self.known = np.zeros(1 << 16, dtype=np.uint64)
        self.first = np.zeros(1 << 16, dtype=np.int64)
        self.size = np.zeros(1 << 16, dtype=np.int64)
        self.words = 1
        self.ids = np.zeros(1 << 16, dtype="<u4")
        self.used = 0

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Words without the separating sign go through the tokenizer as one text."""
        out: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(words)
        plain = [i for i, w in enumerate(words) if BETWEEN not in w]
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            joined = self.tokenizer.encode(f" {BETWEEN} ".join(words[i] for i in part), add_special_tokens=False)
            ids = np.array(joined.ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.between)
            for i, own in zip(part, np.split(ids, cuts), strict=True):
                out[i] = own[1:] if i != part[0] else own
        rest = [i for i, w in enumerate(words) if BETWEEN in w]
        for i, e in zip(rest, self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = np.array(e.ids, dtype="<u4")
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Encode new words; returns their entries."""
        encoded = self._encode_words(words)
        size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        start, self.words = self.words, self.words + len(words)
        used, self.used = self.used, self.used + int(size.sum())
        self.ids = _grown(self.ids, self.used)
        self.known, self.first, self.size = (_grown(a, self.words) for a in (self.known, self.first, self.size))
        self.ids[used : self.used] = np.concatenate(encoded)
        self.known[start : self.words] = hashes
        self.first[start : self.words] = used + np.cumsum(size) - size
        self.size[start : self.words] = size
        one, other = _two_places(hashes)
        entries = np.arange(start, self.words)
        self.places[np.where(self.places[one] == 0, one, other)] = entries
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = split_words(texts)
        if not words.hashes.size:
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts), dtype=np.int64)
        if self.words > REMEMBERED:
            self._forget()
        hashes = _exact_controls(words)
        one, other = _two_places(hashes)
        at = self.places[one].astype(np.int64)
        missing = np.flatnonzero(self.known[at] != hashes)
        at[missing] = self.places[other[missing]]
        missing = missing[(self.known[at[missing]] != hashes[missing]) | (at[missing] == 0)]
        if missing.size:
            new, example, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at[missing] = self._learn(new, [words.word(i) for i in missing[example]])[which]
        size = self.size[at]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.first[at] - before, size) + np.arange(int(size.sum()))]
        return ids, np.bincount(words.text, weights=size, minlength=len(texts)).astype(np.int64)


def _grown(array: np.ndarray, need: int) -> np.ndarray:
    return array if need <= len(array) else np.concatenate([array, np.zeros(2 * need - len(array), dtype=array.dtype)])


def _two_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(PLACES)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(PLACES)).astype(np.int64)


def _exact_controls(words: Words) -> np.ndarray:
    """Hashes in which words with ``<|`` differ by case, as control strings do."""
    data, hashes = words.data, words.hashes
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    if marks.size:
        hashes = hashes.copy()
        for i in np.unique(np.searchsorted(words.start, marks, side="right") - 1):
            exact = data[words.start[i] : words.end[i]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(exact, digest_size=8).digest())
    return hashes


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file)


def cut_pieces(tokens: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Document and length of all pieces, in order, of documents with so many tokens.

    A document's pieces are powers of two, longest first, none above ``sequence``.
    """
    number = np.arange(len(tokens))
    docs, lengths = [np.repeat(number, tokens // sequence)], [np.full(int((tokens // sequence).sum()), sequence)]
    for bit in reversed(range(sequence.bit_length() - 1)):
        docs.append(number[(tokens % sequence) >> bit & 1 == 1])
        lengths.append(np.full(len(docs[-1]), 1 << bit))
    doc, length = np.concatenate(docs), np.concatenate(lengths)
    order = np.argsort(doc, kind="stable")
    return doc[order], length[order]


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, end_id: int = END) -> DataFrame:
    """One row per piece of the texts in ``docs`` (columns ``doc_id`` and ``text``).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start``
    the number of the document's ids before it, ``length`` its own, ``doc_tokens`` the
    document's with the closing ``end_id``.  ``sequence_id`` is unique; ``length`` is also
    the bucket from which a batch takes its sequences.  A null or empty text is packed as
    its closing id alone.  Repeated rows are packed as often as they occur.  ``sequence``
    must be a power of two.
    """
    if sequence < 1 or sequence & (sequence - 1):
        raise ValueError("the sequence length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            done = 0
            for texts in byte_slices(batch["text"], 1 << 19):
                ids, sizes = encoder.encode(texts)
                whole, tokens = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                doc, length = cut_pieces(tokens, sequence)
                ends = np.cumsum(length)
                # The pieces lie one after the other in ``whole``, so they are only marked off.
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
                pieces = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, offsets, pa.py_buffer(whole.astype("<u4"))])
                start = ends - length - (np.cumsum(tokens) - tokens)[doc]
                names = ["doc_id", "ids", "start", "length", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(done + doc)), pieces.cast(pa.binary()), *map(pa.array, (start, length, tokens[doc]))], names)
                done += len(texts)

    use_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {id_type}, ids binary, start long, length long, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def pack_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with checksums."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
