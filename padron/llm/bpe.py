"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list. A priority queue holds the merges
that neighbouring symbols allow, lowest rank first; a merge relinks the list and
queues the pairs it creates, and queue entries whose symbols have changed since
are skipped. Decoding looks up each id's vocabulary string and joins them.

Words repeat, so every Python worker remembers the ids of words it has met, up
to ``REMEMBERED`` of them, and starts afresh when that many are held.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from padron.llm.words import blocks
from padron.session import share_library

#: Words whose ids a worker keeps (about 150 bytes each).
REMEMBERED = 1_500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class WordCodec:
    """Encoder and decoder for a lower-casing BPE vocabulary with word-end marks.

    ``definition`` is the content of a ``tokenizers`` JSON file whose normalizer
    is NFC, white space dropped, lower case. Its special strings are recognised
    in the text, as that library does.
    """

    #: Contractions, letters, single digits, other marks: the pieces merged on their own.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = len(vocab)
        #: Rank of each mergeable pair, keyed by ``left * size + right``; id that it becomes.
        self.ranks = {vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + suffix] for s in symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s.encode() for s, i in {**vocab, **self.special}.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        #: Packed ids of the words met so far, and of the pieces they split into.
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one piece's symbols, lowest rank first, then leftmost.

        A queue entry is ``rank * length + position of the left symbol``.
        """
        n, size, ranks = len(ids), self.size, self.ranks.get
        queue = [rank * n + i for i in range(n - 1)
                 if (rank := ranks(ids[i] * size + ids[i + 1])) is not None]
        if not queue:
            return ids
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            left, j = ids[i], after[i]
            if left < 0 or j == n or ranks(left * size + ids[j]) != rank:
                continue  # stale: one of the two symbols has been merged since
            ids[i] = new = self.merged[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks(new * size + ids[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := ranks(ids[h] * size + new)) is not None:
                heapq.heappush(queue, rank * n + h)
        return [x for x in ids if x >= 0]

    def encode_word(self, word: bytes) -> bytes:
        """Ids of a run without ASCII white space, as packed 32-bit integers."""
        # Sigma is lowered like any other letter, whatever its place in the word.
        text = unicodedata.normalize("NFC", word.decode()).replace("Σ", "σ").lower()
        ids = []
        for piece in self.PIECES.findall(text):
            if (merged := self.pieces.get(piece)) is None:
                data = piece.encode()
                symbols = [self.inner[b] for b in data]
                symbols[-1] = self.final[data[-1]]
                merged = self.pieces[piece] = array("i", self.merge(symbols)).tobytes()
            ids.append(merged)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as packed 32-bit integers."""
        if self.split and "<" in text and len(parts := self.split.split(text)) > 1:
            return b"".join(np.int32(self.special[p]).tobytes() if p in self.special
                            else self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # Lower case first lets more words share an entry; beyond ASCII it could change NFC.
        words = (text.lower() if text.isascii() else text).encode().split()
        known = self.known
        if len(known) + len(self.pieces) > REMEMBERED:
            known.clear()
            self.pieces.clear()
        found = [*map(known.get, words)]
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    if (ids := known.get(word)) is None:
                        ids = known[word] = self.encode_word(word)
                    found[i] = ids
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings of ``ids``, with a space between them."""
        return b" ".join(map(self.strings.__getitem__, ids.tolist())).decode()


_codecs: dict[int, WordCodec] = {}


def codec_for(definition: str) -> WordCodec:
    """This process's codec for a vocabulary, built once."""
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = WordCodec(definition)
    return _codecs[key]


def read_definition(path: str) -> str:
    """A vocabulary file's content; the driver reads it and executors get it by broadcast."""
    with open(os.fspath(path), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (the text's token ids) and ``decoded`` (the string they decode to).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file of the kind that
    ``WordCodec`` takes. A null or empty text has no ids and decodes to "". Other
    columns are kept, but for any of the two new names, which are replaced. Rows are handled
    alone, without a shuffle, so copies and hot keys cost nothing extra.
    """
    docs = docs.drop("ids", "decoded")
    spark = docs.sparkSession
    share_library(spark)
    shared = spark.sparkContext.broadcast(read_definition(vocabulary))
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in blocks(batches, text):
            packed = [codec.encode(t or "") for t in batch.column(text).to_pylist()]
            ids = np.frombuffer(b"".join(packed), np.int32)
            at = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            decoded = pa.array([codec.decode(ids[a:b]) for a, b in zip(at, at[1:])], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(ids)), decoded],
                names=[*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, schema)
