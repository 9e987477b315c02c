"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Which
pieces share a sequence is decided from how many pieces have each length, at most
one count per possible length, so the plan's size does not depend on the data:

1. Large lengths are put in groups of equally many pieces and rounded up to the
   longest of their group (linear grouping).
2. Over these few sizes, configurations of up to four pieces that fill a sequence
   best are chosen, each as often as the pieces allow.
3. Actual pieces take the places of the rounded sizes, which frees the rounding.
4. Small pieces go where they leave the least room (best fit).

Spark then numbers the pieces of each length and joins them to their places.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.llm.bpe import byte_symbols, read_definition
from padron.llm.words import blocks
from padron.session import checkpoint_root, share_library

#: The split into pieces that byte-level vocabularies of this kind are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of Unicode so long that the pattern's look-ahead would run out of stack.
SPACES = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(SPACES + "{10000,}")
#: What such a run leaves of every thousandth character, which is quick to look for.
LONG_SPACE_SAMPLED = re.compile(SPACES + "{9,}")
#: Chunks whose ids a worker keeps.
REMEMBERED = 300_000
#: Groups of equally many pieces that large lengths are rounded within.
GROUPS = 512
#: Pieces of one length that one task numbers at most, about.
NUMBERED = 1_000_000


class ByteCodec:
    """Ids of texts under a byte-level BPE vocabulary given as a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte = {s: i for i, s in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, s)): i for s, i in spec["model"]["vocab"].items()
                 if s not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        if len(text) < 10000 or not LONG_SPACE_SAMPLED.search(text[::1000]):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            start, end = space.span()
            # White space is one piece, but its last character belongs to what follows.
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            ids += self.encoding.encode(text[at:start], allowed_special="all")
            ids += self.unsplit.encode_ordinary(text[start:end])
            at = end
        return np.array(ids + self.encoding.encode(text[at:], allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as packed 32-bit integers.

        No piece of the pattern spans a space that follows or precedes a visible
        character, other than as its first byte. So a text is cut before its spaces and
        the ids of each chunk are remembered; other texts are encoded in one go.
        """
        if any(s in text for s in self.special) or "  " in text or not self._plain(text):
            return self._ids(text)
        first, *chunks = text.split(" ")
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = [*map(known.get, chunks)]
        if None in found:
            for i, chunk in enumerate(chunks):
                if found[i] is None:
                    if (ids := known.get(chunk)) is None:
                        ids = known[chunk] = self._ids(" " + chunk)
                    found[i] = ids
        return self._ids(first) + b"".join(found)

    @staticmethod
    def _plain(text: str) -> bool:
        """Whether no space that follows white space ends the text or precedes more of it."""
        at = text.find(" ")
        if text.endswith(" "):
            return False
        if text.isascii():
            return not any(a + " " in text for a in "\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f")
        while at >= 0:
            if at and text[at - 1].isspace():
                return False
            at = text.find(" ", at + 1)
        return True


_codecs: dict[int, ByteCodec] = {}


def _codec(definition: str) -> ByteCodec:
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteCodec(definition)
    return _codecs[key]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, key: str = "doc_id",
                 text: str = "text", end: int = 0) -> DataFrame:
    """Tokenise texts and cut those longer than a sequence.

    Returns per piece: the key, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length`` and ``ids_crc32``. A document's ids end with ``end``; a null text has
    that id only. All pieces but the first have ``capacity`` ids.
    """
    spark = docs.sparkSession
    share_library(spark)
    shared = spark.sparkContext.broadcast(read_definition(vocabulary))
    last = np.array([end], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in blocks(batches, text):
            rows = []
            for i, value in enumerate(batch.column(text).to_pylist()):
                ids = codec.encode(value or "") + last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(at)),
                 *(pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), *[pa.int64()] * 3)))],
                names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


class _Pieces:
    """Pieces of a few lengths, handed out in runs ``(length, first number, count)``."""

    def __init__(self, counts: list[tuple[int, int]]):
        self.left = [[length, 0, count] for length, count in reversed(counts)]

    def take(self, n: int) -> list[tuple[int, int, int]]:
        out = []
        while n:
            run = self.left[-1]
            m = min(n, run[2])
            out.append((run[0], run[1], m))
            run[1], run[2], n = run[1] + m, run[2] - m, n - m
            if not run[2]:
                self.left.pop()
        return out


def _best_configuration(sizes: list[int], counts: dict[int, int], capacity: int) -> list[int]:
    """The largest size left with up to three others that fill the rest best."""
    largest = sizes[-1]

    def fill(room: int, used: list[int], more: int) -> list[int]:
        best: list[int] = []
        at = bisect_right(sizes, room)
        for i in range(at - 1, max(-1, at - 1 - (1 if more == 1 else 24)), -1):
            size = sizes[i]
            if counts[size] <= used.count(size):
                continue
            found = [size] + (fill(room - size, [*used, size], more - 1) if more > 1 else [])
            if sum(found) > sum(best):
                best = found
            if sum(best) == room:
                break
        return best

    return [largest, *fill(capacity - largest, [largest], 3)]


def plan_sequences(counts: dict[int, int], capacity: int,
                   groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: rows ``(length, first, count, sequence, offset)``.

    ``counts`` holds the number of pieces of each length. Pieces ``first`` up to ``first +
    count - 1`` of that length lie at ``offset`` in as many consecutive sequences, of which
    ``sequence`` is the first.
    """
    places: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (sequence, count)
    sequences = 0
    large = sorted(((n, c) for n, c in counts.items() if n > capacity // 3), reverse=True)
    small = sorted(((n, c) for n, c in counts.items() if n <= capacity // 3), reverse=True)

    # 1. Groups of about equally many pieces; a length stays in one group.
    share = max(1, -(-sum(c for _, c in large) // groups))
    grouped: dict[int, list[tuple[int, int]]] = {}
    size, held = 0, share
    for length, count in large:
        if held >= share:
            size, held = length, 0
        grouped.setdefault(size, []).append((length, count))
        held += count
    pieces = {size: _Pieces(runs) for size, runs in grouped.items()}
    left = {size: sum(c for _, c in runs) for size, runs in grouped.items()}

    # 2. and 3. Configurations of rounded sizes, filled with actual pieces.
    sizes = sorted(left)
    while sizes:
        chosen = _best_configuration(sizes, left, capacity)
        times = min(left[s] // chosen.count(s) for s in chosen)
        slots = [pieces[s].take(times) for s in chosen]
        for s in chosen:
            left[s] -= times
        sizes = [s for s in sizes if left[s]]
        cuts = sorted({0, *(int(x) for runs in slots for x in np.cumsum([c for *_, c in runs]))})
        at, inside = [0] * len(slots), [0] * len(slots)
        for a, b in zip(cuts, cuts[1:]):
            offset = 0
            for k, runs in enumerate(slots):
                length, first, count = runs[at[k]]
                places.append((length, first + inside[k], b - a, sequences, offset))
                offset += length
                inside[k] += b - a
                if inside[k] == count:
                    at[k], inside[k] = at[k] + 1, 0
            room.setdefault(capacity - offset, []).append((sequences, b - a))
            sequences += b - a

    # 4. Best fit of small pieces, longest first.
    free = sorted(room)
    for length, count in small:
        first = 0
        while count:
            at = bisect_right(free, length - 1)
            if at == len(free):
                opened = -(-count // (capacity // length))
                free.append(capacity)
                room[capacity] = [(sequences, opened)]
                sequences += opened
                continue
            space = free[at]
            sequence, n = room[space].pop()
            if not room[space]:
                del room[space]
                free.pop(at)
            m = min(n, count)
            if m < n:
                if space not in room:
                    free.insert(at, space)
                room.setdefault(space, []).append((sequence + m, n - m))
            places.append((length, first, m, sequence, capacity - space))
            rest = space - length
            if rest not in room:
                free.insert(bisect_right(free, rest), rest)
            room.setdefault(rest, []).append((sequence, m))
            first, count = first + m, count - m
    return places


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece"),
         length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Columns of these names are replaced. ``order`` names columns that identify a piece. The pieces are written to the session's
    checkpoint folder once, so a lost executor costs no second tokenisation. Pieces of equal
    length, which may be most of them, are numbered in several tasks.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity) or [(0, 0, 0, 0, 0)],
        "_length long, _first long, _count long, _sequence long, _offset long")
    parts = 1 + max(counts.values(), default=0) // NUMBERED
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = pieces.groupBy(F.col(length).alias("_of"), F.col("_part").alias("_in")).count().select(
        "_of", "_in", (F.sum("count").over(Window.partitionBy("_of").orderBy("_in"))
                       - F.col("count")).alias("_before"))
    number = F.row_number().over(Window.partitionBy(length, "_part").orderBy(*order)) - 1
    numbered = (pieces.withColumn("_number", number)
                .join(F.broadcast(before), (F.col(length) == F.col("_of"))
                      & (F.col("_part") == F.col("_in")))
                .withColumn("_number", F.col("_number") + F.col("_before")))
    at = F.col("_number") - F.col("_first")
    return (numbered.join(F.broadcast(plan), (F.col(length) == F.col("_length"))
                          & (at >= 0) & (at < F.col("_count")))
            .withColumn("sequence_id", F.col("_sequence") + at)
            .withColumn("offset", F.col("_offset"))
            .drop(*"_part _of _in _before _number _length _first _count _sequence _offset".split()))
