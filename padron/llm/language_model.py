"""Log-probability of texts by prediction by partial matching (PPM) over bytes.

A text is its lower-cased words, each closed by a space, and then an end mark. A trie of
byte contexts, learnt from all training texts, predicts each byte from up to ``ORDER`` bytes
before it, which may belong to earlier words of the text. The longest known context is asked first; if the byte
never followed it, the coder pays for an escape and asks the context one byte shorter, where
bytes that the longer one would have predicted are excluded.

Before the trie, a context that adapts to the text itself is asked: the words that
followed the same preceding word earlier in this text. How likely it fails is learnt from all
training texts, by how often the context was seen and how often its followers came again.

The trie is never held as a whole. Contexts that end in the same three bytes are counted and
asked together, next to the few shorter ones, which all tasks know. That gives the cost of each
distinct byte with its context. The costs are summed over texts: through a bounded dictionary for
frequent ones, and through a join for all others, with the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.words import BASE, Words, blocks, mix
from padron.session import scratch_path, share_library

#: Bytes of context, at most; with the byte that follows they fit 7 bytes of a 64-bit key.
ORDER = 6
#: Bytes at the end of a context that say which task counts it; all tasks know shorter contexts.
SHARED = 3
#: Bits of the number of a group of contexts that are counted together.
GROUP_BITS = 12
#: Deepest nodes of the trie in the dictionary that every worker holds, at most.
NODES = 2_000_000
#: Words in the dictionary that every worker holds, at most.
FREQUENT = 400_000
#: Distinct grams that a task gathers before it passes their counts on.
GATHERED_GRAMS = 2_000_000
#: Grams in a row of their stored counts, about.
GRAMS = 1 << 16
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 500_000
#: Smoothing of the word-frequency baseline.
SMOOTHING = 0.1
SPACE, END = 0x20, 0x0A
#: Classes of a count in the escape table: 0 to 3, then one per power of two.
LEVELS = 16


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``word``, ``known`` (its count where ``learn`` holds) and ``n`` (its count anywhere).

    The end mark of a text is the word of no bytes.
    """

    def rows(counts: dict[bool, Counter]) -> pa.RecordBatch:
        words = [w for c in counts.values() for w in c]
        n = np.array([v for c in counts.values() for v in c.values()], np.int64)
        learnt = np.repeat([*counts], [len(c) for c in counts.values()]).astype(np.int64)
        for c in counts.values():
            c.clear()
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n * learnt), pa.array(n)],
                                          names=["word", "known", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}
        for batch in batches:
            for value, learnt in zip(batch.column("text"), batch.column("learn").to_pylist()):
                counts[bool(learnt)].update(_words(value.as_py()))
                counts[bool(learnt)][b""] += 1
                if sum(map(len, counts.values())) > GATHERED:
                    yield rows(counts)
        yield rows(counts)

    found = docs.select(F.col(text).alias("text"), learn.alias("learn")).mapInArrow(
        run, "word binary, known long, n long")
    return found.groupBy("word").agg(F.sum("known").alias("known"), F.sum("n").alias("n"))


def longest_grams(texts: pa.Array | Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with its context, packed, and the number of bytes of each word and end mark.

    The key's highest byte is the number of bytes; the others follow, the predicted byte lowest.
    """
    words = texts if isinstance(texts, Words) else Words(texts, lower=True)
    texts = np.arange(len(words.bounds) - 1)
    size = np.insert(words.ends - words.starts + 1, words.bounds[1:], 1)
    first, last = words.bounds[:-1] + texts, words.bounds[1:] + texts
    lead = np.zeros(len(size), np.int64)
    lead[first] = 1  # the space before a text is only context
    stop = np.cumsum(size + lead)
    start = stop - size
    data = np.full(stop[-1] if len(stop) else 0, SPACE, np.uint64)
    asked, inner = np.ones((2, len(data)), bool)
    asked[start[first] - 1] = inner[start[first] - 1] = inner[stop - 1] = False
    data[inner] = words.data[words.solid]
    data[stop[last] - 1] = END
    key, have = data, 1
    while have <= ORDER:  # twice as many bytes each time
        more = min(have, ORDER + 1 - have)
        longer = key.copy()
        longer[have:] |= (key[:-have] & np.uint64((1 << 8 * more) - 1)) << np.uint64(8 * have)
        key, have = longer, have + more
    key |= np.uint64(ORDER + 1 << 56)
    for before in range(1, ORDER):  # contexts end where their text begins
        at = start[first] + before - 1
        at = at[at < stop[last]]
        key[at] = _suffix(key[at], before + 1)
    return key[asked], size


def _suffix(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of packed grams, as grams of that length."""
    return keys & np.uint64((1 << 8 * length) - 1) | np.uint64(length << 56)


def _summed(keys: np.ndarray, n: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of ``n``. The ``stable`` kind is fast on sorted stretches."""
    order = np.argsort(keys, kind=kind)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _endings(keys: np.ndarray, n: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the grams' endings of the given lengths."""
    size = keys >> np.uint64(56)
    parts = [_summed(_suffix(keys[size >= k], k), n[size >= k]) for k in lengths]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _shared(keys: np.ndarray) -> np.ndarray:
    """The last bytes of the grams' contexts."""
    return keys >> np.uint64(8) & np.uint64((1 << 8 * SHARED) - 1)


class GramCounts:
    """Counts of grams, added up whenever their list has grown to twice its distinct ones."""

    def __init__(self):
        self.parts, self.size, self.distinct = [], 0, 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.size += len(keys)
        if self.size > 2 * max(self.distinct, GATHERED_GRAMS // 2):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [_summed(*(np.concatenate(x) for x in zip(*self.parts)), "stable")]
        self.size = self.distinct = len(self.parts[0][0]) if self.parts else 0
        return self.parts[0] if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def gram_counts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Lists ``grams``, ``known`` (their counts where ``learn`` holds) and ``n`` (their counts anywhere).

    Grams are the longest ones. All whose contexts have the same last bytes are in one row.
    """
    learnt = np.uint64(1 << 63)  # marks grams of texts to learn from while they are counted

    def packed(counts: GramCounts) -> pa.RecordBatch:
        """One row per group of contexts, so that few rows are moved."""
        keys, n = counts.total()
        group = (mix(_shared(keys)) >> np.uint64(64 - GROUP_BITS)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        group = group[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        ends = pa.py_buffer((np.append(first, len(group)) * 8).astype(np.int32))
        columns = [pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(x[order])])
                   for x in (keys, n)]
        return pa.RecordBatch.from_arrays([pa.array(group[first]), *columns], names=["group", "grams", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = GramCounts(), []
        for batch in blocks(batches, "text"):
            known = batch.column("learn")
            for chosen, mark in ((known, learnt), (pc.invert(known), np.uint64(0))):
                keys, _ = longest_grams(batch.column("text").filter(chosen))
                held.append(keys | mark)
            if sum(map(len, held)) > GATHERED_GRAMS:
                counts.add(*np.unique(np.concatenate(held), return_counts=True))
                held = []
            if counts.distinct > GATHERED_GRAMS:
                yield packed(counts)
                counts = GramCounts()
        if held:
            counts.add(*np.unique(np.concatenate(held), return_counts=True))
        yield packed(counts)

    def rows(counts: GramCounts) -> pa.RecordBatch:
        keys, n = counts.total()
        keys, n = _summed(keys & ~learnt, np.stack([n * (keys >= learnt), n], 1))
        order = np.argsort(_shared(keys), kind="stable")
        shared = _shared(keys[order])
        edges = np.append(np.flatnonzero(np.append(True, shared[1:] != shared[:-1])[:len(shared)]), len(shared))
        # Rows of about ``GRAMS`` grams: the first edge in each stretch of that length begins one.
        starts = edges[np.unique(edges // GRAMS, return_index=True)[1]]
        ends = pa.array(np.unique(np.append(starts, len(shared))), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (keys.view(np.int64), *n.T)],
            names=["grams", "known", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last = GramCounts(), None
        for batch in batches:
            for group, grams, n in zip(batch.column("group").to_pylist(), batch.column("grams"), batch.column("n")):
                if group != last and counts.size > GATHERED_GRAMS // 2:
                    yield rows(counts)
                    counts = GramCounts()
                last = group
                counts.add(np.frombuffer(grams.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int64))
        yield rows(counts)

    found = docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    return (found.mapInArrow(count, "group int, grams binary, n binary").repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(merge, "grams array<long>, known array<long>, n array<long>"))


def gram_costs(counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``score``, the log-probability of its last byte after the others.

    ``counts`` is a stored result of ``gram_counts``.
    """

    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, known, n = (c.flatten().to_numpy() for c in batch.columns)
        return [keys.view(np.uint64), known, n]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, known, _ = columns(batch)
            keys, known = keys[known > 0], known[known > 0]
            short = np.where(keys < np.uint64(SHARED << 56), keys, _suffix(keys, SHARED))
            keys, known = _summed(short, known)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(known)], names=["gram", "known"])

    short = counts.mapInArrow(shorten, "gram long, known long").groupBy("gram").agg(F.sum("known").alias("known")).toArrow()
    short = counts.sparkSession.sparkContext.broadcast(_endings(
        short.column("gram").to_numpy().view(np.uint64), short.column("known").to_numpy(), range(1, SHARED + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, np.cumsum(batch.column("grams").value_lengths().to_numpy())
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + GATHERED_GRAMS // 2)))
                keys, known, n = columns(batch.slice(start, end - start))
                long = _endings(keys[known > 0], known[known > 0], range(SHARED + 1, ORDER + 2))
                trie = ContextTrie.build(*(np.concatenate(x) for x in zip(short.value, long)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), n, trie.log10(keys))],
                                                 names=["gram", "n", "score"])
                start = end

    return counts.mapInArrow(run, "gram long, n long, score double")


class GramDictionary:
    """Costs of frequent grams in tables with one gram per place; the more frequent one stays."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, score: np.ndarray):
        order = np.argsort(n, kind="stable")
        keys, score = keys[order], score[order]
        self.tables = []
        for _ in range(2):
            bits = max(4, len(keys).bit_length() + 1)
            at = self._place(keys, bits)
            table, cost = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits)
            table[at], cost[at] = keys, score
            self.tables.append((bits, table, cost))
            left = table[at] != keys
            keys, score = keys[left], score[left]

    @staticmethod
    def _place(keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys * np.uint64(BASE) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The grams' costs, 0 for unknown ones, and the places of those in ``keys``."""
        out, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for bits, table, cost in self.tables:
            asked = keys[open_]
            at = self._place(asked, bits)
            found = table[at] == asked
            out[open_[found]] = cost[at[found]]
            open_ = open_[~found]
        return out, open_


def _gram_items(keys: np.ndarray) -> pa.Array:
    """Grams as items of the join with words: a word never starts with a space."""
    data = np.full((len(keys), 9), SPACE, np.uint8)
    data[:, 1:] = keys.view(np.uint8).reshape(-1, 8)
    ends = pa.py_buffer(np.arange(len(keys) + 1, dtype=np.int32) * 9)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, ends, pa.py_buffer(data)])


def most_frequent(rows: DataFrame, n: str, limit: int) -> DataFrame:
    """Rows whose count reaches the lowest limit that leaves at most ``limit`` rows.

    Limits are powers of 2 ** (1 / 8), so equal counts stay or go together.
    """
    level = F.floor(F.log2(F.col(n)) * 8)
    total, least = 0, None
    for row in sorted(rows.where(F.col(n) > 0).groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return rows.where((F.col(n) > 0) & (level >= least) if least is not None else F.lit(False))


@dataclass
class ContextTrie:
    """Nodes ``keys`` with counts ``n``; for each context: its total, its number of different
    followers, and how often those follow the context that is one byte shorter."""

    keys: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    shared: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, n: np.ndarray) -> ContextTrie:
        """From packed grams; a gram's endings must be among them with counts no smaller."""
        order = np.argsort(keys)
        keys, n = keys[order], n[order].astype(float)
        contexts, at = np.unique(cls.context(keys), return_inverse=True)
        size = keys >> np.uint64(56)
        below = np.zeros(len(keys))
        for k in range(2, ORDER + 2):
            own = size == k
            below[own] = n[np.searchsorted(keys, _suffix(keys[own], k - 1))]
        return cls(keys, n, contexts, np.bincount(at, n, len(contexts)),
                   np.bincount(at, minlength=len(contexts)).astype(float), np.bincount(at, below, len(contexts)))

    @staticmethod
    def context(keys: np.ndarray) -> np.ndarray:
        """Grams without their last byte."""
        low = (keys & np.uint64((1 << 56) - 1)) >> np.uint64(8)
        return low | ((keys >> np.uint64(56)) - np.uint64(1)) << np.uint64(56)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each gram's last byte after the others."""
        size = (keys >> np.uint64(56)).astype(int)
        out = np.zeros(len(keys))
        open_, gone_n, gone = np.ones(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(ORDER + 1, 0, -1):
            asked = np.flatnonzero(open_ & (size >= k))
            grams = _suffix(keys[asked], k)
            context, there = self._find(self.contexts, self.context(grams))
            asked, grams, context = asked[there], grams[there], context[there]
            total = self.total[context] - gone_n[asked]
            kinds = self.kinds[context] - gone[asked]
            node, found = self._find(self.keys, grams)
            some = kinds > 0  # otherwise every follower is excluded and the escape is certain
            chance = np.where(found, self.n[node] if len(self.n) else 0, kinds)
            out[asked[some]] += np.log10(chance[some] / (total[some] + kinds[some]))
            open_[asked[found]] = False
            gone_n[asked], gone[asked] = self.shared[context], self.kinds[context]
        out[open_] -= np.log10(np.maximum(257 - gone[open_], 1))
        return out


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """``argsort`` that keeps equal keys in place, by two fast sorts: of the keys, then of places within runs."""
    order = np.argsort(keys)
    found = keys[order]
    run = np.cumsum(np.append(True, found[1:] != found[:-1])[:len(keys)])
    return np.sort(run << 32 | order) & (2 ** 32 - 1)


class Tokens:
    """The words of a block of texts, each text closed by its end mark.

    ``again`` counts how often the word has followed the same preceding word earlier in its text,
    ``seen`` how often anything has, and ``cell`` is the context's place in the escape table.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, lower=True)
        ends = words.bounds[1:]
        self.ids = np.insert(words.hashes(), ends, np.uint64(END))
        self.text = np.insert(words.text_numbers, ends, np.arange(len(ends)))
        # Place of each token among the words; an end mark has that of the next word.
        self.place = np.cumsum(self.ids != END) - (self.ids != END)
        before = np.roll(self.ids, 1)
        before[words.bounds[:-1] + np.arange(len(ends))] = SPACE
        context = mix(before * np.uint64(BASE) + self.text.astype(np.uint64))
        self.again = self._earlier(mix(context * np.uint64(BASE) + self.ids), np.ones(len(context), int))
        order = _stable_order(context)
        self.seen = self._earlier(context, np.ones(len(context), int), order)
        kinds = self._earlier(context, (self.again == 0).astype(int), order)
        self.cell = self._level(self.seen) * LEVELS + self._level(self.seen - kinds)

    @staticmethod
    def _earlier(keys: np.ndarray, weights: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
        """Sum of the weights of earlier equal keys."""
        order = _stable_order(keys) if order is None else order
        found, w = keys[order], weights[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(keys) else np.zeros(0, int)
        before = np.cumsum(w) - w
        out = np.empty(len(keys), np.int64)
        out[order] = before - np.repeat(before[first], np.diff(np.append(first, len(keys))))
        return out

    @staticmethod
    def _level(n: np.ndarray) -> np.ndarray:
        return np.minimum(np.where(n < 4, n, 2 + np.log2(np.maximum(n, 1)).astype(int)), LEVELS - 1)


def escape_chances(docs: DataFrame, learn: Column, text: str = "text") -> np.ndarray:
    """How often the preceding word's earlier followers miss, per cell of the escape table.

    A context not seen before always misses.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * LEVELS * LEVELS, np.int64)
        for batch in blocks(batches, "text"):
            tokens = Tokens(batch.column("text"))
            total += np.bincount(tokens.cell * 2 + (tokens.again == 0), minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["cell", "n"])

    counts = np.ones(2 * LEVELS * LEVELS)
    for cell, n in (docs.where(learn).select(F.col(text).alias("text")).mapInArrow(run, "cell long, n long")
                    .groupBy("cell").agg(F.sum("n")).collect()):
        counts[cell] += n
    hit, miss = counts.reshape(-1, 2).T
    out = miss / (hit + miss)
    out[:LEVELS] = 1
    return out


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learnt from the texts where ``learn`` holds.

    Returns the key, ``n_tokens`` (words and one end mark), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (sum of log10 smoothed word frequencies) and ``score`` (log10
    probability under the trie). A null text is an empty one, which is its end mark alone.
    Keys should be unique: rows with equal keys are added up.
    """
    spark = docs.sparkSession
    share_library(spark)
    folder = scratch_path(spark, "language_model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written as columns, which takes far less room than a checkpoint of rows."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(word_counts(docs, learn, text), "words")
    grams = stored(gram_costs(stored(gram_counts(docs, learn, text), "grams")), "costs")
    nodes = most_frequent(grams, "n", NODES).toArrow()
    costs = spark.sparkContext.broadcast(GramDictionary(
        nodes.column("gram").to_numpy().view(np.uint64), *(nodes.column(c).to_numpy() for c in ("n", "score"))))

    def rare_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("gram").to_numpy().view(np.uint64)
            _, rare = costs.value.find(keys)
            yield pa.RecordBatch.from_arrays([_gram_items(keys[rare]), batch.column("score").take(pa.array(rare))],
                                             names=["item", "score"])

    tokens, kinds = counts.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()
    common = most_frequent(counts, "n", FREQUENT).toArrow()
    known = common.column("known").to_numpy()
    ids = np.array([END if not w else 0 for w in common.column("word").to_pylist()], np.uint64)
    ids[ids != END] = Words(common.column("word").combine_chunks().cast(pa.string())).hashes()
    order = np.argsort(ids)
    size = tokens + SMOOTHING * (kinds + 1)
    dictionary = spark.sparkContext.broadcast((ids[order], known[order]))
    escape = spark.sparkContext.broadcast(escape_chances(docs, learn, text))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = dictionary.value
        base = np.log10((known + SMOOTHING) / size)
        for batch in blocks(batches, "text"):
            t, n = Tokens(batch.column("text")), len(batch)
            at = np.minimum(np.searchsorted(ids, t.ids), max(0, len(ids) - 1))
            common = ids[at] == t.ids if len(ids) else np.zeros(len(at), bool)
            asked = t.again == 0  # the text's own context has failed
            miss = escape.value[t.cell]
            own = np.log10(np.where(asked, miss, (1 - miss) * t.again / np.maximum(t.seen, 1)))
            sums = np.bincount(t.text, own, n)
            grams, size_of = longest_grams(t.words)
            grams, number = grams[np.repeat(asked, size_of)], np.repeat(t.text[asked], size_of[asked])
            cost, rare_grams = costs.value.find(grams)
            sums += np.bincount(number, cost, n)
            text, at = t.text[common], at[common]
            # One row of sums per text, and one for each rare word and each rare gram that it has. A
            # word never starts with white space, so the rows of sums meet nothing in the join; the
            # texts' keys spread them over its tasks.
            rare = np.flatnonzero(~common)
            rare = rare[np.lexsort((t.ids[rare], t.text[rare]))]
            new = np.ones(len(rare), bool)
            new[1:] = (t.ids[rare[1:]] != t.ids[rare[:-1]]) | (t.text[rare[1:]] != t.text[rare[:-1]])
            first = np.flatnonzero(new)
            one, data = rare[first], t.words.data.tobytes()
            spans = zip(*(x[np.minimum(t.place[one], len(x) - 1)].tolist() if len(x) else []
                          for x in (t.words.starts, t.words.ends)))
            words = [b"" if end else data[a:b] for end, (a, b) in zip(
                (t.ids[one] == END).tolist(), spans if len(t.words) else [(0, 0)] * len(one))]
            count = np.diff(np.append(first, len(rare)))
            zeros = np.zeros(len(one) + len(rare_grams))
            columns = {
                "item": pa.concat_arrays([pa.array([b"\n%s" % str(k).encode() for k in batch.column("key").to_pylist()]
                                                   + words, pa.binary()),
                                          _gram_items(grams[rare_grams])]),
                "tokens": np.concatenate([np.bincount(text, minlength=n), count, np.zeros(len(rare_grams), np.int64)]),
                "found": np.concatenate([np.bincount(text, known[at] > 0, n), zeros]).astype(np.int64),
                "base": np.concatenate([np.bincount(text, base[at], n), zeros]),
                "sum": np.concatenate([sums, zeros])}
            keys = batch.column("key").take(pa.array(np.concatenate([np.arange(n), t.text[one], number[rare_grams]])))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns.values())], names=["key", *columns])

    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        summed, f"key {kind}, item binary, tokens long, found long, base double, sum double")
    items = counts.select(F.col("word").alias("item"), "known", F.lit(None).cast("double").alias("score")).unionByName(
        grams.mapInArrow(rare_grams, "item binary, score double"), allowMissingColumns=True)
    joined = parts.join(items, "item", "left")
    rare = F.col("known").isNotNull()
    frequency = F.log10((F.col("known") + SMOOTHING) / F.lit(float(size)))
    return joined.groupBy(F.col("key").alias(key)).agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.when(F.col("known") > 0, F.col("tokens")).otherwise(F.col("found"))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.when(rare, F.col("tokens") * frequency).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.coalesce("score", "sum")).alias("score"))
