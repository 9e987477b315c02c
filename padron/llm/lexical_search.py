"""Ranked search for the terms of short texts: MaxScore with bounds for pairs of terms.

Every text is reduced once to its length and the counts of the terms that the items ask for.
A task turns a batch of such rows into one list per term, with the impact of the term on each
text's score, and one intersection list per pair of terms, with the largest joint impact. An item
pairs its terms by weight; the sum over its pairs bounds the score of any text in the batch. Terms
seldom have their largest impacts together, so this bound lies below the sum of the terms' own. Lists
whose bounds together can't reach the results found so far are not searched for candidates,
but only looked up for the texts that the other lists bring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.words import PUNCTUATION, Words, blocks
from padron.session import scratch_path, share_library

#: Terms of all items that one pass over the texts looks for, about.
TERMS = 1_000_000


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """Hashes of the distinct terms of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"), lower=True, between=PUNCTUATION)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(words.text_numbers)), pa.array(words.hashes().view(np.int64))],
                names=["item", "term"])

    rows = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "item long, term long").distinct()


def _counted(docs: DataFrame, key: str, text: str, terms: np.ndarray) -> DataFrame:
    """Per text with terms, their number and the counts of those in ``terms``, by position there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"), lower=True, between=PUNCTUATION)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            found, count = np.unique(words.text_numbers[known] * len(terms) + at[known], return_counts=True)
            starts = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (found % len(terms), count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.diff(words.bounds), pa.int64()), *lists],
                names=["doc", "length", "terms", "counts"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc long, length long, terms array<int>, counts array<int>").where("length > 0")


class Postings:
    """The lists of one batch: per term its texts and impacts, per pair its largest joint impact."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, texts: int, length: int):
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        terms = batch.column("terms").flatten().to_numpy()
        of = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
        # Python's integers, because the product of the three may pass 64 bits.
        damp = np.array([10 + 90 * n * texts // length for n in batch.column("length").to_pylist()], np.int64)
        impacts = weights[terms] * (10 ** 9 * counts // (1000 * counts + 8 * damp[of]))
        order = np.argsort(terms, kind="stable")
        self.ids = batch.column("doc").to_numpy()
        self.texts, self.impacts = of[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        there = np.flatnonzero(np.diff(self.starts))
        if len(there):
            self.highest[there] = np.maximum.reduceat(self.impacts, self.starts[there])

    def entries(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.texts[own], self.impacts[own]

    def of(self, term: int, texts: np.ndarray) -> np.ndarray:
        """The impacts of a term on the given texts; 0 where it doesn't occur."""
        held, impacts = self.entries(term)
        if not len(held):
            return np.zeros(len(texts), np.int64)
        at = np.minimum(np.searchsorted(held, texts), len(held) - 1)
        return np.where(held[at] == texts, impacts[at], 0)

    def pair_bound(self, one: int, other: int) -> int:
        """The most that two terms together add to the score of any text here."""
        if np.diff(self.starts)[one] > np.diff(self.starts)[other]:
            one, other = other, one
        texts, impacts = self.entries(one)
        joint = (impacts + self.of(other, texts)).max(initial=0)
        return max(int(joint), int(self.highest[other]))


class Best:
    """The best texts of one item so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a text needs to enter the results."""
        return int(self.scores[-1]) if len(self.ids) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        first = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[first], scores[first]


def search_batch(lists: Postings, pairs: list[tuple[int, ...]], bounds: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the batch holds for an item, given the terms and bound of its pairs."""
    order = np.argsort(bounds, kind="stable")
    below = np.cumsum(bounds[order])  # the most that a pair and all lesser ones can add
    optional = int(np.searchsorted(below, best.least))
    if optional == len(order):
        return
    score = np.zeros(len(lists.ids), np.int64)
    for p in order[optional:]:
        for term in pairs[p]:
            texts, impacts = lists.entries(term)
            score[texts] += impacts
    texts = np.flatnonzero(score)
    score = score[texts]
    for n in range(optional - 1, -1, -1):
        likely = score + below[n] >= best.least
        texts, score = texts[likely], score[likely]
        for term in pairs[order[n]]:
            score = score + lists.of(term, texts)
    enough = score >= best.least
    best.add(lists.ids[texts[enough]], score[enough])


def _search(items: dict[int, np.ndarray], weights: np.ndarray, texts: int, length: int, k: int):
    """The best ``k`` texts of a task's rows for every item, as a function for ``mapInArrow``."""
    pairs: dict[tuple[int, ...], int] = {}
    asked = {}
    for item, terms in items.items():
        by_weight = terms[np.argsort(-weights[terms], kind="stable")].tolist()
        own = [tuple(sorted(by_weight[i:i + 2])) for i in range(0, len(by_weight), 2)]
        asked[item] = own, [pairs.setdefault(p, len(pairs)) for p in own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(k) for item in asked}
        for batch in batches:
            lists = Postings(batch, weights, texts, length)
            bounds = np.array([lists.pair_bound(*p) if len(p) == 2 else lists.highest[p[0]] for p in pairs], np.int64)
            for item, (own, at) in asked.items():
                search_batch(lists, own, bounds[at], best[item])
        for item, b in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(b.ids), pa.int64()), pa.array(b.ids), pa.array(b.scores)],
                names=["item", "doc", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` texts of ``docs`` that score highest for the terms of each item.

    A term is a longest run of ASCII letters and digits and of other characters beyond ASCII,
    with A-Z lower-cased. A text's score adds, for every distinct term of the item, the term's weight
    (higher the fewer texts hold it) times a share that grows with its count and falls with the
    text's length. Returns the item's key, ``rank`` from 1, the text's key and ``score``; equal scores
    go by ascending key, texts scoring 0 are left out, and items with fewer matches get all.

    Keys are integers. Rows with equal item keys make one item; rows with null or empty text
    have no terms. Terms are compared by 64-bit hashes. Items that ask for more than ``TERMS``
    terms in all are answered in several passes.
    """
    spark = docs.sparkSession
    share_library(spark)
    wanted = _item_terms(items, item_key, item_text)
    folder = scratch_path(spark, "lexical_search")
    wanted.write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    passes = -(-wanted.count() // TERMS)
    found = spark.createDataFrame([], "item long, doc long, score long")
    for n in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n)
        rows = part.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()
        terms = np.unique(np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64))
        if not len(terms):
            continue
        _counted(docs, key, text, terms).write.parquet(f"{folder}/counts{n}")
        counts = spark.read.parquet(f"{folder}/counts{n}")
        texts, length = counts.agg(F.count("*"), F.sum("length")).first()
        holding = np.zeros(len(terms), np.int64)
        for term, number in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            holding[term] = number
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holding.tolist()],
                           np.int64)
        asked = {r.item: np.searchsorted(terms, np.array(r.terms, np.int64).view(np.uint64)) for r in rows}
        found = found.union(counts.mapInArrow(_search(asked, weights, texts, length or 1, k),
                                              "item long, doc long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.select(F.col("item").alias(item_key), rank.alias("rank"), F.col("doc").alias(key), "score").where(
        F.col("rank") <= k)
