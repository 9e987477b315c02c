"""Toxicity of texts by a factorization machine over hashed terms.

The terms of a text are its distinct lower-cased words and word beginnings, hashed
into a fixed number of buckets. A term has a weight and a small vector; a text's
score adds the weights and the inner products of all pairs of its terms' vectors, so
that two terms may mean more together (an insult and the mention of a group) than
each does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from padron.llm.words import Words, blocks
from padron.session import share_library

#: Bits of a term's bucket.
BITS = 20
#: Besides the whole word, its first so many bytes are terms.
BEGINNINGS = (4, 6)
#: Terms that the model keeps, those that tell the classes apart best.
TERMS = 8192
#: Frequent terms that are also judged by what they add to each other.
PAIRED = 2048
#: Deviance from which a term tells the classes apart beside another: chance reaches it in one of 10**9 pairs.
PAIR_DEVIANCE = 36


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every term occurrence."""
    words = Words(texts, lower=True)
    number = words.text_numbers
    shift = np.uint64(64 - BITS)
    buckets = [words.hashes(n) >> shift for n in (None, *BEGINNINGS)]
    return np.tile(number, len(buckets)), np.concatenate(buckets).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pair_deviance(there: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """How well each term tells the classes apart among the texts that hold some other term.

    ``there`` has a row per text and a column per term, 1 where the text has the term. The result is the
    largest deviance, over all other terms, of the labels of texts with both from the labels of
    those with the other term. Terms that only mean something together stand out here.
    """
    toxic = there[truth == 1]
    best = np.zeros(there.shape[1])
    for start in range(0, there.shape[1], 256):  # bounds memory
        given = slice(start, start + 256)
        both = (there[:, given].T @ there).astype(float)
        hit = (toxic[:, given].T @ toxic).astype(float)
        share = toxic[:, given].sum(0, dtype=float) / np.maximum(there[:, given].sum(0, dtype=float), 1)
        miss, share = both - hit, share[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = (np.where(seen > 0, seen * np.log(seen / (both * chance)), 0)
                     for seen, chance in ((hit, share), (miss, 1 - share)))
            best = np.maximum(best, 2 * sum(parts).max(0))
    return best


@dataclass
class FactorizationMachine:
    """``slot`` maps a bucket to a row of ``weights`` and ``factors``, or to -1."""

    bias: float
    slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text number and model row of each term that a text has, once each."""
        text, bucket = _terms(texts)
        row = self.slot[bucket]
        known = np.unique(text[row >= 0] * len(self.weights) + row[row >= 0])
        return known // len(self.weights), known % len(self.weights)

    def margin(self, text: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
        """Log-odds of ``texts`` texts from their terms."""
        out = np.bincount(text, self.weights[row], texts) + self.bias
        for v in self.factors.T:
            out += (np.bincount(text, v[row], texts) ** 2 - np.bincount(text, v[row] ** 2, texts)) / 2
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.margin(*self.present(texts), len(texts)))


def fit(sample: pd.DataFrame, factors: int = 4, epochs: int = 200, rate: float = 0.3,
        decay: float = 1e-5) -> FactorizationMachine:
    """Learn from ``text`` and ``label`` (0 or 1) by gradient descent with AdaGrad steps.

    Terms found in fewer than three texts are left out, and so are those that tell the classes
    apart neither alone nor beside another frequent term. Without texts of both labels the
    model gives the share of label 1 for every text (0 without any text).
    """
    truth = sample["label"].to_numpy(float)
    n, share = len(truth), float(truth.mean()) if len(truth) else 0.0
    model = FactorizationMachine(float(np.log((share + 1e-6) / (1 - share + 1e-6))),
                                 np.full(1 << BITS, -1, np.int32), np.zeros(1), np.zeros((1, factors)))
    if share in (0.0, 1.0):
        return model

    def terms() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct terms of a few texts at a time, which bounds memory."""
        for start in range(0, n, 128):
            text, bucket = _terms(pa.array(sample["text"][start:start + 128], pa.string()))
            found = np.unique((text + start) << BITS | bucket)
            yield found >> BITS, found & ((1 << BITS) - 1)

    total, toxic = np.zeros((2, 1 << BITS))
    for text, bucket in terms():
        total += np.bincount(bucket, minlength=1 << BITS)
        toxic += np.bincount(bucket, truth[text], 1 << BITS)
    spread = np.sqrt(np.maximum(total, 1) * share * (1 - share))
    gain = np.where(total >= 3, np.abs(toxic - total * share) / spread, 0)
    chosen = np.argsort(-gain, kind="stable")[:TERMS]
    chosen = chosen[gain[chosen] > 3]
    # Frequent terms may tell the classes apart only beside another one.
    frequent = np.argsort(-total, kind="stable")[:PAIRED]
    frequent = frequent[total[frequent] >= 3]
    column = np.full(1 << BITS, -1, np.int32)
    column[frequent] = np.arange(len(frequent))
    there = np.zeros((n, len(frequent)), np.float32)
    for text, bucket in terms():
        known = column[bucket] >= 0
        there[text[known], column[bucket[known]]] = 1
    chosen = np.union1d(chosen, frequent[pair_deviance(there, truth) > PAIR_DEVIANCE])
    del there
    if not len(chosen):
        return model
    model.slot[chosen] = np.arange(len(chosen))
    model.weights = np.zeros(len(chosen))
    model.factors = np.random.default_rng(3).normal(0, 0.01, (len(chosen), factors))
    kept = [(text[at], row[at]) for text, bucket in terms()
            for row in [model.slot[bucket]] for at in [row >= 0]]
    text, row = (np.concatenate(x) for x in zip(*kept))
    seen_w, seen_v, seen_b = np.full(len(chosen), 1e-8), np.full(model.factors.shape, 1e-8), 1e-8
    for _ in range(epochs):
        error = (sigmoid(model.margin(text, row, n)) - truth) / n
        slope = np.bincount(row, error[text], len(chosen)) + decay * model.weights
        seen_w += slope ** 2
        steps = np.empty_like(model.factors)
        for k, v in enumerate(model.factors.T):
            sums = np.bincount(text, v[row], n)
            steps[:, k] = np.bincount(row, error[text] * (sums[text] - v[row]), len(chosen)) + decay * v
        seen_v += steps ** 2
        seen_b += error.sum() ** 2
        model.weights -= rate * slope / np.sqrt(seen_w)
        model.factors -= rate / 4 * steps / np.sqrt(seen_v)
        model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text",
                   name: str = "toxicity") -> DataFrame:
    """Add a column ``name`` with each text's probability of being toxic.

    A column of that name is replaced. Whole texts are scored; a null or empty text has no terms and gets the model's bias.
    """
    docs = docs.drop(name)
    share_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(batch.column(text)))],
                names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)
