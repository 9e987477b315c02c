"""Quality of texts by a linear-chain conditional random field over their lines.

Every line is good or bad. A line's features describe its own characters and
words, whether it repeats an earlier line of the text, and the same of the lines
before and after it; neighbouring lines tend to share a label. The chance that a line is good
(its forward-backward marginal) counts by the line's length, and the text's mean
chance is turned into a calibrated probability of good quality.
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
from padron.llm.toxicity import sigmoid
from padron.session import share_library

#: Equally full bins that each measure of a line is cut into.
BINS = 6
_CLASSES = [range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), [0x20, 0x09],
            [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]]


class Lines:
    """The lines of a block of texts with their measures.

    ``bounds[i]:bounds[i + 1]`` are the lines of text ``i``, lines without a word left out.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data, hashes = words.data, words.hashes()
        edge = np.zeros(len(data) + 1, bool)
        edge[words.offsets] = True
        edge[1:] |= data == 0x0A
        starts = np.flatnonzero(edge)
        line = np.searchsorted(starts, words.starts, "right") - 1
        kept, first = np.unique(line, return_index=True)
        last = np.append(first[1:], len(line))
        starts, ends = words.starts[first], words.ends[last - 1] if len(first) else words.ends[:0]
        self.lengths = ends - starts
        self.bounds = np.searchsorted(starts, words.offsets)
        text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        count = last - first
        measures = [np.log(self.lengths + 1.0), self.lengths / np.maximum(count, 1)]
        for members in _CLASSES:
            sums = np.concatenate([[0], np.cumsum(np.isin(data, np.array([*members], np.uint8)))])
            measures.append((sums[ends] - sums[starts]) / np.maximum(self.lengths, 1))
        # Distinct words of the line, and lines that the text has had before.
        number = np.repeat(np.arange(len(first)), count)
        order = np.lexsort((hashes, number))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (number[order][1:] != number[order][:-1])
        measures.append(np.bincount(number[order][new], minlength=len(first)) / np.maximum(count, 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * (hashes | np.uint64(1)))])
        whole = sums[last] - sums[first]
        order = np.lexsort((np.arange(len(whole)), whole, text))
        again = np.zeros(len(order))
        again[order[1:]] = (whole[order][1:] == whole[order][:-1]) & (text[order][1:] == text[order][:-1])
        self.measures = np.column_stack([*measures, again])

    @classmethod
    def of_sample(cls, texts: pd.Series, some: int = 128) -> Lines:
        """The lines of many texts, measured a few texts at a time to bound memory."""
        parts = [cls(pa.array(texts[i:i + some], pa.string())) for i in range(0, max(1, len(texts)), some)]
        out = cls.__new__(cls)
        out.lengths = np.concatenate([p.lengths for p in parts])
        out.measures = np.concatenate([p.measures for p in parts])
        out.bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
        return out


@dataclass
class LineField:
    """``edges`` cut the measures into bins; ``emit`` weighs a bin's presence in the line
    before, the line itself and the line after; ``move`` weighs pairs of labels in a row.
    ``slope`` and ``offset`` calibrate a text's mean; ``prior`` is the mean of an empty text."""

    edges: np.ndarray
    emit: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    prior: float = 0.5

    def features(self, lines: Lines) -> np.ndarray:
        """One bin of every measure per line; columns for before, own, after; -1 beyond the text."""
        m = lines.measures
        own = np.column_stack([np.searchsorted(e, m[:, k], "right") + k * BINS
                               for k, e in enumerate(self.edges)])
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        full = np.diff(lines.bounds) > 0
        before[lines.bounds[:-1][full]] = -1
        after[lines.bounds[1:][full] - 1] = -1
        width = self.edges.shape[0] * BINS
        return np.column_stack([np.where(x < 0, 3 * width, x + k * width)
                                for k, x in enumerate((before, own, after))])

    def marginals(self, score: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and expected counts of label pairs.

        ``score`` is the weight of good over bad per line. Texts advance line by line side
        by side, longest first, so each step works on all texts that still have a line.
        """
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        begin, size = bounds[:-1][order], size[order]
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        node = np.stack([np.zeros(len(score)), score], 1)
        forward, backward = np.zeros_like(node), np.zeros_like(node)
        for t, n in enumerate(active):
            i = begin[:n] + t
            into = np.logaddexp(*(forward[i - 1][:, :, None] + self.move).transpose(1, 0, 2)) if t else 0
            forward[i] = node[i] + into
            forward[i] -= forward[i].max(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            i = begin[:active[t]] + t
            out = self.move + (node[i] + backward[i])[:, None, :]
            joint = forward[i - 1][:, :, None] + out
            joint = np.exp(joint - joint.max((1, 2), keepdims=True))
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            back = np.logaddexp(out[:, :, 0], out[:, :, 1])
            backward[i - 1] = back - back.max(1, keepdims=True)
        both = forward + backward
        return sigmoid(both[:, 1] - both[:, 0]), pairs

    def means(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean chance of good lines per text."""
        weights = np.append(self.emit, 0.0)
        good, _ = self.marginals(weights[self.features(lines)].sum((1)), lines.bounds)
        texts = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
        total = np.bincount(texts, lines.lengths, len(lines.bounds) - 1)
        weighted = np.bincount(texts, lines.lengths * good, len(total))
        return np.where(total > 0, weighted / np.maximum(total, 1), self.prior)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.means(Lines(texts)) + self.offset)


def _descend(model: LineField, lines: Lines, truth: np.ndarray, steps: int) -> None:
    """Raise the likelihood of line labels ``truth`` (0 bad, 1 good), with Adam steps."""
    features = model.features(lines)
    size = len(model.emit)
    inner = np.ones(len(truth), bool)
    inner[lines.bounds[:-1][np.diff(lines.bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    value = np.concatenate([model.emit, model.move.ravel()])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        model.emit, model.move = value[:size], value[size:].reshape(2, 2)
        good, pairs = model.marginals(np.append(model.emit, 0.0)[features].sum(1), lines.bounds)
        slope = np.bincount(features.ravel(), np.repeat(good - truth, features.shape[1]), size + 1)[:size]
        slope = np.concatenate([slope, (pairs - seen).ravel()]) / len(truth) + 1e-4 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value = value - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.emit, model.move = value[:size], value[size:].reshape(2, 2)


def fit(sample: pd.DataFrame, steps: int = 120, rounds: int = 3) -> LineField:
    """Learn from ``text`` and ``label`` (1 good, 0 bad) of whole texts.

    At first all lines take their text's label. Then lines of bad texts that look good are
    taken for good ones, unless the text would keep no bad line, and the field learns again.
    """
    truth = sample["label"].to_numpy(float)
    lines = Lines.of_sample(sample["text"])
    share = float(truth.mean()) if len(truth) else 0.5
    measures = lines.measures if len(lines.measures) else np.zeros((1, lines.measures.shape[1]))
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    model = LineField(edges, np.zeros(3 * edges.shape[0] * BINS), np.zeros((2, 2)))
    if share in (0.0, 1.0) or not len(lines.lengths):
        model.slope, model.offset = 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return model
    text = np.repeat(np.arange(len(truth)), np.diff(lines.bounds))
    label = truth[text]
    for _ in range(rounds):
        _descend(model, lines, label, steps)
        good, _ = model.marginals(np.append(model.emit, 0.0)[model.features(lines)].sum(1), lines.bounds)
        worst = np.full(len(truth), 2.0)
        np.minimum.at(worst, text, good)
        label = np.where(truth[text] == 1, 1.0, (good > 0.5) & (good > worst[text]))
    means = model.means(lines)
    model.slope = model.offset = 0.0
    for _ in range(50):  # Newton steps of a two-parameter logistic regression
        p = sigmoid(model.slope * means + model.offset)
        x = np.column_stack([means, np.ones_like(means)])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        change = np.linalg.solve(hessian, x.T @ (truth - p) - 1e-3 * np.array([model.slope, model.offset]))
        model.slope, model.offset = model.slope + change[0], model.offset + change[1]
    if model.slope:
        model.prior = float((np.log(share / (1 - share)) - model.offset) / model.slope)
    return model


def score_quality(docs: DataFrame, model: LineField, text: str = "text",
                  name: str = "quality") -> DataFrame:
    """Add a column ``name`` with each text's probability of good quality.

    A column of that name is replaced. Whole texts are scored. A text without words (null, empty, white space) gets the share
    of good texts in training.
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
