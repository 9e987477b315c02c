"""Language of texts by a bidirectional gated recurrent network over bytes.

Texts are cut into windows of bytes. In every window one network reads forwards and
one backwards; from both states at a byte comes a chance for each language there. The
chances of all bytes of a text are averaged, and the likeliest language is its
prediction. The network is trained in NumPy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from padron.llm.words import blocks, buffers
from padron.session import share_library

#: Bytes that the network reads in a row.
WINDOW = 128
#: Windows that advance side by side.
SIDE_BY_SIDE = 3072
#: Answer for texts without a letter.
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class ByteNetwork:
    """Parameters with a leading axis for the two directions.

    ``enter`` (2, 257, 3H) holds each byte's input to the gates, 256 standing for padding;
    ``keep`` (2, H, 3H) passes the state on; ``read`` (2, H, L) and ``bias`` (L) give the
    languages' log-odds.
    """

    languages: list[str]
    enter: np.ndarray
    keep: np.ndarray
    read: np.ndarray
    bias: np.ndarray

    def states(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (2, T, B, H) over windows ``x`` (T, B); ``trace`` collects the gates."""
        steps, width = len(x), self.keep.shape[1]
        out = np.empty((2, steps, x.shape[1], width), np.float32)
        h = np.zeros((2, x.shape[1], width), np.float32)
        both = np.stack([x, x[::-1]])
        for t in range(steps):
            a = np.stack([self.enter[0][both[0, t]], self.enter[1][both[1, t]]])
            b = h @ self.keep
            gates = 0.5 + 0.5 * np.tanh(0.5 * (a[..., :2 * width] + b[..., :2 * width]))
            z, r = gates[..., :width], gates[..., width:]
            new = np.tanh(a[..., 2 * width:] + r * b[..., 2 * width:])
            if trace is not None:
                trace.append((h, z, r, new, b[..., 2 * width:]))
            h = new + z * (h - new)
            out[0, t], out[1, steps - 1 - t] = h[0], h[1]
        return out

    def chances(self, states: np.ndarray) -> np.ndarray:
        """Chance of each language (T, B, L) at every byte."""
        odds = states[0] @ self.read[0] + states[1] @ self.read[1] + self.bias
        odds = np.exp(odds - odds.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def sums(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Chances (B, L) summed over the bytes of each window that are ``there``.

        The same network as ``states`` and ``chances``, with buffers that are used again.
        """
        steps, side = x.shape
        width, kinds = self.read.shape[1:]
        enter = self.enter.reshape(-1, 3 * width)
        # tanh(x / 2) gives the logistic gates, so their inputs are halved once.
        gate_in = np.ascontiguousarray(enter[:, :2 * width]) / 2
        new_in = np.ascontiguousarray(enter[:, 2 * width:])
        gate_keep = np.ascontiguousarray(self.keep[..., :2 * width]) / 2
        new_keep = np.ascontiguousarray(self.keep[..., 2 * width:])
        rows = np.stack([x, x[::-1] + 257], 1)
        h = np.zeros((2, side, width), np.float32)
        seen = np.empty((2, steps, side, width), np.float32)
        gates, more = np.empty((2, 2, side, 2 * width), np.float32)
        new, kept = np.empty((2, 2, side, width), np.float32)
        for t in range(steps):
            np.take(gate_in, rows[t], 0, out=gates, mode="clip")
            gates += np.matmul(h, gate_keep, out=more)
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            np.matmul(h, new_keep, out=kept)
            kept *= gates[..., width:]
            np.take(new_in, rows[t], 0, out=new, mode="clip")
            new += kept
            np.tanh(new, out=new)
            h -= new
            h *= gates[..., :width]
            h += new
            seen[0, t], seen[1, steps - 1 - t] = h
        odds = seen[0].reshape(-1, width) @ self.read[0]
        odds += seen[1].reshape(-1, width) @ self.read[1]
        odds += self.bias
        np.exp(odds, out=odds)  # states lie within -1 and 1, so this stays finite
        odds *= (there.ravel() / (odds @ np.ones(kinds, np.float32)))[:, None]
        return odds.reshape(steps, side, kinds).sum(0)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its mean chance per text; ``und`` and 0 for texts without a letter."""
        data, offsets = buffers(texts)
        size = np.diff(offsets)
        windows = -(-size // WINDOW)
        text = np.repeat(np.arange(len(size)), windows)
        first = np.concatenate([[0], np.cumsum(windows)])[:-1]
        start = offsets[text] + (np.arange(len(text)) - first[text]) * WINDOW
        length = np.minimum(offsets[text + 1] - start, WINDOW)
        padded = np.append(_LOWER[data], np.zeros(WINDOW, np.uint8)).astype(np.int16)
        total = np.zeros((len(size), len(self.languages)))
        for a in range(0, len(text), SIDE_BY_SIDE):
            n = length[a:a + SIDE_BY_SIDE]
            at = np.arange(n.max())[:, None]
            there = at < n
            x = np.where(there, padded[start[a:a + SIDE_BY_SIDE] + at], 256)
            np.add.at(total, text[a:a + SIDE_BY_SIDE], self.sums(x, there))
        mean = total / np.maximum(size, 1)[:, None]
        best = mean.argmax(1)
        letters = np.concatenate([[0], np.cumsum((_LOWER[data] >= 97) & (_LOWER[data] <= 122))])
        none = letters[offsets[1:]] == letters[offsets[:-1]]
        for i in np.flatnonzero(none & (size > 0)):
            none[i] = not _LETTER.search(texts[int(i)].as_py())
        names = [UNDETERMINED if gone else self.languages[k] for gone, k in zip(none, best)]
        return names, np.where(none, 0.0, np.clip(mean[np.arange(len(size)), best], 0, 1))


def fit(sample: pd.DataFrame, width: int = 8, steps: int = 150, batch: int = 256,
        window: int = 64, rate: float = 0.02) -> ByteNetwork:
    """Learn from ``text`` and ``label`` (the language) by backpropagation through time.

    Every step draws ``batch`` windows, equally often from each language, and labels
    all their bytes with their text's language.
    """
    rng = np.random.default_rng(11)
    sample = sample[sample["text"].str.len() > 0]
    languages = sorted(sample["label"].unique())
    data, offsets = buffers(pa.array(sample["text"], pa.string()))
    data = np.append(_LOWER[data], np.zeros(window, np.uint8)).astype(np.int16)
    label = sample["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = ByteNetwork(languages, draw(2, 257, 3 * width), draw(2, width, 3 * width),
                      draw(2, width, max(1, len(languages))),
                      np.zeros(max(1, len(languages)), np.float32))
    if len(languages) < 2:
        net.languages = languages or [UNDETERMINED]
        return net
    members = [np.flatnonzero(label == k) for k in range(len(languages))]
    names = ("enter", "keep", "read", "bias")
    mean = {k: np.zeros_like(getattr(net, k)) for k in names}
    square = {k: np.zeros_like(getattr(net, k)) for k in names}
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(languages), batch)
        text = np.array([members[k][rng.integers(len(members[k]))] for k in truth])
        spare = np.maximum(offsets[text + 1] - offsets[text] - window, 0)
        start = offsets[text] + (rng.random(batch) * (spare + 1)).astype(int)
        at = np.arange(window)[:, None]
        there = start + at < offsets[text + 1]
        x = np.where(there, data[start + at], 256)
        slopes = _slopes(net, x, there, truth)
        for k in names:
            mean[k] = 0.9 * mean[k] + 0.1 * slopes[k]
            square[k] = 0.99 * square[k] + 0.01 * slopes[k] ** 2
            change = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
            setattr(net, k, (getattr(net, k) - rate * (1 - step / (steps + 1)) * change).astype(np.float32))
    return net


def _slopes(net: ByteNetwork, x: np.ndarray, there: np.ndarray, truth: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy over the bytes that are ``there``."""
    trace: list = []
    states = net.states(x, trace)
    error = net.chances(states)
    error[:, np.arange(len(truth)), truth] -= 1
    error *= there[..., None] / there.sum()
    out = {"bias": error.sum((0, 1)), "read": np.einsum("dtbh,tbl->dhl", states, error),
           "enter": np.zeros_like(net.enter), "keep": np.zeros_like(net.keep)}
    back = np.einsum("tbl,dhl->dtbh", error, net.read)
    carry = np.zeros_like(trace[0][0])
    both = np.stack([x, x[::-1]])
    width = net.keep.shape[1]
    for t in range(len(x) - 1, -1, -1):
        h, z, r, new, b = trace[t]
        g = carry + np.stack([back[0, t], back[1, len(x) - 1 - t]])
        fresh = g * (1 - z) * (1 - new ** 2)
        gate = np.concatenate([g * (h - new) * z * (1 - z), fresh * b * r * (1 - r)], -1)
        into = np.concatenate([gate, fresh * r], -1)
        out["keep"] += h.transpose(0, 2, 1) @ into
        carry = g * z + into @ net.keep.transpose(0, 2, 1)
        into[..., 2 * width:] = fresh
        for d in (0, 1):
            np.add.at(out["enter"][d], both[d, t], into[d])
    return out


def predict_language(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every text, read whole.

    Columns of these names are replaced. A text that is null or has no letter gets ``und``
    and score 0.
    """
    docs = docs.drop("lang_pred", "lang_score")
    share_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            names, scores = shared.value.predict(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, schema)
