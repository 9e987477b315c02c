"""Removal of passages that texts with smaller keys already hold.

A window is ``WINDOW`` words in a row. It repeats if the same words follow each other
in a text with a smaller key. Searching every text in all others would not scale, so:

1. Some eight-word grams are anchors, picked by their hash alone, so that equal windows have equal
   anchors. For each anchor, the smallest text that has it is found by a partial aggregation.
2. A window can only repeat if other texts share all its anchors. Stretches of such windows
   go to the texts that were first with one of their anchors, each window to those alone.
3. Of those first texts, the passages that others may share are indexed in shards, each in an
   FM-index of bounded size, and the stretches are searched there backwards. A shard that very
   many stretches ask for is searched in several tasks.
4. What is left are windows whose anchors are all shared but come from different texts, and
   the few without an anchor. They are compared by hash over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.fm_index import FMIndex
from padron.llm.words import Words, blocks, grams, mix
from padron.session import scratch_path, share_library

#: Words of an anchor; one gram in ``SPARSE`` is one.
GRAM = 8
SPARSE = 8
#: Windows that a stretch starts at most; longer ones are cut.
STRETCH = 512
#: Bytes of indexed passages per shard, about, and stretches searched in one task.
SHARD_BYTES = 4 << 20
STRETCHES = 8192


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in a sequence of word hashes, and their hashes."""
    found = grams(hashes, GRAM)
    at = np.flatnonzero(found % np.uint64(SPARSE) == 0)
    return at, found[at].view(np.int64)


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """The distinct anchors of every text that has a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            long_enough = np.flatnonzero(np.diff(words.bounds) >= window)
            found = [np.unique(_anchors(hashes[words.bounds[i]:words.bounds[i + 1]])[1]) for i in long_enough]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(long_enough)), pa.array(found, pa.list_(pa.int64()))],
                names=["node", "grams"])

    return docs.mapInArrow(run, "node long, grams array<long>")


def _pieces(shared: DataFrame, window: int, shards: int) -> DataFrame:
    """Rows of three kinds: passages to index (0), stretches to search (1), loose windows (2).

    ``shared`` holds the texts with the anchors that others share and who had them first.
    ``place`` is the shard of kinds 0 and 1 and the window's hash for kind 2.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            hashes, data = words.hashes(), words.data.tobytes()
            rows: list[tuple] = []
            grams_of, first_of = batch.column("grams"), batch.column("firsts")
            for i, node in enumerate(batch.column("node").to_pylist()):
                a, b = words.bounds[i], words.bounds[i + 1]
                n = b - a - window + 1
                if n <= 0:
                    continue
                at, found = _anchors(hashes[a:b])
                first = np.full(len(at), -1, np.int64)
                there = np.zeros(len(at), bool)
                if grams_of[i].is_valid and len(at):
                    shared_grams, by = (c[i].values.to_numpy(zero_copy_only=False) for c in (grams_of, first_of))
                    order = np.argsort(shared_grams)
                    shared_grams, by = shared_grams[order], by[order]
                    place = np.minimum(np.searchsorted(shared_grams, found), len(shared_grams) - 1)
                    there = shared_grams[place] == found
                    first[there] = by[place[there]]
                # Anchors inside each window: all, those that nobody shares, those others had first.
                low = np.searchsorted(at, np.arange(n))
                high = np.searchsorted(at, np.arange(n) + window - GRAM + 1)
                alone, own = (np.concatenate([[0], np.cumsum(x)]) for x in (~there, there & (first == node)))
                known = alone[high] == alone[low]
                loose = np.flatnonzero(high == low)
                if len(loose):
                    rows += [(2, *row, None) for row in covered(grams(hashes[a:b], window)[loose], node, loose, window)]
                for start, end in _runs(known & (own[high] > own[low])):
                    stop = end - 1 + window
                    rows.append((0, int(_shard(np.array([node]), shards)[0]), node, start, stop,
                                 data[words.starts[a + start]:words.ends[a + stop - 1]]))
                others = there & (first < node)
                for shard, start, end in _by_shard(at[others], _shard(first[others], shards), n, window):
                    for a0, b0 in _runs(known[start:end]):
                        for k in range(start + a0, start + b0, STRETCH):
                            stop = min(k + STRETCH, start + b0) - 1 + window
                            rows.append((1, shard, node, k, stop, data[words.starts[a + k]:words.ends[a + stop - 1]]))
            columns = zip(*rows) if rows else [[]] * 6
            types = pa.int32(), *[pa.int64()] * 4, pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["kind", "place", "node", "start", "end", "words"])

    return shared.mapInArrow(run, "kind int, place long, node long, start long, end long, words binary")


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(int), [0]]))).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _shard(nodes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(nodes.astype(np.int64).view(np.uint64)) % np.uint64(shards)).astype(np.int64)


def _by_shard(at: np.ndarray, shard: np.ndarray, n: int, window: int) -> list[tuple[int, int, int]]:
    """``(shard, start, end)`` of runs of windows that hold an anchor first seen in the shard.

    ``at`` are the anchors' places in ascending order, ``n`` is the number of windows.
    """
    order = np.argsort(shard, kind="stable")
    shard, start, end = shard[order], np.maximum(at[order] - window + GRAM, 0), np.minimum(at[order] + 1, n)
    new = np.flatnonzero((shard[1:] != shard[:-1]) | (start[1:] > end[:-1])) + 1
    return [(int(shard[a]), int(start[a]), int(end[b - 1])) for a, b in
            zip([0, *new.tolist()], [*new.tolist(), len(at)])] if len(at) else []


def covered(hashes: np.ndarray, node: int, starts: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """``(hash, node, start, end)`` of the words under windows of a text, by the windows' hashes.

    Equal windows that overlap or touch give one row, so text that repeats itself stays short.
    """
    order = np.lexsort((starts, hashes))
    hashes, starts = hashes[order].view(np.int64), starts[order]
    new = (hashes[1:] != hashes[:-1]) | (starts[1:] > starts[:-1] + window)
    edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(starts)]])
    first, last = edges[:-1], edges[1:] - 1
    return [(h, node, a, b) for h, a, b in
            zip(hashes[first].tolist(), starts[first].tolist(), (starts[last] + window).tolist())]


def _search(window: int):
    """Search a task's stretches in its shard: runs found (kind 1) and windows not found (kind 2)."""

    def run(index: pa.Table, stretches: pa.Table) -> pa.Table:
        out: dict[str, list] = {"kind": [], "place": [], "node": [], "start": [], "end": []}

        def sequences(table: pa.Table) -> list[np.ndarray]:
            found = []
            for part in table.column("words").chunks:
                words = Words(part.cast(pa.string()))
                hashes = words.hashes()
                found += [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
            return found

        if len(stretches):
            streams = sequences(stretches)
            node, start = (stretches.column(c).to_numpy() for c in ("node", "start"))
            if len(index):
                tree = FMIndex(sequences(index), index.column("node").to_pylist())
                found = tree.repeated_windows(streams, node, window)
            else:
                found = np.zeros(sum(map(len, streams)), bool)
            at = 0
            for stream, reader, first in zip(streams, node.tolist(), start.tolist()):
                flags = found[at:at + len(stream)]
                at += len(stream)
                for a, b in _runs(flags):
                    for name, value in zip(out, (1, 0, reader, first + a, first + b - 1 + window)):
                        out[name].append(value)
                missed = np.flatnonzero(~flags[:len(stream) - window + 1])
                if len(missed):
                    for row in covered(grams(stream, window)[missed], reader, missed + first, window):
                        for name, value in zip(out, (2, *row)):
                            out[name].append(value)
        types = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), types)})

    return run


def repeated_spans(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``node``, ``start`` and ``end`` of runs of words covered by repeated windows.

    Runs of one text may overlap. Words are numbered from 0, ``end`` is exclusive.
    """
    spark = docs.sparkSession
    share_library(spark)
    folder = scratch_path(spark, "repeated_passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written as columns, which takes far less room than a checkpoint of rows."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    anchors = stored(_anchor_rows(texts, window), "anchors").select("node", F.explode("grams").alias("gram"))
    owners = anchors.groupBy("gram").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(
        "first < last").drop("last")
    shared = anchors.join(owners, "gram").groupBy("node").agg(
        F.collect_list("gram").alias("grams"), F.collect_list("first").alias("firsts"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # At most a part of all texts is indexed, so shards come out smaller than their limit.
    shards = max(1, round(size / 4 / SHARD_BYTES))
    pieces = stored(_pieces(texts.join(shared, "node", "left"), window, shards), "pieces")
    asked = pieces.where("kind = 1")
    tasks = asked.groupBy("place").agg(F.ceil(F.count("*") / STRETCHES).alias("tasks"))
    asked = asked.join(F.broadcast(tasks), "place").withColumn(
        "task", F.pmod(F.xxhash64("node", "start"), F.col("tasks"))).drop("tasks")
    index = pieces.where("kind = 0").join(F.broadcast(tasks), "place").withColumn(
        "task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")
    index = index.toDF(*index.columns)
    found = stored(index.groupBy("place", "task").cogroup(asked.groupBy("place", "task")).applyInArrow(
        _search(window), "kind int, place long, node long, start long, end long"), "found")
    loose = pieces.where("kind = 2").drop("kind", "words").union(found.where("kind = 2").drop("kind"))
    first = loose.groupBy("place").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    late = loose.join(first, "place").where("node > first")
    return found.where("kind = 1").select("node", "start", "end").union(late.select("node", "start", "end"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Drop every word covered by a window that a text with a smaller key also has.

    Returns the key, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by
    single spaces. Windows are judged on the texts as given. A null text has no words; texts
    shorter than a window keep all of theirs. Keys must be unique integers.
    """
    spans = repeated_spans(docs, window, key, text).groupBy("node").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = texts.join(spans, F.col("key").cast("long") == F.col("node"), "left").drop("node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            total, gone, kept = [], [], []
            for value, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                words = (value or "").encode().split()
                total.append(len(words))
                if spans.is_valid:
                    inside = np.zeros(len(words) + 1, np.int64)
                    for end, sign in (("start", 1), ("end", -1)):
                        np.add.at(inside, spans.values.field(end).to_numpy(), sign)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                names=[key, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(run, f"`{key}` {kind}, n_words long, n_removed long, kept_text string")
