"""Near-duplicate texts by HyperMinHash signatures, banding and exact checks.

A text's set holds its distinct five-word shingles, as 64-bit hashes. Its signature has
``BUCKETS`` registers; each keeps the smallest hash of its bucket, compressed to a count
of leading zeros and a few of the bits that follow. Texts that agree in all registers of
a band are candidates; the share of equal registers, corrected for chance collisions,
estimates their similarity, and those that may reach the threshold are compared on
their full sets.

Texts with equal sets are first reduced to one. In a bucket of candidates each text is compared
with the most central one, so a large group of near copies takes comparisons in
proportion to its size. Texts connected as candidates form a family; where these comparisons
leave a family in several components, its texts are compared in full, in blocks that return one
link per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.llm.components import connected_components
from padron.llm.words import Words, blocks, grams, mix
from padron.session import checkpoint_root, share_library

SHINGLE = 5
#: Registers of a signature; bands take ``BAND`` registers each.
BUCKETS = 125
BAND = 5
#: Bits kept after the leading one of a bucket's smallest hash.
MANTISSA = 10
#: Sets below this size put every shingle in every bucket, under a hash of the bucket's own.
SMALL = 400
#: Texts of a family compared with each other in one piece of work, about.
BLOCK = 1024
_SEEDS = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``SHINGLE`` words has its whole sequence as one shingle, and one
    without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    all_grams = grams(hashes, SHINGLE)
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= SHINGLE:
            yield np.unique(all_grams[a:b - SHINGLE + 1])
        elif b > a:
            yield grams(hashes[a:b] + np.uint64(b - a), int(b - a))
        else:
            yield hashes[:0]


def _compress(smallest: np.ndarray) -> np.ndarray:
    """Leading zeros and the next ``MANTISSA`` bits of 64-bit hashes; 0 stays for empty buckets."""
    whole = np.maximum(smallest, np.uint64(1 << MANTISSA))
    exponent = np.minimum(np.frexp(whole.astype(np.float64))[1], 64).astype(np.uint64)
    exponent -= (whole >> (exponent - np.uint64(1))) == 0  # rounded up to the next power of two
    rest = (whole >> (exponent - np.uint64(MANTISSA + 1))) & np.uint64((1 << MANTISSA) - 1)
    return ((np.uint64(64) - exponent) << np.uint64(MANTISSA) | rest).astype(np.uint16) + np.uint16(1)


def signatures(shingles: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Registers of a set: of the kind for small sets, and of the kind for large ones.

    Sets near the limit have both, so that similar sets share at least one kind.
    """
    n, small, large = len(shingles), None, None
    if 0 < n <= SMALL / 0.8:
        small = _compress(mix(shingles[:, None] ^ _SEEDS).min(0))
    if n >= SMALL * 0.8:
        spread = mix(shingles)
        bucket = (spread % np.uint64(BUCKETS)).astype(np.int64)
        lowest = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(lowest, bucket, mix(spread))
        filled = np.bincount(bucket, minlength=BUCKETS) > 0
        large = np.where(filled, _compress(lowest), 0).astype(np.uint16)
    return small, large


def band_keys(registers: np.ndarray, kind: int) -> np.ndarray:
    """One 64-bit key per band; bands of empty buckets only have none."""
    bands = registers.reshape(-1, BAND).astype(np.uint64)
    key = np.full(len(bands), kind, np.uint64) + np.arange(len(bands), dtype=np.uint64) * np.uint64(2)
    for column in bands.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key[bands.any(1)].view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets from their registers (rows), corrected for chance collisions.

    Unequal minima share their leading zeros with chance 1/3 and then their mantissa with
    chance ``2 ** -MANTISSA``.
    """
    chance = 2.0 ** -MANTISSA / 3
    return ((a == b).mean(1) - chance) / (1 - chance)


def _signature_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    schema = ("node long, n_shingles long, set_a long, set_b long, small binary, large binary, "
              "bands array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            rows = []
            for shingles in shingle_sets(batch.column(text)):
                kinds = signatures(shingles)
                bands = [band_keys(r, k) for k, r in enumerate(kinds) if r is not None]
                sums = mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)
                rows.append((len(shingles), *(int(np.uint64(s).view(np.int64)) for s in sums),
                             *(None if r is None else r.tobytes() for r in kinds),
                             np.concatenate(bands) if bands else []))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["node", "n_shingles", "set_a", "set_b", "small", "large", "bands"])

    return docs.select(key, text).mapInArrow(run, schema)


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs with the smaller node first."""
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose estimate comes near it."""
    side = sets.select("node", "n_shingles", "small", "large")
    both = pairs
    for end in ("a", "b"):
        both = both.join(side.select(*(F.col(c).alias(f"{end}_{c}") for c in side.columns)),
                         F.col(end) == F.col(f"{end}_node"))
    sizes = F.least("a_n_shingles", "b_n_shingles") >= threshold * F.greatest("a_n_shingles", "b_n_shingles")
    lowest = threshold - 6 * np.sqrt(threshold * (1 - threshold) / BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for kind in ("small", "large"):
                a, b = batch.column(f"a_{kind}"), batch.column(f"b_{kind}")
                there = np.flatnonzero(a.is_valid().to_numpy(False) & b.is_valid().to_numpy(False))
                if len(there):
                    x, y = (np.frombuffer(b"".join(c.take(pa.array(there)).to_pylist()), np.uint16)
                            .reshape(-1, BUCKETS) for c in (a, b))
                    keep[there] |= estimate(x, y) >= lowest
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return both.where(sizes).drop("a_node", "b_node").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity of ``percent`` hundredths."""
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets.

    Shingles that occur in the same sets count together, so edited copies of one text need
    few columns, however long it is.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    times = np.diff(np.append(first, len(values)))
    marks = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), first) if len(first) else values
    _, one, weight = np.unique(marks, return_index=True, return_counts=True)
    one, weight = one[times[one] > 1], weight[times[one] > 1]
    out = np.zeros((n, n), np.float32)
    for at in range(0, len(one), 1024):
        columns, w = one[at:at + 1024], weight[at:at + 1024]
        there = np.zeros((n, len(columns)), np.float32)
        column = np.repeat(np.arange(len(columns)), times[columns])
        offset = np.arange(len(column)) - np.repeat(np.cumsum(times[columns]) - times[columns], times[columns])
        there[owner[first[columns][column] + offset], column] = 1
        out += (there * w.astype(np.float32)) @ there.T
    return out


def _compared(percent: int):
    """Links between texts of different components in a block of a family, or a pair of blocks.

    Each text is linked to the smallest one that it reaches, which keeps the result short.
    """

    def run(rows: pa.Table) -> pa.Table:
        node, root = (rows.column(c).to_numpy() for c in ("node", "root"))
        texts = rows.column("text").combine_chunks()
        sets = list(shingle_sets(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts))
        size, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        i, j = np.nonzero(linked & (root[:, None] != root))
        least = node.copy()
        while True:
            before = least.copy()
            np.minimum.at(least, i, least[j])
            if (before == least).all():
                break
        moved = least != node
        return pa.table({"a": least[moved], "b": node[moved]})

    return run


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = 85) -> DataFrame:
    """Group texts linked by a similarity of at least ``percent`` hundredths.

    Returns one row per text: the key, ``n_shingles``, ``component_id`` (the smallest key
    reachable over links, its own included) and ``kept`` (whether that is its own key).
    Texts that are null or have no words link with nothing. Keys must be unique integers.
    ``percent`` must be 80 or more: signatures and bands are laid out for such similarities.
    """
    if percent < 80:
        raise ValueError(f"percent must be 80 or more, not {percent}")
    spark = docs.sparkSession
    share_library(spark)
    checkpoint_root(spark)
    rows = _signature_rows(docs, key, text).checkpoint()
    full = rows.where("n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    first = full.groupBy(*same).agg(F.min("node").alias("first"))
    copies = full.select("node", *same).join(first, same).where("node > first").select("node", "first")
    sets = rows.join(first.select(F.col("first").alias("node")), "node", "left_semi")

    # Every text against the most central one of each bucket that it is in. The original of a
    # group of edited copies agrees with most of them in every band, so its buckets are large.
    members = sets.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "band").checkpoint()
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    heads = members.join(reach, "node").groupBy("band").agg(
        F.min_by("node", F.struct(-F.col("reach"), F.col("node"))).alias("head"))
    members = members.select("band", "node").join(heads, "band").checkpoint()
    near = _ordered(members.where("node != head"), "node", "head")
    links = _verified(_likely(near, sets, percent / 100), docs, key, text, percent).checkpoint()
    found = connected_components(links)

    # Candidates form families, and no link leaves one. Families whose texts that did not join
    # into one component are compared in full.
    families = connected_components(near).withColumnRenamed("component", "family")
    placed = families.join(found, "node", "left").select(
        "family", "node", F.coalesce("component", "node").alias("root"))
    open_ = placed.groupBy("family").agg(F.count("*").alias("n")).join(
        placed.select("family", "root").distinct().groupBy("family").agg(F.count("*").alias("roots")), "family").where(
        "roots > 1 AND n > 2").select("family", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    parts = (placed.join(open_, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("family", "node", "root", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")))
    more = parts.join(texts, "node").groupBy("family", "low", "high").applyInArrow(
        _compared(percent), "a long, b long").checkpoint()
    if not more.isEmpty():
        found = connected_components(links.union(more))

    group = F.coalesce("component", "first", "node")
    return (rows.select("node", "n_shingles").join(copies, "node", "left")
            .join(found.select(F.col("node").alias("of"), "component"),
                  F.coalesce("first", "node") == F.col("of"), "left")
            .select(F.col("node").alias(key), "n_shingles", group.alias("component_id"),
                    (group == F.col("node")).alias("kept")))
