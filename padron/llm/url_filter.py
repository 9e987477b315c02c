"""Allowing and blocking URLs by rules in a memory-mapped, sorted array of digests.

Every rule is a host with a path, and fits that host and its subdomains where the path starts
with the rule's. A URL is looked up under every ending of its host and start of its path that a
rule could have: a binary search of a whole batch of keys finds their 64-bit digests, and the
stored strings tell equal keys from collisions. Spark copies the rule file to each
executor once; workers map it, so they share its memory and read only what they search.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from padron.session import share_library

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digests(keys: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(k.encode()) for k in keys], np.uint64)


def write_rules(rules: Iterable[Rule], path: str) -> None:
    """Write rules in the order of their digests; of several for one host and path the last counts."""
    last = {r.host + r.path: r for r in rules}
    codes = digests(last)
    order = np.argsort(codes, kind="stable")
    rows = list(last.values())
    columns = {"digest": pa.array(codes[order])}
    columns |= {c: pa.array([getattr(rows[i], c) for i in order], pa.string()) for c in Rule._fields}
    table = pa.table(columns).combine_chunks()
    with pa.OSFile(path, "wb") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)


class RuleFile:
    """A written rule file, mapped into memory."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all().combine_chunks()
        self.digests = table.column("digest").to_numpy()
        self.verdicts = table.column("verdict").combine_chunks()
        self.keys = pc.binary_join_element_wise(table.column("host"), table.column("path"), "").combine_chunks()
        parts = pc.count_substring(table.column("host"), ".").to_numpy() + 1
        #: Labels in the host and characters in the path of at least one rule, shortest keys first.
        self.shapes = sorted(set(zip(parts.tolist(), pc.utf8_length(table.column("path")).to_pylist())))

    def find(self, keys: pa.Array) -> np.ndarray:
        """The row of each key, or -1."""
        found = np.full(len(keys), -1)
        coded = keys.dictionary_encode()
        distinct = coded.dictionary
        codes = digests(distinct.to_pylist())
        at = np.searchsorted(self.digests, codes)
        rows = np.full(len(distinct), -1)
        open_ = np.arange(len(distinct))
        while len(open_):  # more than once only where different rules share a digest
            open_ = open_[at[open_] < len(self.digests)]
            open_ = open_[self.digests[at[open_]] == codes[open_]]
            same = pc.equal(self.keys.take(pa.array(at[open_])), distinct.take(pa.array(open_))).to_numpy(
                zero_copy_only=False)
            rows[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return rows[coded.indices.to_numpy()] if len(distinct) else found

    def longest(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """The row of the longest rule that fits each URL, or -1; of equally long ones that of the longer host."""
        coded = hosts.dictionary_encode()
        names = [h.split(".") for h in coded.dictionary.to_pylist()]
        labels = np.array([len(n) for n in names], np.int64)[coded.indices.to_numpy()]
        room = pc.utf8_length(paths).to_numpy()
        best, size = np.full(len(hosts), -1), np.full((2, len(hosts)), -1)
        for parts, length in self.shapes:
            able = np.flatnonzero((labels >= parts) & (room >= length))
            if not len(able):
                continue
            ends = pa.array([".".join(n[-parts:]) for n in names], pa.string()).take(coded.indices.take(pa.array(able)))
            starts = pc.utf8_slice_codeunits(paths.take(pa.array(able)), 0, length)
            row = self.find(pc.binary_join_element_wise(ends, starts, ""))
            host = pc.utf8_length(ends).to_numpy()
            longer = (host + length > size[0, able]) | ((host + length == size[0, able]) & (host > size[1, able]))
            new = (row >= 0) & longer
            best[able[new]], size[0, able[new]], size[1, able[new]] = row[new], (host + length)[new], host[new]
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All rows with ``host``, ``path``, ``rule`` and ``verdict`` of their URL.

    ``rule`` is the host and path of the longest rule that fits, and ``verdict`` is that rule's;
    without one, ``rule`` is null and ``verdict`` is ``otherwise``, since a URL that the rules don't
    list is not filtered. Null URLs and those without ``://`` have an empty host and path. Columns
    of these four names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    share_library(spark)
    # Holds the rules on their way to the executors, which fetch them whenever one starts.
    folder = tempfile.mkdtemp(prefix="padron-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{uuid.uuid4().hex}.rules"
    write_rules(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = RuleFile(SparkFiles.get(name))
        for batch in batches:
            row = stored.longest(batch.column("host"), batch.column("path"))
            row = pa.array(row, mask=row < 0)
            rest = batch.drop_columns(["rule", "verdict"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, stored.keys.take(row), pc.fill_null(stored.verdicts.take(row), otherwise)],
                names=[*rest.schema.names, "rule", "verdict"])

    full = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.lit(""),
                              "verdict": F.lit("")})
    full = full.select(*(c for c in full.columns if c not in ("rule", "verdict")), "rule", "verdict")
    return full.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in full.schema]))
