"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file.

    The source lists a folder; wrapping the last path element in a one-item
    glob (``{name}``) makes it match exactly that file or folder.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    if any(ch in tail for ch in "{}[]*?"):
        return path
    return f"{head}/{{{tail}}}"


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made its checkpoint; restarts keep it."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
