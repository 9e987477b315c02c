"""Streaming survey intake: rows read as a stream and upserted per micro-batch.

Late rows (received months after their interview) are merged like any other:
the upsert is keyed by person and ordered by version, so lateness never drops
a row and needs no watermark. The stream's checkpoint holds the offsets and the
store's ledger the merged micro-batches, so a restart neither loses nor
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.plans.incremental import LatestRecordStore, stream_batch
from padron.session import scratch_path
from padron.sources.schemas import SURVEY_SCHEMA
from padron.sources.tables import table_path
from padron.streaming.common import read_parquet_stream, run_to_end, stream_id


def start_survey_intake(spark: SparkSession, encuesta_path: str, store_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the upserting stream; returns the query and the store it maintains."""
    store = LatestRecordStore(spark, store_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.merge(stream_batch(stream_id(spark, checkpoint), epoch_id), batch)

    rows = read_parquet_stream(spark, encuesta_path, SURVEY_SCHEMA, max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .queryName("survey_intake"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), store


def run_survey_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole intake of ``data_dir`` into a fresh store; return the table."""
    root = scratch_path(spark, "survey_intake_stream")
    query, store = start_survey_intake(spark, table_path(data_dir, "encuesta"),
                                       f"{root}/store", f"{root}/checkpoint")
    run_to_end(query)
    return store.current()
