"""Streaming census tabulation: persons as a stream against the static hierarchy.

The household → zone links are computed once when the stream starts and
stored beside the counts. Each micro-batch of persons is counted per
household (a partial aggregate that absorbs the largest household), joined to
those links (the small micro-batch side is broadcast after a size check)
and merged into a :class:`~padron.plans.incremental.ZoneCountStore` keyed by
the micro-batch id. The stream's checkpoint records offsets; the store's
ledger records merged batches, so a micro-batch replayed after a restart is
skipped and no person is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from padron.plans.incremental import ZoneCountStore
from padron.session import scratch_path
from padron.sources.schemas import PERSONAS
from padron.sources.tables import census_tables, table_path
from padron.streaming.common import read_parquet_stream, run_to_end, stream_id


def start_census_zone_counts(spark: SparkSession, personas_path: str, tables, store_root: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the stream; returns the query and the store it maintains."""
    store = ZoneCountStore(spark, store_root)
    links_path = f"{store_root.rstrip('/')}/static-links/{uuid.uuid4().hex}"
    (tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
     .join(tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id"), "vivienda_ref_id")
     .select("hogar_ref_id", "zonaloc_ref_id")
     .write.mode("error").parquet(links_path))
    links = spark.read.parquet(links_path)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        name = store.name_stream_batch(stream_id(spark, checkpoint), epoch_id)
        store.merge_person_batch(name, batch, links, tables)

    persons = read_parquet_stream(spark, personas_path, PERSONAS, max_files_per_trigger)
    writer = (persons.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .queryName("census_zone_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), store


def run_census_zone_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all persons of ``data_dir`` through the tabulation; return the table."""
    tables = census_tables(spark, data_dir)
    root = scratch_path(spark, "census_zone_counts_stream")
    query, store = start_census_zone_counts(spark, table_path(data_dir, "personas"), tables,
                                            f"{root}/store", f"{root}/checkpoint")
    run_to_end(query)
    return store.current()
