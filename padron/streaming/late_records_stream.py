"""Late deliveries read as a stream.

Each intake row received 30 days or more after its interview day began is
appended to a Parquet table. The filter is stateless, so no watermark is
needed and lateness never drops a row; the checkpoint makes the file sink
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.plans.survey import survey_late_records
from padron.session import scratch_path
from padron.sources.schemas import SURVEY_SCHEMA
from padron.sources.tables import table_path
from padron.streaming.common import read_parquet_stream, run_to_end


def start_late_records(spark: SparkSession, encuesta_path: str, out_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    rows = read_parquet_stream(spark, encuesta_path, SURVEY_SCHEMA, max_files_per_trigger)
    writer = (survey_late_records(rows).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append").queryName("survey_late_records"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_survey_late_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the intake of ``data_dir`` through the late-delivery filter."""
    root = scratch_path(spark, "survey_late_records_stream")
    run_to_end(start_late_records(spark, table_path(data_dir, "encuesta"), f"{root}/out",
                                  f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")
