"""Survey delivery counts per interview day, kept current from the intake stream.

Rows, revisions, late rows and the reception span add up across micro-batches,
but distinct persons and re-sent copies do not: a row counts as new only if
its person was not seen before with the same version (re-sends are exact
copies of a (folio, id_persona, version) row) or on the same interview day.
The stream keeps one entry per person in its checkpointed state: the versions and interview days
seen so far. Each micro-batch so yields what its persons add per day, which is summed and merged by
:class:`DailyCountStore` exactly once. There is no watermark, so lateness never drops a row.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from padron.plans.incremental import DailyCountStore
from padron.plans.survey import PERSON_KEY, is_late
from padron.session import ROCKSDB, scratch_path, setting
from padron.sources.schemas import SURVEY_SCHEMA
from padron.sources.tables import table_path
from padron.streaming.common import read_parquet_stream, run_to_end, stream_id


CONTRIBUTION = ("day int, n_rows long, n_personas long, n_revisions long, n_distinct_rows long, "
                "first_received long, last_received long, n_late long")


def person_memory() -> StatefulProcessor:
    """What a person's rows add to each interview day, given the rows seen before.

    Days and times are whole numbers (days, microseconds), which need no time zone. The class is defined here
    because it then travels whole: Spark makes it first in a worker that has no packages added to the session.
    """
    class PersonMemory(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.seen = handle.getValueState("seen", "versions array<int>, days array<int>")

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
            known = self.seen.get() if self.seen.exists() else ([], [])
            versions, days = set(known[0]), set(known[1])
            sums: dict[int, list[int]] = {}
            for row in rows:
                n = sums.setdefault(row.day, [0, 0, 0, 0, row.received, row.received, 0])
                n[0] += 1
                n[1] += row.day not in days
                n[2] += row.version > 1
                n[3] += row.version not in versions
                n[4], n[5] = min(n[4], row.received), max(n[5], row.received)
                n[6] += row.late
                days.add(row.day)
                versions.add(row.version)
            if len(versions) + len(days) > len(known[0]) + len(known[1]):
                self.seen.update((sorted(versions), sorted(days)))
            for day, n in sums.items():
                yield Row(day=day, n_rows=n[0], n_personas=n[1], n_revisions=n[2], n_distinct_rows=n[3],
                          first_received=n[4], last_received=n[5], n_late=n[6])

        def close(self) -> None:
            pass

    return PersonMemory()


def person_contributions(rows: DataFrame) -> DataFrame:
    """What each person of a stream's micro-batch adds per interview day."""
    narrow = rows.select(*PERSON_KEY, "version", F.unix_date("fecha_entrevista").alias("day"),
                         F.unix_micros("recibido_en").alias("received"), is_late().cast("int").alias("late"))
    return narrow.groupBy(*PERSON_KEY).transformWithState(person_memory(), CONTRIBUTION, "Append", "None")


def day_contributions(persons: DataFrame) -> DataFrame:
    """Per interview day, the sums that one micro-batch adds to the counts."""
    return persons.groupBy(F.date_from_unix_date("day").alias("fecha_entrevista")).agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_personas", "n_revisions", "n_distinct_rows", "n_late")),
        F.timestamp_micros(F.min("first_received")).alias("first_received"),
        F.timestamp_micros(F.max("last_received")).alias("last_received"))


def start_daily_counts(spark: SparkSession, encuesta_path: str, store_root: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the counting stream; returns the query and the store it maintains."""
    store = DailyCountStore(spark, store_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        name = store.name_stream_batch(stream_id(spark, checkpoint), epoch_id)
        store.merge(name, day_contributions(batch))

    rows = read_parquet_stream(spark, encuesta_path, SURVEY_SCHEMA, max_files_per_trigger)
    writer = (person_contributions(rows).writeStream.foreachBatch(merge)
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .queryName("survey_intake_daily_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        return writer.start(), store


def run_survey_intake_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole intake of ``data_dir`` into fresh daily counts; return them."""
    root = scratch_path(spark, "survey_intake_daily_counts_stream")
    query, store = start_daily_counts(spark, table_path(data_dir, "encuesta"),
                                      f"{root}/store", f"{root}/checkpoint")
    run_to_end(query)
    return store.daily_counts()
