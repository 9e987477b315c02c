"""Incremental jobs: merging batches into stored tables, exactly once.

The stores keep their table as immutable Parquet folders and a ledger of
merged batches. Merging a batch writes a new table, or just its rows, into a fresh folder and
then appends one ledger row naming the batch and that folder; the ledger row
is the commit. A batch already in the ledger is skipped, so re-running it
changes nothing, and a run stopped before its ledger row leaves only an
unreferenced folder, so resuming never counts anything twice.

* :class:`ZoneCountStore` keeps the zone constraint table current as census
  batches (persons, households, dwellings) land. Per-zone counts are summed,
  never recomputed from all persons.
* :class:`LatestRecordStore` keeps one row per survey person with its
  highest version (an upsert keyed by ``folio, id_persona``).
* :class:`DailyCountStore` keeps the survey delivery counts per interview
  day, summing each batch's contributions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.operators.bands import CONSTRAINT_BANDS, band_conditions, sum_counts
from padron.operators.joins import bounded_broadcast
from padron.plans import hierarchy
from padron.plans.survey import latest_records
from padron.sources.schemas import SURVEY_SCHEMA

_LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("links", T.StringType()),
])


def stream_batch(stream: str, epoch: int) -> str:
    """Name of a micro-batch, which differs between streams with different checkpoints."""
    return f"stream={stream}/epoch={epoch}"


class _SnapshotStore:
    """Snapshots plus an append-only ledger under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> list[dict]:
        """Committed batches in commit order (one small row per batch).

        Each store has a single writer at a time (one job or one stream), so
        the commit sequence number is the count of earlier entries.
        """
        try:
            rows = self.spark.read.schema(_LEDGER_SCHEMA).json(self._ledger_path).collect()
        except AnalysisException as exc:
            # Before the first commit the ledger folder does not exist yet.
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["seq"])

    def merged_batches(self) -> set[str]:
        return {r["batch_id"] for r in self.ledger()}

    def name_stream_batch(self, stream: str, epoch: int) -> str:
        """Name of a stream's micro-batch, for stores that add up what they are given.

        A stream with a new checkpoint reads its source from the start. Adding that to what
        another stream has counted here would count rows twice, so it is refused.
        """
        others = {b.partition("/")[0] for b in self.merged_batches() if b.startswith("stream=")}
        if others - {f"stream={stream}"}:
            raise ValueError(f"{self.root} holds the counts of another stream; go on with that "
                             "stream's checkpoint, or start with a new store")
        return stream_batch(stream, epoch)

    def current(self, ledger: list[dict] | None = None) -> DataFrame:
        """The table as of the last committed batch (empty before the first).

        A merge passes on the ``ledger`` that it has read, so each one reads it once.
        """
        ledger = self.ledger() if ledger is None else ledger
        if not ledger:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(ledger[-1]["snapshot"])

    def _new_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}{'' if kind.endswith('=') else '/'}{uuid.uuid4().hex}"

    def _commit(self, ledger: list[dict], batch_id: str, snapshot: str, links: str | None = None) -> None:
        row = self.spark.createDataFrame([(len(ledger), batch_id, snapshot, links)], _LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").json(self._ledger_path)


ZONE_KEY = ["geocodigo", "nom_comuna"]
ZONE_COUNT_COLUMNS = [b.name for b in CONSTRAINT_BANDS]
ZONE_COUNT_SCHEMA = T.StructType(
    [T.StructField("geocodigo", T.DoubleType()), T.StructField("nom_comuna", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ZONE_COUNT_COLUMNS])

_LINK_SCHEMA = T.StructType([T.StructField("hogar_ref_id", T.LongType()),
                             T.StructField("zonaloc_ref_id", T.IntegerType()),
                             T.StructField("part", T.IntegerType())])
#: Parts that household links are stored in, by a hash of the household.
LINK_PARTS = 64


def _link_part() -> Column:
    return F.pmod(F.xxhash64("hogar_ref_id"), F.lit(LINK_PARTS)).cast("int")


class ZoneCountStore(_SnapshotStore):
    """The zone constraint table kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ZONE_COUNT_SCHEMA)

    def stored_links(self, folders: list[str], households: DataFrame) -> DataFrame:
        """Links from the parts that ``households`` fall in; the others are not read."""
        parts = [r.part for r in households.select(_link_part().alias("part")).distinct().collect()]
        links = self.spark.read.schema(_LINK_SCHEMA).option("basePath", f"{self.root}/links").parquet(*folders)
        return links.where(F.col("part").isin(parts)).select("hogar_ref_id", "zonaloc_ref_id")

    def merge_census_batch(self, batch_id: str, tables: Mapping[str, DataFrame]) -> bool:
        """Merge one census batch (personas, hogares, viviendas) into the table.

        ``tables`` also holds the fixed ``zonas`` and ``comunas``. The batch's
        household → zone links are stored so that persons of later batches
        can still reach households delivered earlier (such as household 1).
        Returns False when the batch was already merged.
        """
        ledger = self.ledger()
        if batch_id in {r["batch_id"] for r in ledger}:
            return False
        links = (tables["hogares"].select("hogar_ref_id", "vivienda_ref_id")
                 .join(tables["viviendas"].select("vivienda_ref_id", "zonaloc_ref_id"),
                       "vivienda_ref_id").select("hogar_ref_id", "zonaloc_ref_id"))
        folder = self._new_folder("links/batch=")
        (links.withColumn("part", _link_part()).repartition("part")
         .write.mode("error").partitionBy("part").parquet(folder))
        folders = [r["links"] for r in ledger if r["links"]] + [folder]
        self._merge(ledger, batch_id, tables["personas"], lambda found: self.stored_links(folders, found), tables, folder)
        return True

    def merge_person_batch(self, batch_id: str, personas: DataFrame,
                           links: DataFrame, tables: Mapping[str, DataFrame]) -> bool:
        """Merge a batch of persons against a fixed household → zone link table."""
        ledger = self.ledger()
        if batch_id in {r["batch_id"] for r in ledger}:
            return False
        self._merge(ledger, batch_id, personas, lambda _: links, tables, None)
        return True

    def _merge(self, ledger: list[dict], batch_id: str, personas: DataFrame,
               links_of: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame],
               links_path: str | None) -> None:
        conditions = band_conditions(CONSTRAINT_BANDS)
        # A delivery is small next to the accumulated links: its per-household
        # counts are broadcast (after a size check) so the links are only
        # scanned, never shuffled.
        per_household = bounded_broadcast(hierarchy.household_counts(personas, conditions),
                                          materialize=True)
        per_zone = sum_counts(links_of(per_household).join(per_household, "hogar_ref_id"), ["zonaloc_ref_id"],
                              ZONE_COUNT_COLUMNS)
        delta = hierarchy.geocode_as_double(
            hierarchy.attach_zone_names(per_zone, tables, ZONE_COUNT_COLUMNS))
        merged = sum_counts(self.current(ledger).unionByName(delta), ZONE_KEY, ZONE_COUNT_COLUMNS)
        snapshot = self._new_folder("counts")
        merged.write.mode("error").parquet(snapshot)
        self._commit(ledger, batch_id, snapshot, links_path)


#: Ledger name of the entries that replace all earlier deliveries by one table.
_COMPACTED = "compacted"


class LatestRecordStore(_SnapshotStore):
    """Survey table holding each person's latest version, merged batch by batch.

    A merge only appends the delivered rows, so it costs as much as the delivery however
    large the table is. Latest versions are picked when the table is read. ``compact``
    writes them once, so later reads do not go through all deliveries again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = SURVEY_SCHEMA):
        super().__init__(spark, root, schema)

    def _folders(self) -> list[str]:
        entries = self.ledger()
        start = max((i for i, e in enumerate(entries) if e["batch_id"] == _COMPACTED), default=0)
        return [e["snapshot"] for e in entries[start:]]

    def current(self) -> DataFrame:
        """The table as of the last committed batch (empty before the first)."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return latest_records(self.spark.read.schema(self.schema).parquet(*folders))

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Upsert ``batch``: a row replaces the stored one of its person when its
        version is higher and is inserted when the person is new. Returns False
        when the batch was already merged."""
        ledger = self.ledger()
        if batch_id in {r["batch_id"] for r in ledger}:
            return False
        folder = self._new_folder("deliveries")
        batch.select(*self.schema.fieldNames()).write.mode("error").parquet(folder)
        self._commit(ledger, batch_id, folder)
        return True

    def compact(self) -> None:
        """Write the current table once and read from it from now on."""
        folder = self._new_folder("table")
        self.current().write.mode("error").parquet(folder)
        self._commit(self.ledger(), _COMPACTED, folder)


DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("fecha_entrevista", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_personas", T.LongType()),
    T.StructField("n_revisions", T.LongType()),
    T.StructField("n_distinct_rows", T.LongType()),
    T.StructField("first_received", T.TimestampType()),
    T.StructField("last_received", T.TimestampType()),
    T.StructField("n_late", T.LongType()),
])

_DAILY_SUMS = ["n_rows", "n_personas", "n_revisions", "n_distinct_rows", "n_late"]


class DailyCountStore(_SnapshotStore):
    """Survey delivery counts per interview day, summed batch by batch.

    A batch holds per-day contributions: rows, revisions and late rows, plus
    how many of its rows are the first of their (person, version) or of their
    (person, day). Sums, minima and maxima merge exactly, so the stored table
    never needs the intake again. The table has one row per interview day,
    so it stays small however much is delivered.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, DAILY_COUNT_SCHEMA)

    def merge(self, batch_id: str, contributions: DataFrame) -> bool:
        """Add one batch of contributions; False when it was already merged."""
        ledger = self.ledger()
        if batch_id in {r["batch_id"] for r in ledger}:
            return False
        merged = (self.current(ledger).unionByName(contributions.select(*self.schema.fieldNames()))
                  .groupBy("fecha_entrevista")
                  .agg(*[F.sum(c).cast("long").alias(c) for c in _DAILY_SUMS],
                       F.min("first_received").alias("first_received"),
                       F.max("last_received").alias("last_received")))
        snapshot = self._new_folder("daily")
        merged.select(*self.schema.fieldNames()).write.mode("error").parquet(snapshot)
        self._commit(ledger, batch_id, snapshot)
        return True

    def daily_counts(self) -> DataFrame:
        """The survey intake daily counts as of the last merged batch."""
        return self.current().select(
            "fecha_entrevista", "n_rows", "n_personas", "n_revisions",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_resent"),
            "first_received", "last_received", "n_late")
