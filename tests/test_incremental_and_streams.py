"""Batch merges and streams: equal to the batch jobs, idempotent, restartable."""

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import compare
from padron.plans import census
from padron.plans.incremental import LatestRecordStore, ZoneCountStore
from padron.plans.survey import latest_records
from padron.sources.tables import census_tables, survey_table
from padron.streaming.census_stream import start_census_zone_counts
from padron.streaming.intake_stream import start_survey_intake
from padron.streaming.common import run_to_end


def _fresh(spark, name):
    return os.path.join(spark.conf.get("padron.output.dir"), f"{name}-{uuid.uuid4().hex}")


def _same(a, b):
    return compare(a.collect(), b.select(*a.columns).collect(), a.columns)


def _split_by_dwelling(tables, n):
    """Deliveries cut for the test: a dwelling travels with its households and persons."""
    bucket = F.pmod(F.xxhash64("vivienda_ref_id"), F.lit(n))
    hog = tables["hogares"].withColumn("_b", bucket)
    home = hog.select("hogar_ref_id", F.col("_b").alias("_hb")).distinct()
    per = tables["personas"].join(home, "hogar_ref_id", "left").withColumn(
        "_b", F.coalesce("_hb", F.pmod(F.xxhash64("hogar_ref_id"), F.lit(n)))).drop("_hb")
    viv = tables["viviendas"].withColumn("_b", bucket)
    return [{"personas": per.where(F.col("_b") == i).drop("_b"),
             "hogares": hog.where(F.col("_b") == i).drop("_b"),
             "viviendas": viv.where(F.col("_b") == i).drop("_b"),
             "zonas": tables["zonas"], "comunas": tables["comunas"]} for i in range(n)]


def test_zone_count_store_merges_once_and_resumes(spark, sf_small):
    tables = census_tables(spark, sf_small)
    expected = census.zone_constraint_table(tables)
    root = _fresh(spark, "zone-store")
    batches = _split_by_dwelling(tables, 3)
    store = ZoneCountStore(spark, root)
    assert store.merge_census_batch("b0", batches[0])
    assert not store.merge_census_batch("b0", batches[0])
    resumed = ZoneCountStore(spark, root)
    for i, batch in enumerate(batches[1:], start=1):
        assert resumed.merge_census_batch(f"b{i}", batch)
    assert resumed.merged_batches() == {"b0", "b1", "b2"}
    assert _same(resumed.current(), expected) is None


def test_latest_record_store_upserts_in_any_order(spark, sf_small):
    encuesta = survey_table(spark, sf_small)
    expected = latest_records(encuesta)
    store = LatestRecordStore(spark, _fresh(spark, "survey-store"))
    parts = encuesta.randomSplit([0.3, 0.3, 0.4], seed=5)
    for i in (2, 0, 1):
        assert store.merge(f"p{i}", parts[i])
    assert not store.merge("p0", parts[0])
    assert _same(store.current(), expected) is None


def _write_parts(df, folder, n):
    """Split a table into ``n`` files inside ``folder`` (stream input made for the test)."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(n)))
    for i in range(n):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(n)]


def test_intake_stream_restarts_without_loss_or_duplicates(spark, sf_small):
    encuesta = survey_table(spark, sf_small)
    work = _fresh(spark, "intake-stream")
    staged = _write_parts(encuesta, f"{work}/staged", 3)
    source = f"{work}/source"
    os.makedirs(source)
    for p in staged[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    query, store = start_survey_intake(spark, f"{source}/*", f"{work}/store", f"{work}/ckpt",
                                       max_files_per_trigger=1)
    run_to_end(query)
    first = store.current().count()
    os.rename(staged[2], f"{source}/{os.path.basename(staged[2])}")
    query, store = start_survey_intake(spark, f"{source}/*", f"{work}/store", f"{work}/ckpt",
                                       max_files_per_trigger=1)
    run_to_end(query)
    assert first < store.current().count()
    assert _same(store.current(), latest_records(encuesta)) is None


def test_census_stream_skips_replayed_batches(spark, sf_small):
    tables = census_tables(spark, sf_small)
    work = _fresh(spark, "census-stream")
    _write_parts(tables["personas"], f"{work}/source", 3)
    expected = census.zone_constraint_table(tables)

    def run(checkpoint):
        query, store = start_census_zone_counts(spark, f"{work}/source/*", tables, f"{work}/store",
                                                f"{work}/{checkpoint}", max_files_per_trigger=1)
        run_to_end(query)
        return store

    assert len(run("ckpt").merged_batches()) == 3
    # As after a stop between the store's commit and the stream's: the last micro-batch comes again.
    for name in ("2", ".2.crc"):
        os.remove(f"{work}/ckpt/commits/{name}")
    store = run("ckpt")
    assert os.path.exists(f"{work}/ckpt/commits/2")
    assert len(store.merged_batches()) == 3
    assert _same(store.current(), expected) is None
    # A new checkpoint reads all persons again; adding them to the same counts is refused.
    with pytest.raises(StreamingQueryException, match="counts of another stream"):
        run("new-ckpt")
    assert _same(store.current(), expected) is None


def test_intake_stream_with_a_new_checkpoint_loses_nothing(spark, sf_small):
    encuesta = survey_table(spark, sf_small)
    work = _fresh(spark, "intake-new-checkpoint")
    for i, path in enumerate(_write_parts(encuesta, f"{work}/source", 2)):
        query, store = start_survey_intake(spark, path, f"{work}/store", f"{work}/ckpt{i}")
        run_to_end(query)
    assert _same(store.current(), latest_records(encuesta)) is None


def test_late_records_stream_equals_batch(spark, sf_small):
    from padron.plans.survey import survey_late_records
    from padron.streaming.late_records_stream import run_survey_late_records_stream

    streamed = run_survey_late_records_stream(spark, sf_small)
    batch = survey_late_records(survey_table(spark, sf_small))
    assert _same(batch, streamed) is None


def test_schema_mismatch_names_the_table(spark, sf_small):
    from padron.sources.tables import SchemaMismatchError, read_table

    with pytest.raises(SchemaMismatchError, match="hogares"):
        read_table(spark, os.path.join(sf_small, "viviendas.parquet"), "hogares")


def test_daily_counts_stream_keeps_persons_across_batches_and_restarts(spark, data_root):
    from padron.plans.survey import survey_intake_daily_counts
    from padron.streaming.daily_counts_stream import start_daily_counts

    for folder in ("sf0.001", "odd"):
        encuesta = survey_table(spark, os.path.join(data_root, folder))
        work = _fresh(spark, "daily-stream")
        # rows dealt at random, so copies and versions of a person fall in different files
        dealt = encuesta.withColumn("_part", (F.rand(7) * 4).cast("int"))
        staged = []
        for i in range(4):
            path = f"{work}/staged/part{i}"
            dealt.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
            staged.append(path)
        parts = spark.read.parquet(*staged).withColumn("_f", F.input_file_name())
        split = (parts.groupBy("folio", "id_persona").agg(F.countDistinct("_f").alias("k"))
                 .where("k > 1").count())
        assert split > 0
        source = f"{work}/source"
        os.makedirs(source)
        for p in staged[:2]:
            os.rename(p, f"{source}/{os.path.basename(p)}")
        query, store = start_daily_counts(spark, f"{source}/*", f"{work}/store", f"{work}/ckpt",
                                          max_files_per_trigger=1)
        run_to_end(query)
        for p in staged[2:]:
            os.rename(p, f"{source}/{os.path.basename(p)}")
        query, store = start_daily_counts(spark, f"{source}/*", f"{work}/store", f"{work}/ckpt",
                                          max_files_per_trigger=1)
        run_to_end(query)
        assert len(store.merged_batches()) == 4
        assert _same(store.daily_counts(), survey_intake_daily_counts(encuesta)) is None


def test_latest_record_store_appends_deliveries_and_compacts(spark, sf_small):
    encuesta = survey_table(spark, sf_small)
    store = LatestRecordStore(spark, _fresh(spark, "appended-store"))
    assert store.merge("bulk", encuesta)
    revised = encuesta.orderBy("folio", "id_persona", "version").limit(1).withColumn(
        "version", F.col("version") + 100)
    assert store.merge("revision", revised)
    assert spark.read.parquet(store.ledger()[-1]["snapshot"]).count() == 1
    expected = latest_records(encuesta.unionByName(revised))
    assert _same(store.current(), expected) is None
    store.compact()
    assert _same(spark.read.parquet(store.ledger()[-1]["snapshot"]), expected) is None
    assert not store.merge("bulk", encuesta)
    assert store.merge("next", revised.withColumn("version", F.col("version") + 1))
    assert store.current().count() == expected.count()
    assert store.current().where("version > 101").count() == 1


def test_a_batch_reads_only_the_links_of_its_households(spark, sf_small):
    tables = census_tables(spark, sf_small)
    store = ZoneCountStore(spark, _fresh(spark, "zone-store-parts"))
    assert store.merge_census_batch("all", tables)
    folder = store.ledger()[-1]["links"]
    few = spark.createDataFrame([(1,), (2,), (3,)], "hogar_ref_id long")
    read = store.stored_links([folder], few)
    files = {os.path.dirname(r[0]) for r in read.select(F.input_file_name()).distinct().collect()}
    assert 1 <= len(files) <= 3 < len(os.listdir(folder))
    assert read.join(few, "hogar_ref_id").count() == spark.read.parquet(folder).join(few, "hogar_ref_id").count() > 0
    late = {**tables, "personas": tables["personas"].where("hogar_ref_id = 1"),
            "hogares": tables["hogares"].limit(0), "viviendas": tables["viviendas"].limit(0)}
    assert store.merge_census_batch("late", late)
    twice = {**tables, "personas": tables["personas"].union(late["personas"])}
    assert _same(store.current(), census.zone_constraint_table(twice)) is None
