"""Session helpers: shipping the package to Python workers, checkpoint folder."""

import os
import subprocess
import sys
import zipfile
from datetime import date, datetime
from pathlib import Path

import pytest

import padron
from padron.session import checked_fallback, checkpoint_root, share_library
from padron.sources.schemas import SURVEY_SCHEMA

#: Jobs whose steps in Python refer to functions of the package, and their rows for the survey below.
JOBS = {
    "padron.plans.income_checks.run_model_validation": 2,
    "padron.plans.income.run_income_ols_by_commune": 10,
    "padron.plans.income.run_income_ols_coefficients_expected": 5,
    "padron.streaming.daily_counts_stream.run_survey_intake_daily_counts_stream": 3,
}
#: A driver that finds the package in a folder which its Python workers do not know.
ELSEWHERE = """
import sys
package, folder, *jobs = sys.argv[1:]
sys.path.insert(0, package)
from importlib import import_module
from padron.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2, extra={
    "spark.driver.host": "127.0.0.1", "spark.sql.warehouse.dir": folder + "/warehouse", "spark.checkpoint.dir": folder + "/shared"})
for job in jobs:
    module, _, name = job.rpartition(".")
    print("rows:", job, getattr(import_module(module), name)(spark, folder).count())
"""


def test_share_library_adds_the_package_once(spark):
    share_library(spark)
    share_library(spark)
    shipped = [f for f in spark.sparkContext.listFiles if "padron" in os.path.basename(f)]
    assert [os.path.basename(f) for f in shipped] == ["padron.zip"]


def test_workers_can_import_from_the_shipped_archive(spark):
    share_library(spark)

    def archives(batches):
        import sys
        found = [p for p in sys.path if p.endswith("padron.zip")]
        names = zipfile.ZipFile(found[0]).namelist() if found else []
        for pdf in batches:
            yield pdf.assign(ok="padron/session.py" in names)[["ok"]]

    assert all(r.ok for r in spark.range(4).mapInPandas(archives, "ok boolean").collect())


def test_workers_need_only_the_archive(spark, tmp_path):
    made_up = [{"folio": i // 2, "id_persona": i % 2 + 1, "version": 1, "fecha_entrevista": date(2024, 1, 1 + i % 3),
                "recibido_en": datetime(2024, 1, 9), "estrato": 13101100.0 + 1000 * (i % 2), "expr": 1.0, "sexo": 1.0 + i % 3 % 2,
                "edad": 20.0 + i % 31, "educ": float(i % 7), "ytot": 100.0 * i + 1, "tot_hog": 1.0 + i % 5} for i in range(80)]
    spark.createDataFrame([tuple(r.get(f.name) for f in SURVEY_SCHEMA.fields) for r in made_up],
                          SURVEY_SCHEMA).write.parquet(str(tmp_path / "encuesta.parquet"))
    run = subprocess.run([sys.executable, "-c", ELSEWHERE, str(Path(padron.__file__).parents[1]), str(tmp_path), *JOBS], cwd=tmp_path,
                         env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"}, capture_output=True, text=True)
    found = dict(line.split()[1:] for line in run.stdout.splitlines() if line.startswith("rows: "))
    assert found == {job: str(n) for job, n in JOBS.items()}, run.stderr[-3000:]


@pytest.mark.parametrize("master, root, fine", [
    ("local[4]", "/data/out", True), ("yarn", "hdfs://name/out", True),
    ("yarn", "s3a://bucket/out", True), ("yarn", "/data/out", False),
    ("spark://host:7077", "file:/data/out", False)])
def test_cluster_refuses_a_machine_local_fallback_folder(master, root, fine):
    if fine:
        assert checked_fallback(master, root) == root
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checked_fallback(master, root)


def test_grouped_python_step_runs_after_sharing(spark):
    share_library(spark)
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 3 AS g", "CAST(id AS DOUBLE) AS x")

    def halve(batches):
        for pdf in batches:
            yield pdf.assign(x=pdf.x / 2.0)

    out = df.mapInPandas(halve, df.schema).groupBy("g").sum("x").collect()
    assert sorted(round(r[1], 6) for r in out) == sorted(
        sum(i / 2.0 for i in range(100) if i % 3 == g) for g in range(3))


def test_checkpoint_root_keeps_the_session_folder(spark):
    before = spark.sparkContext.getCheckpointDir()
    root = checkpoint_root(spark)
    assert before and root == before.rstrip("/")
    assert os.path.isabs(root.removeprefix("file:"))
