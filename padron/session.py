"""Session construction and the storage locations jobs write to."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Session option naming the folder under which jobs write their result tables.
OUTPUT_DIR_KEY = "padron.output.dir"
#: File name under which this package's sources travel to the executors.
ARCHIVE = "padron.zip"
#: Keeps streaming state on executor disks; custom state needs it.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "padron", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    turns small joins into broadcasts at run time and splits skewed join
    partitions (household 1 holds about a tenth of all persons).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Scan splits and post-shuffle partitions of about 256 MB: large enough
        # that a 100 TB census does not schedule millions of tiny tasks, small
        # enough to sort and aggregate within an executor's memory.
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (per-person memory of the intake streams) lives in
        # RocksDB on executor disks, not on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session option a value for a while. A stream keeps the options that it was started with."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def output_root(spark: SparkSession) -> str:
    """Folder for result tables: ``padron.output.dir`` or the warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of the result table ``name``."""
    return f"{output_root(spark)}/{name}"


def is_machine_local(path: str) -> bool:
    """Whether ``path`` names a folder of one machine: no scheme, or ``file:``."""
    scheme, colon, _ = path.partition(":")
    return not colon or "/" in scheme or scheme == "file"


def checked_fallback(master: str, root: str) -> str:
    """``root``, unless executors on other machines could not see it.

    Used for folders nobody named as shared: with a master that is not local,
    a machine-local one would split checkpoints over the machines' disks.
    """
    if not master.startswith(("local[", "local-cluster")) and master != "local" \
            and is_machine_local(root):
        raise ValueError(
            f"{root} is a folder of this machine only; set spark.checkpoint.dir to a folder "
            f"that the driver and all executors share (master: {master})")
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, merge ledgers and lineage-cutting copies live here.
    When the session names no folder, one under the output root is set as the
    session's checkpoint directory; on a cluster that folder must not be local
    to the driver's machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = checked_fallback(spark.sparkContext.master, f"{output_root(spark)}/_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the checkpoint root."""
    return f"{checkpoint_root(spark)}/padron/{job}/{uuid.uuid4().hex}"


def share_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Steps that run Python inside tasks (pandas UDFs, ``mapInPandas``) refer
    to functions of this package, so executors must import it. The package's
    sources are zipped and added to the session once; Spark copies the archive
    to every executor and puts it on the workers' import path.
    """
    sc = spark.sparkContext
    if any(f.endswith("/" + ARCHIVE) for f in sc.listFiles):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # Executors fetch the archive from this path whenever one starts, so it stays until exit.
    folder = tempfile.mkdtemp(prefix="padron-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    archive = os.path.join(folder, ARCHIVE)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for parent, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(parent, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
