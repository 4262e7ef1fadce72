"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: zone-free clock in UTC, ANSI arithmetic, and
# adaptive execution so joins switch to broadcast only when the runtime size
# of a side is measured to be small, and skewed partitions get split.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (for example, every invoice number seen) can outgrow
    # memory; RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, JOB_SETTINGS[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The folder comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only when neither is set and Spark runs in local
    mode, as in a test run, a fresh scratch folder is created and registered;
    on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster "
                               "(for example on HDFS or object storage)")
        configured = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed data, and keep plans short between job phases.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    The workbook decoder and the corpus tools run Python on executors. When
    the package is not installed on the cluster, a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ledgerloom_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-py-"), "ledgerloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("ledgerloom", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._ledgerloom_shipped = True
