"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "histoframe",
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    On a cluster, leave ``master`` to the launcher and raise
    ``shuffle_partitions``; AQE coalesces small shuffles and splits skewed
    join partitions at run time either way.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming progress below it, so the
    folder must be visible to every executor (HDFS, object store or a shared
    mount). It is read from the session; only a local-mode session without
    one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session has no shared storage to name: use a fresh
        # local folder, which every task of that session can see.
        root = tempfile.mkdtemp(prefix="histoframe-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


#: Bytes of rows handed to Python at once; a pixel row has up to 17 KB, and every task holds a few such batches.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Operators that run Python inside tasks (``mapInArrow``) call this. It
    zips the installed package on the driver and hands it to
    ``SparkContext.addPyFile``, which distributes it to every executor. It also
    keeps the session's Arrow batches small, unless their size is set already, so
    that the workers' memory doesn't depend on how many rows a partition has.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        _ship(sc)
        _SHIPPED.add(key)


def _ship(sc) -> None:
    import os
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="histoframe-py-"), "histoframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
