"""Session settings and shared-storage helpers.

The jobs run on any SparkSession. ``local_session`` builds one for laptops and
tests with the settings the jobs are tuned for: ANSI mode on, UTC session time
zone, adaptive execution with skew-join splitting and partition coalescing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TUNED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerflow") -> SparkSession:
    """A local SparkSession with the tuned settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in TUNED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set on the context.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, since a machine-local
    folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder, for one run's files."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    Later passes then read only the columns they use, and Spark knows the frame's
    size, so a small one joins without a shuffle of the other side.
    """
    path = f"{shared_scratch(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Pandas functions run in executor-side Python processes, which import the
    package by name; the package is zipped into the shared checkpoint folder
    and added with ``addPyFile``, the same as ``--py-files`` at submit time.
    """
    import zipfile

    import ledgerflow

    sc = spark.sparkContext
    if getattr(ship_package, "_shipped_to", None) == id(sc):
        return
    pkg_dir = os.path.dirname(ledgerflow.__file__)
    target = shared_scratch(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local = tempfile.mkdtemp(prefix="ledgerflow-pyfiles-")
    archive = os.path.join(local, "ledgerflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    ship_package._shipped_to = id(sc)


def freeing_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A step of mapInArrow or mapInPandas that returns Arrow's spare memory at the end of each task.

    Python workers outlive their tasks, and what idle ones keep adds up on an executor.
    """

    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run
