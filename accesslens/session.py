"""Session defaults and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (keyed totals, seen lines) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "accesslens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Jobs that need to write intermediate tables, stream checkpoints or sink
    output without an explicit location put them below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session"
        )
    return root.rstrip("/")


_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def new_work_dir(spark: SparkSession, name: str, keep: bool = False) -> str:
    """A fresh folder path below the checkpoint root, unique to this call.

    Within :func:`scratch_tables` the folder goes when the block ends, unless it
    holds a result to ``keep``."""
    path = f"{checkpoint_root(spark)}/accesslens/{name}-{uuid.uuid4().hex}"
    made = _SCRATCH.get()
    if made is not None and not keep:
        made.append(path)
    return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made inside the block when it ends, also after a
    failure. By then the block's results must be stored outside of them. Folders
    that other threads make meanwhile stay."""
    made: list[str] = []
    outer = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def without_leftovers(job: Callable[..., Result]) -> Callable[..., Result]:
    """``job``, whose first argument is the session, within :func:`scratch_tables`."""
    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> Result:
        with scratch_tables(spark):
            return job(spark, *args, **options)
    return run


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip this package into ``folder`` and add it to the session's Python
    files, so executors can import it (for clusters where it is not
    installed on every node). Returns the zip path."""
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(folder, "accesslens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(target)
    return target
