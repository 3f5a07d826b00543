"""Session helpers: shared working folders and Spark settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach (HDFS,
    S3, ...). Only a local-mode session without the setting gets a fresh
    folder under the system temporary directory, as tests need.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster"
            )
        path = tempfile.mkdtemp(prefix="claimlab-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/claimlab/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark deletes the shuffle files of each step when the step ends.

    For jobs that checkpoint one step after the other: else the files of all
    steps stay until the driver happens to collect its garbage. A DataFrame
    that the caller may run more than once is better made outside.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path`` if it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ensure_parent(path: str) -> None:
    """Create the parent folder of a local path (remote stores need none)."""
    lp = local_path(path)
    if lp is not None:
        os.makedirs(os.path.dirname(lp) or ".", exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``claimlab`` importable in Python workers (once per SparkContext).

    Python-side operators (batched encoders, model calls) pickle functions
    that live in this package. When the package is not installed on the
    executors, a zip of it is distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="claimlab-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "claimlab"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="claimlab")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
