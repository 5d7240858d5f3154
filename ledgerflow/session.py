"""Session settings and shared storage for the jobs.

``build_session`` is what the command-line jobs and tests use; on a cluster the
session normally comes from ``spark-submit`` and only ``recommended_conf`` is
applied.  ``shared_dir`` resolves the folder every executor can reach, taken
from ``spark.checkpoint.dir``: jobs write intermediate tables and exports below
it, never to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the plans are designed for: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the plans assume (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "ledgerflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` keeps the master chosen by ``spark-submit``;
    ``shuffle_partitions=None`` keeps the cluster's setting (size it so one
    shuffle partition fits an executor's memory, adaptive execution coalesces
    small ones).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, from ``spark.checkpoint.dir``.

    The setting is static, so it is only read.  When it is absent in a local
    session a fresh scratch folder is registered as the context's checkpoint
    folder, so later calls and ``DataFrame.checkpoint`` agree on it; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared folder and read it back.

    Steps that read a result several times start from the files, also after
    an executor was lost.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def unsorted_folders(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let tasks write up to ``most`` partition folders side by side.

    Otherwise a task first sorts all its rows by folder, in memory that grows
    with what it reads.  Rows of further folders are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(path: str) -> bool:
    """Whether ``path`` exists, for local paths and Arrow file-system URIs."""
    if "://" in path and not path.startswith("file:"):
        from pyarrow import fs
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem.get_file_info(inner).type != fs.FileType.NotFound
    return os.path.exists(local_path(path))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs that run Python inside tasks (archive decoding, file exports) call
    this; it zips the package once per application and adds it with
    ``addPyFile``.  On a cluster that already distributes the package through
    ``--py-files`` this is harmless.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    sources = []
    for root, _dirs, files in os.walk(package_dir):
        if "__pycache__" in root:
            continue
        for fname in sorted(files):
            if fname.endswith((".py", ".sql")):
                sources.append(os.path.join(root, fname))
    digest = hashlib.sha256()
    for full in sorted(sources):
        with open(full, "rb") as fh:
            digest.update(full.encode() + fh.read())
    staging = tempfile.mkdtemp(prefix="ledgerflow-pkg-")
    archive = os.path.join(staging, f"ledgerflow-{digest.hexdigest()[:16]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for full in sorted(sources):
            rel = os.path.relpath(full, os.path.dirname(package_dir))
            info = zipfile.ZipInfo(rel, date_time=(2020, 1, 1, 0, 0, 0))
            with open(full, "rb") as fh:
                zf.writestr(info, fh.read())
    sc.addPyFile(archive)
    _SHIPPED.add(key)
