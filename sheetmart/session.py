"""Where a job keeps its own files, and size-checked joins.

Tables, the raw zone, manifests, streaming checkpoints and intermediate
results go under the shared folder that the session names in
``spark.checkpoint.dir``.  The folder is used as named, so a later session
with the same setting finds the tables and manifests of an earlier one.  Only
a local session without the setting gets a folder of its own (as in tests); on
a cluster the setting must name shared storage, because executors write there.
"""

from __future__ import annotations

import atexit
import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest side, in bytes, that a join copies to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without it gets one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="sheetmart-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


_LOCAL_ROOTS: dict[str, str] = {}
_RUN_FOLDERS: list[str] = []


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate results of one run, removed when the program ends.

    A DataFrame that a job returns may still read such a folder, so it stays
    as long as the program that made it.
    """
    path = f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if not _RUN_FOLDERS:
        atexit.register(_remove_run_folders)
    _RUN_FOLDERS.append(path)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop file system and path object on the Spark driver, for any scheme Spark can read."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_folder`` made in this program and nothing reads any more."""
    if path not in _RUN_FOLDERS:
        raise ValueError(f"not a run folder of this program: {path}")
    filesystem, target = hadoop_path(spark, path)
    filesystem.delete(target, True)
    _RUN_FOLDERS.remove(path)


def _remove_run_folders() -> None:
    spark = SparkSession.getActiveSession()
    if spark is None or spark.sparkContext._jsc is None:
        return
    for path in list(_RUN_FOLDERS):
        discard(spark, path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting lineage.

    Used where a plan has side effects (files written by tasks) or feeds
    several later steps, so that no later action repeats the work and a lost
    executor loses nothing.  ``path`` must not exist yet: nothing already
    there is ever replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, row_bytes: int = 64, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows`` x ``row_bytes`` proves it small.

    ``row_bytes`` is the most that one row takes; ``rows`` an upper bound the
    caller already holds, without which the rows are counted.  A larger side
    is hashed and shuffled instead, which spares the other side a sort.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df.hint("shuffle_hash")


_SHIPPED: set[str] = set()
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers, once per application.

    The package's modules are zipped, written under the shared folder and
    added with ``addPyFile``, so tasks find them whatever the workers' path.
    Called before each Python function (pandas UDF, ``mapInPandas``) is
    first created, since a function takes the session's includes at creation.
    Rows here hold whole documents, so a session that left Spark's default of
    10,000 rows in one Arrow batch gets 1,000, which bounds a worker's memory.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    data = buf.getvalue()
    target = f"{shared_root(spark)}/code/sheetmart-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    filesystem, path = hadoop_path(spark, target)
    if not filesystem.exists(path):
        _, part = hadoop_path(spark, f"{target}.{uuid.uuid4().hex}.part")
        out = filesystem.create(part)
        out.write(bytearray(data))
        out.close()
        filesystem.rename(part, path)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
