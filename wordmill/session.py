"""Session helpers: the shared working folder, scratch tables and output paths.

Jobs that cut lineage or write result tables do so under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ...), so a lost executor never takes intermediate
results with it.  Only a ``local[...]`` session without the setting gets a
private folder of its own.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    This is the SparkContext's checkpoint folder: Spark sets it from
    ``spark.checkpoint.dir`` at start-up (adding a unique subfolder, which is
    dropped here), and an application may point it elsewhere with
    ``setCheckpointDir``.  A local session without either gets a fresh
    temporary folder; any other master without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return posixpath.dirname(sc.getCheckpointDir().rstrip("/"))
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wordmill-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster"
    )


def output_path(spark: SparkSession, *parts: str) -> str:
    """Folder for a named result table owned by this library, under ``<shared>/wordmill/``."""
    return posixpath.join(shared_dir(spark), "wordmill", *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder that belongs to this process only (unique per run)."""
    return _own(posixpath.join(shared_dir(spark), "wordmill-scratch", _RUN_ID, f"{name}-{uuid.uuid4().hex[:8]}"))


# folders that this process made up and writes: never one that a caller, a setting or the data named
_OWN: set[str] = set()
# newest written table of every output path in this process
_NEWEST: dict[str, str] = {}


def _own(path: str) -> str:
    _OWN.add(path)
    return path


def new_version(path: str) -> str:
    """A fresh folder under ``path``, named by time and process, so no run overwrites another's result."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    _NEWEST[path] = _own(posixpath.join(path, f"{stamp}-{_RUN_ID}-{uuid.uuid4().hex[:8]}"))
    return _NEWEST[path]


def newest_version(path: str) -> str:
    """The folder that this process wrote last under ``path``."""
    return _NEWEST[path]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new version folder under ``path`` and read it back.

    Reading back cuts the lineage: later stages start from files in the
    shared folder instead of recomputing upstream shuffles.  Results of
    earlier runs, over this or other data, stay readable until
    ``remove_written_tables``.
    """
    target = new_version(path)
    df.write.mode("errorifexists").format(fmt).save(target)
    return df.sparkSession.read.format(fmt).load(target)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_written_tables(spark: SparkSession) -> int:
    """Delete the result and scratch tables that this process wrote; returns how many there were.

    DataFrames read from them can't be used afterwards.  Tables of other
    processes stay.
    """
    removed = 0
    for path in sorted(_OWN):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        removed += folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN.clear()
    _NEWEST.clear()
    return removed


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run pandas UDFs call this once per SparkContext.  On a
    cluster the package is expected on the executors already (installed, or
    passed with ``--py-files`` at submit time).  A local session zips it into
    a temporary folder on this machine and registers it with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    if not sc.master.startswith("local"):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="wordmill-pkg-")
    zip_path = os.path.join(zip_dir, "wordmill.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
