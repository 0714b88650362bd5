"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables (samples, checkpoints, stream sinks) put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is
shared storage; only a local session without the setting gets a fresh private
folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "inkstone") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When it is
    unset and the session is local, a fresh private folder is created and set as
    the checkpoint dir; on a cluster an unset value is an error, because a
    machine-local folder is not visible to the executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="inkstone-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    Without ``key`` every run gets its own fresh folder, so a rerun never appends
    to, or deletes, what another run wrote. With ``key`` (for example the input
    folder) the folder is stable, for jobs that add to a standing table.
    """
    base = os.path.join(shared_dir(spark), "jobs", job)
    if key is None:
        return os.path.join(base, uuid.uuid4().hex[:12])
    return os.path.join(base, hashlib.sha1(key.encode("utf-8")).hexdigest()[:12])


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``inkstone`` importable in Python workers, once per SparkContext.

    The package folder is zipped and added with ``addPyFile``, so tasks on any
    executor can unpickle functions that refer to it, wherever the driver
    started.
    """
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="inkstone-pkg-")
    archive = os.path.join(folder, "inkstone.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(token)


OWNER_MARK = "_INKSTONE_OUTPUT"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path for it, and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def claim_dir(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as an output folder of this library before writing under it.

    Jobs replace their own earlier outputs under a claimed folder (a rerun
    overwrites, never appends). A folder that already exists with other
    contents and no mark was not made by these jobs; it is refused, so nothing
    the library did not write is ever removed.
    """
    fs, p, jvm = hadoop_path(spark, path)
    mark = jvm.org.apache.hadoop.fs.Path(p, OWNER_MARK)
    if fs.exists(p) and not fs.exists(mark):
        if fs.listStatus(p):
            raise FileExistsError(f"{path} exists and was not written by inkstone; choose an empty or new folder")
    fs.mkdirs(p)
    mark_dir(spark, path)
    return path


def mark_dir(spark: SparkSession, path: str) -> None:
    """Put the output mark into ``path`` (after a write that replaced the whole folder)."""
    fs, p, jvm = hadoop_path(spark, path)
    mark = jvm.org.apache.hadoop.fs.Path(p, OWNER_MARK)
    if not fs.exists(mark):
        fs.create(mark, True).close()
