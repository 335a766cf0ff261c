"""Session settings and the shared folder that jobs write to.

Jobs in this package write their durable outputs (tables, logs, model
bundles, stream checkpoints) under one shared root.  On a cluster that root
must be a folder every executor can reach, so it comes from the session's
``spark.checkpoint.dir`` setting.  Only a local-mode session without that
setting (a laptop or a test) gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Settings every job here relies on: runtime re-planning for skew and small
# sides, UTC timestamps, Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfsort",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs, read from the session.

    Uses the directory named by ``spark.checkpoint.dir`` (or one set with
    ``setCheckpointDir``).  When neither is set and the session runs in local
    mode, a new private temporary folder is registered as the checkpoint
    directory; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsort-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root; ``parts`` name the job's own subfolder."""
    return "/".join([shared_root(spark), *parts])


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return scratch_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists in the file system that Spark reads it from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def create_new(spark: SparkSession, uri: str) -> bool:
    """Create an empty file that nobody else has created; False where it already exists.

    Of several writers at once only one gets True."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path.getParent())
    if files.getUri().getScheme() == "file":  # where Hadoop looks first and creates afterwards
        try:
            open(path.toUri().getPath(), "x").close()
        except FileExistsError:
            return False
        return True
    try:
        files.create(path, False).close()
    except Py4JJavaError:
        if files.exists(path):
            return False
        raise
    return True


_SHIPPED_KEY = "shelfsort.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs that run Python on executors pickle references to functions of this
    package, so the workers must be able to import it.  The package is zipped
    once per session where the job is started, and Spark hands the archive to
    every executor itself, whatever storage the shared root lies in."""
    application = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED_KEY, "") == application:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="shelfsort-")), "shelfsort")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "shelfsort")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, application)
