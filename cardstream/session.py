"""Session construction and shared-folder helpers.

Every job reads and writes times in UTC: transaction dates and times carry no
zone, and a session in a zone with daylight saving would silently move
``02:30`` to ``03:30`` on the switch day.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cardstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; all event and broker times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session on one machine gets a fresh folder; on a
    cluster that is an error, as executors would not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="cardstream-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(spark: SparkSession, df, name: str = "materialized"):
    """Compute ``df`` once and cut its lineage: write it as a parquet table in
    a fresh folder under the shared folder and read it back.  Later
    branches, joins and size checks then read the written copy instead of
    recomputing it, and a lost executor costs a re-read, not a recompute."""
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_once(df, path: str) -> None:
    """Write ``df`` as the parquet folder ``path``, whole or not at all.

    An attempt gets a folder of its own, which takes its final name once it is
    complete.  If ``path`` exists, an earlier attempt got that far and nothing is
    written: a step that is repeated after a crash leaves one copy, and readers
    never see half of one.  Folders of attempts start with an underscore, which
    Spark's readers skip.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    parent, _, name = path.rpartition("/")
    attempt = f"{parent}/_attempt-{name}-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(jvm_path(attempt), jvm_path(path)):
        raise OSError(f"can't rename {attempt} to {path}")


def stored_table(spark: SparkSession, base: str, build) -> str:
    """Path of a derived table kept under ``base``, building it when absent.

    Each build writes its own fresh folder below ``base`` and readers take
    any complete one (with a ``_SUCCESS`` marker), so jobs that build the
    same table at the same moment never write into each other's files.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found:
        return sorted(str(st.getPath().getParent()) for st in found)[0]
    path = f"{base}/{uuid.uuid4().hex}"
    build().write.parquet(path)
    return path
