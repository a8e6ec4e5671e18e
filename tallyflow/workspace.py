"""Where jobs keep the folders they write: tables, stream checkpoints, staging.

Every folder lives under the session's ``spark.checkpoint.dir``, which on a
cluster must name a shared file system (HDFS, an object store) so that a
restarted executor or driver sees the same files.  Only a local-mode session
without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        return value
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect has no SparkContext
        return None
    value = sc.getConf().get(_CONF_KEY, None)
    if value:
        return value
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    registered as its checkpoint folder; any other session must set it.
    """
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder; jobs write their tables and "
            "checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="tallyflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return the saved copy.

    Used where a result is read twice (a count and the data) so that the
    second read does not recompute the whole plan, and so that a lost
    executor does not force a recomputation from the raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    A table stored as a few large row groups is read by a few tasks; heavy
    per-row work (tokenising long texts, regular expressions over pages)
    then runs on a few cores.  A large table already arrives in many more
    partitions than there are cores, and is returned unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # no RDD view (Spark Connect): leave the layout to Spark
        return df
    return df if current >= target else df.repartition(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (pandas functions, the user state
    update, the line-file source) call this first.  The package's modules
    are zipped once per application on the driver and added with
    ``addPyFile``, which copies them to every executor; a cluster that
    already ships the package (``--py-files``) is unaffected.
    """
    try:
        sc = spark.sparkContext
        key = sc.applicationId
    except Exception:  # Spark Connect: ship as a session artifact instead
        sc, key = None, f"session-{id(spark)}"
    if key in _SHIPPED:
        return
    import tallyflow

    package = os.path.dirname(os.path.abspath(tallyflow.__file__))
    base = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="tallyflow-pkg-"), "tallyflow.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, base))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)
