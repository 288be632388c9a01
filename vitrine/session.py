"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every vitrine job relies on: adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, join demotion) and a
# zone-independent reading of wall-clock timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # checkpoint files of DataFrames that are no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "vitrine", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with vitrine's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LOCAL_FOLDER_KEY = "vitrine.localWorkFolder"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the folder must be set by the deployment: it has to be
    reachable from every executor, so no machine-local fallback is made up.
    In local mode a fresh temporary folder is created and registered when the
    setting is absent, which is what tests and notebooks need.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_FOLDER_KEY, None)
    applied = spark.sparkContext.getCheckpointDir()
    if configured and not applied:
        spark.sparkContext.setCheckpointDir(configured)
    if configured or applied:
        return (configured or applied).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; vitrine needs a shared folder for "
            "checkpoints and intermediate tables on a cluster")
    local = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(LOCAL_FOLDER_KEY, local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job writes."""
    return "/".join([checkpoint_dir(spark), "vitrine", *parts])


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the ``Path`` object for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each data file by name: of ``path`` itself, or of those directly under it."""
    fs, jpath = hadoop_fs(spark, path)
    return {name: status.getLen() for status in fs.listStatus(jpath)
            if not status.isDirectory() and not (name := status.getPath().getName()).startswith(("_", "."))}


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` in one filesystem operation."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small, write-once text file atomically (temporary name, then rename).

    Markers are never replaced: a new state gets a new marker name, so a
    reader sees either no marker or a complete one.
    """
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + os.urandom(6).hex())
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or ``None`` when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a frame reading it back.

    Used before algorithms that scan the same (aggregated) data many times:
    later passes read the stored rows instead of recomputing the lineage, and
    a lost executor costs a re-read rather than a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created for its own intermediate data."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
