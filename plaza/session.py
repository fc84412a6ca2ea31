"""Session settings and the shared work folder.

Jobs that cut lineage or keep stream checkpoints write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage (HDFS, S3, ...); it is read from the session and never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every plaza job expects. Adaptive execution re-plans joins at
# runtime (broadcast only when the measured side is small, split skewed
# partitions) and coalesces small shuffle partitions. Stream state (seen post
# ids, open hourly windows) lives in RocksDB, which keeps it on local disk of
# the executors instead of the JVM heap and checkpoints it incrementally.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "plaza", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, or from the checkpoint folder set on
    the SparkContext; raises when there is neither, because a machine-local
    fallback would break on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to shared storage, for example hdfs:///tmp/checkpoints, before running this job")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the configured work folder."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/plaza/{purpose}-{uuid.uuid4().hex}"


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


# Rows of a bucket, which one task reads.
BUCKET_ROWS = 250_000


class RoundTables:
    """Intermediate tables of an iterative job, one Parquet folder per round.

    ``keep(df)`` writes the round under a fresh folder below the shared work
    folder and returns a DataFrame reading it back, which cuts the lineage
    in one job and gives adaptive execution exact sizes. ``release()`` deletes
    every folder this object wrote except those still in use.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.base = scratch_path(spark, purpose)
        self.written: list[str] = []
        self.named: dict[str, str] = {}
        self.rounds = 0

    def keep(self, df):
        path = f"{self.base}/{self.rounds}"
        self.rounds += 1
        df.write.parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def keep_by(self, df, key: str, rows: int):
        """As ``keep``, in buckets of ``key``: what joins the table by it in every
        round is shuffled, the table itself is not. ``rows`` says how many there are."""
        path, name, buckets = f"{self.base}/{self.rounds}", f"plaza_{uuid.uuid4().hex}", rows // BUCKET_ROWS + 1
        self.rounds += 1
        df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
        self.written.append(path)
        self.named[path] = name
        return self.spark.table(name)

    def release(self, keep_last: int = 1) -> None:
        stale = self.written[:-keep_last] if keep_last else list(self.written)
        for path in stale:
            if path in self.named:
                self.spark.sql(f"DROP TABLE {self.named.pop(path)}")
            remove_own_path(self.spark, path)
        self.written = self.written[len(stale):]
