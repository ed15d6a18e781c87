"""Session helpers: building a session for local runs and finding durable folders."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every eventide job relies on. UTC keeps event-time arithmetic and
#: day boundaries independent of the machine's zone; AQE re-plans shuffles
#: (coalescing and skew splitting) at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "eventide") -> SparkSession:
    """A session for local runs and tests, with the recommended settings.

    ``checkpoint_dir`` is applied only when the session has none yet; on a
    cluster it comes from ``spark.checkpoint.dir`` and must name a shared folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the session for checkpoints and durable job state."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and required:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: stream state, staged files "
            "and job outputs are kept there")
    return folder


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session that names none gets a temporary one.

    On a cluster the folder must be shared by all machines, so it has to be named there.
    """
    folder = checkpoint_folder(spark, required=False)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            return checkpoint_folder(spark)
        folder = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def default_parallelism(spark: SparkSession) -> int:
    """Number of buckets used for order-dependent scans: the session's shuffle width."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
