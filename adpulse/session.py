"""Session settings and the shared folders a job may write to.

Jobs cut long lineages with reliable checkpoints and write intermediate
tables next to them, always under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "adpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for the ad-log jobs.

    Adaptive execution re-plans joins at run time (including broadcast only
    when a side is measured small), coalesces small shuffle partitions and
    splits skewed ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set on the context if needed.

    Uses the context's folder or ``spark.checkpoint.dir``.  When neither is
    set, a local session gets a new temporary folder; a cluster session
    raises, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set {} to a folder shared by all executors before running this job".format(CHECKPOINT_CONF))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's written tables, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "{}/{}-{}".format(base, name, uuid.uuid4().hex)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared work folder and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on executors that held its shuffle data.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``[row, doc]``: every row of ``df`` as one struct, with a number that no other row has.

    The numbers are written together with the rows, so every later step sees
    the same ones.
    """
    return saved(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*df.columns).alias("doc")),
                 "numbered")
