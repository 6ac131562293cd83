"""Where jobs keep the folders they write: marts, lake copies, checkpoints.

On a cluster the shared folder comes from the session's ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder under the
system temp directory, which is also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs keep their intermediate and output tables there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirescope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/hirescope/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/hirescope/checkpoints")


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint
    in the session's checkpoint folder.

    For intermediates a job reads more than once: later reads come from the
    checkpoint instead of recomputing from the source, and a lost executor
    recomputes nothing before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
