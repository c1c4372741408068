"""Checkpoints and scratch paths on shared storage, so intermediate data survives executor loss."""

import sys
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from ledgersift.sources.tables import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A task that reads less than this from a checkpoint costs more to start than to run.
MIN_TASK_BYTES = 256 * 1024


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgersift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, keep_partitions: bool = False) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint and truncate its lineage.

    A highly parallel job can leave a small result in many nearly empty partitions. These are
    coalesced on read, like small files in a scan, unless ``keep_partitions`` is set.
    """
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed = df.checkpoint()
    plan = checkpointed._jdf.logicalPlan()
    # A checkpoint inherits its plan's size estimate, which is multiplied across joins. In a loop its
    # digit count grows exponentially until planning stalls, so discard an unrealistic estimate.
    if plan.stats().sizeInBytes() > sys.maxsize:
        jdf = spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), plan.schema(), False
        )
        checkpointed = DataFrame(jdf, spark)
    if keep_partitions:
        return checkpointed
    fs, path = resolve_hadoop_path(spark, plan.rdd().getCheckpointFile().get())
    return checkpointed.coalesce(
        1 + fs.getContentSummary(path).getLength() // MIN_TASK_BYTES
    )


def checkpoint_and_measure(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it with the value of ``agg_expr`` over its rows."""
    checkpointed = checkpoint(df)
    return checkpointed, checkpointed.select(agg_expr).collect()[0][0]


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then clean up its upstream shuffle files.

    Spark otherwise removes them only on a later garbage collection, so a job with several large
    shuffles would hold disk space for all of them at once.
    """
    checkpointed = checkpoint(df_copy := df.select("*"))
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed
