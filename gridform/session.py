"""Session-level helpers: the reliable checkpoint folder and run folders for outputs.

Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh private folder, so that tests and single-machine runs
work out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.gridform.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it with the context.

    Order of precedence: a folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets a
    new folder of its own; any other session must configure the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all "
                "executors (for example on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="gridform-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where later branches must see the very same rows, for example after
    a sampled range repartition whose partition ids feed two different joins.
    A lost executor then re-reads the checkpoint instead of re-sampling.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their per-run output folders.

    ``spark.gridform.output.dir`` if set, else a ``gridform`` folder next to the
    checkpoints (shared storage on a cluster).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/gridform-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path for one run of ``job`` (created by the first write)."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
