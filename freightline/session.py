"""Session-level helpers: the shared work folder and lineage cuts.

Jobs never pick a machine-local folder on a cluster. The shared folder is the one
the cluster names in ``spark.checkpoint.dir``; only a ``local[...]`` session
without that setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.freightline.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="freightline-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of written warehouse tables.

    Set ``spark.freightline.warehouse.dir`` for warehouses that outlast the session;
    otherwise tables lie beside the session's checkpoints, in the shared folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/freightline-warehouse"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
