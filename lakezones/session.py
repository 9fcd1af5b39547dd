"""Session helpers: where jobs keep their written tables and checkpoints.

Jobs that must materialise a table (a cleansed zone, a stream checkpoint, a
lineage cut) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so a
lost executor never takes written data with it.  Only when the setting is
missing *and* Spark runs in local mode do we create a private folder, as a
test would.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    If neither is set and the master is local, a fresh folder is created and
    registered; on a cluster an unset folder is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="lakezones-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/lakezones/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder.

    Used where a plan would otherwise grow with every iteration (graph
    algorithms) or be recomputed by several consumers.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
