"""Session settings and the shared work folder.

Jobs that materialise tables (vault batches, staged change tables, marts) write
under a work root. On a cluster that root lives in the shared folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast decisions
# behind Spark's own size checks, partition coalescing, skew-join splitting) and
# zone-free time handling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Constraint inference costs seconds per plan over the wide parsed rows (dozens of
    # derived columns) and adds nothing here: every join key that can be NULL is
    # filtered explicitly before its join.
    "spark.sql.constraintPropagation.enabled": "false",
    # Noting the Python line behind every column expression doubles the time that the wide
    # projections of the change log take to build, for each batch anew.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A name that comes twice in a change record has its last value, as in other JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app: str = "vaultkit", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (the UI stays off)."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings that can change on a live session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change at runtime
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a new folder."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="vaultkit-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/vaultkit/{label}-{uuid.uuid4().hex[:12]}"
