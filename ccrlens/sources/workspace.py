"""Where jobs keep the data they write for themselves.

Jobs that land tables, keep stream state or materialise intermediate results
write under the shared folder the cluster names in ``spark.checkpoint.dir``
(a distributed file system on a cluster), never under a machine-local
temporary folder. Each run takes a fresh sub-folder, so runs never collide and
nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Only a local session may do without the setting: its warehouse folder is on
    the one machine that runs everything. On a cluster that default could lie on
    single machines, so a missing setting is an error there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ccrlens_checkpoints"
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` the shared folder when the session set no checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/ccrlens/{label}-{uuid.uuid4().hex}"
