"""Session helpers: shared scratch folders and the checkpoint directory.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster (HDFS, S3, ...). Where it is unset, a folder in the warehouse serves, if that
is shared too. Nothing here falls back to a machine's temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from .sources import fs

CHECKPOINT_KEY = "spark.checkpoint.dir"
_blocks: list[str] = []
_blocks_lock = Lock()
_files_before: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; where that is unset, the context's checkpoint folder.

    A context without one gets a folder in the warehouse, once. On a cluster that folder
    must not be a machine's own, so there a local warehouse is refused.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and urlsplit(warehouse).scheme in ("", "file"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to shared storage: the warehouse {warehouse} is a local folder")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


@contextmanager
def passing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Jobs inside may checkpoint; what they leave is deleted when the last such block of the process ends.

    Model fits lose track of some of their checkpoint files, so files count as theirs if they
    appear while fits run. Other threads should not call ``checkpoint()`` meanwhile, but
    write a table, as ``staged`` does.
    """
    root, sc = checkpoint_root(spark), spark.sparkContext
    with _blocks_lock:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        folder = sc.getCheckpointDir()
        if not _blocks:
            _files_before.update(fs.list_names(spark, folder))
        _blocks.append(folder)
    try:
        yield
    finally:
        with _blocks_lock:
            _blocks.pop()
            if not _blocks:
                for name in set(fs.list_names(spark, folder)) - _files_before:
                    if name.startswith("rdd-"):  # Spark's name for them; tables may lie beside them
                        fs.delete(spark, f"{folder}/{name}")
                _files_before.clear()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one job's own intermediate files."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, label: str, *folders: str) -> DataFrame:
    """``frame`` written once under the shared folder and read back.

    Steps that read it several times don't recompute it, and a lost executor costs a
    re-read. The files stay, because the returned frame reads them. ``folders`` names
    columns by whose values the files are parted.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, label)
    frame.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
