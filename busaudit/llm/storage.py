"""Results that several steps read, kept where every executor can find them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

#: Spark's setting that removes shuffle files at the end of a query.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Attribute of a frame that ``written`` returned: the folder made for it.
FOLDER = "_written_folder"


def checkpoint_folder(df: DataFrame) -> str:
    """The folder that the session names for checkpoints.

    A folder of this machine is used only where the session names none, which
    suits a session whose executors all run here.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to a new folder in the checkpoint folder and read it."""
    path = f"{checkpoint_folder(df)}/table-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, None)
    # The table replaces the shuffles that made it; without this they would fill
    # the executors' disks until the garbage collector finds them.
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(REMOVE_SHUFFLES) if before is None else conf.set(REMOVE_SHUFFLES, before)
    table = df.sparkSession.read.parquet(path)
    setattr(table, FOLDER, path)
    return table


def remove_written(*tables: DataFrame) -> None:
    """Remove the folders that ``written`` made for tables which nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(getattr(table, FOLDER))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
