"""Small window, lineage and broadcast helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Largest row count of a plan-derived table that is shipped to every executor
# instead of being shuffled. Plan tables grow with contracts, days and routes,
# never with pings; a few million narrow rows stay well within executor memory.
BROADCAST_MAX_ROWS = 2_000_000

# Attribute set on frames admitted by ``small_table``: their checked row count.
ADMITTED_ROWS = "_admitted_rows"


def top1(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under a total ``order``.

    Catalyst plans this as a window group limit, so each task keeps one row
    per group while sorting instead of materialising whole groups.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def groups(*keys: str) -> WindowSpec:
    """A window per group of ``keys`` that sorts groups by a hash of them first.

    Batch names begin alike, so that sorting by them compares whole texts for every
    two rows; the hash leaves that to rows of one group.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to as many tasks as the session shuffles to.

    For a small table of which each row gives many others: Spark sizes tasks by the
    bytes they read and would leave all that work to one of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints.

    A folder of this machine is used only where the session names none, which
    suits a session whose executors all run here.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="busaudit-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that several steps reuse.

    Uses a reliable checkpoint, so a lost executor does not force recomputation
    from the raw pings. The frame is persisted while the checkpoint is written
    so it is computed once.
    """
    checkpoint_folder(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def stored(df: DataFrame) -> DataFrame:
    """Write a large result that several steps reuse to the checkpoint folder.

    As ``materialize``, but each step then reads only the columns that it needs. The
    rows lose their partitioning.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, reliable: bool = False, within: DataFrame | None = None
) -> DataFrame:
    """Materialise a plan-derived table and broadcast it if its row count allows.

    The count is taken on the materialised copy, so the size check costs one
    pass over a small table. Beyond ``max_rows`` the table is left to a
    regular shuffle join. ``reliable`` checkpoints the table (for tables whose
    lineage reaches back to the pings); otherwise it is persisted, as its
    lineage is a few small dimension tables.

    ``within`` names a table this function already admitted for broadcast of
    which ``df`` is a filter, projection, distinct or grouping: such a table
    has no more rows, so it is admitted on that bound without its own count.
    """
    saved = materialize(df) if reliable else df.persist(StorageLevel.MEMORY_AND_DISK)
    bound = getattr(within, ADMITTED_ROWS, None) if within is not None else None
    rows = bound if bound is not None else saved.count()
    if rows > max_rows:
        return saved
    admitted = F.broadcast(saved)
    setattr(admitted, ADMITTED_ROWS, rows)
    return admitted
