"""Collapse logged chat snapshots and render the conversations that remain.

A chat that is logged after each answer leaves many conversations that are the
beginnings of a longer one. Every turn gets a rolling hash of all turns up to
it; a conversation whose last hash is also found inside a longer one is such a
beginning and is dropped. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Template of one turn.
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and hash all turns up to each.

    A turn's own hash covers its number, role and text; their running
    exclusive-or is the hash of the prefix. Two hashes make 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role_key", "text_hash")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("place", F.row_number().over(order))
    for name, salt in (("hash_a", "a"), ("hash_b", "b")):
        numbered = numbered.withColumn(name, F.xxhash64(F.lit(salt), "place", "role_key", "text_hash", F.lit(salt)))
        numbered = numbered.withColumn(name, F.bit_xor(name).over(upto))
    return numbered


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of each conversation that begins no longer one.

    Of equal conversations the one with the smallest id stays; ``n_copies``
    counts them and ``n_turns`` their turns.
    """
    hashed = with_prefix_hashes(turns)
    prefix = ["place", "hash_a", "hash_b"]
    is_last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    marked = hashed.select("conv_id", *prefix, is_last.alias("is_last"))
    # One row per distinct prefix: a first turn that very many conversations
    # share is combined inside each task before its rows meet.
    return (
        marked.groupBy(prefix)
        .agg(
            F.min(F.when(F.col("is_last"), F.col("conv_id"))).alias("conv_id"),
            F.count(F.when(F.col("is_last"), 1)).alias("n_copies"),
            F.max(~F.col("is_last")).alias("goes_on"),
        )
        .where(F.col("conv_id").isNotNull() & ~F.col("goes_on"))
        .select("conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies")
    )


def _rendered(turn: Column) -> Column:
    before, rest = TURN.split("{role}")
    between, after = rest.split("{text}")
    role = F.coalesce(turn["role"], F.lit("unknown"))
    return F.concat(F.lit(before), role, F.lit(between), F.coalesce(turn["text"], F.lit("")), F.lit(after))


def render_conversations(
    chats: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One text per maximal conversation, with its number of turns and copies.

    Repeated rows count once. Rows with the same turn number are ordered by
    role, then by a hash of their text; a null turn number comes first. A null
    role is written ``unknown`` and a null text is empty. Rows without a
    conversation id are left out, as nothing says what they belong to.
    """
    named = chats.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).where(F.col("conv_id").isNotNull())
    # Texts stay out of the sorting and counting; a null differs from "".
    keys = named.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role_key"),
        F.xxhash64(F.col("text").isNull(), "text").alias("text_hash"),
    )
    kept = maximal_conversations(keys.distinct())
    item = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role_key"),
        F.xxhash64(F.col("text").isNull(), "text").alias("text_hash"),
        "role",
        "text",
    )
    turns = named.join(kept, "conv_id")
    whole = turns.groupBy("conv_id", "n_turns", "n_copies").agg(F.collect_set(item).alias("turns"))
    return whole.select(
        "conv_id",
        "n_turns",
        "n_copies",
        F.array_join(F.transform(F.sort_array("turns"), _rendered), "").alias("text"),
    )


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation once, at its full length, as training text."""
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
