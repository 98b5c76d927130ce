"""Prepare a document table for training a language model.

Each stage works on the documents that the stage before it kept. Between stages
the documents are written as Parquet, so a lost executor never sends the work
back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busaudit.llm.decontaminate import drop_contaminated
from busaudit.llm.language import keep_identified
from busaudit.llm.near_copies import keep_one_of_each_group
from busaudit.llm.packing import pack_kept
from busaudit.llm.personal import mask_kept
from busaudit.llm.storage import written

#: Name and function of each stage, in order. A function takes the session, the
#: documents and the folder of input tables.
STAGES = [
    ("identify_language", keep_identified),
    ("drop_near_copies", keep_one_of_each_group),
    ("drop_benchmark_passages", drop_contaminated),
    ("mask_personal_data", mask_kept),
    ("pack_sequences", pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
