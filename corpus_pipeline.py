"""Prepare a corpus for training a language model, stage by stage.

Every stage takes the documents its predecessor kept. Poor documents go, one
of each group of near-duplicates stays, secrets are masked, sources are mixed
to their target weights, and the result is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW
from shoplens.llm.jobs import read_table, source_levels, tokenizer_file
from shoplens.llm.mixing import mix_sources
from shoplens.llm.packing import pack_documents, packed_pieces
from shoplens.llm.quality_rules import keep_good_documents
from shoplens.llm.secret_scan import mask_secrets
from shoplens.llm.shingle_join import drop_near_duplicates


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that mostly does."""
    return keep_good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def secret_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents to the sources' target weights; small sources repeat over several epochs."""
    return mix_sources(docs, source_levels()).select(f"{ROW}.*")


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row for each piece.

    A document that the mix repeats has its copies numbered from 0, each in another sequence.
    """
    pieces = packed_pieces(pack_documents(docs, tokenizer_file()))
    copies = Window.partitionBy("doc_id", "piece").orderBy("sequence_id", "offset")
    return pieces.withColumn("copy", F.row_number().over(copies) - 1)


STAGES = [
    ("quality_rules", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("secrets", secret_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
