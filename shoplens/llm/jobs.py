"""Jobs over the tables documents, pages, embeddings and labels; each takes the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW
from shoplens.llm.fill_in_middle import fill_in_middle, restored_text
from shoplens.llm.language_model import score_texts
from shoplens.llm.mixing import mix_sources
from shoplens.llm.neighbours import nearest_neighbours
from shoplens.llm.packing import pack_documents, packed_pieces
from shoplens.llm.quality_network import score_quality
from shoplens.llm.quality_rules import judge_documents
from shoplens.llm.secret_scan import KINDS, scan_documents, span_count, span_text
from shoplens.llm.shingle_join import near_duplicate_groups
from shoplens.llm.token_alignment import align_tokens
from shoplens.llm.url_filter import judge_urls, rule_table
from shoplens.llm.warc import assemble_captures, read_archive, resolve_revisits, write_archive
from shoplens.session import scratch_path

# Texts of this many characters and more count as long-form.
LONG_FORM = 5000

# Which parts of the web may be used: host and start of the path.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judge_documents(docs, drop_text=True).select(
        f"{ROW}.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        f"{ROW}.doc_id", "n_shingles", F.col("group_key").alias("component_id"), "n_links"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials; offsets in code points."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = [span_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return scan_documents(docs, drop_text=True).select(
        f"{ROW}.doc_id", *counts, F.sha2(span_text(KINDS[:3]), 256).alias("base_sha256"), span_text().alias("spans")
    )


def source_levels() -> dict:
    """The tree in which documents compete for the token budget: form, language, source."""
    form = F.when(F.length("text") >= LONG_FORM, F.lit("long-form")).otherwise(F.lit("short-form"))
    return {"form": form, "language": F.col("lang"), "origin": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a balanced training mix, with the epoch in which each appears."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix_sources(docs, source_levels()).select(f"{ROW}.doc_id", f"{ROW}.lang", f"{ROW}.source", "epoch")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packed_pieces(pack_documents(docs, tokenizer_file()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives, read these back, and tell how each page was stored."""
    archive = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), archive)
    captures = materialize(assemble_captures(read_archive(spark, archive, with_payload=False)), "captures")
    return resolve_revisits(captures)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules and the link graph allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages, rule_table(spark, URL_RULES)).select(f"{ROW}.page_id", "host", "path", "rule", "verdict")


def key_remainder(key: str, parts: int) -> F.Column:
    """Deals rows into equal parts by the CRC-32 of their key's text; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, key_remainder("doc_id", 10) != 0)
    return scores.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), count=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(key_remainder("doc_id", 3) != 1)
    scored = score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select(
        f"{ROW}.doc_id", (key_remainder(f"{ROW}.doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text that this can be turned back into, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        f"{ROW}.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned, _ = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select(f"{ROW}.doc_id", *aligned.columns[1:])
