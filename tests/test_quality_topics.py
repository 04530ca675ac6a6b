"""Quality report against reference SQL; simulated flags and topic models by property."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans import jobs
from tests.reference_sql import check


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quality_report_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check(jobs.ingest_quality_report(spark, data_dir), data_dir, quality.INGEST_QUALITY_REPORT_SQL)


def test_simulated_flags_rates_and_stability(spark, sf001):
    flags = jobs.simulated_order_flags(spark, sf001)
    keys = ["order_id", "order_item_id", "payment_sequential", "review_id"]
    a = {tuple(r[k] for k in keys): (r["is_cancelled_sim"], r["is_cart_abandoned"], r["csat_score"]) for r in flags.collect()}
    b = {tuple(r[k] for k in keys): (r["is_cancelled_sim"], r["is_cart_abandoned"], r["csat_score"]) for r in flags.repartition(5).collect()}
    assert a == b
    big = spark.range(50_000).select(
        F.col("id").cast("string").alias("order_id"), F.lit(1).alias("order_item_id"),
        F.lit(1).alias("payment_sequential"), F.lit("r").alias("review_id"))
    stats = quality.simulated_order_flags(big).agg(
        F.avg("is_cancelled_sim").alias("c"), F.avg("is_cart_abandoned").alias("a"),
        *[F.avg((F.col("csat_score") == s).cast("double")).alias(f"s{s}") for s in range(1, 6)]).first()
    assert abs(stats["c"] - 0.10) < 0.01 and abs(stats["a"] - 0.15) < 0.01
    assert all(abs(stats[f"s{s}"] - 0.2) < 0.01 for s in range(1, 6))


def _planted_docs(spark):
    """Two made-up vocabularies that never share a document."""
    rows = []
    for i in range(60):
        words = ["entrega", "rápida", "prazo"] if i % 2 else ["qualidade", "tecido", "costura"]
        rows.append((f"o{i}", 1, 1, f"r{i}", "positive", words * 3))
    return spark.createDataFrame(
        rows, "order_id string, order_item_id int, payment_sequential int, review_id string, bucket string, "
              "tokens array<string>")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_schema_violations_match_reference_sql(spark, request, which):
    from shoplens.sources.raw import RAW_SCHEMA_VIOLATIONS_SQL

    data_dir = request.getfixturevalue(which)
    check(jobs.raw_schema_violations(spark, data_dir), data_dir, RAW_SCHEMA_VIOLATIONS_SQL)
