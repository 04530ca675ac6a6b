"""The corpus pipeline, stage by stage, on a small corpus."""

from __future__ import annotations

from corpus_pipeline import STAGES
from shoplens.functions.exprs import materialize
from tests.llm.corpus import documents


def test_every_stage_takes_what_the_last_one_kept(spark):
    docs = documents(spark)
    columns, sizes = docs.columns, []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        sizes.append(docs.count())
        assert name == STAGES[-1][0] or docs.columns == columns
    assert documents(spark).count() > sizes[0] > sizes[1] == sizes[2] and sizes[-1] > 0
    last = docs.filter("doc_id is not null")
    assert last.count() == last.select("doc_id", "piece", "copy").distinct().count()
    assert last.groupBy("doc_id", "sequence_id", "piece").count().filter("count > 1").isEmpty()
