"""The corpus pipeline: every stage by itself and all of them on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.session import table
from tests.conftest import rows_of, scale_dir

BASE = scale_dir("sf0.001")


def test_pipeline_keeps_documents_and_adds_rates(spark):
    docs = table(spark, BASE, "documents")
    out = corpus_pipeline.run(spark, BASE)
    assert out.columns == [*docs.columns, "rate"]
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
    assert not out.where("rate <= 0 OR n_chars <> length(text)").count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_leave_other_columns_alone(spark, name, stage):
    """Columns named like those that the operators add come back unchanged."""
    own = {"score": F.lit(-5.0), "n_lines": F.col("doc_id") + 1, "n_dropped": F.lit("x"), "text_hash": F.lit(3)}
    docs = table(spark, BASE, "documents").withColumns(own)
    kept = stage(spark, docs, BASE)
    assert kept.columns[:len(docs.columns)] == docs.columns
    columns = ["doc_id", "source", *own]
    found = rows_of(kept.select(columns).collect())
    assert 0 < len(found) <= docs.count() and set(found) <= set(rows_of(docs.select(columns).collect()))
    assert stage(spark, docs.limit(0), BASE).count() == 0
