"""Near-duplicate search must not send tables that grow with the documents through the driver."""

from __future__ import annotations

from quarry.llm import simhash
from quarry.operators.graph import connected_components


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_broadcast_in_grouping(spark, scratch):
    spark.range(50).selectExpr("id * 7919 AS fingerprint").write.parquet(f"{scratch}/prints")
    assert "Broadcast" not in plan(simhash.close_pairs(spark.read.parquet(f"{scratch}/prints")))
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "x y")], "doc_id bigint, text string")
    assert "Broadcast" not in plan(simhash.near_duplicates(docs))
    assert "Broadcast" not in plan(connected_components(spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")))


def test_no_broadcast_in_keeping_the_first(spark, scratch):
    spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e")], "doc_id bigint, text string").write.parquet(f"{scratch}/docs")
    kept = simhash.keep_first(spark.read.parquet(f"{scratch}/docs"))
    assert "Broadcast" not in plan(kept) and [r.doc_id for r in kept.collect()] == [1]
