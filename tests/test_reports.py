"""Jobs that store their report: the written files hold exactly the returned rows, in the
promised layout, and a second write to the same folder fails."""

from __future__ import annotations

import glob
import json
import os

import pytest

from quarry.plans import records, reviews
from tests.conftest import scale_dir

BASE = scale_dir("sf0.01")


def _lines(folder, pattern="part-*"):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_address_counts_written_as_tab_separated_lines(spark, scratch):
    out = os.path.join(scratch, "addr")
    rows = reviews.count_by_address(spark, BASE, out).collect()
    assert sorted(_lines(out)) == sorted(f"{r.full_address}\t{r.n}" for r in rows)
    with pytest.raises(Exception):
        reviews.count_by_address(spark, BASE, out)


def test_best_truncated_means_written_in_rank_order(spark, scratch):
    out = os.path.join(scratch, "best")
    rows = reviews.top_rated_truncated(spark, BASE, out).orderBy("rank").collect()
    assert _lines(out) == [f"{r.business_id}\t{r.avg_rating}" for r in rows]


def test_full_ranking_written_in_rank_order(spark, scratch):
    out = os.path.join(scratch, "ranking")
    reviews.rank_by_rating(spark, BASE, out)
    ranks = [int(line.split("\t")[0]) for line in _lines(out)]
    assert ranks == list(range(1, len(ranks) + 1))


def test_cogroup_written_grouped_and_sorted(spark, scratch):
    out = os.path.join(scratch, "cogroup")
    rows = records.cogroup_reviews_businesses(spark, BASE, out).collect()
    written = [json.loads(line) for line in _lines(out)]
    keys = [w["business_id"] for w in written]
    assert keys == sorted(keys)
    assert sorted((w["business_id"], w["value"]) for w in written) == sorted(
        (r.business_id, r.value) for r in rows)


def test_grouped_writer_splits_a_hot_key_and_keeps_order(spark, scratch):
    from quarry.sources.sinks import write_grouped
    # Made-up rows: key "hot" holds most of them.
    rows = [("hot", f"v{i:05d}") for i in range(3000)] + [(f"k{i:03d}", "x") for i in range(300)]
    df = spark.createDataFrame(rows, "business_id string, value string").repartition(8)
    out = os.path.join(scratch, "grouped")
    # Tiny inputs are coalesced into one partition at run time; keep the range partitions
    # here so the split of the hot key is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_grouped(df, out, "business_id")
    finally:
        spark.conf.set(key, before)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    per_file = [[json.loads(line)["business_id"] for line in _lines(out, os.path.basename(f))] for f in files]
    keys = [k for chunk in per_file for k in chunk]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert sum(1 for chunk in per_file if "hot" in chunk) > 1
