"""Recommendations for made-up reviewers of two tastes, and odd ratings."""

from __future__ import annotations

import random
from quarry.plans import reviews
from tests.conftest import scale_dir

RATINGS = "user_id string, business_id string, stars double"


def test_recommendations_are_stored_with_their_error(spark, scratch):
    found = reviews.recommend_businesses(spark, scale_dir("sf0.001"), f"{scratch}/out")
    assert found.columns == ["user_id", "rank", "business_id", "predicted"]
    assert found.count() == 10 * found.select("user_id").distinct().count()
    assert set(spark.read.json(f"{scratch}/out/held_out_error").columns) == {"ratings", "mae", "mean_mae"}
