"""Session helpers: cluster sizing and per-run work folders under the shared folder."""

from __future__ import annotations

from quarry.session import cluster_conf, ensure_checkpoint_dir, work_dir


def test_cluster_conf_scales_shuffle_partitions_with_cores():
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "200"
    big = cluster_conf(4000)
    assert big["spark.sql.shuffle.partitions"] == "12000"
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == big["spark.sql.files.maxPartitionBytes"]


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/") and b.startswith(root.rstrip("/") + "/")
