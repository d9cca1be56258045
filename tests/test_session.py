"""Shared locations come from the session: the checkpoint folder it names, and the
warehouse root it configures."""

from __future__ import annotations

from lendmart.session import CHECKPOINT_CONF, WAREHOUSE_CONF, checkpoint_root, new_run_folder, warehouse_root


def test_locations_come_from_the_session(spark, scratch):
    assert warehouse_root(spark) == f"{scratch}/warehouse"
    named = spark.conf.get(CHECKPOINT_CONF, None)
    root = checkpoint_root(spark)
    if named:
        assert root == named.rstrip("/")
    else:
        assert root == f"{scratch}/warehouse/_checkpoints"
    assert spark.sparkContext.getCheckpointDir() is not None
    assert spark.conf.get(WAREHOUSE_CONF) == f"{scratch}/warehouse"


def test_run_folders_are_unique():
    a, b = new_run_folder("/shared/x", "job"), new_run_folder("/shared/x/", "job")
    assert a != b and a.startswith("/shared/x/job-") and b.startswith("/shared/x/job-")
