"""Session helpers: the shared folder and settings sized to the input."""

from __future__ import annotations

from reelspark import session


def test_run_folders_live_under_the_shared_folder(spark):
    base = session.shared_dir(spark)
    a, b = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert a.startswith(base + "/job-") and b.startswith(base + "/job-") and a != b
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_recommended_settings_scale_with_input():
    small = session.recommended_conf(10 * 1024 * 1024, cores=8)
    large = session.recommended_conf(100 * 2**40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_local_paths():
    assert session.local_path("file:///tmp/x") == "/tmp/x"
    assert session.local_path("file:/tmp/x") == "/tmp/x"
    assert session.local_path("/tmp/x") == "/tmp/x"
