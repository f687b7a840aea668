"""Session helpers: shared folders come from the session's settings."""

from __future__ import annotations

from salesmart.session import checkpoint_root, local_path, scratch_path, warehouse_root


def test_folders_follow_the_session(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert warehouse_root(spark) == spark.conf.get("spark.salesmart.warehouse.dir").rstrip("/")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(root)


def test_local_path_strips_the_scheme():
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("file:///tmp/b") == "/tmp/b"
    assert local_path("/tmp/c") == "/tmp/c"
