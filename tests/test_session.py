"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from flightstats.session import checkpoint_root, fresh_work_dir


def _plain(path: str) -> str:
    return path.split(":", 1)[-1].rstrip("/") if path.startswith("file:") else path.rstrip("/")


def test_work_folders_live_below_the_checkpoint_folder(spark):
    root = _plain(spark.conf.get("spark.checkpoint.dir"))
    assert _plain(checkpoint_root(spark)).startswith(root)
    first, second = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert first != second
    assert _plain(first).startswith(root) and _plain(second).startswith(root)
