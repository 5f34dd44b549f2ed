"""Versioned tables and whole-output publishing."""

from __future__ import annotations

import pytest

from epicount.plans.jobs import publish_once
from epicount.sinks import latest_version, publish_version, read_increments, read_latest


def test_versions_replays_and_stopped_writers(spark, tmp_path):
    table = str(tmp_path / "t")
    assert latest_version(spark, table) is None
    assert read_latest(spark, table, "x INT").count() == 0
    publish_version(spark.createDataFrame([(1,)], "x INT"), table, 1)
    publish_version(spark.createDataFrame([(2,)], "x INT"), table, 2, writer="stream")
    publish_version(spark.createDataFrame([(2,)], "x INT"), table, 2, writer="stream")  # a replayed batch
    for other in (None, "another stream"):
        with pytest.raises(FileExistsError):
            publish_version(spark.createDataFrame([(9,)], "x INT"), table, 2, writer=other)
    (tmp_path / "t" / "_staging-dead").mkdir()  # a writer stopped before it published
    assert latest_version(spark, table) == 2
    assert [r.x for r in read_latest(spark, table, "x INT").collect()] == [2]
    assert [r.x for r in read_latest(spark, table, "x INT", before=2).collect()] == [1]
    assert sorted(r.x for r in read_increments(spark, table, "x INT").collect()) == [1, 2]


def test_second_of_two_renames_to_one_target_fails(spark, tmp_path, monkeypatch):
    from epicount import workspace

    for name in ("first", "second"):
        spark.createDataFrame([(name,)], "value STRING").write.text(str(tmp_path / name))
    target = str(tmp_path / "target")
    workspace.rename(spark, str(tmp_path / "first"), target)
    before = sorted(p.name for p in (tmp_path / "target").iterdir())

    class Unseen:
        """A file system whose first look at the target still finds nothing there."""

        def __init__(self, fs):
            self.fs, self.looks = fs, 0

        def exists(self, path):
            self.looks += 1
            return self.looks > 1 and self.fs.exists(path)

        def __getattr__(self, name):
            return getattr(self.fs, name)

    real = workspace._jvm_path
    monkeypatch.setattr(
        workspace, "_jvm_path",
        lambda s, path: (real(s, path)[0], Unseen(real(s, path)[1])) if path.endswith("/second") else real(s, path),
    )
    monkeypatch.setattr(workspace, "path_exists", lambda s, path: bool(real(s, path)[1].exists(real(s, path)[0])))
    monkeypatch.setattr(
        workspace, "remove_own_folder", lambda s, path: real(s, path)[1].delete(real(s, path)[0], True)
    )
    with pytest.raises((FileExistsError, OSError)):
        workspace.rename(spark, str(tmp_path / "second"), target)
    assert sorted(p.name for p in (tmp_path / "target").iterdir()) == before


def test_publish_once_is_idempotent_per_fingerprint(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("a",)], "value STRING")
    assert publish_once(spark, out, "run-1", lambda staging: df.write.text(staging)) is True
    assert publish_once(spark, out, "run-1", lambda staging: df.write.text(staging)) is False
    with pytest.raises(FileExistsError):
        publish_once(spark, out, "run-2", lambda staging: df.write.text(staging))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["out"]


def test_publish_once_leaves_nothing_when_the_write_fails(spark, tmp_path):
    out = str(tmp_path / "out")

    def failing(staging):
        spark.createDataFrame([("a",)], "value STRING").write.text(staging)
        raise RuntimeError("stopped mid-way")

    with pytest.raises(RuntimeError):
        publish_once(spark, out, "run", failing)
    assert list(tmp_path.iterdir()) == []


def test_keyed_upsert_replayed_batch_counts_once(spark, tmp_path):
    from epicount.streaming import KeyedUpsert, read_upserted

    schema = "location STRING, total_cases BIGINT"
    table = str(tmp_path / "totals")
    sink = KeyedUpsert(table, ["location"], schema)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "one query")
    first = spark.createDataFrame([("A", 5), ("B", 1)], schema)
    second = spark.createDataFrame([("A", 7), ("C", 2)], schema)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same micro-batch again, as after a failure before its commit
    got = {r["location"]: r["total_cases"] for r in read_upserted(spark, table, schema).collect()}
    assert got == {"A": 7, "B": 1, "C": 2}
    sink(first, 0)  # a replay of an old batch leaves the current version as it is
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "a query with a new checkpoint")
    with pytest.raises(FileExistsError):
        sink(first, 0)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    got = {r["location"]: r["total_cases"] for r in read_upserted(spark, table, schema).collect()}
    assert got == {"A": 7, "B": 1, "C": 2}


def test_work_folders_live_under_the_session_checkpoint_dir(spark):
    from epicount.workspace import ensure_checkpoint_dir, path_exists, work_dir

    base = ensure_checkpoint_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/") and b.startswith(base.rstrip("/") + "/")
    assert not path_exists(spark, a)
