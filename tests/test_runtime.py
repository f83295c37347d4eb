"""Test that jobs write only to the configured shared directory and restore the session config."""

from pathlib import Path

import pytest

from tallystar.runtime import materialize, new_scratch_path, get_shared_folder, tuned
from tallystar.sources.files import staged

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def shared(spark, tmp_path):
    get_shared_folder(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.checkpoint.dir")
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


@pytest.fixture
def unshared(spark, monkeypatch):
    """Return a session with no checkpoint directory configured, regardless of the local Spark defaults."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "setCheckpointDir", lambda path: None)
    return session


def test_scratch_path_is_under_configured_checkpoint_dir(spark, shared):
    assert new_scratch_path(spark, "test").startswith(f"{shared}/test-")


def test_materialize_raises_on_cluster_without_checkpoint_dir(unshared, monkeypatch):
    monkeypatch.setattr(unshared.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        materialize(unshared.range(1))


def test_local_mode_uses_temp_dir_removed_at_exit(unshared, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr("atexit.register", exit_handlers.append)
    temp_dir = Path(get_shared_folder(unshared))
    (temp_dir / "part").write_text("rows")
    exit_handlers[-1]()
    assert not temp_dir.exists()


def test_staging_cleans_up_only_its_own_files(spark, shared):
    (shared / "other").write_text("kept")
    with staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5 and len(list(shared.iterdir())) == 2
    assert [entry.name for entry in shared.iterdir()] == ["other"]


def test_tuned_respects_explicit_settings_and_restores_config_on_exit(spark):
    session = spark.newSession()
    with tuned(session, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            session.conf.get(MAX_WRITERS_CONF_KEY),
            session.conf.get("spark.sql.shuffle.partitions"),
        ) == ("16", "8")
    assert session.conf.get(MAX_WRITERS_CONF_KEY, None) is None
