"""Tests for the shared folder, session configuration, caching and parallel execution."""

from unittest.mock import Mock

import pytest

from kinseg.session import (
    cached,
    map_in_parallel,
    materialise,
    resolve_output_folder,
    save_scratch,
    get_shared_folder,
)


def session_without_a_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert shared_folder in resolve_output_folder(spark, None, "test")
    assert all(
        shared_folder in path for path in save_scratch(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in materialise(spark.range(3)).rdd.toDebugString().decode()
    )


def test_shared_folder_env_var_applies_only_to_local_sessions(monkeypatch, tmp_path):
    monkeypatch.setenv("KINSEG_LOCAL_FOLDER", str(tmp_path))
    local_session = session_without_a_shared_folder("local[2]")
    assert get_shared_folder(local_session) == str(tmp_path)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_a_shared_folder("yarn"))
    monkeypatch.delenv("KINSEG_LOCAL_FOLDER")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(local_session)


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cached_unpersists_on_error(spark):
    df = spark.range(10)
    with pytest.raises(InterruptedError), cached(df):
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached


def test_failed_parallel_step_does_not_cancel_other_steps(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark,
            lambda n: completed_counts.append(spark.range(6 // n).count()),
            [0, 2, 3],
        )
    assert sorted(completed_counts) == [2, 3]
