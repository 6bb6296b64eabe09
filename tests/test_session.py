"""Scratch paths use the session's shared directory, never a cluster node's local disk."""

from unittest.mock import Mock

import pytest

from shelfcast.session import make_scratch_path


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_each_run_gets_unique_path_in_shared_dir():
    session = mock_session_without_shared_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    first = make_scratch_path(session, "job")
    second = make_scratch_path(session, "job")
    assert first != second and first.startswith("hdfs:///shared/shelfcast-job-")


def test_cluster_session_requires_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(mock_session_without_shared_dir("yarn"), "job")


def test_local_session_falls_back_to_temp_dir():
    session = mock_session_without_shared_dir("local[2]")
    scratch_path = make_scratch_path(session, "job")
    assert scratch_path.startswith(
        session.sparkContext.setCheckpointDir.call_args.args[0]
    )
