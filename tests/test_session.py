"""Test checkpointing to the cluster's shared directory and result ordering of parallel actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from touchline.session import (
    IterationCheckpointer,
    materialize,
    get_shared_dir,
    parallel_map,
    run_concurrently,
)


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_previous_checkpoint_is_deleted_only_after_next_is_written(spark):
    checkpointer = IterationCheckpointer()
    unrelated_df = materialize(spark.range(2))
    first_df = checkpointer.advance(spark.range(3))
    checkpoint_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    with pytest.raises(PySparkException):
        checkpointer.advance(first_df.selectExpr("int(raise_error('stopped')) AS id"))
    assert checkpoint_dir.exists()
    second_df = checkpointer.advance(first_df.filter("id > 0"))
    assert not checkpoint_dir.exists()
    assert (second_df.count(), unrelated_df.count()) == (2, 2)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch/")
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn"))
    local_session = make_mock_session("local[2]")
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [30, 1, 2]) == [
        30,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
