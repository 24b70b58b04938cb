"""Test checkpoint directory resolution. Sessions are stubbed because a process has only one."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gridflow.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///scratch"})

    assert (
        get_checkpoint_dir(spark)
        == spark.sparkContext.getCheckpointDir()
        == "hdfs:///scratch"
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_local_session_creates_and_reuses_temp_checkpoint_dir():
    spark = make_stub_session("local[2]", {})

    assert Path(get_checkpoint_dir(spark)).is_dir()
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)
