from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from playstats import scratch


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert get_table_dir(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert materialized_df.count() == 5


def test_materialized_context_removes_only_its_own_dir(spark):
    retained_df = scratch.materialize(spark.range(5))
    with pytest.raises(KeyError), scratch.materialized(retained_df) as temp_df:
        temp_dir = get_table_dir(temp_df)
        raise KeyError
    assert not temp_dir.exists() and retained_df.count() == 5


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = scratch.IterationState()
    first_df = state.advance(spark.range(5))
    first_dir = get_table_dir(first_df)
    second_df = state.advance(first_df.filter("id > 1"))
    assert not first_dir.exists() and second_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
