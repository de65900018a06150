from unittest.mock import Mock

import pytest

from wordprior.errors import WordpriorError
from wordprior.runtime import materialize, get_checkpoint_dir


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_checkpoint_dir_is_read_from_session_config():
    spark = create_mock_session("yarn", "hdfs:///checkpoints")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(WordpriorError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_mock_session(master, None))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
