"""Cluster sizing helper."""

from regiomart.session import MIB, cluster_conf


def test_partitions_follow_input_size():
    conf = cluster_conf(100 * 1024 ** 4, executor_cores=4, executors=1000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts % 4000 == 0 and parts * 256 * MIB >= 100 * 1024 ** 4
    small = cluster_conf(10 * MIB, executor_cores=4, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
