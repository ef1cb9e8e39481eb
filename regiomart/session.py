"""Spark settings for running the jobs on a large cluster.

The jobs set nothing themselves; these are the settings a data team would put
in the cluster defaults or the session builder. ``cluster_conf`` sizes the
shuffle from the input volume so each shuffle partition holds about
``target_partition_bytes`` before adaptive execution coalesces small ones.
"""

from __future__ import annotations

MIB = 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Recommended settings for an input of ``input_bytes`` on the given cluster."""
    slots = max(1, executor_cores * executors)
    by_size = -(-input_bytes // target_partition_bytes)
    # At least two waves of tasks over all slots, rounded up to whole waves.
    partitions = max(2 * slots, -(-by_size // slots) * slots)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        # Broadcast only sides measured at runtime under this size.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        # Rankings, reports and models checkpoint small intermediate tables;
        # let Spark remove those files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
