"""Session settings for running the jobs at scale.

``scale_conf`` derives shuffle sizing from the input volume and turns on the
adaptive-execution features the jobs rely on: runtime broadcast of small join
sides, coalescing of small shuffle partitions, splitting of skewed join
partitions, and a RocksDB state store for the streaming jobs, whose state (seen
event ids, per-application aggregation buffers) outgrows executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes of input per shuffle partition before compression effects.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` cores.

    Shuffle partitions are at least the core count and enough to keep each
    partition near ``target_partition_bytes``; adaptive execution then merges
    partitions that turn out small. The sequencing operator also uses this
    count as its piece count and its hot-key bound."""
    partitions = max(cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int, cores: int) -> dict[str, str]:
    """Apply ``scale_conf`` to a running session (runtime-settable keys only)
    and return what was set."""
    conf = scale_conf(input_bytes, cores)
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
