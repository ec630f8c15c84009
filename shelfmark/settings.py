"""Size thresholds, each of which can be overridden in the session's configuration.

A threshold only chooses between two plans with the same result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Minimum row count for a key to be treated as hot.
HOT_KEY_ROWS = Threshold("spark.shelfmark.hotKeyRows", 50_000)

# Target row count for a task that sorts or groups all its rows in memory.
TASK_ROWS = Threshold("spark.shelfmark.taskRows", 250_000)

# Maximum number of periods per key that a join compares individually.
PERIODS_PER_KEY = Threshold("spark.shelfmark.periodsPerKey", 128)

# Maximum number of distributors to pivot into columns. Must be at least 2.
SLOT_COLUMNS = Threshold("spark.shelfmark.slotColumns", 32)

# Maximum size of a feed file read by a single task.
WHOLE_FILE_BYTES = Threshold("spark.shelfmark.wholeFileBytes", 32 * 1024 * 1024)

# Maximum size of a broadcast table, measured by the total length of its values.
BROADCAST_BYTES = Threshold("spark.shelfmark.broadcastBytes", 64 * 1024 * 1024)
