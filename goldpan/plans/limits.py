"""Size thresholds at which jobs switch query plans. They affect speed and memory, not exact results or seeded fits."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of bytes to collect or broadcast at once.
MAX_BROADCAST_BYTES = IntSetting("spark.goldpan.broadcastBytes", 64 << 20)

# Target maximum rows per task. A key with more rows is treated as a hot key and split across tasks.
MAX_TASK_ROWS = IntSetting("spark.goldpan.taskRows", 2_000_000)

# Maximum members of a group (a user's items, an item's users, a basket) to process as one chunk. Larger baskets are
# not expanded into item pairs unless the output itself contains those pairs.
MAX_GROUP_MEMBERS = IntSetting("spark.goldpan.groupMembers", 1024)

# The large-group threshold for ratings. It is higher because their pairs are summed without being materialized as rows.
MAX_LARGE_GROUP_MEMBERS = IntSetting("spark.goldpan.crowdMembers", 32_768)
