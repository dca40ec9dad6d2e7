"""Size thresholds for choosing between a small-input plan and one that scales to any input size.

Each threshold is a Spark setting, so it can be tuned with ``--conf``. Exceeding one changes how a
result is computed and never drops input rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting and its default."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum measured size of a table that is broadcast.
BROADCAST_BYTES = Limit("spark.forumscope.broadcastBytes", 64 << 20)

# Maximum number of stop words or terms inlined in a query plan; longer lists are joined.
LIST_ROWS = Limit("spark.forumscope.listRows", 10_000)

# Maximum rows per key collected into one array; larger groups are split into chunks.
GROUP_ROWS = Limit("spark.forumscope.groupRows", 256)

# Maximum edges of one graph node processed by one task; higher-degree nodes are salted.
NODE_LINKS = Limit("spark.forumscope.nodeLinks", 200_000)

# Maximum rows per task when grouping by a nearly unique key; larger inputs use more tasks.
TASK_ROWS = Limit("spark.forumscope.taskRows", 500_000)

# Maximum size of the embedding model on each executor. Larger models are rejected, never truncated.
MODEL_BYTES = Limit("spark.forumscope.modelBytes", 2 << 30)

# Target number of vectors per cell of the nearest-neighbour index.
CELL_ROWS = Limit("spark.forumscope.cellRows", 512)
