"""Messages that a sender sent again, paired with their originals as they stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.presets import WATERMARK_DELAY


def resent_pairs(messages: DataFrame, within_s: int = 60, delay: str = WATERMARK_DELAY) -> DataFrame:
    """original_offset, copy_offset and seconds_between of every two messages of equal bytes, the second at most ``within_s`` later.

    ``messages`` is a stream with msg_offset, msg_value and broker_ts. It is joined with itself by value and time, each side behind a watermark, so
    that a message is forgotten once none that may still come can be its copy.
    """
    side = lambda name: messages.select(F.col("msg_offset").alias(f"{name}_offset"), F.col("msg_value").alias(f"{name}_value"),
                                        F.col("broker_ts").alias(f"{name}_ts")).withWatermark(f"{name}_ts", delay)
    pair = ((F.col("original_value") == F.col("copy_value")) & (F.col("copy_offset") > F.col("original_offset"))
            & (F.col("copy_ts") >= F.col("original_ts")) & (F.col("copy_ts") <= F.col("original_ts") + F.expr(f"INTERVAL {within_s} SECONDS")))
    between = (F.unix_micros("copy_ts") - F.unix_micros("original_ts")) / 1e6
    return side("original").join(side("copy"), pair).select("original_offset", "copy_offset", between.alias("seconds_between"))
