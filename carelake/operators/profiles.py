"""Small mergeable summaries per load date, from which any range of dates is profiled without its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import is_number, normalized_text

#: Size of the sketches: 2**14 registers count distinct values within about 2%, 800 values give ranks within about 0.5%.
REGISTERS, RANKS = 14, 800


def summarize_dates(bronze: DataFrame) -> DataFrame:
    """One row per ingestion_date: its rows, and sketches of its patients and of its costs (NULL and NaN left out)."""
    cost = F.when(is_number("cost"), F.col("cost"))
    return bronze.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"), F.count(cost).alias("priced"), F.hll_sketch_agg(normalized_text("patient_id"), F.lit(REGISTERS)).alias("patients"),
        F.kll_sketch_agg_double(cost, F.lit(RANKS)).alias("costs"))


def profile_ranges(summaries: DataFrame, period: str = "period") -> DataFrame:
    """Rows, distinct patients and quartiles of cost per ``period``, from the summaries of its dates alone."""
    merged = summaries.groupBy(period).agg(
        F.min("ingestion_date").alias("from_date"), F.max("ingestion_date").alias("to_date"), F.sum("row_count").alias("row_count"), F.sum("priced").alias("priced"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"), F.kll_merge_agg_double(F.when(F.col("priced") > 0, F.col("costs"))).alias("costs"))
    quartile = lambda p: F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("costs", F.lit(p)))
    return merged.select(period, "from_date", "to_date", "row_count", "patients", quartile(0.25).alias("cost_q1"), quartile(0.5).alias("cost_median"), quartile(0.75).alias("cost_q3"))
