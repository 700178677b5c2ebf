"""The whole batch run: Bronze, Silver, anomalies, Gold, validation and reports, cost model, sample score."""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import normalized_text
from carelake.models import forest, scoring
from carelake.operators import cleanse
from carelake.operators.anomaly import zscore_anomalies
from carelake.plans import layers
from carelake.plans import tables as TB
from carelake.plans.models import refresh_cost_model
from carelake.plans.quality import QualityGateError
from carelake.operators import quality as Q
from carelake.presets import GOLD_RULES, SILVER_RULES
from carelake.session import scratch_path
from carelake.sources import files, lineage_log, reports

log = logging.getLogger(__name__)

# The sample request scored at the end of a run.
SAMPLE_REQUEST = {"request_id": 1, "age": 45, "gender": "F", "department": "CARDIOLOGY", "diagnosis_code": "I10"}


@dataclass
class Workspace:
    """Folders of one deployment: the layers, reports, lineage log and model."""

    bronze: str
    silver: str
    gold: str
    reports: str
    lineage: str
    model: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """New folders under the session's checkpoint root."""
        return cls(*[scratch_path(spark, n) for n in ("bronze", "silver", "gold", "reports", "lineage", "model")])


def run_medallion(spark: SparkSession, landed: DataFrame | tuple[str, DataFrame], ws: Workspace,
                  clock: dt.datetime | None = None, bronze_since: dt.datetime | None = None,
                  fail_on_error: bool = False) -> DataFrame:
    """Run the stages in order and return one row per stage reached: ``step, stage, success, rows``.

    ``landed`` is either a table of landed lines or a landing folder with the manifest of its newly
    arrived files (see ``layers.ingest_landed_files``).

    A stage that raises ends the run (it appears with ``success`` false); the validations report
    their verdict without stopping the run. A lineage step is recorded after each layer.

    Runs against an existing workspace are incremental: the landed rows are appended to its Bronze
    and upserted into its Silver. With ``bronze_since`` the Silver stage reads only the Bronze
    loads at or after that time (its date folders are pruned); without it, all of Bronze.
    Stage 1 counts the rows appended by this run. With ``fail_on_error`` a validation whose rules
    fail raises after its report is stored, which marks the stage failed and ends the run.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    results: list[tuple[int, str, bool, int | None]] = []
    state: dict = {}

    def bronze():
        if isinstance(landed, tuple):
            return layers.ingest_landed_files(spark, *landed, ws.bronze, ws.lineage, clock=clock)[0].count()
        appended = layers.ingest_landed_rows(landed, ws.bronze)
        lineage_log.record_step(spark, ws.lineage, "lake://landing/admissions", layers.BRONZE_NAME, "ingestion",
                                "Landed csv and json files appended to bronze", clock)
        return appended.count()

    def silver():
        bronze_rows = layers.read_bronze(spark, ws.bronze, since=bronze_since)
        state["silver"] = layers.refine_into_silver(spark, bronze_rows, ws.silver, ws.lineage, clock)
        return state["silver"].count()

    def anomalies():
        return zscore_anomalies(state["silver"], "cost").filter(F.col("cost_is_anomaly")).count()

    def gold():
        state["gold"] = layers.refresh_gold(state["silver"], ws.gold, clock, ws.lineage)
        return state["gold"].count()

    def validate(layer: str, table: DataFrame, rules) -> tuple[int, bool]:
        outcome = Q.evaluate_suite(table, rules)
        reports.save_reports(outcome.report_frame(spark, layer, clock), ws.reports)
        lineage_log.record_step(spark, ws.lineage, f"lake://{layer}/admissions", "lake://quality/reports",
                                "validation", f"{layer} expectations", clock)
        if fail_on_error and not outcome.success:
            raise QualityGateError(f"{layer} validation failed {outcome.failed_rules()} rule(s)")
        return outcome.failed_rules(), outcome.success

    def silver_validation():
        return validate("silver", state["silver"], SILVER_RULES)

    def gold_validation():
        return validate("gold", state["gold"], GOLD_RULES)

    def cost_model():
        return refresh_cost_model(state["silver"], ws.model, lineage_path=ws.lineage, clock=clock).first().n_train

    def sample_score():
        request = spark.createDataFrame([SAMPLE_REQUEST], "request_id long, age int, gender string, "
                                        "department string, diagnosis_code string")
        scored = scoring.score_cost(forest.load_model(ws.model), request).collect()
        if any(r.predicted_cost is None for r in scored):
            raise ValueError("the saved cost model gives no price for the sample request")
        return len(scored)

    stages = [("bronze", bronze), ("silver", silver), ("anomalies", anomalies), ("gold", gold),
              ("silver_validation", silver_validation), ("gold_validation", gold_validation),
              ("cost_model", cost_model), ("scoring", sample_score)]
    for step, (name, fn) in enumerate(stages, 1):
        started = time.perf_counter()
        try:
            out = fn()
        except Exception:
            log.exception("stage %s failed", name)
            results.append((step, name, False, None))
            break
        log.info("stage %s finished in %.2f s", name, time.perf_counter() - started)
        if isinstance(out, tuple):
            results.append((step, name, bool(out[1]), int(out[0])))
        else:
            results.append((step, name, True, int(out)))
    return spark.createDataFrame(results, "step int, stage string, success boolean, rows bigint")


def account_files(manifest: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """What became of every landed file's rows, refused files included.

    ``manifest`` is the ingest's list of files, with the number of records sent in each (``landed_rows``).
    Silver holds file names normalized; the arrival time tells apart files whose names differ only in that.
    A row is superseded when a later or equal row of the same patient took its place.
    """
    stored = bronze.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("bronze_rows"), F.count_if(F.col("patient_id").isNull()).alias("no_key_rows"))
    live = silver.groupBy(F.col("source_file").alias("name"), F.col("ingestion_timestamp").alias("loaded_at")).agg(
        F.count("*").alias("silver_rows"))
    out = (manifest.withColumn("name", normalized_text("file_name")).join(stored, "file_name", "left")
           .join(live, ["name", "loaded_at"], "left").fillna(0, ["bronze_rows", "no_key_rows", "silver_rows"]))
    return out.select(
        F.col("file_name").alias("source_file"), "source_system", cleanse.accepted_file("file_name").alias("accepted"),
        "landed_rows", "bronze_rows", "no_key_rows", "silver_rows",
        (F.col("bronze_rows") - F.col("no_key_rows") - F.col("silver_rows")).alias("superseded_rows"))


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over the landed admissions, in fresh folders."""
    return run_medallion(spark, TB.landed_rows(spark, tables_dir), Workspace.fresh(spark))


def medallion_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run again after newer files have landed: the stages of the second run.

    The first run brings the loads before the cutoff, the second one only those since. ``total_rows``
    counts all of Bronze, Silver and Gold after their stages; Silver's ``rows`` are the patients upserted.
    """
    landed, cutoff = TB.landed_rows(spark, tables_dir), layers.INCREMENTAL_CUTOFF
    ws = Workspace.fresh(spark)
    run_medallion(spark, landed.filter(F.col("loaded_at") < F.lit(cutoff)), ws)
    steps = run_medallion(spark, landed.filter(F.col("loaded_at") >= F.lit(cutoff)), ws, bronze_since=cutoff)
    folders = {"bronze": ws.bronze, "silver": ws.silver, "gold": ws.gold}
    out = []
    for step, stage, success, rows in steps.orderBy("step").collect():  # eight at most
        if success and stage == "silver":
            rows = cleanse.refine(layers.read_bronze(spark, ws.bronze, since=cutoff)).count()
        total = files.read_table(spark, folders[stage]).count() if success and stage in folders else None
        out.append((step, stage, success, rows, total))
    return spark.createDataFrame(out, "step int, stage string, success boolean, rows bigint, total_rows bigint")
