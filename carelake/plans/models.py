"""Model jobs: features, split, training, metrics, model refresh and scoring over the admissions tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.models import explain, features, forest, metrics, outcomes, scoring
from carelake.operators.anomaly import mix_drift
from carelake.operators.governance import add_age_band
from carelake.operators.cleanse import refine
from carelake.plans import admissions
from carelake.plans import tables as TB
from carelake.plans.layers import BRONZE_NAME, SILVER_NAME
from carelake.presets import COST_FEATURES, FOREST_TREES, KEY
from carelake.session import cut_lineage, scratch_path
from carelake.sources import files, lineage_log

COST_MODEL_NAME = "lake://models/cost_predictor"
READMISSION_MODEL_NAME = "lake://models/readmission_predictor"
OUTCOME_MODEL_NAME = "lake://models/outcome_predictor"
CLASSIFIER_TYPE = "random_forest_classifier"
# The ends of the quarters (UTC) after which the cost model is trained anew.
QUARTER_ENDS = [dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)]
VERSION_SCHEMA = "version int, trained_until timestamp, n_train bigint, n_test bigint, rmse double, num_trees int, features string, folder string"


def record_metrics(spark: SparkSession, path: str, model: str, values: dict) -> None:
    """Append one metrics record (model name and a JSON object of metrics and parameters)."""
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("metrics", T.StringType())])
    spark.createDataFrame([(model, json.dumps(values, sort_keys=True))], schema).coalesce(1) \
        .write.mode("append").json(path)


def _stored(fitted: forest.Fitted, result: DataFrame) -> DataFrame:
    """``result`` written to the checkpoint folder, so that the rows cached for the model can go."""
    out = cut_lineage(result)
    fitted.release()
    return out


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index table of Silver gender, department and diagnosis_code (falling frequency, ties by value)."""
    return features.category_frequencies(TB.silver(spark, tables_dir), ["gender", "department", "diagnosis_code"])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-model feature array per Silver row with an age: [age, gender, department, diagnosis indexes]."""
    return features.assemble_features(TB.silver(spark, tables_dir), ["age"],
                                      ["gender", "department", "diagnosis_code"])


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of Silver patients (hash of seed 42 and the id)."""
    return TB.silver(spark, tables_dir).select(KEY, features.split_label(KEY).alias("split"))


def train_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 20-tree cost forest; its predictions on the held-out rows."""
    fitted = forest.fit_cost_model(TB.silver(spark, tables_dir))
    return _stored(fitted, fitted.test_predictions().select(KEY, "cost", "prediction"))


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of the cost forest with its number of trees."""
    fitted = forest.fit_cost_model(TB.silver(spark, tables_dir))
    return _stored(fitted, metrics.rmse(fitted.test_predictions()).withColumn("num_trees", F.lit(FOREST_TREES)))


def readmission_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission label per Silver row: recorded, else the age/cost rule."""
    labelled = forest.readmission_label(TB.silver(spark, tables_dir))
    return labelled.select(KEY, "age", "cost", "readmitted", "label_source")


def train_readmission_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the readmission forest; the held-out rows with their label and probability of readmission."""
    fitted = forest.fit_readmission_model(TB.silver(spark, tables_dir))
    preds = fitted.test_predictions()
    return _stored(fitted, preds.select(KEY, "readmitted", forest.positive_probability(preds).alias("probability")))


def classification_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hold-out AUC of the readmission forest with the model type."""
    fitted = forest.fit_readmission_model(TB.silver(spark, tables_dir))
    preds = fitted.test_predictions()
    scored = preds.select("readmitted", forest.positive_probability(preds).alias("probability"))
    return _stored(fitted, metrics.auc(scored).withColumn("model_type", F.lit(CLASSIFIER_TYPE)))


def refresh_cost_model(silver_rows: DataFrame, model_path: str, metrics_path: str | None = None,
                       lineage_path: str | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Retrain the cost forest, evaluate it on held-out rows, save it over the old one, record the metrics."""
    spark = silver_rows.sparkSession
    fitted = forest.fit_cost_model(silver_rows)
    m = metrics.rmse(fitted.test_predictions()).first()
    n_train = fitted.train.count()
    forest.save_model(fitted.model, model_path)
    fitted.release()
    values = {"rmse": m.rmse, "n_train": n_train, "n_test": m.n, "num_trees": FOREST_TREES,
              "features": ",".join(COST_FEATURES)}
    if metrics_path:
        record_metrics(spark, metrics_path, COST_MODEL_NAME, values)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, COST_MODEL_NAME, "training",
                                f"Random forest cost model, rmse {m.rmse:.2f}", clock)
    schema = "rmse double, n_train bigint, n_test bigint, num_trees int, features string"
    return spark.createDataFrame([(m.rmse, n_train, m.n, FOREST_TREES, values["features"])], schema)


def refresh_readmission_model(silver_rows: DataFrame, model_path: str, metrics_path: str | None = None,
                              lineage_path: str | None = None) -> DataFrame:
    """Label Silver, retrain the readmission forest, evaluate its AUC, save it and record the metric."""
    spark = silver_rows.sparkSession
    fitted = forest.fit_readmission_model(silver_rows)
    preds = fitted.test_predictions()
    a = metrics.auc(preds.select("readmitted", forest.positive_probability(preds).alias("probability"))).first()
    n_train = fitted.train.count()
    forest.save_model(fitted.model, model_path)
    fitted.release()
    values = {"auc": a.auc, "n_train": n_train, "n_test": a.positives + a.negatives, "model_type": CLASSIFIER_TYPE}
    if metrics_path:
        record_metrics(spark, metrics_path, READMISSION_MODEL_NAME, values)
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, SILVER_NAME, READMISSION_MODEL_NAME, "training",
                                "Random forest readmission model")
    schema = "auc double, n_train bigint, n_test bigint, model_type string"
    return spark.createDataFrame([(a.auc, n_train, a.positives + a.negatives, CLASSIFIER_TYPE)], schema)


def cost_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain, evaluate, save and record the cost model over Silver."""
    return refresh_cost_model(TB.silver(spark, tables_dir), scratch_path(spark, "cost_model"),
                              scratch_path(spark, "model_metrics"), scratch_path(spark, "lineage"))


def readmission_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain, evaluate, save and record the readmission model over Silver."""
    return refresh_readmission_model(TB.silver(spark, tables_dir), scratch_path(spark, "readmission_model"),
                                     scratch_path(spark, "model_metrics"))


def _saved_cost_model(silver_rows: DataFrame) -> str:
    path = scratch_path(silver_rows.sparkSession, "cost_model")
    refresh_cost_model(silver_rows, path)
    return path


def _saved_readmission_model(silver_rows: DataFrame) -> str:
    path = scratch_path(silver_rows.sparkSession, "readmission_model")
    refresh_readmission_model(silver_rows, path)
    return path


def score_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted cost of every scoring request with the saved cost model."""
    model = forest.load_model(_saved_cost_model(TB.silver(spark, tables_dir)))
    return scoring.score_cost(model, TB.table(spark, tables_dir, "score_requests"))


def explain_cost_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature adds to or takes from the predicted cost of every scoring request."""
    path = _saved_cost_model(TB.silver(spark, tables_dir))
    return explain.explain_cost(forest.load_model(path), explain.saved_nodes(spark, path), TB.table(spark, tables_dir, "score_requests"))


def score_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission risk and band of every scoring request with the saved readmission model."""
    model = forest.load_model(_saved_readmission_model(TB.silver(spark, tables_dir)))
    return scoring.score_readmission(model, TB.table(spark, tables_dir, "score_requests"))


def score_batch(requests: DataFrame, cost_model_path: str, readmission_model_path: str, out_path: str) -> DataFrame:
    """Score pending requests with both saved models (each loaded once) and write the results table."""
    spark = requests.sparkSession
    cost_model = forest.load_model(cost_model_path)
    risk_model = forest.load_model(readmission_model_path)
    inputs = requests.select("request_id", "age", "gender", "department", "diagnosis_code", "cost")
    priced = scoring.with_cost_prediction(cost_model, inputs)
    both = scoring.with_readmission_risk(risk_model, priced).select(
        "request_id", "predicted_cost", "readmission_risk", "status")
    files.overwrite_table(both, out_path)
    return files.read_table(spark, out_path, columns=["request_id", "predicted_cost", "readmission_risk", "status"])


def batch_cost_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save both models, then score all requests in one batch into a results table."""
    silver = TB.silver(spark, tables_dir).select(KEY, "age", *forest.COST_CATEGORIES, "cost", "readmitted").persist()
    cost_model, readmission_model = _saved_cost_model(silver), _saved_readmission_model(silver)
    silver.unpersist()
    return score_batch(TB.table(spark, tables_dir, "score_requests"), cost_model, readmission_model, scratch_path(spark, "scores"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted cost model over an older one, load it back and compare predictions per request."""
    silver = TB.silver(spark, tables_dir)
    path = scratch_path(spark, "cost_model")
    older, fitted = forest.fit_cost_model(silver, num_trees=3, seed=7), forest.fit_cost_model(silver)
    for model in (older, fitted):
        forest.save_model(model.model, path)
        model.release()
    loaded = forest.load_model(path)
    requests = TB.table(spark, tables_dir, "score_requests").select(
        "request_id", "age", "gender", "department", "diagnosis_code")
    before = scoring.with_cost_prediction(fitted.model, requests, "prediction_before", digits=None)
    both = scoring.with_cost_prediction(loaded, before, "prediction_after", digits=None)
    return both.select("request_id", "prediction_before", "prediction_after")


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the scoring requests have moved away from the patients in Silver, per model input."""
    requests = scoring.prepare_requests(TB.table(spark, tables_dir, "score_requests"))
    return mix_drift(add_age_band(requests), add_age_band(TB.silver(spark, tables_dir)),
                     ["age_range", "gender", "department", "diagnosis_code"])


def train_versions(bronze: DataFrame, model_path: str, versions_path: str, moments: list[dt.datetime]) -> DataFrame:
    """Train the cost model on what Bronze held at each of ``moments``, in order; all versions with their metrics.

    Every version is saved beside the earlier ones and recorded with its parameters, its folder and its error on the same
    rows: those of patients whom no version learned from, as they are in today's Silver. A moment without training rows gives no version.
    """
    spark = bronze.sparkSession
    inputs = [KEY, "age", *forest.COST_CATEGORIES, "cost"]
    test = features.hash_split(forest.model_rows(refine(bronze)).select(inputs), KEY)[1].persist()
    for number, until in enumerate(moments, 1):
        silver = refine(bronze.filter(F.col("ingestion_timestamp") < F.lit(until).cast("timestamp"))).select(inputs).persist()
        n_train = features.hash_split(forest.model_rows(silver), KEY)[0].count()
        if n_train:
            fitted = forest.fit_cost_model(silver)
            m = metrics.rmse(fitted.model.transform(test)).first()
            folder = forest.save_model(fitted.model, model_path)
            fitted.release()
            spark.createDataFrame([(number, until, n_train, m.n, m.rmse, FOREST_TREES, ",".join(COST_FEATURES), folder)], VERSION_SCHEMA) \
                .coalesce(1).write.mode("append").parquet(versions_path)
        silver.unpersist()
    test.unpersist()
    return read_versions(spark, versions_path)


def read_versions(spark: SparkSession, versions_path: str) -> DataFrame:
    """All recorded model versions; ``serving`` marks the one with the least error, of equals the newest."""
    recorded = files.table_exists(spark, versions_path)
    versions = spark.read.schema(VERSION_SCHEMA).parquet(versions_path) if recorded else spark.createDataFrame([], VERSION_SCHEMA)
    best = versions.agg(F.max_by("version", F.struct(-F.col("rmse"), "version"))).scalar()
    return versions.withColumn("serving", F.coalesce(F.col("version") == best, F.lit(False)))


def load_serving(spark: SparkSession, versions_path: str) -> PipelineModel:
    """The model version that serves, for scoring."""
    return forest.load_model(read_versions(spark, versions_path).filter("serving").first().folder)


def cost_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost model trained after every quarter, each version with its error on the same held-out rows."""
    versions = train_versions(TB.bronze(spark, tables_dir), scratch_path(spark, "cost_model"), scratch_path(spark, "model_versions"), QUARTER_ENDS)
    return versions.select("version", "trained_until", "n_train", "n_test", "rmse", "serving")


def refresh_outcome_model(bronze: DataFrame, model_path: str, metrics_path: str, report_path: str, lineage_path: str | None = None) -> DataFrame:
    """Train and save the calibrated model of true readmissions; the held-out admissions with their risk.

    Records the area under the ROC curve, and per risk band how the mean risk compares with the share who came back.
    """
    spark = bronze.sparkSession
    train, test = features.hash_split(cut_lineage(outcomes.outcome_features(admissions.admissions_with_outcome(bronze))), KEY)
    forest.save_model(outcomes.fit_outcome_model(train), model_path)
    rated = cut_lineage(outcomes.rate_outcomes(forest.load_model(model_path), test).select("record_id", outcomes.LABEL, "raw_risk", "risk", "status"))
    files.overwrite_table(outcomes.reliability(rated), report_path)
    a = metrics.auc(rated, outcomes.LABEL, "risk").first()
    record_metrics(spark, metrics_path, OUTCOME_MODEL_NAME, {"auc": a.auc, "n_train": train.count(), "n_test": a.positives + a.negatives})
    if lineage_path:
        lineage_log.record_step(spark, lineage_path, BRONZE_NAME, OUTCOME_MODEL_NAME, "training", "Calibrated risk of true readmissions")
    return rated.drop("raw_risk")


def readmission_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of a true 30-day readmission for every held-out admission."""
    return refresh_outcome_model(TB.bronze(spark, tables_dir), scratch_path(spark, "outcome_model"), scratch_path(spark, "model_metrics"),
                                 scratch_path(spark, "reliability"), scratch_path(spark, "lineage"))
