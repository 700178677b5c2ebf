"""Healthcare presets: the admissions schemas, column roles and rule constants.

The operators take column names and thresholds as arguments; these are the values the
admissions jobs pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw admission line as landed by a source system (declared schema for CSV and JSON files).
RAW_ADMISSION_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("blood_pressure", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("readmitted", T.IntegerType()),
])
RAW_COLUMNS = [f.name for f in RAW_ADMISSION_SCHEMA.fields]

# The three audit columns every Bronze row carries.
AUDIT_COLUMNS = ["ingestion_timestamp", "source_system", "ingestion_date"]
BRONZE_SCHEMA = T.StructType(RAW_ADMISSION_SCHEMA.fields + [
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
SILVER_SCHEMA = BRONZE_SCHEMA
SILVER_COLUMNS = BRONZE_COLUMNS

GOLD_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
    T.StructField("patient_count", T.LongType()),
    T.StructField("avg_age", T.DoubleType()),
    T.StructField("total_billing", T.DoubleType()),
    T.StructField("avg_billing", T.DoubleType()),
    T.StructField("latest_admission", T.DateType()),
    T.StructField("earliest_admission", T.DateType()),
    T.StructField("report_generation_time", T.TimestampType()),
])
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

KEY = "patient_id"
GROUP_COLUMNS = ["department", "gender", "diagnosis_code"]
# Tie-break order for "latest row per patient": load time, then record number, then file name.
LATEST_ORDER = ["ingestion_timestamp", "record_id", "source_file"]

# File extensions the Bronze ingest accepts (compared case-insensitively).
ACCEPTED_EXTENSIONS = ("csv", "json")

# Allowed category values of the Silver validation rules.
GENDERS = ["M", "F", "O"]
DIAGNOSIS_CODES = ["I10", "E11.9", "F32.9", "M54.5", "J06.9", "Z00.00"]

# Silver rules, in report order: (column, rule, argument).
SILVER_RULES = [
    ("patient_id", "not_null", None),
    ("admission_date", "not_null", None),
    ("age", "between", (0, 120)),
    ("cost", "between", (0, 1_000_000)),
    ("gender", "in_set", GENDERS),
    ("diagnosis_code", "in_set", DIAGNOSIS_CODES),
]
# Gold rules, in report order.
GOLD_RULES = [
    ("patient_count", "between", (1, 10_000)),
    ("total_billing", "between", (0, 100_000_000)),
]

ZSCORE_THRESHOLD = 3.0
DRIFT_WINDOW_ROWS = 7
DRIFT_SIGMAS = 2.0
FRESHNESS_HOURS = 24.0

# Readmission fallback rule: age over 65 or cost over 15,000.
READMISSION_AGE = 65
READMISSION_COST = 15_000.0
# Risk bands: Low below 0.3, Moderate below 0.6, High from 0.6.
RISK_BANDS = [(0.3, "Low"), (0.6, "Moderate")]
RISK_TOP_BAND = "High"

SPLIT_SEED = 42
TEST_PERCENT = 20
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 42
COST_FEATURES = ["age", "gender", "department", "diagnosis_code"]
READMISSION_FEATURES = ["age", "gender", "department", "cost"]

REDACTED = "[REDACTED]"
PII_REDACT_COLUMNS = ["name", "blood_pressure", "ssn"]

# Message bus: the seven JSON fields of an admission message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("diagnosis_code", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
RAW_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])
DECODED_COLUMNS = ["msg_offset"] + [f.name for f in MESSAGE_SCHEMA.fields] + ["ingestion_timestamp"]
STREAM_BRONZE_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())] + MESSAGE_SCHEMA.fields + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ])
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"

LINEAGE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
])

QUALITY_REPORT_SCHEMA = T.StructType([
    T.StructField("report_time", T.TimestampType()),
    T.StructField("layer", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])
