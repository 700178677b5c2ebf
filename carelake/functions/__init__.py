"""Column expressions shared by the operators. All are built-in Spark expressions (codegen, no UDFs)."""

from carelake.functions.columns import (
    age_band,
    clock_literal,
    file_extension,
    hash_bucket,
    hours_between,
    is_number,
    normalized_text,
    sha256_hex,
    utc_date,
    utc_text,
)

__all__ = [
    "age_band", "clock_literal", "file_extension", "hash_bucket", "hours_between", "is_number",
    "normalized_text", "sha256_hex", "utc_date", "utc_text",
]
