"""Probabilistic linkage of admissions without a patient id to the patients known from others."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import normalized_text
from carelake.presets import KEY
from carelake.session import scratch_path

#: Fields that may tell apart patients of one name.
EVIDENCE = ["gender", "department", "diagnosis_code", "source_system"]


def plain_name(name: str | Column) -> Column:
    """A name without typing noise: no notes in brackets, 'Last, First' turned round, single spaces."""
    text = F.regexp_replace(normalized_text(name), r"\([^)]*\)?", " ")
    text = F.regexp_replace(text, r"^([^,]*),([^,]*)$", "$2 $1")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def fit_persistence(counts: list[tuple[str, float, float, int]], rounds: int = 100) -> dict[str, float]:
    """For each field the share of its values that follow the patient; the others are drawn from all patients.

    ``counts`` holds (field, share of the patient's other rows with the row's value, share of all rows with it, rows).
    Expectation maximisation: each row's value is credited to the patient as far as that explains it, then the shares are set anew.
    """
    found = {}
    for field in {c[0] for c in counts}:
        mine, share = [c[1:] for c in counts if c[0] == field], 0.5
        for _ in range(rounds):
            share = sum(n * share * own / (share * own + (1 - share) * every) for own, every, n in mine) / sum(n for *_, n in mine)
        found[field] = min(share, 0.999)
    return found


def learn_persistence(known: DataFrame, evidence: Sequence[str] = EVIDENCE) -> dict[str, float]:
    """``fit_persistence`` over all patients with several rows; ``known`` has a row per patient and values, with ``n``."""
    total = known.agg(F.sum("n")).scalar()
    rows = known.withColumn("of_patient", F.sum("n").over(Window.partitionBy(KEY))).filter("of_patient > 1")
    found = []
    for field in evidence:
        same = F.sum("n").over(Window.partitionBy(KEY, field))
        every = known.groupBy(F.col(field).alias("value")).agg((F.sum("n") / total).alias("every"))
        own = rows.select(field, "n", ((same - 1) / (F.col("of_patient") - 1)).alias("own"))
        # Rounded, so that few rows remain whatever the number of patients.
        found.append(own.join(every, F.col(field).eqNullSafe(F.col("value"))).groupBy(
            F.lit(field).alias("field"), F.round("own", 2).alias("own"), F.exp(F.round(F.log("every"), 1)).alias("every")).agg(F.sum("n").alias("n")))
    union = found[0]
    for f in found[1:]:
        union = union.union(f)
    return fit_persistence([tuple(r) for r in union.collect()])


def marked(field: str) -> Column:
    """A field's value as a text that is never NULL, and equal only for equal values."""
    return F.coalesce(F.concat(F.lit("="), F.col(field)), F.lit("")).alias(field)


def profiles(values: DataFrame, weight: dict[str, float], evidence: Sequence[str]) -> DataFrame:
    """Patients by plain name; those of one name whose admissions are ``alike`` in number and fields are one row, with the greatest id.

    ``of_<field>`` maps each value that the patient had to the logarithm of how much likelier it makes them.
    """
    total = values.agg(F.sum("n")).scalar()
    rows = values.select(KEY, "plain_name", "n", *[marked(f) for f in evidence])
    for f in evidence:
        rows = rows.join(values.groupBy(marked(f)).agg((F.sum("n") / total).alias(f"every_{f}")), f)
    rows = rows.groupBy(KEY, "plain_name").agg(F.sort_array(F.collect_list(F.struct(*evidence, *[f"every_{f}" for f in evidence], "n"))).alias("own"), F.sum("n").alias("n"))
    rows = rows.groupBy("plain_name", "n", "own").agg(F.count("*").alias("alike"), F.max(KEY).alias(KEY))

    def likelihoods(field: str) -> Column:
        follows = weight.get(field, 0.0)
        same = lambda v: F.aggregate("own", F.lit(0).cast("long"), lambda n, x: n + F.when(x[field] == v[field], x["n"]).otherwise(0))
        held = F.array_distinct(F.transform("own", lambda x: F.struct(x[field].alias(field), x[f"every_{field}"].alias("every"))))
        return F.map_from_entries(F.transform(held, lambda v: F.struct(v[field], F.log(follows * same(v) / F.col("n") / v["every"] + 1 - follows))))

    rows = rows.withColumns({f"of_{f}": likelihoods(f) for f in evidence})
    return rows.drop("own")


def likeliest_patients(known: DataFrame, unknown: DataFrame, evidence: Sequence[str] = EVIDENCE) -> DataFrame:
    """``unknown`` with the likeliest ``patient_id`` of the same plain name, and the ``probability`` that it is right.

    ``known`` are admissions with an id. A patient is likelier the more admissions they have and the better the fields agree with
    these; how much a field counts is learned from patients with several admissions. The patients seen once tell how
    often the next admission is by someone not seen yet (Good and Turing's estimate), which takes its part of the probability. Admissions
    alike in name and fields are judged once. Both columns are NULL if nobody has the name.
    """
    name = plain_name("name").alias("plain_name")
    values = known.select(KEY, name, *evidence).groupBy(KEY, "plain_name", *evidence).agg(F.count("*").alias("n"))
    path = scratch_path(known.sparkSession, "linkage-values")  # stored, as all that follows reads them again
    values.write.parquet(path)
    values = known.sparkSession.read.parquet(path)
    weight = learn_persistence(values.groupBy(KEY, *evidence).agg(F.sum("n").alias("n")), evidence)
    # How many admissions a patient seen n times really stands for.
    seen = {r.n: r.patients for r in values.groupBy(KEY).agg(F.sum("n").alias("n")).filter("n <= 6").groupBy("n").agg(F.count("*").alias("patients")).collect()}
    expected = F.col("n").cast("double")
    for n in range(5, 0, -1):
        if seen.get(n) and seen.get(n + 1):
            expected = F.when(F.col("n") == n, F.lit((n + 1) * seen[n + 1] / seen[n])).otherwise(expected)

    asked = unknown.select(name, *[marked(f) for f in evidence]).filter("plain_name <> ''").distinct()
    patients = profiles(values, weight, evidence).withColumn("expected", expected)
    agree = [F.coalesce(F.try_element_at(f"of_{f}", F.col(f)), F.lit(math.log(1 - weight.get(f, 0.0)))) for f in evidence]
    score = F.col("expected") * F.exp(sum(agree, F.lit(0.0)))
    # The pairs are many, so they are only summed up as they arise: numbers fit a hash table, while a greatest id would have them all sorted.
    sums = asked.join(patients, "plain_name").withColumn("score", score).groupBy("plain_name", *evidence).agg(
        F.max("score").alias("top"), F.sum(F.col("score") * F.col("alike")).alias("all"), F.sum(F.when(F.col("n") == 1, F.col("alike")).otherwise(0)).alias("once"))
    found = sums.join(patients, "plain_name").filter(score == F.col("top")).groupBy("plain_name", *evidence).agg(
        F.max(F.struct("n", KEY))[KEY].alias(KEY), F.first(F.col("top") / (F.col("all") + F.col("once"))).alias("probability"))
    found = found.select(F.col("plain_name").alias("of_name"), *[F.col(f).alias(f"of_{f}") for f in evidence], KEY, "probability")
    rows = unknown.drop(KEY).withColumn("__name", plain_name("name"))
    alike = F.col("__name") == F.col("of_name")
    for f in evidence:
        alike = alike & (marked(f) == F.col(f"of_{f}"))
    return rows.join(found, alike, "left").drop("__name", "of_name", *[f"of_{f}" for f in evidence])
