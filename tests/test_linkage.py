"""Linking admissions without an id to patients. Names are made up for the tests."""

import random

from carelake.operators import linkage
from carelake.sources import files


def test_names_lose_typing_noise(spark):
    names = ["Ann  Lee", "LEE, Ann", " ann lee (see chart)", "Ann Lee (cut off", "(note)", None, "a, b, c"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(linkage.plain_name("name")).collect()]
    assert got == ["ANN LEE"] * 4 + ["", None, "A, B, C"]


def test_fields_that_follow_the_patient_decide(spark):
    draw = random.Random(1)
    columns = "patient_id string, name string, gender string, department string, diagnosis_code string, source_system string"
    row = lambda k: (f"P{k}", f"NAME {k // 4}", "FM"[k % 2], draw.choice("XYZ"), draw.choice("12"), "S")
    known = spark.createDataFrame([row(k) for k in range(80) for _ in range(3 + k % 4)], columns)
    unknown = spark.createDataFrame([(None, *row(k)[1:]) for k in range(80)] + [(None, "NOBODY", "F", "X", "1", "S"), (None, None, None, None, None, None)], columns)
    got = linkage.likeliest_patients(known, unknown).collect()
    assert len(got) == 82
    for r in got:
        if r.patient_id is None:
            assert r.name in ("NOBODY", None) and r.probability is None
        else:
            k = int(r.patient_id[1:])
            assert r.name == f"NAME {k // 4}" and r.gender == "FM"[k % 2] and 0 < r.probability <= 1
            assert k % 4 >= 2  # the one of this gender with more admissions


def test_patients_alike_in_name_and_fields_are_judged_once(spark):
    columns = "patient_id string, plain_name string, gender string, department string, n long"
    values = spark.createDataFrame([("P1", "ANN LEE", "F", "X", 2), ("P2", "ANN LEE", "F", "X", 2), ("P3", "ANN LEE", "F", "X", 1), ("P3", "ANN LEE", None, "X", 1)], columns)
    got = linkage.profiles(values, {"gender": 0.5}, ["gender", "department"]).collect()
    assert sorted((r.patient_id, r.n, r.alike) for r in got) == [("P2", 2, 2), ("P3", 2, 1)]
    assert all(set(r.of_gender) == ({"=F", ""} if r.patient_id == "P3" else {"=F"}) for r in got)
