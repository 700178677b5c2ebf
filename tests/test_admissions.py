"""Readmissions, billing, request drift, the research extract and unusable messages on small made-up rows."""

import datetime as dt
from carelake.plans import governance, streams
from carelake.presets import RAW_MESSAGE_SCHEMA, SILVER_SCHEMA
from carelake.session import scratch_path

NOW = dt.datetime(2025, 1, 2)


def rows(spark, schema, *values):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)


def stay(record, day, patient="P", **more):
    return {"record_id": record, "patient_id": patient, "admission_date": day, "ingestion_timestamp": NOW, "source_file": "a.csv", **more}


def test_extract_holds_back_small_groups(spark):
    silver = rows(spark, SILVER_SCHEMA, *[{"patient_id": str(k), "age": 41, "gender": None} for k in range(3)], {"patient_id": "9", "age": 52})
    found = governance.publish_research(silver, scratch_path(spark, "research"), min_group=3).collect()
    assert [(r.age_range, r.gender, r.group_size) for r in found] == [("40-44", None, 3)] * 3


def messages(spark, folder, first, *sent):
    values = [(first + k, 0, "t", None, bytearray(v), NOW + dt.timedelta(seconds=first + k)) for k, v in enumerate(sent)]
    spark.createDataFrame(values, RAW_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return streams.messages.message_files(spark, folder)


def test_unusable_messages_are_set_aside_once(spark):
    folder, sink, checkpoint = [scratch_path(spark, n) for n in ("raw", "aside", "aside-checkpoint")]
    sent = [b"", b" \n", b"{", b"[1]", b'{"patient_id": "\xff"}', b'{"patient_id": "P"} x', b'{"patient_id": "P", "age": "x"}',
            b'{"patient_id": 5}', b'{"age": 4}', b'{"patient_id": null}', b' {"patient_id": "P", "age": null, "more": 1} ']
    streams.quarantine_messages(messages(spark, folder, 0, *sent), sink, checkpoint)
    streams.quarantine_messages(messages(spark, folder, 20, b""), sink, checkpoint)
    found = spark.read.parquet(sink).orderBy("msg_offset").collect()
    assert [r.reason for r in found] == ["empty"] * 2 + ["invalid"] * 4 + ["wrong_type"] * 2 + ["no_patient"] * 2 + ["empty"]
    assert bytes(found[4].msg_value) == sent[4]


def test_live_silver_keeps_the_newest_across_restarts(spark):
    folder, sink, checkpoint = [scratch_path(spark, n) for n in ("raw", "live", "live-checkpoint")]
    for first, values in ((10, [b'{"patient_id": "p ", "age": 2}', b'{"patient_id": "Q", "age": 1}']), (0, [b'{"patient_id": "P", "age": 1}']),
                          (20, [b'{"patient_id": "q"}'])):
        streams.upsert_live_silver(messages(spark, folder, first, *values), sink, checkpoint)
    found = streams.sinks.latest_versions(spark, sink, ["patient_id"]).orderBy("patient_id").collect()
    assert [(r.patient_id, r.age, r.msg_offset) for r in found] == [("P", 2, 10), ("Q", None, 20)]
