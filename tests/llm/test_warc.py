"""Archives are read back as written, are equal for equal input, and roll over by size."""

import gzip
from hashlib import sha256

import pytest

from carelake.llm import warc
from carelake.session import scratch_path

PAGES = [None, "", "short", "short", "é" * 60, "é" * 60, "<p>\r\n\r\n</p>" * 40, "x" * 300_000, "é" * 60, "same " * 30, "same " * 30]


def pages(spark, order=1):
    rows = [(i * 7, f"http://a.example/{i} ü\r\n" if i % 3 else None, h, "clash") for i, h in enumerate(PAGES)]
    return spark.createDataFrame(rows[::order], "page_id long, url string, html string, key string")


def test_round_trip(spark):
    folder = scratch_path(spark, "warc")
    warc.write_archives(pages(spark), folder, file_bytes=400, shard_bytes=2000)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(PAGES)
    for i, h in enumerate(PAGES):
        raw = (h or "").encode()
        first = PAGES.index(h) if len(raw) >= 100 else i
        r = got[i * 7]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first * 7))
        assert r.payload == (raw if first == i else None)


def test_equal_input_gives_equal_files(spark):
    found = []
    for order in (1, -1):
        folder = scratch_path(spark, "warc")
        manifest = warc.write_archives(pages(spark, order).repartition(3), folder, file_bytes=400, shard_bytes=2000)
        found.append(sorted(map(tuple, manifest.collect())))
    assert found[0] == found[1] and len(found[0]) > 2


def test_damage_is_noticed():
    raw = gzip.decompress(warc.page_record(1, None, b"payload", None, "1970-01-01T00:00:00Z"))
    assert warc.parse(raw)[1].endswith(b"payload")
    with pytest.raises(ValueError):
        warc.parse(raw.replace(b"payload\r", b"paYload\r"))


def test_no_pages(spark):
    folder = scratch_path(spark, "warc")
    warc.write_archives(pages(spark).limit(0), folder)
    assert warc.read_archives(spark, folder).count() == 0
