"""Write records to WARC archives in a fixed order, and read archives back.

Records are dealt to shards by key range and sorted; each shard is written by one task into files that are
closed once their compressed size reaches a limit. Equal input gives equal archives, byte for byte.
Tasks write under temporary names. A list of the files of the tasks that succeeded is stored first,
then the files get their final names, and last the manifest is written: readers use only what it names,
so lost executors, repeated tasks and broken-off runs leave no half-written or doubled archive behind.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import scratch_path

#: Compressed bytes after which a file is closed, payload bytes of a shard, and key ranges that are weighed.
FILE_BYTES, SHARD_BYTES, RANGES = 64 << 20, 64 << 20, 4096
#: A payload shorter than this is always written out, also if an equal one exists.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int) -> str:
    return f"<urn:carelake:record:{key}>"


def member(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(key: int, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Record-ID": record_id(key), "WARC-Date": date, "WARC-Target-URI": quote(uri or f"urn:carelake:page:{key}", safe="%/:?#[]@!$&'()*+,;=~"),
               "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
               "WARC-Payload-Length": str(len(payload))}
    if refers_to is None:
        return member("response", headers, http + payload)
    return member("revisit", headers | {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}, http)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
                   shard_bytes: int = SHARD_BYTES, key: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row below ``folder`` and return the manifest: name, records, bytes, sha256.

    A null payload is empty; rows without a key can't be named and are left out. Of equal payloads
    of at least 100 bytes, the one with the smallest key is written and the others refer to it.
    """
    spark = records.sparkSession
    rows = records.select(F.col(key).cast("long").alias("key"), F.col(uri).cast("string").alias("uri"),
                          F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).filter("key IS NOT NULL")
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    low, width = low or 0, -(-((high or 0) - (low or 0) + 1) // RANGES)
    part = F.floor((F.col("key") - low) / F.lit(width)).cast("int")
    shards, filled = [], 0
    for number, size in sorted(map(tuple, rows.groupBy(part).agg(F.sum(F.octet_length("payload") + 500)).collect())):  # RANGES rows at most
        shards.append((number, filled // shard_bytes))
        filled += size
    dealt = F.broadcast(spark.createDataFrame(shards, "part int, shard int"))
    count = 1 + max((s for _, s in shards), default=0)

    digests = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).select("key", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(first, "digest").filter("key > refers_to").select("key", "refers_to")
    # What a record refers to comes right before the record, so payloads are shuffled once.
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    ordered = both.withColumn("part", part).join(dealt, "part").repartitionById(count, F.col("shard")) \
        .sortWithinPartitions("shard", "key", F.col("refers_to").asc_nulls_last()).select("shard", "key", "uri", "payload", "refers_to")

    def write(batches):
        disk, base = fs.FileSystem.from_uri(folder)
        disk.create_dir(f"{base}/_temporary", recursive=True)
        attempt, shard, number, out, mark = uuid.uuid4().hex, None, 0, None, None
        done = []

        def close():
            nonlocal out
            if out:
                out.close()
                done.append((name, f"{name}.{attempt}", n, size, digest.hexdigest()))
                out = None

        for batch in batches:
            for at, page, address, data, refers_to in zip(*(c for c in batch.columns)):
                if refers_to.is_valid:
                    mark = refers_to.as_py()
                    continue
                if at.as_py() != shard:
                    close()
                    shard, number = at.as_py(), 0
                if out is None:
                    name = f"records-{shard:05d}-{number:05d}.warc.gz"
                    out, n, size, digest = disk.open_output_stream(f"{base}/_temporary/{name}.{attempt}", compression=None), 0, 0, sha256()
                    data_in = [member("warcinfo", {"WARC-Record-ID": f"<urn:carelake:archive:{name}>", "WARC-Date": date, "WARC-Filename": name,
                                                   "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")]
                else:
                    data_in = []
                for m in [*data_in, page_record(page.as_py(), address.as_py(), data.as_py(), mark, date)]:
                    out.write(m)
                    digest.update(m)
                    size += len(m)
                mark, n = None, n + 1
                if size >= file_bytes:
                    close()
                    number += 1
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["name", "temporary", "records", "bytes", "sha256"])

    def publish(batches):
        disk, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("name").to_pylist(), batch.column("temporary").to_pylist()):
                source = f"{base}/_temporary/{temporary}"
                if disk.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    disk.move(source, f"{base}/{name}")
            yield batch

    columns = "name string, temporary string, records long, bytes long, sha256 string"
    ordered.mapInArrow(write, columns).write.parquet(f"{folder}/_written")
    spark.read.parquet(f"{folder}/_written").mapInArrow(publish, columns).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def members(stream):
    """The uncompressed gzip members of a stream, one at a time."""
    unzip, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else b""
            if unzip.eof:
                yield b"".join(parts)
                unzip, parts = zlib.decompressobj(31), []


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record, whose digest is checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha256:{sha256(block).hexdigest()}" or len(rest) != len(block) + 4:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, block


def read_archives(spark: SparkSession, folder: str, key: str = "page_id") -> DataFrame:
    """One row per page record of the archives that the manifest in ``folder`` names.

    key, uri, payload_bytes, payload_digest, record_type, refers_to, payload (null for revisits). Raises if a
    block or payload doesn't match its digest.
    """
    number = lambda urn: int(urn.rpartition(":")[2][:-1]) if urn else None

    def read(batches):
        disk, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, held = [], 0
                with disk.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for fields, block in map(parse, members(stream)):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        digest, size, payload = fields["WARC-Payload-Digest"].partition(":")[2], int(fields["WARC-Payload-Length"]), None
                        if fields["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            if sha256(payload).hexdigest() != digest:
                                raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                            size = len(payload)
                        found.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload))
                        held += size
                        if held > 8 << 20:
                            yield batch_of(found)
                            found, held = [], 0
                if found:
                    yield batch_of(found)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [key, "uri", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count()), "name") \
        .mapInArrow(read, f"`{key}` long, uri string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list their records."""
    folder = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
