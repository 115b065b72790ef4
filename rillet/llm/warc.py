"""Web archives as seekable Zstandard bundles: written once, read back from any record.

Records are grouped into frames that decompress on their own. A skippable frame at the end
of each file is the seek table: every frame's compressed and decompressed size, in the
layout that seekable-Zstandard readers know. An index table maps each record's id to its
file, frame and place inside the frame.

Of pages with the same payload only one is stored as a response; the others are revisit
records, which repeat its headers and name it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.separators import open_folder
from rillet.session import new_work_path

FRAME_BYTES = 1 << 20
TASK_BYTES = 32 << 20
SEEK_MAGIC = 0x8F92EAB1
SKIPPABLE_MAGIC = 0x184D2A5E
INDEX = ("record_id string, file string, frame_at bigint, frame_bytes bigint, record_at bigint, record_bytes bigint")
READ = ("record_id string, url string, record_type string, refers_to string, payload_bytes bigint, "
        "payload_digest string, payload binary")


def record_types(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add payload_digest (hex SHA-1), and refers_to: the page whose equal payload is stored, or null.

    ``pages`` has page_id, url and payload (binary, not null). The largest page_id among equal payloads
    of at least ``min_bytes`` is stored, as is every shorter payload.
    """
    named = pages.withColumn("payload_digest", F.sha1("payload"))
    kept = (named.where(F.length("payload") >= min_bytes).groupBy(F.col("payload_digest").alias("digest"))
            .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").drop("copies"))
    return (named.join(kept, F.col("payload_digest") == F.col("digest"), "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))
            .drop("digest", "stored"))


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC/1.1 record. The HTTP headers keep the payload's length for revisits too."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c for c in url if c not in "\r\n"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """A record's fields in the order of ``READ``; a response's payload is checked against its digest."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    name = lambda x: x and (x.removeprefix("<urn:page:").removesuffix(">") or None)
    return (name(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            name(fields.get("WARC-Refers-To")), size, digest, payload if stored else None)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for (compressed, decompressed) frame sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEK_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(tail: bytes) -> list[tuple[int, int]]:
    """Frame sizes from the last bytes of a bundle (all of its seek table at least)."""
    count, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEK_MAGIC:
        raise ValueError("no seek table")
    return list(struct.iter_unpack("<II", tail[len(tail) - 9 - 8 * count:-9]))


def _write(batches, folder: str, frame_bytes: int, date: str):
    """Write one bundle per task. Its name is new, so a repeated task leaves the first file unused."""
    fs, inner = open_folder(folder)
    name = f"{uuid.uuid4().hex}.warc.zst"
    compressor = zstandard.ZstdCompressor(level=3)
    frames: list[tuple[int, int]] = []
    records, held, at = [], 0, 0
    out = None

    def flush():
        nonlocal at, records, held
        packed = compressor.compress(b"".join(r for _, r in records))
        out.write(packed)
        place, rows = 0, []
        for page, r in records:
            rows.append((page, f"{folder}/{name}", at, len(packed), place, len(r)))
            place += len(r)
        frames.append((len(packed), held))
        at, records, held = at + len(packed), [], 0
        kinds = (pa.string(), pa.string(), *[pa.int64()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["record_id", "file", "frame_at", "frame_bytes", "record_at", "record_bytes"])

    for batch in batches:
        for i in range(batch.num_rows):
            page, url, payload, digest, refers = (batch.column(c)[i].as_py() for c in
                                                  ("page_id", "url", "payload", "payload_digest", "refers_to"))
            if out is None:
                fs.create_dir(inner, recursive=True)
                out = fs.open_output_stream(f"{inner}/{name}", compression=None)
            raw = _record(page, url, payload, digest, refers, date)
            records.append((None if page is None else str(page), raw))
            held += len(raw)
            if held >= frame_bytes:
                yield flush()
    if records:
        yield flush()
    if out is not None:
        out.write(seek_table(frames))
        out.close()


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z",
                   frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write typed pages (see ``record_types``) as bundles and return the index of their records.

    The index is stored beside the bundles and read back, so using it twice does not write
    twice. Executors write through Arrow's file systems (local or mounted folders, HDFS, S3, GCS).
    """
    spark = pages.sparkSession
    folder = folder or new_work_path(spark, "warc")
    rows = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    rows.mapInArrow(lambda b: _write(b, folder, frame_bytes, date), INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read indexed records, decompressing only the frames that hold them.

    Returns record_id, url, record_type, refers_to, payload_bytes and payload_digest (of the whole
    payload, for revisits too) and payload (null for revisits, or without ``with_payload``).
    """

    def run(batches):
        unpack = zstandard.ZstdDecompressor()
        names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = (*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary())
        for batch in batches:
            for frame in batch.to_pylist():
                fs, inner = open_folder(frame["file"])
                with fs.open_input_file(inner) as f:
                    data = unpack.decompress(f.read_at(frame["frame_bytes"], frame["frame_at"]))
                rows = [parse_record(data[r["record_at"]:r["record_at"] + r["record_bytes"]]) for r in frame["records"]]
                if not with_payload:
                    rows = [(*r[:-1], None) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # A frame holds few records: it is closed once it reaches its size.
    frames = (index.groupBy("file", "frame_at", "frame_bytes")
              .agg(F.collect_list(F.struct("record_at", "record_bytes")).alias("records")))
    # An index row is small but stands for a stretch of archive, so the number of tasks follows the bytes to read.
    size = index.agg(F.sum("record_bytes")).first()[0] or 0
    return frames.repartition(1 + size // TASK_BYTES, "file", "frame_at").mapInArrow(run, READ)
