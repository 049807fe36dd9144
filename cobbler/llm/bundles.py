"""Web archives in seekable Zstandard bundles.

Records are grouped into independent frames, so one record can be read by
decompressing one frame. Each archive ends with a seek table (a skippable frame
that lists the frames' sizes), and an index table maps each record to its archive,
its frame and its offset within the frame. Payloads seen before are stored once;
later records of the same payload are revisits that refer to the first.
"""

from __future__ import annotations

import base64
import datetime as dt
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler.llm.scratch import Scratch

SEEK_FRAME = 0x184D2A5E
SEEK_FOOTER = 0x8F92EAB1
FRAME_BYTES = 1 << 20

_INDEX = "record_id string, archive string, frame int, offset long, length long"
_RECORD = "record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, target_uri string, payload binary"


def _id(value: str | None) -> str:
    return f"<urn:record:{urllib.parse.quote(value or '', safe='')}>"


def record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's headers and leaves out its payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_id(row['record_id'])}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {urllib.parse.quote(row['target_uri'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}"]
    if revisit:
        head += [f"WARC-Refers-To: {_id(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda key: urllib.parse.unquote(fields[key][len("<urn:record:") : -1]) or None if key in fields else None
    return {
        "record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "refers_to": name("WARC-Refers-To"),
        "target_uri": urllib.parse.unquote(fields["WARC-Target-URI"]) or None, "payload": payload,
    }


def _written(folder: str, date: str, frame_bytes: int):
    """Write a task's records to one archive and return their index rows.

    A repeated task writes a new archive; only the one whose rows are kept is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        out, path, sizes, held, waiting = None, f"{folder}/{uuid.uuid4().hex}.warc.zst", [], [], []
        packer = zstandard.ZstdCompressor()

        def flush() -> pa.RecordBatch:
            raw = b"".join(held)
            sizes.append((out.write(packer.compress(raw)), len(raw)))
            rows = pa.RecordBatch.from_pylist(waiting, pa.schema([("record_id", pa.string()), ("archive", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
            held.clear(), waiting.clear()
            return rows

        at = 0
        for batch in batches:
            for k in range(len(batch)):
                if out is None:
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0])
                    out = store.open_output_stream(name, compression=None)
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                held.append(record(row, date))
                waiting.append({"record_id": row["record_id"], "archive": path, "frame": len(sizes), "offset": at, "length": len(held[-1])})
                at += len(held[-1])
                if at >= frame_bytes:
                    yield flush()
                    at = 0
        if held:
            yield flush()
        if out is not None:
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_FOOTER)
            out.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
            out.close()

    return run


def seek_table(source) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open archive, from its footer."""
    end = source.size()
    n, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
    if magic != SEEK_FOOTER:
        raise ValueError("the archive has no seek table")
    starts, at = [], 0
    for size, _ in struct.iter_unpack("<II", source.read_at(8 * n, end - 9 - 8 * n)):
        starts.append((at, size))
        at += size
    return starts


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    path = source = frame = None
    kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        rows, size = [], 0
        for at in batch.to_pylist():
            if at["archive"] != path:
                path, frame = at["archive"], None
                store, name = fs.FileSystem.from_uri(path)
                source = store.open_input_file(name)
                frames = seek_table(source)
            if at["frame"] != frame:
                frame = at["frame"]
                start, length = frames[frame]
                raw = zstandard.ZstdDecompressor().decompress(source.read_at(length, start))
            rows.append(parse(raw[at["offset"] : at["offset"] + at["length"]]))
            size += len(rows[-1]["payload"])
            if size > 16 * FRAME_BYTES:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``pages`` (``record_id``, ``target_uri``, ``payload`` as text) to archives in ``folder``.

    ``folder`` is a path or URI that executors reach. Of records with equal
    payloads of at least ``min_revisit_bytes`` bytes, that with the smallest
    ``record_id`` is the response and the others revisit it. A null payload is an
    empty one. Rows with the first record's own id, or all rows of a payload that
    only records without an id have, are responses. Other columns are ignored.
    Returns the index table to be kept with the archives.
    """
    payload = F.coalesce(F.col("payload"), F.lit("")).cast("binary")
    pages = pages.select("record_id", F.col("target_uri").cast("string").alias("target_uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    scratch = Scratch(pages.sparkSession, "archive-digests")
    firsts = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    firsts = scratch.keep(firsts.where("n > 1").drop("n"))
    refers = F.when(F.col("first").eqNullSafe(F.col("record_id")), None).otherwise(F.col("first")).cast("string")
    rows = pages.join(firsts, "digest", "left").select(F.col("record_id").cast("string").alias("record_id"), "target_uri", "payload", "digest", refers.alias("refers_to"))
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return rows.mapInArrow(_written(folder, date, frame_bytes), _INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of an index table, or of any part of it, frame by frame.

    Returns ``record_id``, ``record_type``, ``payload_digest`` (base32 SHA-1 of the
    full payload), ``payload_bytes`` (its length), ``refers_to``, ``target_uri``
    and ``payload`` (empty for a revisit).
    """
    return index.repartition("archive").sortWithinPartitions("archive", "frame", "offset").mapInArrow(_read, _RECORD)
