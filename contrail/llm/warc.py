"""Web archives in WARC files compressed with Zstandard.

A ``.warc.zst`` file holds one Zstandard frame for each record. Its first frame is a
skippable one with the dictionary that all others were compressed with. Pages whose content
an archive already has are stored as revisits, which refer to the record that has it.

Archives are written to and read from any file system that Arrow knows. Tasks write under
names of their own, and only files of tasks that ended well are listed, so a task that runs
twice leaves no record twice.
"""

from __future__ import annotations

import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import saved

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_FRAME = b"\x28\xb5\x2f\xfd"
_READ = 1 << 18
_ARCHIVE_BYTES = 64 << 20
_RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": url and " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A compression dictionary, or none if the samples are too few to make one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000, sample: int = 500) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, payload) to archives in ``folder``; returns their ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest ``page_id`` is stored and the others revisit it. The dictionary is trained on at
    most ``sample`` payloads. A null payload is an empty one.
    """
    pages = pages.select("page_id", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"), "url",
                         F.coalesce(F.col("payload"), F.lit(b"")).alias("payload"))
    long_ones = pages.where(F.octet_length("payload") >= least_revisit).select("page_id", F.sha1("payload").alias("digest"))
    stored = long_ones.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (long_ones.join(stored, "digest").where("page_id < stored").distinct()
                .select("page_id", F.concat(F.lit("urn:page:"), F.col("stored").cast("string")).alias("refers_to")))
    dictionary = train_dictionary([bytes(r[0]) for r in pages.select("payload").limit(sample).toLocalIterator()])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, paths = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() > _ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid4().hex}.warc.zst"
                    paths.append(f"{folder}/{name}")
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(pack.compress(_record(row["record_id"], row["url"], row["payload"], row["refers_to"], date)))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    rows = pages.join(revisits, "page_id", "left").select("record_id", "url", "payload", "refers_to")
    return saved(rows.mapInArrow(write, "path string"))


def _frames(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each compressed frame, read with the dictionary of the leading skippable one."""
    data, unpack, first = stream.read(_READ), zstandard.ZstdDecompressor(), True

    def need(n: int) -> None:
        nonlocal data
        while len(data) < n:
            if not (more := stream.read(max(_READ, n - len(data)))):
                raise ValueError("the archive ends inside a frame")
            data += more

    while data or (data := stream.read(_READ)):
        need(4)
        magic = int.from_bytes(data[:4], "little")
        if magic in _SKIPPABLE:
            need(8)
            size = int.from_bytes(data[4:8], "little")
            need(8 + size)
            if first and magic == _DICTIONARY_FRAME:
                content = data[8 : 8 + size]
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content) if content[:4] == _FRAME else content
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            data = data[8 + size :]
        elif data[:4] == _FRAME:
            frame, parts = unpack.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                if not (data := stream.read(_READ)):
                    raise ValueError("the archive ends inside a frame")
            data = frame.unused_data
            yield b"".join(parts)
        else:
            raise ValueError(f"not a Zstandard frame: {data[:4].hex()}")
        first = False


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """A record's fields and payload. Raises ValueError where header, lengths or digest are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    if missing := [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]:
        raise ValueError(f"a WARC record without {', '.join(missing)}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: its content is not {length} bytes long")
    block, kind = rest[:-4], fields["warc-type"]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http)[1].get("content-length", len(payload)))
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"{fields['warc-record-id']}: its payload is {len(payload)} bytes long, not {size}")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = b32decode(digest).hex() if algorithm == "sha1" else None
    if kind != "revisit":
        found = sha1(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError(f"{fields['warc-record-id']}: its payload doesn't match its digest")
        digest = found
    return {"record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": size, "payload_digest": digest, "payload": None if kind == "revisit" else payload}


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives in ``paths`` (path), each checked.

    Revisits have the size and digest of the payload they refer to, but no payload. A
    damaged archive fails the job with what is wrong.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, at = FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(at, compression=None) as stream:
                for frame in _frames(stream):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size > _READ * 16:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)

    return paths.repartition(max(paths.count(), 1), "path").mapInArrow(read, _RECORD)
