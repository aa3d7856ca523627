"""WARC archives of web pages, each compressed with a Zstandard dictionary of its own.

An archive begins with a skippable frame that holds the dictionary, built from the archive's records; every record after
it is a frame of its own, as the format's Zstandard profile asks, so common tools can read it and any record can be
decompressed alone. A page whose content was archived before is a revisit record without the content.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import new_folder, stored

_DICTIONARY_FRAME = 0x184D2A5D
_SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVES = "file string, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record; headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def _uri(url: str | None) -> str | None:
    """The address on one line, as a header needs it."""
    return url and url.replace("\r", "%0D").replace("\n", "%0A")


def _page_record(page: dict, date: str) -> bytes:
    payload, digest, first = page["payload"], page["digest"], page["first"]
    revisit = first is not None and first["page_id"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _SAME_CONTENT if revisit else None,
        "WARC-Refers-To": _record_id(first["page_id"], first["url"], digest) if revisit else None,
        "WARC-Refers-To-Target-URI": _uri(first["url"]) if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": first["page_id"] if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }, http if revisit else http + payload)


def compressed_archive(records: list[bytes], dictionary_bytes: int, level: int) -> Iterator[bytes]:
    """The frames of an archive. Too few or too short records give no dictionary; the archive then has none."""
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, records, k=200, d=8, steps=1, level=level)
    except zstandard.ZstdError:
        dictionary = None
    else:
        frame = zstandard.compress(dictionary.as_bytes())
        yield struct.pack("<II", _DICTIONARY_FRAME, len(frame)) + frame
        dictionary.precompute_compress(level)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def write_warc(
    pages: DataFrame, path: str, date: dt.datetime | None = None, same_from: int = 100, archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 112_640, level: int = 3,
) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in a new folder ``path`` that all nodes can reach.

    Among pages with the same content of at least ``same_from`` bytes, the one with the smallest id is a response and the
    others revisit it. Rows that repeat id and content are all responses, and so are pages without an id if no page
    with the same content has one. A null ``html`` is empty; other columns are left out. Each task holds the records of one
    archive, ``archive_bytes`` before compression, to build its dictionary. The archives of finished tasks are listed
    in a table beside them, which readers follow, so a task that is lost and repeated leaves nothing twice. ``date``, by default
    the time of the call, stands in every record.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Ids that are there come before null ones.
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    shared = stored(
        rows.where(F.octet_length("payload") >= same_from).groupBy("digest")
        .agg(F.struct(first["page_id"].alias("page_id"), first["url"].alias("url")).alias("first"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) & F.col("first.page_id").isNotNull()).drop("_n")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = fs.FileSystem.from_uri(path)
        task = TaskContext.get()
        info = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
        records, size, number = [info], 0, 0

        def close() -> pa.RecordBatch:
            name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{number:04d}.warc.zst"
            target.create_dir(folder, recursive=True)
            with target.open_output_stream(f"{folder}/{name}", compression=None) as out:
                for frame in compressed_archive(records, dictionary_bytes, level):
                    out.write(frame)
                length = out.tell()
            return pa.RecordBatch.from_pylist([{"file": name, "records": len(records) - 1, "bytes": length}])

        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                for page in batch.slice(i, 100).to_pylist():
                    records.append(_page_record(page, stamp))
                    size += len(records[-1])
                    if size >= archive_bytes:
                        yield close()
                        records, size, number = [info], 0, number + 1
        if len(records) > 1:
            yield close()

    rows.join(shared, "digest", "left").mapInArrow(write, _ARCHIVES).write.parquet(f"{path}/archives")


def _records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive."""
    magic, length = struct.unpack("<II", source.read(8))
    dictionary = None
    if magic == _DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(source.read(length)))
    else:
        source.seek(0)
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 17)
    while text.readline():
        headers = {}
        while line := text.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, text.read(int(headers["Content-Length"]))
        text.read(4)


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name]) if name in headers else None
    return {
        "page_id": number("Page-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_bytes": size, "payload_digest": digest,
        "html": payload.decode(errors="replace") if headers["WARC-Type"] == "response" else None,
    }


def read_warc(spark: SparkSession, path: str, html: bool = True) -> DataFrame:
    """The records that :func:`write_warc` left in ``path``, one row per page.

    ``payload_bytes`` and ``payload_digest`` are those of the whole content; responses are checked against them, and a
    damaged one stops the read. A revisit has no ``html`` but ``refers_to``, the id of the page that holds it. Without
    ``html`` the content stays in the tasks.
    """
    schema = _RECORDS + (", html string" if html else "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in (x.split() for x in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with target.open_input_file(f"{folder}/{name}") as source:
                    for headers, block in _records(source):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        page = _page(headers, block)
                        rows.append({c: page[c] for c in names})
                        size += len(block)
                        if len(rows) == 5000 or size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    archives = spark.read.schema(_ARCHIVES).parquet(f"{path}/archives")
    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold, as read back."""
    path = new_folder(spark)
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_warc(spark, path, html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
