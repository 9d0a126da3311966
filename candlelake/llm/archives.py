"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Each archive begins with a skippable frame that holds a dictionary built from its own records;
every record is a frame of its own, so one record can be read without the others. Of pages with
equal payloads one is archived in full, and the others are short `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.words import sliced
from candlelake.workspace import fresh_dir, ship_package

ARCHIVE_BYTES = 24 << 20
#: One task reads about this many archives.
ARCHIVES_READ_AT_ONCE = 4
DICTIONARY_BYTES = 64 << 10
#: A dictionary is built from the first records of its archive, up to this many bytes of them.
SAMPLE_BYTES = 6 << 20
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def header(lines: list[tuple[str, object]], first: str) -> bytes:
    """Header lines without the fields that are None; line breaks in values become spaces."""
    fields = [f"{name}: {' '.join(str(value).splitlines())}" for name, value in lines if value is not None]
    return "\r\n".join([first, *fields, "", ""]).encode()


def record_name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a response, or as a revisit of the page `refers_to`."""
    answer = header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    body = answer + payload if refers_to is None else answer
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", None if refers_to is None else SAME_PAYLOAD),
        ("WARC-Refers-To", None if refers_to is None else record_name(refers_to)),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(body)),
    ]
    return header(fields, "WARC/1.1") + body + b"\r\n\r\n"


def packed(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive. Too few or too uniform records get no dictionary."""
    sample, size = [], 0
    for item in records:
        if size > SAMPLE_BYTES:
            break
        sample.append(item[: 128 << 10])
        size += len(sample[-1])
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample)
    except (zstandard.ZstdError, ValueError):
        dictionary = None
    if dictionary:
        content = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    yield from map(compressor.compress, records)


def unpacked(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the body of every record."""
    begin = archive.read(8)
    magic, length = struct.unpack("<II", begin) if len(begin) == 8 else (0, 0)
    dictionary = None
    if magic == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive.read(length))
    else:
        archive.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    lines = io.BufferedReader(frames, 1 << 20)
    while lines.readline():
        fields = {}
        while (line := lines.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        yield fields, lines.read(int(fields["Content-Length"]))
        lines.read(4)


def opened(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1))


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and `refers_to`: for pages whose payload of at least `least_bytes`
    equals that of a page with a larger id, the largest such id; else NULL."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    read = read.withColumn("digest", F.sha1("payload"))
    groups = read.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    groups = groups.agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).where("copies > 1")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("last")), F.col("last"))
    return read.join(groups, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per page into archives under `folder`; return the table of archives.

    Every attempt of a task writes files of its own; only those of attempts that succeeded are in
    the table (path, records), so files left by lost executors are never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        store.create_dir(root, recursive=True)

        def save(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as file:
                for frame in packed(records):
                    file.write(frame)
            return pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([len(records)], pa.int64())})

        waiting, size = [], 0
        for batch in sliced(batches, "payload"):
            for row in batch.to_pylist():
                waiting.append(record(row["page_id"], row["url"], row["payload"], row["refers_to"], date))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield save(waiting)
                    waiting, size = [], 0
        if waiting:
            yield save(waiting)

    listing = fresh_dir(spark, "archive-list")
    with_revisits(pages, least_bytes).mapInArrow(write, "path string, records bigint").write.parquet(listing)
    return spark.read.schema("path string, records bigint").parquet(listing)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per archived record. Sizes and digests of responses are taken from their payloads,
    those of revisits from their headers."""
    ship_package(archives.sparkSession)

    def fields_of(fields: dict[str, str], body: bytes) -> dict:
        answer, _, payload = body.partition(b"\r\n\r\n")
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["WARC-Type"] == "revisit":
            size = int(answer.decode().rpartition("Content-Length: ")[2])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        number = lambda name: int(fields[name]) if name in fields else None
        return {
            "page_id": number("Page-ID"),
            "url": fields.get("WARC-Target-URI"),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": number("Refers-To-Page-ID"),
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    rows = [fields_of(fields, body) for fields, body in unpacked(file)]
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    # A stated number, since the list of paths is so short that Spark would read them all in one task.
    tasks = -(-archives.count() // ARCHIVES_READ_AT_ONCE) or 1
    return archives.repartition(tasks, "path").mapInArrow(read, schema)
