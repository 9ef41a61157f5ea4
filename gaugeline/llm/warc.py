"""Web archives: writing, and turning whole-file gzip streams into archives with one member for each record.

Many archives come as one gzip stream, which can only be read from its start.
``normalised`` inflates each such file once, writes every record as a gzip
member of its own and puts an index of offsets beside the file, so that a reader
can fetch any record alone.

Files are reached through their URIs, so the folder may lie in any store that
all executors share.  Each task attempt writes names of its own and only the
files of finished tasks are handed on, so repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.components import stored
from gaugeline.session import work_dir

#: Payloads from this size on are stored once; further pages with the same payload refer to it.
LEAST_SHARED = 1000
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
LEVEL = 4
DATE = "2000-01-01T00:00:00Z"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    store, folder = fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    store.create_dir(folder, recursive=True)
    return store, folder


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + f"\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and full bytes of the records in a stream of inflated bytes; an incomplete last record is an error."""
    waiting = bytearray()
    end = None
    for chunk in chunks:
        waiting += chunk
        while True:
            if end is None:
                cut = waiting.find(b"\r\n\r\n")
                if cut < 0:
                    break
                head = headers(bytes(waiting[:cut]))
                end = cut + 4 + int(head["content-length"]) + 4
            if len(waiting) < end:
                break
            yield head, bytes(waiting[:end])
            del waiting[:end]
            end = None
    if waiting:
        raise ValueError("the archive ends inside a record")


def inflated(stream) -> Iterator[bytes]:
    """The bytes of a gzip file of one or many members."""
    unzip = zlib.decompressobj(31)
    while chunk := stream.read(CHUNK):
        while chunk:
            yield unzip.decompress(chunk)
            chunk = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)


def zipped(data: bytes) -> bytes:
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _file_name(folder: str, number: int, ending: str) -> str:
    task = TaskContext.get()
    return f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number:04d}{ending}"


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least LEAST_SHARED bytes, the one with the largest id.

    Null for that page itself, for smaller payloads and for null ones.
    """
    large = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", F.sha2("html", 256).alias("payload"))
    first = large.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = large.join(first, "payload").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(again, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html, refers_to) as whole-file gzip streams; one row (path) for each file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        number, out = 0, None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "refers_to")]
            for i in range(len(batch)):
                page_id, url, html, refers_to = (c[i].as_py() for c in columns)
                if out is None:
                    path = _file_name(base, number, ".warc.gz")
                    out, pack, size = store.open_output_stream(path, compression=None), zlib.compressobj(LEVEL, zlib.DEFLATED, 31), 0
                data = record(page_id, url, (html or "").encode(), refers_to)
                out.write(pack.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(pack.flush())
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path]})
                    out, number = None, number + 1
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})
    return pages.mapInArrow(run, "path string")


def normalised(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives (path) with a member for each record; one row (path, records) for each new file.

    The index beside a file has the ending ``.index`` and a JSON line for each
    record: offset, length, type and id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        number = 0
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = _file_name(base, number, ".records.warc.gz")
                number, at, count = number + 1, 0, 0
                with (store.open_input_stream(source, compression=None) as stream, store.open_output_stream(path, compression=None) as out,
                      store.open_output_stream(path + ".index", compression=None) as index):
                    for head, data in records(inflated(stream)):
                        member = zipped(data)
                        out.write(member)
                        index.write((json.dumps({"offset": at, "length": len(member), "type": head.get("warc-type"),
                                                 "id": head.get("warc-record-id")}) + "\n").encode())
                        at, count = at + len(member), count + 1
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
    return archives.select("path").mapInArrow(run, "path string, records long")


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Fetch every record of normalised archives by its offset and describe it: the columns of RECORDS.

    The digest of a response is that of the payload as read, not the one in its header.
    """
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path + ".index", compression=None) as f:
                    places = [json.loads(line) for line in f.read().splitlines()]
                rows = []
                with store.open_input_file(path) as f:
                    for place in places:
                        data = zlib.decompress(f.read_at(place["length"], place["offset"]), 31)
                        head_end = data.index(b"\r\n\r\n") + 4
                        http_end = data.index(b"\r\n\r\n", head_end) + 4
                        head, http = headers(data[:head_end]), headers(data[head_end:http_end])
                        response = head["warc-type"] == "response"
                        digest = (hashlib.sha1(data[http_end:-4]).hexdigest() if response
                                  else base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex())
                        rows.append((number(head["warc-record-id"]), int(http["content-length"]), digest, head["warc-type"],
                                     None if response else number(head["warc-refers-to"])))
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return archives.select("path").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, give each record its own gzip member, and read every record back."""
    folder = work_dir(spark, "archives")
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    streams = stored(spark, write_archives(with_references(pages), folder), "streams")
    files = stored(spark, normalised(streams.repartition(max(streams.count(), 1)), folder), "files")
    return read_records(files.repartition(max(files.count(), 1)), folder)
