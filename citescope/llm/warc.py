"""Web archives in the WARC format: writing, indexing and reading selected records.

Archives are gzip files with one member per record, written in the shared folder that the
caller names. Writing gives an index: file, offset and length of every record with its URL and
payload digest. Readers choose records from the index and fetch only their bytes: the ranges
are sorted by file and offset, and neighbouring ones are read together.

Records with equal payloads are stored once. The page with the largest id keeps the payload as
a ``response``; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import stored

#: A task starts another archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Ranges at most this far apart are read together, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Archive bytes that one task reads back.
TASK_BYTES = 64 << 20
#: Records need a date; pages carry none.
UNDATED = "1970-01-01T00:00:00Z"

INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def format_record(page_id: int, url: str | None, payload: bytes, digest: str, response_id: int | None, date: str = UNDATED) -> bytes:
    """One WARC record; with ``response_id`` a revisit, which keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if response_id is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response_id is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response_id is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{response_id}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORD from one record; a payload that does not match its digest raises ValueError."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and digest_text(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda uri: int(uri[len("<urn:page:"):-1])
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if whole else number(fields["WARC-Refers-To"]),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if whole else None,
    }


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> DataFrame:
    """Archive every page under ``path`` and return the index of the records.

    ``pages`` has page_id, url and html; other columns are ignored. The payload is the html in
    UTF-8, null being empty, and a null url is written empty. Payloads of at least
    ``revisit_from`` bytes are stored once; rows that repeat the id of a response are responses
    too. A lost task writes its archive anew under another name, and the index names only the
    files of tasks that succeeded. An empty table gives an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    shared = (
        records.where(F.octet_length("payload") >= revisit_from)
        .groupBy("sha1").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    )
    # Only payloads that occur again are looked up; where they are few, the pages are not shuffled.
    records = records.join(stored(shared.select("sha1", "response_id"), "shared_payloads"), "sha1", "left")
    records = records.select("page_id", "url", "payload", "sha1", F.coalesce("response_id", "page_id").alias("response_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        store.create_dir(folder, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, sha1, response_id in zip(*(batch[c] for c in ("page_id", "url", "payload", "sha1", "response_id"))):
                refers = None if response_id == page_id else response_id
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                member = gzip.compress(format_record(page_id, url, payload, digest_text(sha1), refers), mtime=0)
                out.write(member)
                kind = "response" if refers is None else "revisit"
                rows.append((name, offset, len(member), page_id, url, digest_text(sha1), kind))
                offset += len(member)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    return stored(records.mapInPandas(write, INDEX), "warc_index")


def joined_ranges(ranges: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) ranges as reads (file, start, end, parts) that cover near neighbours at once."""
    file, start, end, parts = None, 0, 0, []
    for name, offset, length in ranges:
        if parts and (name != file or offset > end + GAP_BYTES or offset + length > start + READ_BYTES):
            yield file, start, end, parts
            parts = []
        if not parts:
            file, start, end = name, offset, offset
        end = max(end, offset + length)
        parts.append((offset, length))
    if parts:
        yield file, start, end, parts


def read_records(selected: DataFrame, path: str) -> DataFrame:
    """The records that the rows of ``selected``, chosen from the index, point to.

    A revisit has a null payload; its size and digest are those of the full payload. The number of tasks follows the
    bytes to read, as the rows of the index say nothing of them.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        for batch in batches:
            for name, start, end, parts in joined_ranges(zip(batch["file"], batch["offset"], batch["length"])):
                with store.open_input_file(f"{folder}/{name}") as archive:
                    data = archive.read_at(end - start, start)
                found = [parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in parts]
                yield pd.DataFrame(found).assign(refers_to=pd.array([r["refers_to"] for r in found], dtype="Int64"))

    tasks = (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + selected.sparkSession.sparkContext.defaultParallelism
    ordered = selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORD)
