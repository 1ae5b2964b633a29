"""Web archives (WARC files) of pages, with an index that comes before every read.

Writing packs each page into a gzip member of its own and notes in the index where the member lies. A payload that
several pages share is written once; the others become revisit records, which point to it. Reading starts from
rows of the index: sorted by file and offset, neighbouring byte ranges are joined, so that a few long reads
fetch the chosen records and nothing else is opened.

Files lie in a folder that all executors can reach: a path, or a URI that Arrow's file systems know.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import parts_of
from strata.llm.staging import staged
from strata.session import checkpoint_dir

ARCHIVE_BYTES = 256_000_000  # a file ends with the record that reaches this size
PART_BYTES = 8_000_000  # pages packed before they are written
SMALLEST_SHARED = 1000  # bytes of a payload from which copies become revisits
# Gaps up to this size are read over rather than left out; a joined range ends at the size below, or with its only record.
GAP_BYTES, RANGE_BYTES = 64_000, 8_000_000
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, url string, record_type string, payload_digest string, file string, offset long, length long"


def record_uri(key: str) -> str:
    return f"<urn:page:{quote(key, safe='')}>"


def header_value(text: str) -> str:
    """Text that can't end a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", text)


def record_bytes(key: str | None, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit has the response's headers and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    fields = [("WARC-Type", RESPONSE if original is None else REVISIT),
              ("WARC-Record-ID", f"<{uuid.uuid4().urn}>" if key is None else record_uri(key)),
              ("WARC-Date", date), ("WARC-Target-URI", None if url is None else header_value(url)),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("WARC-Profile", None if original is None else SAME_PAYLOAD),
              ("WARC-Refers-To", None if original is None else record_uri(original)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> tuple:
    """``record_id, record_type, refers_to, payload_digest, payload_bytes, payload`` of one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = parse_headers(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    told = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    size = int(parse_headers(http)["content-length"])
    if fields["warc-type"] == RESPONSE and (len(payload) != size or hashlib.sha1(payload).hexdigest() != told):
        raise ValueError(f"record {fields['warc-record-id']} doesn't hold the payload that it was written with")
    original = re.fullmatch(r"<urn:page:(.*)>", fields.get("warc-refers-to", ""))
    return (fields["warc-type"], unquote(original[1]) if original else None, told, size,
            payload if fields["warc-type"] == RESPONSE else None)


def with_originals(pages: DataFrame, smallest: int) -> DataFrame:
    """``pages`` (``id, url, payload, digest``) with ``original``: the greatest id of an equal payload, null for that page itself."""
    shared = pages.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(
        F.max("id").alias("greatest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "greatest")
    other = (F.octet_length("payload") >= smallest) & ~F.col("id").eqNullSafe(F.col("greatest"))
    return pages.join(staged(shared), "digest", "left").withColumn("original", F.when(other, F.col("greatest"))).drop("greatest")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   smallest_shared: int = SMALLEST_SHARED, date: datetime | None = None) -> DataFrame:
    """Write one record per page to new files in ``folder``; returns the index, itself written as a table.

    Index: ``record_id, url, record_type, payload_digest, file, offset, length``, with the key as text for ``record_id`` and
    the SHA-1 of the full payload in hexadecimal. A null payload is empty. Of equal payloads of ``smallest_shared`` bytes
    or more, the page with the greatest key is the response and the others revisit it; pages with that same key are
    all responses, and so are equal payloads without any key. Other columns are ignored. Files of a task
    that was lost and run again are in no index.
    """
    moment = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    linked = with_originals(rows.withColumn("digest", F.sha1("payload")), smallest_shared).select(
        F.col("id").cast("string"), "payload", "url", "digest", F.col("original").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, None, 0
        try:
            for part in (p for batch in batches for p in parts_of(batch, PART_BYTES)):
                found = []
                for page, body, address, digest, original in zip(*(c.to_pylist() for c in part.columns)):
                    if out is None:
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member = record_bytes(page, address, body, digest, original, moment)
                    out.write(member)
                    found.append((page, address, RESPONSE if original is None else REVISIT, digest, name, offset, len(member)))
                    offset += len(member)
                    if offset >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                texts, numbers = [*zip(*found)][:5], [*zip(*found)][5:]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in texts), *(pa.array(c, pa.int64()) for c in numbers)],
                                                 [c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return staged(linked.mapInArrow(write, INDEX))


def joined_ranges(offsets: np.ndarray, lengths: np.ndarray, files: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last row + 1 of each run of sorted records that one read fetches."""
    start = 0
    for i in range(1, len(offsets) + 1):
        if (i == len(offsets) or files[i] != files[start] or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
                or offsets[i] + lengths[i] - offsets[start] > RANGE_BYTES):
            yield start, i
            start = i


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """The records that ``chosen`` rows of an index name: ``record_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.

    A revisit has the size and digest of its payload, and the ``record_id`` of the response that holds it. A response
    whose payload doesn't match its digest raises an error. A row chosen twice is read twice.
    """
    # Neighbours stay together, in pieces that one task reads quickly, however few files there are.
    near = chosen.select("file", "offset", "length", "record_id", "url").withColumn(
        "piece", F.floor(F.col("offset") / (8 * RANGE_BYTES))).repartition("file", "piece").sortWithinPartitions("file", "offset").drop("piece")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        source, opened = None, None
        try:
            for batch in batches:
                files, offsets, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                for start, end in joined_ranges(offsets, lengths, files):
                    if files[start] != opened:
                        if source is not None:
                            source.close()
                        source, opened = store.open_input_file(f"{root}/{files[start]}"), files[start]
                    base = offsets[start]
                    raw = source.read_at(int((offsets[start:end] + lengths[start:end]).max() - base), int(base))
                    for at in range(start, end, 200):  # unpacked pages take more room than packed ones
                        upto = min(end, at + 200)
                        found = [parse_record(raw[o - base:o - base + n]) for o, n in zip(offsets[at:upto], lengths[at:upto])]
                        kind, original, digest, size, payload = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(3).slice(at, upto - at), batch.column(4).slice(at, upto - at), pa.array(kind), pa.array(original, pa.string()),
                             pa.array(digest), pa.array(size, pa.int64()), pa.array(payload, pa.binary())],
                            ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
        finally:
            if source is not None:
                source.close()

    return near.mapInArrow(read, "record_id string, url string, record_type string, refers_to string, payload_digest string, "
                                 "payload_bytes long, payload binary")


def new_archive_folder(spark: SparkSession) -> str:
    """A folder of its own for one set of archives, in the checkpoint folder that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
