"""WARC archives with an index: records are found, then read in few large ranges.

Each record is a gzip member of its own, so it can be read from its offset and
length alone.  A page whose payload an earlier page already has is stored as a
revisit record that refers to it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.python_tasks import map_batches
from quadra.runtime import materialize

INDEX_SCHEMA = "page_id long, url string, payload_digest string, path string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records at most so far apart are read at once, up to so many bytes; indexes are dealt out by so many bytes of a file.
GAP, RANGE_BYTES, TASK_BYTES = 64 << 10, 4 << 20, 32 << 20


def _urn(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple[int | None, str | None, str, int | None, str, int, bytes | None]:
    """Page, address, type, page referred to, digest, payload size, and the payload of a response."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (
        _page(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        kind,
        _page(fields.get("WARC-Refers-To")),
        digest,
        int(_fields(http)["Content-Length"]),
        payload if kind == "response" else None,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit: int = 100,
) -> DataFrame:
    """Writes a record for every page and returns the index of all records.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id holds the payload and the others revisit it; rows that
    repeat its id hold it too.  A null payload is an empty one, a null address
    is left out.  An empty table gives an empty index.  ``folder`` must be one
    that every executor reaches through pyarrow.  Each task attempt writes an
    archive of its own and only indexed records count, so lost executors leave
    no half records behind.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    again = rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
    holders = materialize(
        again.agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out, at = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(path, compression=None)
            offsets, lengths = [], []
            for page, url, payload, digest, holder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pack = zlib.compressobj(3, wbits=31)
                refers_to = None if holder == page else holder
                member = pack.compress(warc_record(page, url, payload, digest, refers_to, date)) + pack.flush()
                out.write(member)
                offsets.append(at)
                lengths.append(len(member))
                at += len(member)
            columns = [batch["page_id"], batch["url"], batch["digest"], pa.array([path] * len(offsets), pa.string())]
            columns += [pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "payload_digest", "path", "offset", "length"])
        if out:
            out.close()

    placed = rows.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", "holder")
    return materialize(map_batches(placed, write, INDEX_SCHEMA))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the indexed records, or any selection of them, in the order of the archives.

    Neighbouring records are fetched with one read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            entries = list(zip(*(batch[c].to_pylist() for c in ("path", "offset", "length")), strict=True))
            first = 0
            while first < len(entries):
                path, start, length = entries[first]
                last, end = first, start + length
                while last + 1 < len(entries):
                    following, offset, length = entries[last + 1]
                    if following != path or offset - end > GAP or offset + length - start > RANGE_BYTES:
                        break
                    last, end = last + 1, max(end, offset + length)
                with store.open_input_file(path) as file:
                    data = file.read_at(end - start, start)
                found = [
                    parse_record(zlib.decompress(data[offset - start : offset - start + length], wbits=31))
                    for _, offset, length in entries[first : last + 1]
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names
                )
                first = last + 1

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    places = index.select("path", "offset", "length")
    total = places.agg(F.sum("length")).first()[0] or 0
    dealt = places.repartitionByRange(-(-total // TASK_BYTES) or 1, "path", "offset").sortWithinPartitions("path", "offset")
    return map_batches(dealt, read, RECORD_SCHEMA)
