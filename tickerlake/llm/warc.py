"""Web archives packed in ZIP files: writing them, and reading records in place.

An archive is a ZIP file with two stored (uncompressed) members: the records,
each its own gzip member, and an index with every record's place. A reader
looks up the members in the ZIP directory, then the records in the index, and
fetches just their byte ranges; nothing is extracted.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Record bytes after which a task begins another archive.
ARCHIVE_BYTES = 64 << 20
#: Payloads of fewer bytes are always stored whole.
LEAST_REVISIT_BYTES = 100
#: Neighbouring records are fetched together up to so many bytes.
FETCH_BYTES = 4 << 20


class Member(NamedTuple):
    """A file in a ZIP archive: where its local header starts, its stored size and compression method."""

    header: int
    size: int
    method: int


def file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of ``uri``; ``s3a`` is read as ``s3``."""
    return pa.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def zip_members(file: BinaryIO) -> dict[str, Member]:
    """Members by name, from the central directory; ZIP64 archives have theirs in wider fields."""
    total = file.seek(0, 2)
    tail_at = file.seek(max(0, total - (1 << 16) - 22 - 20))
    tail = file.read(total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        wide = file.read(56)
        count, size, start = struct.unpack_from("<QQQ", wide, 32)
    file.seek(start)
    directory, at, members = file.read(size), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only the fields that are full in the narrow record follow, in this order.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + length :]
        members[name] = Member(header, packed, method)
        at += 46 + name_size + extra_size + comment_size
    return members


def member_start(file: BinaryIO, member: Member) -> int:
    """Offset of a stored member's first byte; a compressed one can't be read in place."""
    if member.method != 0:
        raise ValueError("the archive member is compressed")
    file.seek(member.header + 26)
    name_size, extra_size = struct.unpack("<HH", file.read(4))
    return member.header + 30 + name_size + extra_size


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or with a revisit record that has no payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", "" if url is None else json.dumps(url)[1:-1]),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else ""),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else ""),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return zlib.compress(head.encode() + block + b"\r\n\r\n", 1, 31)


class Record(NamedTuple):
    """A record as read: ``payload_bytes`` and ``digest`` are those of the full payload, also for revisits."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    digest: str
    payload: bytes | None


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(packed: bytes) -> Record:
    """Read one gzip member. The digest of a stored payload is computed and must equal the record's."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    url = json.loads(f'"{fields["WARC-Target-URI"]}"') if "WARC-Target-URI" in fields else None
    return Record(_page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size, digest, None if revisit else payload)


def read_records(file: BinaryIO, places: list[tuple[int, int]] | None = None) -> Iterator[Record]:
    """Records of an open archive by offset and length; by default all that its index lists."""
    members = zip_members(file)
    if places is None:
        file_at = member_start(file, members[INDEX])
        file.seek(file_at)
        places = [(x["offset"], x["length"]) for x in map(json.loads, file.read(members[INDEX].size).splitlines())]
    start, at = member_start(file, members[RECORDS]), 0
    while at < len(places):
        first, stop = places[at][0], at + 1
        while stop < len(places) and places[stop][0] == sum(places[stop - 1]) and sum(places[stop]) - first <= FETCH_BYTES:
            stop += 1
        file.seek(start + first)
        fetched = file.read(sum(places[stop - 1]) - first)
        for offset, length in places[at:stop]:
            yield parse_record(fetched[offset - first : offset - first + length])
        at = stop


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    ``folder`` is a URI or path that all executors share. Of pages with equal
    payloads of at least ``LEAST_REVISIT_BYTES`` bytes, that with the smallest
    ``page_id`` is stored and the others refer to it. A null page has an empty
    payload. Returns the archives' ``path`` and number of ``records``: compute
    it once and read only the archives it lists, as a task that was repeated
    leaves others.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    first = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    refers = F.when(long & (F.col("first") != F.coalesce("page_id", F.lit(-1))), F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        records = (x for b in batches for s in range(0, b.num_rows, 200) for x in zip(*(c.to_pylist() for c in b.slice(s, 200).columns), strict=True))
        record = next(records, None)
        while record:
            name, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(name) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while record and at < ARCHIVE_BYTES:
                        packed = warc_record(*record)
                        member.write(packed)
                        index.append(json.dumps({"page_id": record[0], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        record = next(records, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(index)])], ["path", "records"])

    return rows.mapInArrow(run, "path string, records long")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the ``archives`` (``path``) that were written to ``folder``, one task per archive.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload``, which is null for
    revisits and where ``payloads`` is false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            with system.open_input_file(path) as file:
                held: list[Record] = []
                size = 0
                for record in read_records(file):
                    held.append(record if payloads else record._replace(payload=None))
                    size += len(held[-1].payload or b"") + 100
                    if size > FETCH_BYTES:
                        yield _batch(held)
                        held, size = [], 0
                yield _batch(held)

    def _batch(records: list[Record]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], t) for i, t in enumerate(types)],
                                          ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    # With a number of its own, adaptive execution doesn't merge the few paths into one task.
    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
