"""Web archives: WARC records in ZIP packages, written from pages and read back by range.

A package is a ZIP file whose members are stored, not compressed: `archive/data.warc.gz`, in
which every record is a gzip member of its own, and `indexes/index.cdxj`, which tells where each
record starts. The reader finds the members through the ZIP directory and reads each record from
its place in the stored file, without unpacking anything else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelake.session import fresh_path
from profilelake.sources.archives import file_opener
from profilelake.sources.tables import read_table, write_table

PACKAGE_BYTES = 4 << 20
CAPTURED = "1970-01-01T00:00:00Z"

_END = b"PK\x05\x06"
_END64 = b"PK\x06\x06"
_ENTRY = b"PK\x01\x02"
_MAX32 = 0xFFFFFFFF
_MAX16 = 0xFFFF
_READ_BYTES = 1 << 20
_ID = "urn:page:"


def base32_sha1(payload: bytes) -> str:
    """SHA-1 digest of a payload, in bare upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit leaves the payload out and names the record that has it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP package of compressed records, given as (url, gzip member)."""
    index, offset = [], 0
    for url, record in records:
        place = {"filename": "data.warc.gz", "offset": offset, "length": len(record)}
        index.append(f"{url} {json.dumps(place)}\n")
        offset += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        for name, content in (
            ("archive/data.warc.gz", b"".join(record for _, record in records)),
            ("indexes/index.cdxj", "".join(index).encode()),
        ):
            archive.writestr(zipfile.ZipInfo(name), content)
    return out.getvalue()


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0, date: str = CAPTURED) -> DataFrame:
    """Pack `pages(page_id, url, html)` into archives, one row per package.

    The result has the columns of a binary-file listing: path, length, content. A null html is an
    empty payload. Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    largest page_id keeps the payload and the others become revisits of it. Pages without an id
    revisit one with an id; copies that all lack one, or repeat the largest, all keep the payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    large = F.octet_length("html") >= min_revisit_bytes
    kept = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    # Stored before the join, or Spark would not split a payload that a large share of the pages has.
    path = fresh_path(pages.sparkSession, "copied-payloads")
    write_table(kept.where("n > 1"), path)
    kept = read_table(pages.sparkSession, path)
    # Only pages with copies are joined by digest; the payloads are then dealt out by page, evenly.
    revisits = (
        rows.where(large)
        .select("page_id", "digest")
        .join(kept, "digest")
        .where(F.coalesce(F.col("page_id") < F.col("kept"), F.col("kept").isNotNull()))
        .select(
            F.col("page_id").alias("copy_id"),
            F.col("digest").alias("copy_digest"),
            F.col("kept").cast("string").alias("refers_to"),
        )
        .distinct()
    )
    is_copy = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        records: list[tuple[str, bytes]] = []
        held = 0

        def flush() -> pd.DataFrame:
            content = package(records)
            path = f"pages-{task:05d}-{number:05d}.wacz"
            return pd.DataFrame({"path": [path], "length": [len(content)], "content": [content]})

        for batch in batches:
            for page, url, html, target in zip(
                batch["page_id"], batch["url"], batch["html"], batch["refers_to"], strict=True
            ):
                record = warc_record(page, url, html.encode(), target, date)
                packed = zlib.compress(record, 1, wbits=31)
                records.append(("".join((url or "-").split()), packed))
                held += len(packed)
                if held >= PACKAGE_BYTES:
                    yield flush()
                    records, held, number = [], 0, number + 1
        if records:
            yield flush()

    # Ids travel as text, as pandas turns whole numbers beside nulls into floats.
    return (
        rows.join(revisits, is_copy, "left")
        .select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "refers_to")
        .mapInPandas(write, "path string, length long, content binary")
    )


class StoredFile:
    """A stored file that is read by slices, each from its place."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, place: slice) -> bytes:
        start, end, _ = place.indices(self._size)
        self._file.seek(start)
        return self._file.read(max(end - start, 0))


# What holds a package: its bytes, or its file.
Package = memoryview | StoredFile


def zip_members(package: Package) -> dict[str, tuple[int, int, int]]:
    """Members of a ZIP file by name: where their local header starts, their stored length, their method.

    Reads the central directory, through the ZIP64 records where the plain ones are full.
    Raises ValueError if there is no directory.
    """
    tail_start = max(0, len(package) - 22 - _MAX16)
    tail = bytes(package[tail_start:])
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no central directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == _MAX16 or _MAX32 in (size, start)) and end >= 20:
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        if bytes(package[at : at + 4]) == _END64:
            count, size, start = struct.unpack("<QQQ", package[at + 32 : at + 56])
    directory = bytes(package[start : start + size])
    members, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("the central directory of the ZIP file is damaged")
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = at + 46 + n_name
        at = extra + n_extra + n_comment
        while extra + 4 <= at - n_comment:
            kind, length = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                # 64-bit values stand here for the fields that are full, in this order.
                full = [size == _MAX32, packed == _MAX32, header == _MAX32]
                values = iter(struct.unpack_from(f"<{sum(full)}Q", directory, extra + 4))
                size, packed, header = (
                    next(values) if is_full else value
                    for is_full, value in zip(full, (size, packed, header), strict=True)
                )
            extra += 4 + length
        members[name] = header, packed, method
    return members


def member_start(package: Package, header: int) -> int:
    """Where the data of the member with this local header starts."""
    n_name, n_extra = struct.unpack("<HH", package[header + 26 : header + 30])
    return header + 30 + n_name + n_extra


def index_entries(lines: Iterable[bytes]) -> Iterator[tuple[str, int, int | None]]:
    """Archive, offset and length of every record in an index; the length is None if it isn't given.

    A line ends in a JSON object (CDXJ), or has fields named by letters in the first line (CDX).
    """
    letters: list[str] = []
    for line in lines:
        fields = line.decode("utf-8", "replace").split()
        if not fields or fields[0].startswith("!"):
            continue
        if fields[0] == "CDX":
            letters = fields[1:]
        elif letters:
            entry = dict(zip(letters, fields))
            length = entry.get("S", "-")
            yield entry["g"], int(entry["V"]), int(length) if length != "-" else None
        else:
            entry = json.loads(line[line.index(b"{") :])
            yield entry["filename"], int(entry["offset"]), int(entry["length"]) if "length" in entry else None


def record_places(package: Package) -> Iterator[tuple[int, int | None]]:
    """Start and length of every indexed record of the stored archive members.

    Raises ValueError if archives have no index, or are compressed once more by the package, so that
    none of their records can be read from its place.
    """
    members = zip_members(package)
    starts = {}
    for name, (header, _, method) in members.items():
        if name.endswith((".warc.gz", ".warc")):
            if method != zipfile.ZIP_STORED:
                raise ValueError(f"{name} is compressed in its package and has no records to read by place")
            starts[name.rpartition("/")[2]] = member_start(package, header)
    indexes = [name for name in members if name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz"))]
    if starts and not indexes:
        raise ValueError("the package holds archives but no index of their records")
    for name in indexes:
        header, length, method = members[name]
        start = member_start(package, header)
        content = bytes(package[start : start + length])
        if method != zipfile.ZIP_STORED:
            content = zlib.decompress(content, wbits=-15)
        if name.endswith(".gz"):
            content = gzip.decompress(content)
        for archive, offset, size in index_entries(content.splitlines()):
            archive = archive.rpartition("/")[2]
            if archive not in starts:
                raise ValueError(f"{name} lists records of {archive}, which is not in the package")
            yield starts[archive] + offset, size


def record_at(package: Package, start: int, length: int | None) -> bytes:
    """The uncompressed record that starts at a place of a package."""
    if length is None:
        unpack, out = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not (part := bytes(package[start : start + _READ_BYTES])):
                raise ValueError("a record is cut off")
            out.append(unpack.decompress(part))
            start += len(part)
        return b"".join(out)
    content = bytes(package[start : start + length])
    return zlib.decompress(content, wbits=31) if content.startswith(b"\x1f\x8b") else content


def read_record(record: bytes) -> dict:
    """Fields of one uncompressed WARC record as `read_archives` returns them."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    # A revisit has no payload; the HTTP header it repeats still tells the payload's length.
    length = int(http.decode().partition("Content-Length: ")[2].split("\r\n")[0]) if revisit else len(body)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base32_sha1(body)
    page = lambda name: headers.get(name, "").strip("<>").removeprefix(_ID) or None
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "url": headers.get("WARC-Target-URI"),
        "payload": None if revisit else body,
    }


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of all packages in `packages`, one row per record.

    With a column `content`, packages are read from there, as a binary-file listing has them. Without, each
    file named in `path` is opened and only its directory, its indexes and its records are read, each from its
    place, whatever the size of the package.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, url and, unless
    `with_payload` is off, payload (null for a revisit). Digest and length are those of the full
    payload. Null or empty content holds no record; what is no ZIP file, or has archives whose records
    cannot be found, is an error.
    """
    schema = (
        "page_id string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to string, url string" + ", payload binary" * with_payload
    )
    names = [field.split()[0] for field in schema.split(", ")]
    open_stored = file_opener()

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[Package]:
        for batch in batches:
            if "content" in batch:
                yield from (memoryview(content) for content in batch["content"] if content)
                continue
            for path in batch["path"]:
                with open_stored(path) as file:
                    yield StoredFile(file)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for package in opened(batches):
            rows, held = [], 0
            for start, length in record_places(package):
                rows.append(read_record(record_at(package, start, length)))
                held += len(rows[-1]["payload"] or b"")
                if held >= PACKAGE_BYTES * 8:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    records = packages.select("content" if "content" in packages.columns else "path").mapInPandas(read, schema)
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
