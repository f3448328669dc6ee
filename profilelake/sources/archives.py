"""Read ZIP drops, plain or password-protected, where they land.

A landing folder is read in one of two ways. `read_landing_folder` never loads a file: it seeks to
the directory of each archive, deals the members over the tasks by size and reads each from its place,
so one large archive is shared out and may be of any size. `read_archives` takes a listing that
holds the bytes, as Spark's `binaryFile` reader yields it, one archive a task; it works with every
store that Spark reads. Both open archives with Python's `zipfile` and yield lines in bounded
batches; nothing is staged on a local disk and no archive passes through the driver. Files are
recognised as archives by content, not by name; anything else is skipped.

The task functions are built as closures that import only the standard library, pandas and pyarrow, so
executors need nothing of this package installed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.operators.ranking import rank_rows
from profilelake.schema import ARCHIVE_LINE_SCHEMA
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

ARCHIVE_INVENTORY_DDL = "path string, is_zip boolean, encrypted boolean, members bigint, lines bigint"

# A batch handed back to Spark ends at so many lines, or characters if the lines are long.
BATCH_LINES = 20_000
BATCH_CHARS = 32_000_000

MEMBER_DDL = "path string, member string, number int, packed_bytes bigint, bytes bigint, encrypted boolean"

# Packed bytes that a task reads at least, once there are more tasks than cores. A member is never split.
TASK_BYTES = 128 << 20


def archive_password(passphrase: str | None) -> bytes | None:
    """The archive password: UTF-8 bytes of the lower-case hex SHA-256 of the passphrase."""
    if passphrase is None:
        return None
    return hashlib.sha256(passphrase.encode("utf-8")).hexdigest().encode("utf-8")


def list_drops(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under a landing folder with its bytes, as `binaryFile` yields it."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def _member_reader(password: bytes | None) -> Callable:
    """A function (path, file) -> iterator of (member, encrypted, lines) for one open file, or for one
    member of it if its number is given.

    `lines` streams the member's text, split at newlines, so memory stays bounded however large
    a member is; it must be consumed before the next member is taken. Nothing is yielded for a
    file that is not a complete ZIP archive. An encrypted member that does not open with the
    password fails the task, naming the archive but never the password.
    """

    def members(path: str, file: BinaryIO, number: int | None = None) -> Iterator[tuple[str, bool, Iterator[str]]]:
        import zipfile
        import zlib

        failures = (RuntimeError, zlib.error, zipfile.BadZipFile, EOFError, NotImplementedError)

        def problem(name: str, encrypted: bool, error: Exception) -> ValueError:
            if encrypted:
                return ValueError(f"archive {path}: member {name} does not open with the given passphrase")
            return ValueError(f"archive {path}: member {name} is damaged: {error}")

        def lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo, encrypted: bool) -> Iterator[str]:
            try:
                stream = archive.open(info, pwd=password if encrypted else None)
            except failures as error:
                raise problem(info.filename, encrypted, error) from None
            with stream:
                try:
                    for raw in stream:
                        yield (raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8", errors="replace")
                except failures as error:
                    raise problem(info.filename, encrypted, error) from None

        if not zipfile.is_zipfile(file):
            return
        try:
            archive = zipfile.ZipFile(file)
        except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError):
            return
        with archive:
            for info in archive.infolist() if number is None else [archive.infolist()[number]]:
                if info.is_dir():
                    continue
                encrypted = bool(info.flag_bits & 0x1)
                if encrypted and password is None:
                    raise ValueError(
                        f"archive {path}: member {info.filename} is encrypted and no passphrase was given"
                    )
                yield info.filename, encrypted, lines(archive, info, encrypted)

    return members


def _line_batches(max_lines: int, max_chars: int) -> Callable:
    """A function that gives the lines of (archive, member, lines) as rows, in bounded batches."""

    def batches(members: Iterator[tuple[str, str, Iterator[str]]]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        types = {"archive": pa.string(), "member": pa.string(), "line_no": pa.int64(), "line": pa.string()}
        columns: dict[str, list] = {name: [] for name in types}
        held = 0
        for archive, member, lines in members:
            for line_no, line in enumerate(lines, 1):
                for values, value in zip(columns.values(), (archive, member, line_no, line)):
                    values.append(value)
                held += len(line)
                if len(columns["line"]) >= max_lines or held >= max_chars:
                    yield pa.RecordBatch.from_pydict(columns, pa.schema(types))
                    columns, held = {name: [] for name in columns}, 0
        if columns["line"]:
            yield pa.RecordBatch.from_pydict(columns, pa.schema(types))

    return batches


def _stored_files() -> Callable:
    """A function that gives the files of a listing one by one as (path, open file).

    A batch holds many files; only the one that is being read is copied out of it.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
        import io

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield path.as_py(), io.BytesIO(content.as_py())
            # Let go of it before the next one is loaded.
            batch = content = None

    return files


def _lines_task(password: bytes | None, only_encrypted: bool = False) -> Callable:
    members, in_batches, files = _member_reader(password), _line_batches(BATCH_LINES, BATCH_CHARS), _stored_files()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(
            (path, member, lines)
            for path, file in files(batches)
            for member, encrypted, lines in members(path, file)
            if encrypted or not only_encrypted
        )

    return read


def file_opener() -> Callable[[str], BinaryIO]:
    """A function that opens a stored file for seeking: nothing is read but what is asked for."""

    def open_stored(path: str) -> BinaryIO:
        from pyarrow import fs

        if path.startswith("file:"):
            return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
        system, place = fs.FileSystem.from_uri(path)
        return system.open_input_file(place)

    return open_stored


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write every row of `files(path, content)` to a file of its own and return where: path, length.

    Paths are relative to `folder`, which all tasks must reach. A repeated task writes the same file again.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        from pyarrow import fs

        for batch in batches:
            paths = [f"{folder}/{path}" for path in batch["path"]]
            for path, content in zip(paths, batch["content"]):
                system, place = fs.FileSystem.from_uri(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                with system.open_output_stream(place) as file:
                    file.write(content)
            yield pd.DataFrame({"path": paths, "length": [len(content) for content in batch["content"]]})

    return files.select("path", "content").mapInPandas(write, "path string, length long")


def _inventory_task(password: bytes | None) -> Callable:
    members, files = _member_reader(password), _stored_files()

    def inventory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zipfile

        import pyarrow as pa

        types = {"path": pa.string(), "is_zip": pa.bool_(), "encrypted": pa.bool_(), "members": pa.int64(), "lines": pa.int64()}
        for path, file in files(batches):
            is_zip = zipfile.is_zipfile(file)
            if is_zip:
                try:
                    zipfile.ZipFile(file).close()
                except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError):
                    is_zip = False
            row = {"path": path, "is_zip": is_zip}
            if is_zip:
                row |= {"encrypted": False, "members": 0, "lines": 0}
                for _, member_encrypted, lines in members(path, file):
                    row["encrypted"] = row["encrypted"] or member_encrypted
                    row["members"] += 1
                    row["lines"] += sum(1 for _ in lines)
            yield pa.RecordBatch.from_pylist([row], pa.schema(types))

    return inventory


def read_archives(drops: DataFrame, passphrase: str | None = None) -> DataFrame:
    """Every line of every member of every ZIP archive in a file listing.

    `drops` has the `binaryFile` columns `path` and `content`. Output columns: archive (the
    file's path), member, line_no (1-based within the member) and line, its text without the
    newline. Members with the same name in different archives are all read.
    """
    task = _lines_task(archive_password(passphrase))
    return drops.select("path", "content").mapInArrow(task, ARCHIVE_LINE_SCHEMA)


def archive_inventory(drops: DataFrame, passphrase: str | None = None) -> DataFrame:
    """One row per file: whether it is a complete ZIP archive, whether any member is encrypted,
    and its number of members and lines (null for files that are not archives)."""
    task = _inventory_task(archive_password(passphrase))
    return drops.select("path", "content").mapInArrow(task, ARCHIVE_INVENTORY_DDL)


def encrypted_lines(drops: DataFrame, passphrase: str | None) -> DataFrame:
    """The lines of encrypted members only, as `read_archives` yields them."""
    task = _lines_task(archive_password(passphrase), only_encrypted=True)
    return drops.select("path", "content").mapInArrow(task, ARCHIVE_LINE_SCHEMA)


def archive_members(files: DataFrame) -> DataFrame:
    """One row per member of every complete ZIP archive among stored `files(path)`: path, member,
    number (its place in the archive), packed_bytes, bytes and encrypted.

    Only the end of each file is read, where archives keep their directory. Paths are those of
    a shared folder or of a store that pyarrow opens (S3, GCS, HDFS with libhdfs).
    """
    open_stored, names = file_opener(), [column.split()[0] for column in MEMBER_DDL.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zipfile

        import pandas as pd

        for batch in batches:
            rows = []
            for path in batch["path"]:
                with open_stored(path) as file:
                    # An archive ends with a record of 22 bytes at least; is_zipfile seeks back so far.
                    if file.size() < 22 or not zipfile.is_zipfile(file):
                        continue
                    try:
                        members = zipfile.ZipFile(file).infolist()
                    except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError):
                        continue
                rows += [
                    (path, info.filename, number, info.compress_size, info.file_size, bool(info.flag_bits & 1))
                    for number, info in enumerate(members)
                    if not info.is_dir()
                ]
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return files.select("path").mapInPandas(read, MEMBER_DDL)


def dealt_by_size(members: DataFrame) -> DataFrame:
    """`archive_members` dealt over tasks: each member to one of its own, or the largest to different
    ones where TASK_BYTES allow fewer tasks than there are members."""
    spark = members.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Stored first, as ranking reads its input twice, and each read opens every archive.
    path = fresh_path(spark, "archive-members")
    write_table(members, path)
    ranked = rank_rows(read_table(spark, path), [F.col("packed_bytes").desc(), F.col("path"), F.col("number")])
    n, packed = ranked.agg(F.count("*"), F.coalesce(F.sum("packed_bytes"), F.lit(0))).first()
    tasks = max(1, min(n, max(cores, -(-packed // TASK_BYTES))))
    return ranked.repartitionById(tasks, ((F.col("rank") - 1) % tasks).cast("int")).drop("rank")


def read_members(members: DataFrame, passphrase: str | None = None) -> DataFrame:
    """The lines of `archive_members`, as `read_archives` yields them, each member read from its place."""
    open_members, open_stored = _member_reader(archive_password(passphrase)), file_opener()
    in_batches = _line_batches(BATCH_LINES, BATCH_CHARS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened() -> Iterator[tuple[str, str, Iterator[str]]]:
            for batch in batches:
                for path, number in zip(batch["path"].to_pylist(), batch["number"].to_pylist()):
                    with open_stored(path) as file:
                        for member, _, lines in open_members(path, file, number):
                            yield path, member, lines

        yield from in_batches(opened())

    return members.select("path", "number").mapInArrow(read, ARCHIVE_LINE_SCHEMA)


def read_landing_folder(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """Every line of every archive anywhere under a landing folder, as `read_archives` yields them."""
    # The listing has a column of contents too; as it is not asked for, no file is loaded.
    files = list_drops(spark, folder).select("path")
    return read_members(dealt_by_size(archive_members(files)), passphrase)
