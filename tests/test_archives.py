"""The archive source, on archives the test builds and on the whole small landing table."""

import datetime
import tracemalloc

import pyarrow as pa
import pytest
from helpers import multiset
from pyspark.sql import functions as F
from zip_writer import zip_bytes

from profilelake.schema import DROP_SCHEMA
from profilelake.sources import archives

# Made up for the test: a passphrase and small profile-like members.
PASSPHRASE = "test-only-passphrase"
PLAIN = [("customers.json", b'{"customer_id": "P1"}\n{"customer_id": "P2"}\n'), ("customers_1.json", b"\n\n{}")]
SECRET = [("customers.json", b'{"customer_id": "S1"}\r\n  \n')]
OTHER = [("customers.json", b'{"customer_id": "O1"}\n')]


def _drop(path, content):
    when = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    return (path, when, len(content), bytearray(content))


@pytest.fixture(scope="module")
def listing(spark):
    password = archives.archive_password(PASSPHRASE)
    plain = zip_bytes(PLAIN)
    rows = [
        _drop("file:/landing/a/profiles_000.zip", plain),
        _drop("file:/landing/a/profiles_001.zip", zip_bytes(SECRET, password)),
        _drop("file:/landing/b/data.bin", zip_bytes(OTHER)),
        _drop("file:/landing/b/manifest_000.txt", b"profiles_000.zip 2 members\n"),
        _drop("file:/landing/b/profiles_000_retry.zip", plain[: len(plain) // 2]),
    ]
    return spark.createDataFrame(rows, DROP_SCHEMA)


def test_password_is_hex_sha256_of_the_passphrase():
    import hashlib

    assert archives.archive_password("abc") == hashlib.sha256(b"abc").hexdigest().encode()
    assert archives.archive_password(None) is None


def test_lines_of_every_archive_member(listing):
    lines = archives.read_archives(listing, PASSPHRASE).collect()
    assert multiset(lines) == multiset(
        [
            ("file:/landing/a/profiles_000.zip", "customers.json", 1, '{"customer_id": "P1"}'),
            ("file:/landing/a/profiles_000.zip", "customers.json", 2, '{"customer_id": "P2"}'),
            ("file:/landing/a/profiles_000.zip", "customers_1.json", 1, ""),
            ("file:/landing/a/profiles_000.zip", "customers_1.json", 2, ""),
            ("file:/landing/a/profiles_000.zip", "customers_1.json", 3, "{}"),
            ("file:/landing/a/profiles_001.zip", "customers.json", 1, '{"customer_id": "S1"}\r'),
            ("file:/landing/a/profiles_001.zip", "customers.json", 2, "  "),
            ("file:/landing/b/data.bin", "customers.json", 1, '{"customer_id": "O1"}'),
        ]
    )


def test_files_of_a_batch_are_copied_one_at_a_time():
    # Made-up files, none of them an archive.
    batch = pa.RecordBatch.from_pydict({"path": [f"file:/landing/{i}" for i in range(40)], "content": [bytes(1 << 20)] * 40})
    tracemalloc.start()
    try:
        rows = list(archives._lines_task(None)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == [] and peak < 5 << 20


def test_only_encrypted_members(listing):
    lines = archives.encrypted_lines(listing, PASSPHRASE).collect()
    assert {(r.archive, r.line_no) for r in lines} == {
        ("file:/landing/a/profiles_001.zip", 1),
        ("file:/landing/a/profiles_001.zip", 2),
    }


def test_inventory(listing):
    found = {r.path: tuple(r)[1:] for r in archives.archive_inventory(listing, PASSPHRASE).collect()}
    assert found == {
        "file:/landing/a/profiles_000.zip": (True, False, 2, 5),
        "file:/landing/a/profiles_001.zip": (True, True, 1, 2),
        "file:/landing/b/data.bin": (True, False, 1, 1),
        "file:/landing/b/manifest_000.txt": (False, None, None, None),
        "file:/landing/b/profiles_000_retry.zip": (False, None, None, None),
    }


@pytest.mark.parametrize("passphrase", ["not-the-passphrase", None])
def test_wrong_or_missing_passphrase_names_the_archive_only(listing, passphrase):
    with pytest.raises(Exception) as failure:
        archives.read_archives(listing, passphrase).collect()
    text = str(failure.value)
    assert "profiles_001.zip" in text
    assert "not-the-passphrase" not in text
    assert archives.archive_password("not-the-passphrase").decode() not in text


def test_landing_folder_is_read_by_content(spark, tmp_path):
    folder = tmp_path / "landing" / "2026-03-01"
    folder.mkdir(parents=True)
    (folder / "data.bin").write_bytes(zip_bytes(OTHER))
    (folder / "manifest.txt").write_bytes(b"not an archive\n")
    lines = archives.read_archives(archives.list_drops(spark, str(tmp_path / "landing"))).collect()
    assert [(r.member, r.line) for r in lines] == [("customers.json", '{"customer_id": "O1"}')]


@pytest.fixture
def landing(tmp_path):
    """A landing folder with files made for the test; a name with a space is read too."""
    files = {
        "day 1/profiles.zip": zip_bytes([(f"customers_{i}.json", b"{}\n" * (i + 1)) for i in range(3)]),
        "day 2/secret.zip": zip_bytes(SECRET, archives.archive_password(PASSPHRASE)),
        "day 2/manifest.txt": b"profiles.zip 3 members",
        "day 2/cut.zip": zip_bytes(PLAIN)[:60],
        "day 2/empty.zip": b"",
    }
    for name, content in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    return tmp_path


def test_members_of_a_folder_are_read_from_their_places(spark, landing):
    whole = archives.read_archives(archives.list_drops(spark, str(landing)), PASSPHRASE)
    by_member = archives.read_landing_folder(spark, str(landing), PASSPHRASE)
    assert multiset(by_member.collect()) == multiset(whole.collect())
    assert by_member.count() == 8
    with pytest.raises(Exception, match="secret.zip: member customers.json is encrypted"):
        archives.read_landing_folder(spark, str(landing)).collect()


def test_every_member_of_an_archive_has_a_task_of_its_own(spark, landing):
    lines = archives.read_landing_folder(spark, str(landing / "day 1"))
    tasks = lines.select("member", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({row.task for row in tasks}) == len({row.member for row in tasks}) == 3


def test_a_folder_without_archives_has_no_lines(spark, landing):
    (landing / "day 3").mkdir()
    (landing / "day 3" / "notes.txt").write_text("no archive")
    assert archives.read_landing_folder(spark, str(landing / "day 3")).collect() == []


def test_archives_of_over_two_gigabytes(spark, tmp_path):
    # An archive may stand behind other data; here that is a hole, which takes no disk.
    with open(tmp_path / "large.zip", "wb") as file:
        file.seek((2 << 30) + 1000)
        file.write(zip_bytes(PLAIN))
    found = archives.read_landing_folder(spark, str(tmp_path)).collect()
    assert sorted((row.member, row.line_no) for row in found) == [
        ("customers.json", 1), ("customers.json", 2), ("customers_1.json", 1), ("customers_1.json", 2), ("customers_1.json", 3)
    ]
