"""Web archives: round trips, and recovery from damage that the tests do on purpose."""

from __future__ import annotations

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from topicmill.llm import archives
from topicmill.session import fresh_path

ROWS = [
    (1, "https://a.example/1", "<p>one</p>"), (2, "https://a.example/ 2\r\n", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "x", None), (5, "y", ""), (6, "z", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 3), (7, "long", "line\n" * 40_000),
    (None, "n", "<p>same</p>"), (2, "https://a.example/ 2\r\n", "<p>same</p>"),
]


def digest(html: str | None) -> str:
    return b32encode(sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, compress):
    pages = spark.createDataFrame([(*r, "extra") for r in ROWS], "page_id long, url string, html string, digest string")
    path = fresh_path(spark, "archives-test")
    archives.write_archives(pages, path, compress, datetime(2024, 5, 1, tzinfo=UTC))
    found = archives.read_archives(spark, path).collect()
    assert not [r for r in found if r["problem"]] and {r["date"] for r in found} == {"2024-05-01T00:00:00Z"}
    expected = []
    for number, _, html in ROWS:
        first = {"<p>same</p>": 2, None: 4, "": 4}.get(html)
        revisit = first is not None and number != first
        name = f"<urn:page:{'' if number is None else number}>"
        size, payload = len((html or "").encode()), None if revisit else (html or "").encode()
        expected.append((name, "revisit" if revisit else "response", f"<urn:page:{first}>" if revisit else None, size, digest(html), payload))
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in found]
    assert sorted(map(repr, [(*g[:5], g[5] or None) for g in got])) == sorted(map(repr, [(*e[:5], e[5] or None) for e in expected]))


def test_members_are_plain_gzip(spark):
    path = fresh_path(spark, "archives-test")
    archives.write_archives(spark.createDataFrame(ROWS[:3], "page_id long, url string, html string").coalesce(1), path)
    content = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect())
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 3


def test_no_pages(spark):
    path = fresh_path(spark, "archives-test")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).isEmpty()


def records(compress: bool) -> list[bytes]:
    made = [archives.page_record(i, b"u", b"text %d " % i * 50, digest(f"text {i} " * 50), None, "2024-05-01T00:00:00Z") for i in range(5)]
    return [gzip.compress(m) for m in made] if compress else made


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("damage", ["flip", "cut", "noise", "head", "tail"])
def test_later_records_are_recovered(compress, damage):
    parts = records(compress)
    lost = {"flip": {2}, "cut": {2}, "noise": set(), "head": {0}, "tail": {4}}[damage]
    if damage == "flip":
        middle = len(parts[2]) - 40
        parts[2] = parts[2][:middle] + bytes([parts[2][middle] ^ 1]) + parts[2][middle + 1:]
    elif damage == "cut":
        parts[2] = parts[2][:-30]
    elif damage == "noise":
        parts[2] = b"\x1f\x8b\x08 no member, WARC/ nor version" + parts[2]
    elif damage == "head":
        parts[0] = parts[0][5:]
    else:
        parts[4] = parts[4][:-9]
    data = b"".join(parts)
    rows = list(archives.salvaged(data))
    found = [r["record_id"] for r in rows if "problem" not in r]
    assert found == [f"<urn:page:{i}>" for i in range(5) if i not in lost]
    gaps = [r for r in rows if "problem" in r]
    assert len(gaps) == 1 and gaps[0]["problem"]
    # records and gaps cover the whole file
    assert sum(r["length"] for r in rows) == len(data)
    assert [r["offset"] for r in rows] == [sum(r["length"] for r in rows[:i]) for i in range(len(rows))]


def test_padding_and_several_records_in_one_member():
    plain = records(False)
    data = gzip.compress(plain[0] + plain[1]) + b"\0" * 7 + plain[2]
    assert [r.get("record_id") for r in archives.salvaged(data)] == ["<urn:page:0>", "<urn:page:1>", "<urn:page:2>"]


def test_gaps_are_listed(spark):
    path = fresh_path(spark, "archives-test")
    row = spark.createDataFrame([("no archive at all",)], "value string")
    row.write.text(path)
    found = archives.gaps(archives.read_archives(spark, path)).collect()
    assert [(r["offset"], r["length"], r["problem"]) for r in found] == [(0, 18, "no version line")]
