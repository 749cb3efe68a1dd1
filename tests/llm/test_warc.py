"""Tests for WARC round trips and for reading archives with arbitrary split sizes."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from alphaloom.llm import queries, warc
from tests.llm.corpus import LONG_TEXT, collect_by_id
from tests.support import rows


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def member(payload, level=6):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n  line\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_query_returns_every_page(spark, sample_tables):
    expected, first_id_by_payload = [], {}
    for page in (
        pq.read_table(f"{sample_tables}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append((page["page_id"], len(payload), digest(payload), *type_and_ref))
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert rows(queries.archived_pages(spark, sample_tables)) == expected


@pytest.mark.parametrize(
    ("from_bytes", "revisits"), [(0, {2: -1, 4: 3, 5: 3}), (1, {2: -1})]
)
def test_edge_case_pages_round_trip(spark, folder, from_bytes, revisits):
    # Synthetic URLs and payloads crafted to look like WARC headers and records.
    pages = [
        (2, "http://example.org/é x\r\nWARC-Type: revisit", "<p>é\r\n\r\nWARC/1.1\r\n"),
        (-1, None, "<p>é\r\n\r\nWARC/1.1\r\n"),
        (3, "", None),
        (4, "http://example.org/", ""),
        (5, "http://example.org/", ""),
        (5, "http://example.org/", ""),
        (None, "http://example.org/long", LONG_TEXT),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    output_dir = folder / "crawl 100%"
    warc.write_archives(
        pages_df.selectExpr("*", "1 AS payload", "2 AS refers_to"),
        output_dir,
        from_bytes,
    )
    id_columns = {
        "page_id": warc.parse_page_id("warc-record-id"),
        "refers_to": warc.parse_page_id("warc-refers-to"),
    }
    records = collect_by_id(
        warc.read_archives(output_dir, split_bytes=5000).withColumns(id_columns),
        "page_id",
    )

    assert len(records) == 6 and records[min(records)]["payload"] == LONG_TEXT.encode()
    for page_id, _, html in pages[:-1]:
        row = records[page_id]
        payload = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            digest(payload),
        )
        expected = (
            ("revisit", revisits[page_id], None)
            if page_id in revisits
            else ("response", None, payload)
        )
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
    assert dict(records[-1]["headers"])["warc-target-uri"] == "about:blank"
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


@pytest.mark.parametrize("split_bytes", [53, 4096, 1 << 20])
def test_reads_each_record_once_when_payloads_contain_nested_archives(
    folder, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested = b"".join(member(rng.randbytes(3000)) for _ in range(40))
    payloads = [
        b"first",
        b"\x1f\x8b\x08" * 50,
        nested,
        b"",
        member(b"inner"),
        rng.randbytes(70_000),
        member(b"x"),
    ]
    members = [member(payload, level=0) for payload in payloads]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))

    records_df = warc.read_archives(folder, split_bytes).selectExpr(
        "offset", "payload", "headers['x-note']"
    )
    offsets = accumulate(map(len, members), initial=0)
    assert rows(records_df) == [
        (offset, payload, "folded line") for offset, payload in zip(offsets, payloads)
    ]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data[:400] + b"\0" * 9 + data[409:]]
)
def test_corrupt_archive_fails_job(folder, tmp_path, damage):
    # Write a deliberately corrupted archive.
    (tmp_path / "bad.warc.gz").write_bytes(
        damage(b"".join(member(b"%d" % i) for i in range(10)))
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_archives(folder, split_bytes=300).collect()


def test_interrupted_write_is_unreadable_until_resumed(
    spark, folder, tmp_path, monkeypatch
):
    original_publish = warc._publish

    def fail_after_first_part(members, folder_uri, name):
        if name == "part-000000.warc.gz":
            original_publish(members, folder_uri, name)
            raise OSError("made-up stop")
        return 0

    pages_df = spark.range(90).selectExpr(
        "id AS page_id", "'http://example.org/' AS url", "string(id % 70) AS html"
    )
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="made-up stop"
    ):
        patch.setattr(warc, "_publish", fail_after_first_part)
        warc.write_archives(pages_df, folder / "crawl")
    (first_part,) = tmp_path.glob("crawl/*.warc.gz")
    original_mtime = first_part.stat().st_mtime_ns
    for path in (folder / "crawl", folder):
        with pytest.raises(FileNotFoundError, match="crawl are not finished"):
            warc.read_archives(path)
    with pytest.raises(FileExistsError, match="other pages"):
        warc.write_archives(pages_df.withColumn("html", pages_df.url), folder / "crawl")

    warc.write_archives(pages_df, folder / "crawl")
    records_df = warc.read_archives(folder)
    assert rows(records_df.select(warc.parse_page_id("warc-record-id"))) == rows(
        pages_df, "page_id"
    )
    assert (
        records_df.select("headers.warc-date").distinct().count() == 1
        and first_part.stat().st_mtime_ns == original_mtime
    )


def test_empty_input(spark, folder):
    warc.write_archives(spark.createDataFrame([], queries.PAGES.schema), folder)
    assert warc.read_archives(folder).count() == 0
