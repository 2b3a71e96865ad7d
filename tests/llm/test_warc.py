import base64
import gzip
import hashlib
import json
import random

import pyarrow as pa
import pytest

from tests.llm.corpora import LONG_TEXT, sort_rows
from tracklake.frames import create_small_df
from tracklake.llm import queries, warc
from tracklake.llm.kernels import archives

PAGES_SCHEMA = "page_id long, url string, html string, payload string, digest string"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(warc_type: str, block: bytes, extra_headers: str = "") -> bytes:
    """Build a synthetic WARC record, formatted as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\n{extra_headers}CONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def run_normalise_archives(spark, base_dir, files: dict[str, bytes]):
    source = base_dir / "in coming"
    target = base_dir / "indexed %20"
    source.mkdir()
    for name, content in files.items():
        (source / name).write_bytes(content)
    return target, sorted(
        warc.normalise_archives(spark, str(source), f"file:{target}").collect()
    )


def test_archived_pages_round_trip(spark, data_dir):
    pages = queries.table(spark, data_dir, "pages").collect()
    rows = queries.archived_pages(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (p.page_id, *payload_length_and_digest(p.html)) for p in pages
    )


def test_duplicate_payloads_become_revisits_of_max_id_in_edge_case_rows(
    spark, tmp_path
):
    warc_like_html = "é🎵\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/é b\r\nPage-ID: 9", warc_like_html, "revisit", 3),
        (3, "http://b.example/", warc_like_html, "response", None),
        (3, "http://b.example/", warc_like_html, "response", None),
        (None, None, warc_like_html, "revisit", 3),
        (4, "", None, "revisit", 5),
        (5, None, "", "response", None),
        (None, None, "alone", "response", None),
        (0, "http://c.example/", LONG_TEXT * 4, "response", None),
        (-1, "http://c.example/", LONG_TEXT * 4, "revisit", 0),
    ]
    pages_df = create_small_df(
        spark, [(*page[:3], "x", "y") for page in pages], PAGES_SCHEMA
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.archived_pages(spark, str(tmp_path)).collect()
    expected = [
        (page[0], *payload_length_and_digest(page[2]), *page[3:]) for page in pages
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert "http://a.example/%C3%A9%20b%0D%0APage-ID:%209" in {
        row.target_uri for row in rows
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_df(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    payload = random.Random(0).randbytes(3_000_000)
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", payload, "WARC-Target-URI:\r\n  urn:folded\r\n"),
        make_warc_record("metadata", make_warc_record("request", b"nested")),
    ]
    files = {
        "whole.warc.gz": gzip.compress(b"".join(records)),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "notes.txt": b"ignored",
    }
    target, results = run_normalise_archives(spark, tmp_path, files)
    assert [(row.records, row.damage) for row in results] == [(3, None)] * 2
    for name in (row.archive for row in results):
        content = (target / name).read_bytes()
        entries = map(
            json.loads, (target / f"{name}.idx.jsonl").read_text().splitlines()
        )
        assert [
            gzip.decompress(content[e["offset"] :][: e["length"]]) for e in entries
        ] == records
        assert gzip.decompress(content) == b"".join(records)

    index_df = warc.read_index(spark, str(target)).where("target_uri = 'urn:folded'")
    assert [
        row.payload for row in warc.read_records(index_df, str(target)).collect()
    ] == [payload] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(target), str(target))


def test_failed_task_leaves_no_visible_output_and_retry_is_idempotent(
    tmp_path, monkeypatch
):
    def run_task():
        batch = pa.record_batch({"archive": ["a.warc.gz"]})
        return list(archives.normalise_files(str(tmp_path), str(target), 6, [batch]))

    def fail_after_first_member(*args):
        yield next(original_members(*args))
        raise KeyboardInterrupt

    content = make_warc_record("resource", b"one") * 3
    original_members = archives._members
    target = tmp_path / "out"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content))
    target.mkdir()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(archives, "_members", fail_after_first_member)
        run_task()
    assert not list(target.glob("a.*"))
    assert run_task() == run_task()
    assert gzip.decompress((target / "a.warc.gz").read_bytes()) == content


def test_corrupt_archive_keeps_leading_records_and_reports_error(spark, tmp_path):
    first = make_warc_record("resource", b"one")
    second = make_warc_record("resource", random.Random(0).randbytes(10**6))
    # Synthetic archives, deliberately corrupted for this test.
    files = {
        "cut_record.warc.gz": gzip.compress(first + second[:500]),
        "cut_stream.warc.gz": gzip.compress(first + second)[:500_000],
        "garbage.warc.gz": gzip.compress(first + b"not a record\r\n\r\n"),
        "plain.warc.gz": first,
    }
    target, results = run_normalise_archives(spark, tmp_path, files)
    assert [row.records for row in results] == [1, 1, 1, 0] and all(
        r.damage for r in results
    )
    assert gzip.decompress((target / "cut_stream.warc.gz").read_bytes()) == first
