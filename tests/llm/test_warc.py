"""Round-trip tests for writing, normalizing and reading WARC archives. All records are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lotledger.llm import queries, warc
from lotledger.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import to_multiset, collect_dicts, make_df, to_sorted_tuples

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def expected_records(pages):
    records = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        ]
        canonical_id = max(
            duplicate_ids, key=lambda other_id: (other_id is not None, other_id)
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[(page_id, len(payload), digest, *type_and_ref)] += 1
    return records


def make_warc_record(block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: resource\r\n{extra_headers}CONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "<p>é</p>" * 400_000,
    ]
    pages = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    pages += [
        (None, None, "one"),
        (None, None, "alone"),
        (50, "http://a.test/é \r\nX: y", "one"),
    ]
    pages += [pages[-1], *((page_id, "u", "common") for page_id in range(100, 200))]
    pages_df = add_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], pages), "digest", "payload", "original"
    )
    archives_df = warc.write_pages(
        pages_df, f"{tmp_path}/whole files", archive_bytes=4000
    )
    assert sum(count for (count,) in to_sorted_tuples(archives_df, "n_records")) == len(
        pages
    )

    output_dir = f"{tmp_path}/by record"
    warc.normalize_archives(
        warc.list_archives(spark, f"{tmp_path}/whole files"), output_dir
    )
    records = collect_dicts(
        warc.read_records(warc.read_index(spark, output_dir), output_dir)
    )
    assert to_multiset(records, *COLUMNS) == expected_records(pages)
    payloads = {row["payload"] for row in records}
    assert payloads == {None, *((html or "").encode() for *_, html in pages)}
    assert "http://a.test/%C3%A9%20%0D%0AX:%20y" in {row["url"] for row in records}


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [(page_id, "u", html) for page_id, html in enumerate(["é", "é", "a", "a"])]
    pages_df = make_df(spark, SCHEMAS["pages"], pages)
    warc.normalize_archives(
        warc.write_pages(pages_df, f"{tmp_path}/a", min_revisit_bytes=2),
        f"{tmp_path}/b",
    )
    revisits_df = warc.read_index(spark, f"{tmp_path}/b").where(
        "record_type = 'revisit'"
    )
    assert to_sorted_tuples(
        warc.read_records(revisits_df, f"{tmp_path}/b"), "page_id", "refers_to"
    ) == [(0, 1)]


def test_normalizes_external_archives_to_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(b""),
        make_warc_record(bytes(range(256)) * 9000),
        make_warc_record(b"x", "A: b\r\n folded\r\n"),
    ]
    warc_bytes = b"".join(records)
    sources = {
        "one": gzip.compress(warc_bytes),
        "parts": gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:]),
        "cut": gzip.compress(warc_bytes[:-9]),
        "empty": gzip.compress(b""),
    }
    for name, content in sources.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    reports = collect_dicts(
        warc.normalize_archives(
            archives_df.union(archives_df), f"{tmp_path}/out", strict=False
        )
    )

    assert len(reports) == len(sources)
    for report in reports:
        name = Path(report["source"]).parent.name
        archive_path = tmp_path / "out" / report["archive"]
        content = archive_path.read_bytes()
        expected = {"cut": records[:2], "empty": []}.get(name, records)
        index = map(json.loads, Path(f"{archive_path}.idx").read_text().splitlines())
        members = [content[entry["offset"] :][: entry["length"]] for entry in index]
        assert (
            list(map(gzip.decompress, members)) == expected
            and b"".join(members) == content
        )
        assert (report["error"] is not None) == (name == "cut")
    with pytest.raises(PythonException, match="damaged after 2 records"):
        warc.normalize_archives(archives_df, f"{tmp_path}/strict")


def test_archive_rewrite_is_idempotent(tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(make_warc_record(b"a") * 3))
    (output_dir := tmp_path / "out").mkdir()
    snapshots = []
    for _ in range(2):
        warc._rewrite_archive(
            f"{tmp_path}/crawl.warc.gz", str(output_dir), level=6, strict=True
        )
        snapshots.append(
            {file.name: file.read_bytes() for file in output_dir.iterdir()}
        )
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 2


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, SCHEMAS["pages"], []).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_dicts(queries.normalized_archives(spark, str(tmp_path))) == []


def test_query_returns_every_page(spark, small_dir):
    pages = to_sorted_tuples(read_table(spark, small_dir, "pages"))
    assert to_multiset(
        queries.normalized_archives(spark, small_dir)
    ) == expected_records(pages)
