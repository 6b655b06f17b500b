"""Test WACZ round trips, third-party packages and corrupt files. All pages are synthetic."""

import datetime as dt
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    assert_matches_sql,
    random_text,
    with_passthrough_columns,
    write_tables,
)
from trailmart.llm import queries, warc, warc_writer, zip_directory
from trailmart.llm.warc_writer import write_packages

PAGE_SCHEMA = "page_id long, url string, html string"
# A payload that mimics a WARC record terminator followed by a new record header.
FAKE_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06" * 30


def write_third_party_package(path, compression: int = zipfile.ZIP_STORED) -> None:
    """Write a WACZ with two plain WARC 1.0 members, one malformed record and a deflated index with string offsets."""
    template = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: %s\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    records = {
        "one.warc": template % b"http://a.test/1",
        "two.warc": template % b"http://a.test/2",
        "bad.warc": b"rubbish",
    }
    index_lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"a comment that holds PK\x05\x06" + bytes(30)
        for name, record in records.items():
            package.writestr(f"archive/{name}", b"padding" + record, compression)
            capture = {
                "url": name,
                "filename": name,
                "offset": "7",
                "length": len(record),
            }
            index_lines.append(f"test,a)/ 2024 {json.dumps(capture)}")
        package.writestr(
            "indexes/index.cdxj", "\n".join(index_lines), zipfile.ZIP_DEFLATED
        )


def test_edge_case_pages_round_trip_through_multiple_valid_packages(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(warc_writer, "PACKAGE_RECORDS", 20)
    long_text = random_text(1, 600_000)
    rows = [(n, f"http://a.test/{n}", FAKE_HEADER_PAYLOAD) for n in range(60)] + [
        (59, "http://a.test/59", FAKE_HEADER_PAYLOAD)
    ]
    rows += [
        (None, None, FAKE_HEADER_PAYLOAD),
        (70, "http://é.test/\r\nWARC-Type: x", None),
        (71, "", ""),
        (72, "x", long_text),
    ]
    output_dir = tmp_path / "my archives"
    captured_at = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.UTC)
    write_packages(
        with_passthrough_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        str(output_dir),
        captured_at=captured_at,
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    assert len(list(output_dir.glob("*.wacz"))) >= 4
    (output_dir / "left-by-a-lost-executor.wacz").write_bytes(b"PK")

    records_df = warc.resolve_revisits(
        warc.read_records(warc.read_index(warc.list_packages(spark, str(output_dir))))
    )
    html = F.coalesce("original.payload", "payload").cast("string")
    expected = [
        (n, f"http://a.test/{n}", FAKE_HEADER_PAYLOAD, "revisit", 59) for n in range(59)
    ]
    expected += [(59, "http://a.test/59", FAKE_HEADER_PAYLOAD, "response", None)] * 2
    expected += [
        (None, "about:blank", FAKE_HEADER_PAYLOAD, "revisit", 59),
        (71, "about:blank", "", "response", None),
    ]
    expected += [(70, "http://%C3%A9.test/%0D%0AWARC-Type:%20x", "", "response", None)]
    expected += [(72, "x", long_text, "response", None)]
    original_page_id = F.col("original.page_id").alias("original")
    assert_same_rows(
        records_df.select("page_id", "url", html, "record_type", original_page_id),
        expected,
    )
    assert collect_rows(records_df.select("captured_at", "http_status").distinct()) == [
        (captured_at.replace(tzinfo=None), 200)
    ]
    with pytest.raises(FileExistsError):
        write_packages(spark.createDataFrame([], PAGE_SCHEMA), str(output_dir))


@pytest.mark.parametrize(
    "payloads", [["é" * 500, "é" * 500, "x" * 999, "x" * 999, "é" * 500, None, ""], []]
)
def test_revisit_records_require_payload_of_at_least_1000_bytes(
    spark, tmp_path, payloads
):
    html = pa.array(payloads, pa.string())
    pages = pa.table(
        {"page_id": pa.array(range(len(html)), pa.int64()), "url": html, "html": html}
    )
    data_dir = write_tables(tmp_path, pages=pages)
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), "archived_pages", data_dir
    )


def test_reads_only_selected_byte_ranges_of_third_party_zip64_package(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 5)
        write_third_party_package(tmp_path / "foreign.wacz")
    index_df = warc.read_index(warc.list_packages(spark, str(tmp_path)))
    records_df = warc.read_records(index_df.filter("url != 'bad.warc'"))
    records_df = records_df.select("record_type", "url", "http_headers", "payload")
    assert_same_rows(
        records_df, [("resource", f"http://a.test/{n}", None, b"hi") for n in (1, 2)]
    )
    with pytest.raises(
        Exception, match="foreign.wacz: an indexed range holds no whole WARC record"
    ):
        warc.read_records(index_df).collect()


def test_rejects_package_with_deflated_warc_members(spark, tmp_path):
    write_third_party_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="deflated.wacz: .* stored"):
        warc.read_index(warc.list_packages(spark, str(tmp_path)))


def test_reads_zip64_members_beyond_4_gib_and_65535_entries(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            for i in range(66_000):
                package.writestr(str(i), f"member {i}")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        members = list(zip_directory.iter_members(file))
        assert len(members) == 66_000 and members[0].header_offset == 5 * 2**30
        assert b"".join(zip_directory.read_blocks(file, members[-1])) == b"member 65999"


@pytest.mark.parametrize("kept", [slice(0), slice(10), slice(-70), slice(9, None)])
def test_truncated_file_raises_value_error(kept):
    write_third_party_package(buffer := io.BytesIO())
    with pytest.raises(ValueError):
        list(zip_directory.iter_members(pa.BufferReader(buffer.getvalue()[kept])))


def test_gzip_members_inflate_across_blocks():
    parts = [b"a" * 3_000_000, b"", b"end"]
    compressed = b"".join(map(gzip.compress, parts))
    blocks = [
        compressed[offset : offset + 1500] for offset in range(0, len(compressed), 1500)
    ]
    assert b"".join(zip_directory.inflate(blocks, zip_directory.GZIP)) == b"".join(
        parts
    )
    with pytest.raises(ValueError, match="too early"):
        list(zip_directory.inflate([compressed[:-3]], zip_directory.GZIP))
