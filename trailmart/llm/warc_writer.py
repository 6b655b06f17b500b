"""Write pages as ZIP-packaged web archives (WACZ) with payload deduplication."""

import datetime as dt
import gzip
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.columns import text_hash, to_valid_text, with_lookup_value
from trailmart.llm.warc import (
    MANIFEST,
    PAGE_ID_HEADER,
    RESPONSE,
    REVISIT,
    list_packages,
    resolve_filesystem,
)
from trailmart.operators.joins import materialize_if_expensive
from trailmart.sources import files

# A task rolls over to a new package at either limit. The record count is capped because the index is sorted in memory.
PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 200_000
ROWS_PER_BATCH = 256
_WARC_FILE = "data.warc.gz"


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder, and return the `path` of each package.

    The payload is the UTF-8 encoded html. Payloads of at least `min_revisit_bytes` are deduplicated: the row with
    the largest (page_id, url) and its exact duplicates become response records, and the rest become revisit records.

    Null html becomes an empty payload and a null url becomes `about:blank`. A null page_id is omitted and sorts first.
    Whitespace and non-ASCII characters in URLs are percent-encoded. Other columns are not archived, and empty input
    produces no packages. The manifest lists only packages from successful tasks, so files orphaned by a lost
    executor are never read. Raises FileExistsError if the folder already exists.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    folder, timestamp = files.qualify_path(spark, folder), (
        captured_at or dt.datetime.now(dt.UTC)
    ).astimezone(dt.UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                f"{folder}/{name}", chain([first_row], rows), timestamp
            )
            yield pa.record_batch({"name": [name], "records": [record_count]})

    url = F.coalesce(F.nullif(to_valid_text("url"), F.lit("")), F.lit("about:blank"))
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), url.alias("url"))
    pages = materialize_if_expensive(
        pages.select(page.alias("page"), to_valid_text("html").alias("html"))
    )
    dedup_key = F.when(
        F.octet_length("html") >= min_revisit_bytes, text_hash(F.col("html"))
    )
    records = with_lookup_value(
        pages, dedup_key, _find_duplicate_payloads(pages, dedup_key), "original"
    )
    records = records.select(
        "page", "original", F.col("html").cast("binary").alias("payload")
    )
    records.mapInArrow(write_partition, "name string, records long").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return list_packages(spark, folder)


def _find_duplicate_payloads(pages: DataFrame, key: Column) -> DataFrame:
    """Map each duplicated payload's key to the page whose response record will store it."""
    groups = pages.groupBy(key.alias("key")).agg(
        F.max("page").alias("value"), F.count("*").alias("pages")
    )
    return groups.filter("pages > 1").drop("pages")


def _write_package(uri: str, rows: Iterator[dict], timestamp: dt.datetime) -> int:
    """Write rows until the package is full or the iterator is exhausted, and return the number written."""
    index, page_entries = [], []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record, capture = _record(row, timestamp)
            location = {"filename": _WARC_FILE, "offset": offset, "length": len(record)}
            index.append(
                f"{_surt_key(capture['url'])} {timestamp:%Y%m%d%H%M%S} {json.dumps(capture | location)}\n".encode()
            )
            page_entries.append(
                {"url": capture["url"], "ts": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"}
            )
            offset += len(record)
            yield record
            if offset >= PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS:
                return

    file_system, path = resolve_filesystem(uri)
    with file_system.open_output_stream(
        path, buffer_size=2**20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [_add_member(package, f"archive/{_WARC_FILE}", iter_records())]
        resources.append(
            _add_member(
                package,
                "indexes/index.cdx.gz",
                [gzip.compress(b"".join(sorted(index)), 1)],
            )
        )
        page_list = [
            {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"},
            *page_entries,
        ]
        page_lines = (f"{json.dumps(entry)}\n".encode() for entry in page_list)
        resources.append(_add_member(package, "pages/pages.jsonl", page_lines))
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _add_member(package: zipfile.ZipFile, path: str, blocks: Iterable[bytes]) -> dict:
    """Write a member without ZIP compression, and return its resource entry for `datapackage.json`."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for block in blocks:
            size += member.write(block)
            digest.update(block)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _record(row: dict, timestamp: dt.datetime) -> tuple[bytes, dict]:
    """Serialize a row as a gzipped WARC record, and return it with its index metadata."""
    page = row["page"]
    original = row["original"] or row["page"]
    payload = row["payload"]
    digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
    url = _header_url(page)
    is_response = page == original
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (payload if is_response else b"")
    headers = {
        "WARC-Type": RESPONSE if is_response else REVISIT,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Target-URI": url,
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = _header_url(original)
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=1,
        mtime=0,
    )
    return record, {
        "url": url,
        "mime": "text/html" if is_response else "warc/revisit",
        "status": 200,
        "digest": digest,
    }


def _header_url(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    """Generate a deterministic record ID, since a revisit and its response are usually written by different tasks."""
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _surt_key(url: str) -> str:
    """Convert a URL to a SURT key (host reversed, e.g. `com,example)/page`) so that the index sorts by site."""
    if not (match := re.match(r"[a-z]+://(?:www\.)?([^/?#]*)/?([^#]*)", url.lower())):
        return f")/{url.lower()}"
    return f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
