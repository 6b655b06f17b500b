"""Read ZIP-packaged web archives (WACZ) without extracting them.

A package stores WARC files under `archive/` and CDXJ indexes under `indexes/`. The indexes are loaded into
a DataFrame of byte ranges, which callers can filter so that only matching records are read. Parallelism depends
on the selected ranges, not on package size. Tasks open packages through PyArrow filesystems.
"""

import contextlib
import gzip
import posixpath
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trailmart.llm import zip_directory
from trailmart.llm.columns import with_lookup_value
from trailmart.operators.joins import task_count
from trailmart.sources import files, scratch

RESPONSE, REVISIT = "response", "revisit"
MANIFEST = "manifest.parquet"
PAGE_ID_HEADER = "WARC-Page-ID"
# Target sizes of an input split, a range request and an output Arrow batch.
SPLIT_BYTES = 16 * 2**20
REQUEST_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_INDEX_LINES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "starts": pa.map_(pa.string(), pa.int64()),
        "lines": pa.string(),
    }
)
_CAPTURE_SCHEMA = "url string, mime string, digest string, filename string, offset string, length string"
_RECORD_SCHEMA = pa.schema(
    {"warc_headers": pa.string(), "http_headers": pa.string(), "payload": pa.binary()}
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of each package in a folder's manifest, or of all `.wacz` files if there is no manifest."""
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        manifest = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST}")
        return manifest.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"))
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Read and materialize the record index: path, offset and length within the package, url, captured, mime, digest.

    Null and duplicate paths are skipped. Raises an error with the package's path if it is corrupt, has no index
    or applies ZIP compression to its WARC files.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(task_count(packages.sparkSession), "path")
        .distinct()
    )
    lines = paths.mapInArrow(_read_index_lines, from_arrow_schema(_INDEX_LINES_SCHEMA))
    lines = lines.select(
        "path", "starts", F.explode(F.split("lines", "\n")).alias("line")
    )
    fields = F.split("line", " ", 3)
    captures = lines.where(F.col("line").rlike(r"^[^!\s]")).select(
        "path",
        "starts",
        fields[1].alias("captured"),
        F.from_json(fields[2], _CAPTURE_SCHEMA).alias("capture"),
    )
    capture = F.col("capture")
    warc_offset = F.try_element_at(
        "starts", F.substring_index(capture["filename"], "/", -1)
    )
    invalid_line_error = F.raise_error(
        F.concat("path", F.lit(": an index line points to no record of the package"))
    )
    offset = warc_offset + capture["offset"].cast("long")
    length = capture["length"].cast("long")
    byte_range = F.coalesce(offset, invalid_line_error).alias("offset"), F.coalesce(
        length, invalid_line_error
    ).alias("length")
    index = captures.select(
        "path", *byte_range, "capture.url", "captured", "capture.mime", "capture.digest"
    )
    return scratch.materialize(index)


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, decompressing it if it is gzipped.

    Columns: record_id, record_type, url, captured_at, page_id, payload_digest, refers_to (a record_id),
    http_status, http_headers and payload. Missing fields are null. Payloads are returned as archived, so they are
    empty for revisit records. An empty index returns no rows, and a corrupt record raises an error.
    """
    ranges = index.select("path", "offset", "length")
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        task_count(index.sparkSession), total_bytes // (8 * SPLIT_BYTES)
    )
    ranges = ranges.repartition(
        num_partitions, "path", F.floor(F.col("offset") / SPLIT_BYTES)
    )
    records = ranges.sortWithinPartitions("path", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )

    def extract_header(name: str):
        return F.nullif(
            F.regexp_extract("warc_headers", rf"\n(?i){name}:[ \t]*([^\r]*)", 1),
            F.lit(""),
        )

    return records.select(
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("WARC-Target-URI").alias("url"),
        extract_header("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        extract_header("WARC-Payload-Digest").alias("payload_digest"),
        extract_header("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract("http_headers", r"^HTTP/\S+ (\d+)", 1)
        .try_cast("int")
        .alias("http_status"),
        "http_headers",
        "payload",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("page_id", "payload")
) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that a revisit refers to, or null if there is none."""
    records = scratch.materialize(records)
    referenced_ids = records.select(F.col("refers_to").alias("key")).dropna().distinct()
    responses = records.where(F.col("record_type") == RESPONSE).select(
        "record_id", F.struct(*columns)
    )
    originals = (
        responses.toDF("key", "value")
        .dropDuplicates(["key"])
        .join(referenced_ids, "key", "semi")
    )
    return with_lookup_value(records, F.col("refers_to"), originals, "original")


@contextlib.contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{uri}: {error}") from error


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of complete index lines, each with the start offsets of the package's WARC files."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(path) as file:
            members = list(zip_directory.iter_members(file))
            archives = [
                member
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            ]
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes or any(
                member.method != zip_directory.STORED for member in archives
            ):
                raise ValueError(
                    "a package needs an index, and its WARC files must be stored as they are"
                )
            offsets = [
                (
                    posixpath.basename(member.name),
                    zip_directory.data_offset(file, member),
                )
                for member in archives
            ]
            for index in indexes:
                blocks = zip_directory.read_blocks(file, index)
                if index.name.endswith(".gz"):
                    blocks = zip_directory.inflate(blocks, zip_directory.GZIP)
                for lines in _align_to_lines(blocks):
                    yield pa.record_batch(
                        [[path], [offsets], [lines.decode(errors="replace")]],
                        schema=_INDEX_LINES_SCHEMA,
                    )


def _align_to_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for block in blocks:
        lines, _, remainder = (remainder + block).rpartition(b"\n")
        yield lines
    yield remainder


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, buffered_bytes = [], 0
    for path, package_ranges in groupby(ranges, itemgetter(0)):
        with _open_package(path) as file:
            for request_ranges in _coalesce_ranges(row[1:] for row in package_ranges):
                start = request_ranges[0][0]
                data = file.read_at(max(map(sum, request_ranges)) - start, start)
                for offset, length in request_ranges:
                    rows.append(
                        _split_record(data[offset - start : offset - start + length])
                    )
                    buffered_bytes += len(rows[-1][0]) + len(rows[-1][2])
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges that are close enough to fetch in a single request."""
    for _, group in groupby(ranges, lambda byte_range: byte_range[0] // REQUEST_BYTES):
        yield list(group)


def _split_record(raw: bytes) -> tuple[str, str | None, bytes]:
    """Split a record into its WARC headers, HTTP headers (None if absent) and payload."""
    warc_headers, _, body = (
        gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw
    ).partition(b"\r\n\r\n")
    fields = dict(
        line.partition(b":")[::2] for line in warc_headers.lower().split(b"\r\n")
    )
    length = int(fields.get(b"content-length", -1))
    if not warc_headers.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("an indexed range holds no whole WARC record")
    if b"application/http" not in fields.get(b"content-type", b""):
        return warc_headers.decode(errors="replace"), None, body[:length]
    http_headers, _, payload = body[:length].partition(b"\r\n\r\n")
    return (
        warc_headers.decode(errors="replace"),
        http_headers.decode("latin-1"),
        payload,
    )
