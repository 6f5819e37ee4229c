"""Read and write WARC archives as DataFrames of payload chunks.

A payload is represented as rows of record ID, chunk number and a bounded-size byte chunk. Pages are
split into chunks before they reach the writer, which streams them into the archive. The reader
emits each chunk with a running digest of the payload, so the last chunk of a record of any size
carries the full digest. A chunk table can be filtered, stored and shuffled like any other
DataFrame, and then written back to an archive without materializing a full record.

Tasks open archives through ``pyarrow.fs``, so folders must be accessible to it from the executors.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomcast.execution import prepare_skew_join_lookup, pin
from roomcast.llm.frames import configure_session, task_count
from roomcast.llm.warc_format import (
    Chunk,
    RecordWriter,
    encode_base32,
    canonicalize_header_name,
    read_chunks,
)
from roomcast.sources.landing import list_files
from roomcast.sources.storage import Folder

CHUNK_BYTES = 2**16
PAGE_ID_FIELD = "Page-ID"
# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = """
    file STRING, record_no BIGINT, record_id STRING, chunk_no BIGINT, is_last BOOLEAN,
    chunk BINARY, bytes_so_far BIGINT, digest_so_far STRING,
    headers MAP<STRING, STRING>, http_headers STRING"""
_ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?\z"
_BATCH_BYTES = 2**22
_TASK_BYTES = 2**27
# Sentinel chunk number that sorts a record's header row before its payload chunks.
_HEADER_CHUNK_NO = -1

RowWriter = Callable[[Iterable[dict], RecordWriter], None]


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` to a new folder and return record counts per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response record and the others as revisit records. Null IDs rank lowest, and
    only one of a set of duplicate rows becomes the response. Null html is written as an empty
    payload and a null url as ``about:blank``. Extra columns are ignored. Empty input produces no
    archives.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    output_folder = _create_output_folder(pages.sparkSession, folder)
    chunks = chunk_payloads(_plan_records(pages, min_revisit_bytes), chunk_bytes)
    return _write_files(chunks, output_folder, partial(_write_pages, date=date))


def write_warc_chunks(chunks: DataFrame, folder: str) -> DataFrame:
    """Archive a chunk table to a new folder and return record counts per file.

    Rows may be in any order, and a record may exceed task memory because Spark's sort spills to
    disk. Each chunk is validated against its running digest, so a missing or modified chunk fails
    the job. Duplicate rows are written once, and extra columns are ignored. The table stores one
    value per header name, so only the last value of a repeated header is written.
    """
    output_folder = _create_output_folder(chunks.sparkSession, folder)
    record_key = ["file", "record_no"]
    chunk_numbers = F.array_compact(
        F.array(F.when(F.col("is_last"), _HEADER_CHUNK_NO), "chunk_no")
    )
    rows = (
        chunks.select(StructType.fromDDL(CHUNK_SCHEMA).names)
        .withColumn("chunk_no", F.explode(chunk_numbers))
        .withColumn(
            "chunk", F.when(F.col("chunk_no") != _HEADER_CHUNK_NO, F.col("chunk"))
        )
    )
    sorted_rows = rows.repartition(*record_key).sortWithinPartitions(
        *record_key, "chunk_no"
    )
    return _write_files(sorted_rows, output_folder, _write_validated_records)


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Explode ``payload`` into ``chunk_no`` and ``chunk`` rows. An empty payload yields one row."""
    last_chunk_no = F.greatest(
        F.lit(0), F.ceil(F.length("payload") / chunk_bytes) - 1
    ).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.substring(
            "payload", chunk_no * chunk_bytes + 1, chunk_bytes
        ),
    )
    return records.select("*", F.posexplode(chunks).alias("chunk_no", "chunk")).drop(
        "payload"
    )


def read_warc_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a folder into a ``CHUNK_SCHEMA`` table.

    ``file`` and ``record_no`` identify a record. Headers are set only on its last chunk, which also
    has the full payload digest. A corrupt archive fails the job with an error naming the file.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk in _read_file(file, chunk_bytes):
                rows.append(_chunk_to_row(file, chunk))
                buffered_bytes += len(chunk.data) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    root = Folder(configure_session(spark), folder)
    if not root.exists(""):
        raise FileNotFoundError(root.uri)
    # List files in tasks, since Spark's built-in listing skips names that start with "_" or ".".
    files = pin(
        list_files(spark, folder, "").filter(
            F.col("object_path").rlike(_ARCHIVE_NAME_PATTERN)
        )
    )
    n_files, total_bytes = files.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    n_tasks = max(1, min(n_files, max(total_bytes // _TASK_BYTES, task_count(files))))
    paths = files.select(F.concat(F.lit(f"{root.uri}/"), "object_path").alias("path"))
    return paths.repartitionByRange(n_tasks, "path").mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with its computed payload size and digest.

    A revisit record takes the size and digest of the response it references, and that response's
    page ID as ``refers_to``. These are null if the response is not in the table. ``digest_ok``
    compares the computed digest with the SHA-1 declared in the headers, if any.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name.lower()))

    records = pin(
        chunks.filter("is_last").select(
            "record_id",
            get_header("WARC-Type").alias("record_type"),
            get_header(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            get_header("WARC-Target-URI").alias("url"),
            get_header("WARC-Payload-Digest").alias("stated"),
            get_header("WARC-Refers-To").alias("original_id"),
            F.struct("bytes_so_far", "digest_so_far").alias("payload"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("payload").alias("payload")
    )
    revisits = records.filter(is_revisit).drop("payload")
    resolved = revisits.join(
        prepare_skew_join_lookup(originals, "original_id"), "original_id", "left"
    )
    declared_digest = F.nullif(F.regexp_extract("stated", "^sha1:(.*)", 1), F.lit(""))
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
        "record_id",
        "url",
        (declared_digest == F.col("payload.digest_so_far")).alias("digest_ok"),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record IDs and link each duplicate payload to its original record.

    Duplicates are found on a narrow projection and joined back by page key, so payloads are
    shuffled once and without skew, regardless of the number of duplicates. Payloads are compared
    by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    page_key = F.concat_ws(
        ":", "content", F.col("page_id").cast("string"), F.hex(F.xxhash64("url"))
    )
    rows = rows.withColumn("content", F.sha2("payload", 256)).withColumn(
        "key", page_key
    )
    is_dedup_candidate = F.length("payload") >= min_revisit_bytes

    candidates = pin(
        rows.filter(is_dedup_candidate).select("key", "content", "page_id")
    )
    canonical_page = F.max(F.struct("page_id", "key")).alias("owner")
    content_groups = candidates.groupBy("content").agg(
        canonical_page, F.count("*").alias("n")
    )
    links = candidates.join(
        prepare_skew_join_lookup(content_groups.filter("n > 1"), "content"), "content"
    )
    links = links.groupBy("key").agg(F.max("owner.key").alias("owner_key"))

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("url"))
    original_id = F.md5(F.concat("owner_key", F.lit("#1")))
    records = rows.join(links, "key", "left").withColumn(
        "id", F.md5(F.concat_ws("#", "key", row_number))
    )
    return records.select(
        "id",
        "page_id",
        "url",
        F.nullif(original_id, F.col("id")).alias("original_id"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.when(original_id != F.col("id"), F.lit(b""))
        .otherwise(F.col("payload"))
        .alias("payload"),
    )


def _create_output_folder(spark: SparkSession, folder: str) -> Folder:
    """Create the output folder with a ``_STARTED`` marker so that another job cannot reuse it."""
    output_folder = Folder(configure_session(spark), folder)
    if output_folder.glob("*"):
        raise FileExistsError(f"{output_folder.uri} is not empty")
    output_folder.write_bytes("_STARTED", b"")
    return output_folder


def _write_files(
    chunks: DataFrame, output_folder: Folder, write_rows: RowWriter
) -> DataFrame:
    """Write one archive per non-empty partition."""
    output_uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            file = f"{output_uri}/part-{TaskContext.get().partitionId():06}.warc.gz"
            n_records = _write_file(chain([first_row], rows), file, write_rows)
            yield pa.record_batch({"file": [file], "n_records": [n_records]})

    files = pin(chunks.mapInArrow(write_partition, "file STRING, n_records BIGINT"))
    output_folder.write_bytes("_SUCCESS", b"")
    return files


def _write_file(rows: Iterable[dict], file: str, write_rows: RowWriter) -> int:
    """Write via a hidden temp file so that a failed or retried task leaves no partial archive."""
    fs, path = _resolve_filesystem(file)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        writer = RecordWriter(stream)
        write_rows(rows, writer)
        writer.finish()
    fs.move(temp_path, path)
    return writer.n_records


def _write_pages(rows: Iterable[dict], writer: RecordWriter, date: str) -> None:
    for row in rows:
        if row["chunk_no"] == 0:
            size = 0 if row["original_id"] else row["size"]
            writer.begin(
                _build_warc_headers(row, date), _build_http_header(row["size"]), size
            )
        writer.write(row["chunk"])


def _write_validated_records(rows: Iterable[dict], writer: RecordWriter) -> None:
    for (file, record_no), record_rows in groupby(
        rows, itemgetter("file", "record_no")
    ):
        header_row, digest = next(record_rows), hashlib.sha1(usedforsecurity=False)
        if header_row["chunk_no"] != _HEADER_CHUNK_NO:
            raise ValueError(f"{file}: record {record_no} lacks its last chunk")
        headers = {
            canonicalize_header_name(name): value
            for name, value in header_row["headers"]
        }
        writer.begin(
            headers,
            (header_row["http_headers"] or "").encode("latin-1"),
            header_row["bytes_so_far"],
        )
        for chunk_no, chunk_rows in groupby(record_rows, itemgetter("chunk_no")):
            if chunk_no != _HEADER_CHUNK_NO:
                row = next(chunk_rows)
                digest.update(data := row["chunk"] or b"")
                if encode_base32(digest.digest()) != row["digest_so_far"]:
                    raise ValueError(
                        f"{file}: record {record_no} is damaged at chunk {chunk_no}"
                    )
                writer.write(data)


def _build_warc_headers(row: dict, date: str) -> dict[str, str | None]:
    original_id = row["original_id"]
    return {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _digest_to_urn(row["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            row["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{encode_base32(row['sha1'])}",
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id and _digest_to_urn(original_id),
        PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }


def _build_http_header(size: int) -> bytes:
    lines = (
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Content-Length: %d",
    )
    return b"\r\n".join([*lines, b"", b""]) % size


def _digest_to_urn(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _read_file(file: str, chunk_bytes: int) -> Iterator[Chunk]:
    fs, path = _resolve_filesystem(file)
    with fs.open_input_stream(path, compression=None) as stream:
        try:
            yield from read_chunks(stream, chunk_bytes)
        except ValueError as error:
            raise ValueError(f"{file}: {error}") from error


def _chunk_to_row(file: str, chunk: Chunk) -> tuple:
    record_fields = file, chunk.record_no, chunk.headers.get("warc-record-id")
    header_fields = (
        (chunk.headers, chunk.http_headers) if chunk.is_last else (None, None)
    )
    return (
        *record_fields,
        chunk.chunk_no,
        chunk.is_last,
        chunk.data,
        chunk.size,
        chunk.digest,
        *header_fields,
    )


def _resolve_filesystem(file: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(file, safe="/:@").replace("s3a://", "s3://"))
