import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from roomcast.execution import pin
from roomcast.llm import warc, warc_format
from roomcast.llm.warc import (
    read_warc_chunks,
    summarize_records,
    write_warc,
    write_warc_chunks,
)
from roomcast.llm.warc_format import RecordWriter, read_chunks
from tests.llm.corpus import CONFLICTING_COLUMNS, to_multiset, prose

NOON = datetime(2025, 3, 12, 12, tzinfo=UTC)
# Synthetic test data, including payloads and URLs that mimic WARC syntax.
PAGES = [
    (1, "https://example.org/a", "<p>same é</p>"),
    (7, "https://example.org/b", "<p>same é</p>"),
    (7, "https://example.org/b", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (2, "https://example.org/ü x\r\nContent-Length: 0", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (3, "", None),
    (4, "https://example.org/empty", ""),
    (5, "https://example.org/long", prose("long", 200_000) + "é" * 3000),
    (6, "https://example.org/even", "x" * 2000),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "with space"
    files = write_warc(
        make_pages_df(spark, PAGES), str(output_dir), NOON, chunk_bytes=999
    )
    assert sum(row.n_records for row in files.collect()) == len(PAGES)
    return output_dir


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, archive):
    records = summarize_records(read_warc_chunks(spark, str(archive)))
    expected = Counter()
    for (page_id, _, html), original_id in zip(
        PAGES, [7, None, 7, 7, None, 4, None, None, None]
    ):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected[
            page_id, len(payload), sha1_base32(payload), record_type, original_id, True
        ] += 1
    assert to_multiset(records, *records.columns[:5], "digest_ok") == expected
    assert len(to_multiset(records, "record_id")) == len(PAGES)


def test_chunks_reassemble_payloads_and_carry_running_digest(spark, archive):
    payloads = {}
    for row in (
        read_warc_chunks(spark, str(archive), 50_000).orderBy("chunk_no").collect()
    ):
        payload = payloads[row.record_id] = payloads.get(row.record_id, b"") + row.chunk
        assert len(row.chunk) <= 50_000 and (row.headers is not None) == row.is_last
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payload),
            sha1_base32(payload),
        )
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


def test_archives_are_standard_gzip_with_deduplicated_payloads(archive):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("*.warc.gz")
    )
    assert content.count("<p>same é</p>".encode()) == 1
    assert content.count(b"WARC-Date: 2025-03-12T12:00:00Z\r\n") == len(PAGES)
    assert b"https://example.org/%C3%BC%20x%0D%0AContent-Length:%200\r\n" in content


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        make_pages_df(spark, PAGES[:7]), str(tmp_path), NOON, min_revisit_bytes=1
    )
    records = summarize_records(read_warc_chunks(spark, str(tmp_path)))
    assert to_multiset(records.filter("payload_bytes = 0"), "record_type") == {
        ("response",): 2
    }


def test_empty_input_writes_no_records_and_existing_output_raises(
    spark, tmp_path, archive
):
    assert (
        write_warc(make_pages_df(spark, []), str(tmp_path / "none"), NOON).collect()
        == []
    )
    assert (
        summarize_records(read_warc_chunks(spark, str(tmp_path / "none"))).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), str(archive), NOON)


def test_duplicate_pages_with_null_ids_produce_one_response(spark, tmp_path):
    rows = [(None, f"https://example.org/{i % 3}", "<p>same</p>") for i in range(6)]
    write_warc(make_pages_df(spark, rows), str(tmp_path), NOON)
    records = summarize_records(read_warc_chunks(spark, str(tmp_path)))
    assert to_multiset(records, "record_type", "digest_ok") == {
        ("response", True): 1,
        ("revisit", True): 5,
    }


@pytest.fixture(scope="module")
def chunks(spark, archive):
    return pin(read_warc_chunks(spark, str(archive), 1000))


def test_shuffled_chunks_with_duplicates_round_trip(spark, chunks, tmp_path):
    shuffled = (
        chunks.union(chunks).repartition(3).withColumn("payload", F.lit("theirs"))
    )
    files = write_warc_chunks(shuffled, str(tmp_path))
    assert sum(row.n_records for row in files.collect()) == len(PAGES)
    columns = *chunks.drop("file", "record_no", "headers").columns, F.to_json("headers")
    assert to_multiset(
        read_warc_chunks(spark, str(tmp_path), 1000), *columns
    ) == to_multiset(chunks, *columns)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Record-ID: ") == len(PAGES)


def test_empty_chunk_table_writes_no_files(chunks, tmp_path):
    assert write_warc_chunks(chunks.limit(0), str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "lost, message",
    [
        ("chunk_no = 5", "damaged at chunk 6"),
        ("is_last AND chunk_no > 5", "lacks its last chunk"),
    ],
)
def test_record_with_missing_chunk_raises(chunks, tmp_path, lost, message):
    with pytest.raises(PythonException, match=message):
        write_warc_chunks(chunks.filter(f"NOT ({lost})"), str(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists()


def test_file_write_is_atomic_and_idempotent_across_task_retries(spark, tmp_path):
    def write_rows(rows, writer):
        for payload in rows:
            writer.begin({"WARC-Type": "resource"}, b"", len(payload))
            writer.write(payload)

    def yield_then_fail():
        yield b"first"
        raise ConnectionError

    file_uri = f"{tmp_path.as_uri()}/part.warc.gz"
    with pytest.raises(ConnectionError):
        warc._write_file(yield_then_fail(), file_uri, write_rows)
    assert read_warc_chunks(spark, str(tmp_path)).collect() == []
    for _ in range(2):
        warc._write_file([b"first", b"second"], file_uri, write_rows)
    assert to_multiset(read_warc_chunks(spark, str(tmp_path)), "chunk") == {
        (b"first",): 1,
        (b"second",): 1,
    }


def test_large_record_round_trips_with_bounded_memory(tmp_path):
    block, n_blocks = bytes(2**16), 1000
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        writer = RecordWriter(stream)
        writer.begin({"WARC-Type": "resource"}, b"", len(block) * n_blocks)
        for _ in range(n_blocks):
            writer.write(block)
        writer.finish()
    with open(tmp_path / "huge.warc.gz", "rb", buffering=0) as stream:
        (last_chunk,) = (
            chunk for chunk in read_chunks(stream, len(block)) if chunk.is_last
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**21 and (last_chunk.chunk_no, last_chunk.digest) == (
        999,
        sha1_base32(block * n_blocks),
    )


def test_reads_archives_with_underscore_or_dot_prefixes(spark, tmp_path):
    names = "a.warc.gz", "_b.warc.gz", ".c.warc", "_folder/d.warc"
    for name in (*names, "other.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            b"WARC/1.1\r\nContent-Length: 5\r\n\r\nwhole\r\n\r\n"
        )
    actual = to_multiset(read_warc_chunks(spark, str(tmp_path)), "file", "chunk")
    assert actual == Counter((f"file:{tmp_path}/{name}", b"whole") for name in names)
    with pytest.raises(FileNotFoundError):
        read_warc_chunks(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("start", [b"", b"Content-Type: application/http\r\n\r\n"])
def test_oversized_header_raises_instead_of_parsing_as_payload(monkeypatch, start):
    monkeypatch.setattr(warc_format, "MAX_HEADER_BYTES", 100)
    content = b"WARC/1.1\r\nContent-Length: 150\r\n" + start + b"Long: " + b"x" * 300
    with pytest.raises(ValueError, match="header does not end"):
        list(read_chunks(io.BytesIO(content), 64))


def test_reads_uncompressed_archives_with_folded_headers():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\nContent-Length: 2\r\n\r\nhi"
    chunks = read_chunks(io.BytesIO((record + b"\r\n\r\n") * 2), 10)
    assert [(chunk.headers["note"], chunk.data) for chunk in chunks] == [
        ("a b", b"hi")
    ] * 2


# Synthetic test data: deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        b"not an archive",
        b"WARC/1.1\r\nContent-Length: many\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nwhole\r\n\r\n", mtime=0)[
            :-9
        ],
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(content), 4))
