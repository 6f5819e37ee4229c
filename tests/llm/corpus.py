"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

PIECE_MODEL = "piece_bpe_32k.model"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa the ing ion".split()

# Column names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    score kept row row_key node root value key line label count lift carried outside n_words
    n_tokens n_lines working fingerprint segment start payload content""".split()


def prose(seed, n_words, per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def make_edge_case_rows():
    duplicate_row = (900, prose("repeated", 60))
    return [
        duplicate_row,
        duplicate_row,
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (905, "ÉCOLE École\xa0x 中文 😀\x00 İ\x1cz y\n\n\r\n"),
        (906, prose("long", 60_000)),
        (907, "x" * 20_000),
        (908, prose("one id", 55)),
        (908, prose("two texts", 55)),
        (None, prose("no id", 70)),
        (None, None),
        (-(2**62), prose("negative", 52)),
    ]


def documents(spark, rows, clashing=False, partitions=3):
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
        if clashing
        else docs
    )


def labels(spark, column_name, rows):
    return spark.createDataFrame(list(rows), f"doc_id BIGINT, {column_name} INT")


def to_multiset(df, *columns):
    """Collect the selected columns as a multiset of tuples, preserving duplicate counts."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
