"""Join per-document decisions back to the corpus while shuffling as little text as possible.

Operators produce narrow decision rows, such as which documents or lines to drop. These grow with
the corpus, so they are broadcast only if their measured size is small. Otherwise the documents are
pre-filtered with a bounded-size Bloom filter of the decision keys. Only possible matches are
shuffled for the exact join; all other rows bypass it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import is_broadcastable, pin
from roomcast.llm.frames import make_temp_column_name

BLOOM_FILTER_BYTES_CONF = "spark.roomcast.sieveBytes"
DEFAULT_BLOOM_FILTER_BYTES = 128 * 2**20

# These settings give a false positive rate of about 1%.
BITS_PER_KEY = 10
MAX_PROBES = 4
# Size of the bitmap produced by Spark's ``bitmap_construct_agg``.
_BLOCK_BITS = 2**15


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join ``docs`` on ``key`` to the first column of ``decisions``, then drop that column.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result matches a regular
    join at any input size. Both inputs are scanned more than once, so they should be materialised.
    """
    key_col = max(
        make_temp_column_name(docs), make_temp_column_name(decisions), key=len
    )
    decisions = decisions.toDF(key_col, *decisions.columns[1:])
    if is_broadcastable(decisions):
        return docs.join(F.broadcast(decisions), key == F.col(key_col), how).drop(
            key_col
        )
    candidates, unmatched = split_by_bloom_filter(docs, decisions.select(key_col), key)
    joined = candidates.join(decisions, key_col, how).drop(key_col)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def drop_rows_by_key(docs: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Remove the rows whose ``key`` appears in the single-column DataFrame ``keys``."""
    return join_decisions(docs, keys, key, "left_anti")


def split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into possible matches for ``keys`` and non-matches.

    Possible matches get ``key`` as a new column, named after the single column of ``keys``. If the
    size limit allows no more than one bit per key, the filter would prune too few rows to justify a
    second scan, so it is skipped and all rows are returned as possible matches.
    """
    (key_col,) = keys.columns
    n_keys = keys.count()
    max_bits = 8 * int(
        docs.sparkSession.conf.get(
            BLOOM_FILTER_BYTES_CONF, str(DEFAULT_BLOOM_FILTER_BYTES)
        )
    )
    n_blocks = min(
        math.ceil(BITS_PER_KEY * n_keys / _BLOCK_BITS), max_bits // _BLOCK_BITS
    )
    if n_blocks * _BLOCK_BITS <= n_keys:
        return docs.withColumn(key_col, key), docs.limit(0)

    n_probes = min(round(n_blocks * _BLOCK_BITS / n_keys * math.log(2)), MAX_PROBES)
    block_col = f"{key_col}block"
    bitmap_col = f"{key_col}bitmap"
    build_block, build_bits = _places(F.col(key_col), n_blocks, n_probes)
    # Repartition before aggregating, or every task would shuffle its own copy of the whole filter.
    key_positions = keys.select(
        build_block.alias(block_col), build_bits.alias("bits")
    ).repartition(block_col)
    bits = key_positions.select(block_col, F.explode("bits").alias("bit"))
    bloom_filter = pin(
        bits.groupBy(block_col).agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )

    probe_block, probe_bits = _places(key, n_blocks, n_probes)
    probed = docs.join(
        F.broadcast(bloom_filter), probe_block == F.col(block_col), "left"
    )
    might_match = F.forall(probe_bits, lambda bit: _is_bit_set(F.col(bitmap_col), bit))
    # Catalyst would push a semi or anti join below a filter, but not below the key's generator.
    candidates = probed.withColumn(
        key_col, F.explode(F.when(might_match, F.array(key)))
    )
    return candidates.drop(block_col, bitmap_col), probed.filter(~might_match).drop(
        block_col, bitmap_col
    )


def _places(key: Column, n_blocks: int, n_probes: int) -> tuple[Column, Column]:
    """Return the key's Bloom filter block index and its bit positions within that block."""

    def hash_key(seed: int, modulus: int) -> Column:
        return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(modulus))

    return hash_key(-1, n_blocks), F.array(
        *(hash_key(seed, _BLOCK_BITS) for seed in range(n_probes))
    )


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    """Check whether ``bit`` is set. A block with no keys has a null bitmap, which yields false."""
    byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
    return F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
