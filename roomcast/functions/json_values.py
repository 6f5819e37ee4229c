"""Strict, typed access to untrusted JSON, built on Spark's variant type.

``from_json`` cannot distinguish ``3`` from ``"3"`` and tolerates malformed JSON. These helpers
parse a document with a schema whose leaves are variants, then extract a leaf's value only if it has
the requested JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import with_columns_no_pushdown
from roomcast.functions.numbers import finite, parse_numeral


def with_json_object(
    df: DataFrame, column_name: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into ``column_name``, with null for fields that do not match the schema.

    The whole column is null unless the text is exactly one valid JSON object. Duplicate keys
    resolve to the last value, for which this sets ``spark.sql.variant.allowDuplicateKeys`` on the
    session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value. Parse "[text,sentinel]" to detect trailing content.
    sentinel = F.xxhash64("_text")
    wrapped_json = F.concat(
        F.lit("["), "_text", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed_df = df.withColumn("_text", text).withColumn(
        "_pair", F.try_parse_json(wrapped_json)
    )
    is_single_value = F.try_variant_get("_pair", "$[1]", "bigint") == sentinel
    document = F.when(is_single_value, F.try_variant_get("_pair", "$[0]", schema))
    return with_columns_no_pushdown(parsed_df, {column_name: document}).drop(
        "_text", "_pair"
    )


def is_missing(leaf: Column) -> Column:
    """Return whether the key is absent or its value is JSON null."""
    return F.isnull(leaf) | F.is_variant_null(leaf)


def strict_text(leaf: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(leaf) == "STRING", leaf.try_cast("string"))


def strict_number(leaf: Column) -> Column:
    """Return the value as a double if it is a finite JSON number, otherwise null."""
    # Strings and infinities serialize with quotes, so only finite numbers cast successfully.
    return F.to_json(leaf).try_cast("double")


def strict_integer(leaf: Column, data_type: str = "bigint") -> Column:
    """Return an integral JSON number (``3`` or ``3.0``) that fits ``data_type``, otherwise null."""
    return F.when(strict_number(leaf) % 1 == 0, leaf.try_cast(data_type))


def lenient_number(leaf: Column) -> Column:
    """Parse a finite JSON number or numeric string (surrounding whitespace allowed), else null."""
    # Lambdas keep this large, rarely used branch out of the per-row generated code.
    text_array = F.array(leaf.try_cast("string"))
    parsed_number = F.transform(F.transform(text_array, parse_numeral), finite)[0]
    return F.when(F.schema_of_variant(leaf) == "STRING", parsed_number).otherwise(
        strict_number(leaf)
    )


def encode_json(value: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
