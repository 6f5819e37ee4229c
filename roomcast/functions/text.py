"""String helpers for empty values, whitespace and base64 encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first string that is neither null nor empty, without trimming."""
    return F.coalesce(*(F.nullif(text, F.lit("")) for text in texts))


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return F.regexp_extract(text, r"(?Us)\S(.*\S)?", 0)


def encode_base64(text: Column | str) -> Column:
    """Encode UTF-8 text as standard base64, without the line breaks that Spark inserts."""
    return F.replace(F.base64(F.encode(text, "UTF-8")), F.lit("\r\n"))


def decode_base64(encoded: Column) -> Column:
    """Decode standard padded base64 to text; return null for invalid base64 or invalid UTF-8."""
    valid_base64 = F.when(
        encoded.rlike(_BASE64_PATTERN) & (F.length(encoded) % 4 == 0), encoded
    )
    return F.try_validate_utf8(
        F.try_to_binary(valid_base64, F.lit("base64")).cast("string")
    )
