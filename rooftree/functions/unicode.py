"""Preserve non-ASCII text in VARIANT values, regardless of the executors' locale.

Spark decodes VARIANT strings with the JVM's default charset. On Java 17 without a UTF-8 locale that is ASCII, which
corrupts all other characters. On affected JVMs, those characters are encoded as a marker plus four hex digits.
Elsewhere, these functions are no-ops.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from rooftree.schemas import TEXT

# Replaces the backslash and "u" of a Unicode escape. It needs no escaping in JSON and does not occur in real text.
_ESCAPE_MARKER = "\x7fu\x7f"


def escape_unicode(json_text: Column) -> Column:
    """Escape JSON text for a VARIANT round trip. Extracted strings must be passed through `unescape_unicode`."""
    if not _variant_corrupts_unicode(SparkSession.active().sparkContext.applicationId):
        return json_text
    # Serializing to JSON escapes the remaining non-ASCII characters.
    quoted = F.to_json(
        F.array(_mark_escapes(json_text)), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    return _unquote(_mark_escapes(quoted), TEXT)


def unescape_unicode(value: Column, data_type: DataType = TEXT) -> Column:
    """Restore the original characters in a string or an array of strings."""
    if not _variant_corrupts_unicode(SparkSession.active().sparkContext.applicationId):
        return value
    escaped = F.replace(F.to_json(F.array(value)), F.lit(_ESCAPE_MARKER), F.lit(r"\u"))
    return F.when(
        F.concat_ws("", value).contains(_ESCAPE_MARKER), _unquote(escaped, data_type)
    ).otherwise(value)


@cache
def _variant_corrupts_unicode(application: str) -> bool:
    """Probe for corruption once per `application`. Using `id` prevents constant folding, so it runs in a task."""
    probe_df = SparkSession.active().range(1, numPartitions=1)
    non_ascii = F.format_string("é%d", "id")
    return probe_df.select(
        non_ascii.cast("variant").cast("string") != non_ascii
    ).first()[0]


def _mark_escapes(json_text: Column) -> Column:
    """Mark non-ASCII escapes. Escaped backslashes are rewritten first so a following "u" is not read as an escape."""
    normalized = F.replace(json_text, F.lit(r"\\"), F.lit(r"\u005c"))
    return F.regexp_replace(
        normalized, r"\\u(?!00[0-7])(?=\p{XDigit}{4})", _ESCAPE_MARKER
    )


def _unquote(json_array: Column, data_type: DataType) -> Column:
    return F.get(F.from_json(json_array, ArrayType(data_type)), 0)
