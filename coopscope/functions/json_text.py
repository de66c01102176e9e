"""Strict parsing of JSON stored in string columns.

`from_json` returns partial results for malformed documents and coerces between numbers and strings.
Here a document parses fully or not at all, and is stored as a variant so every value keeps its JSON type.
"""

import json
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.functions.json_strings import extract_long_strings, with_placeholders
from coopscope.functions.json_syntax import (
    MAX_NESTING_DEPTH,
    bracket_sequence,
    is_balanced,
    prune_deep_values,
    round_long_numbers,
)
from coopscope.functions.sql import string

JSON_TOO_LARGE_MESSAGE = (
    "valid JSON is too large, or too long in one key or string, for Spark to read"
)


def with_parsed_json(
    df: DataFrame,
    output_column: str,
    text: str,
    shorten: Callable[[str], str] | None = None,
    long_strings_column: str | None = None,
) -> DataFrame:
    """Parse `text` into the variant column `output_column`, which is null unless the text is exactly one JSON value.

    Invalid JSON never fails the job, regardless of length or depth. For duplicate keys, the last value is used.

    Text that Spark's parser rejects is validated exactly and, if valid, reduced to fit the parser: numbers of
    1,000 or more characters are rounded to the nearest double, and documents 1,000 levels deep are pruned to 500.
    `shorten` can remove other content the caller does not need. If `long_strings_column` is set, long keys and strings
    are extracted to that column, and values read from the variant must go through `json_strings.restore_string`.

    Valid JSON that still does not fit in a variant (over 128 MB, a string over 20 million characters, or a key
    over 50,000) fails the job, so it is never mistaken for a malformed or empty document.
    """
    # Spark stops parsing after the first value. Wrap the text in an array with a sentinel after it, so
    # trailing content either breaks the syntax or displaces the sentinel.
    sentinel = f"xxhash64({text})"
    is_parsed = f"try_variant_get(_sealed, '$[1]', 'bigint') <=> {sentinel}"
    pruned = f"if(length(_nesting) > {2 * MAX_NESTING_DEPTH}, {prune_deep_values(text)}, {text})"
    validated_df = (
        df.withColumn(
            "_sealed",
            F.expr(f"try_parse_json('[' || {text} || ',' || {sentinel} || ']')"),
        )
        .withColumn(
            "_nesting", F.expr(f"if({is_parsed}, NULL, {bracket_sequence(text)})")
        )
        .withColumn(
            "_refused",
            F.expr(
                round_long_numbers(f"if({is_balanced('_nesting')}, {pruned}, NULL)")
            ),
        )
    )
    shortened = shorten("_refused") if shorten else "_refused"
    if long_strings_column:
        validated_df = validated_df.withColumn(
            long_strings_column, F.expr(extract_long_strings(shortened))
        )
    retry_text = F.expr(
        with_placeholders(long_strings_column) if long_strings_column else shortened
    )
    if df.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        # The explode stops Spark from inlining an upstream Python UDF into every expression leading to this one.
        validated_df = validated_df.select(
            "*", F.explode(F.array(retry_text)).alias("_retry")
        )
        retry_text = F.arrow_udf(_deduplicate_keys, "string")("_retry")
    retry_value = F.coalesce(
        F.try_parse_json(retry_text),
        F.expr(f"raise_error('{JSON_TOO_LARGE_MESSAGE}: ' || left({text}, 80))"),
    )
    value = F.when(F.expr(is_parsed), F.expr(json_at("_sealed", "$[0]"))).when(
        F.col("_refused").isNotNull(), retry_value
    )
    return validated_df.withColumn(output_column, value).drop(
        "_sealed", "_nesting", "_refused", "_retry"
    )


def _deduplicate_keys(texts: pa.Array) -> pa.Array:
    def parse_finite_float(number: str) -> float | None:
        return value if math.isfinite(value := float(number)) else None

    def reserialize(text: pa.Scalar) -> str | None:
        return (
            json.dumps(json.loads(text.as_py(), parse_float=parse_finite_float))
            if text.is_valid
            else None
        )

    return pa.array(map(reserialize, texts), pa.string())


def escape_line_breaks(text: str) -> str:
    """Escape raw line feeds and carriage returns inside JSON strings."""
    for escape in (r"\n", r"\r"):
        # Each match starts inside a string: after the first quote, or where the previous match ended. It
        # consumes plain characters, escapes and the text between strings, up to the next line break.
        pattern = rf'\G((?:\A[^"]*+"|(?!\A))(?:[^"\\{escape}]++|\\[^\r\n]|"[^"]*+")*+){escape}'
        text = f"regexp_replace({text}, {string(pattern)}, {string('$1\\' + escape)})"
    return text


def json_at(value: str, path: str) -> str:
    """Return the variant at `path`, or null if the path does not exist."""
    return value if path == "$" else f"try_variant_get({value}, '{path}')"


def is_json_object(value: str) -> str:
    """Return true if the variant is a JSON object."""
    return f"(try_cast({value} AS map<string, variant>) IS NOT NULL)"


def _if_variant_type(value: str, type_names: str, result: str) -> str:
    return f"if(substring_index(schema_of_variant({value}), '(', 1) IN ({type_names}), {result}, NULL)"


def json_string(value: str, path: str = "$") -> str:
    """Return the JSON string at `path`, or null for any other value."""
    return _if_variant_type(
        json_at(value, path),
        "'STRING'",
        f"try_variant_get({value}, '{path}', 'string')",
    )


def is_json_true(value: str, path: str = "$") -> str:
    """Return true only if the value at `path` is the JSON literal `true`."""
    return f"(to_json({json_at(value, path)}) <=> 'true')"


def json_integer(value: str, path: str = "$") -> str:
    """Return the number at `path` if it is an integer literal that fits in 64 bits, otherwise null."""
    element = json_at(value, path)
    return _if_variant_type(element, "'BIGINT'", f"bigint(to_json({element}))")


def json_number(value: str, path: str = "$") -> str:
    """Return the finite JSON number at `path` as a double, or null. Casting via text outperforms a variant cast."""
    element = json_at(value, path)
    return _if_variant_type(
        element,
        "'BIGINT', 'DECIMAL', 'DOUBLE'",
        f"try_cast(to_json({element}) AS double)",
    )
