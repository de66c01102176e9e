"""Support for JSON keys and strings that exceed the length limits of Spark's parser.

Long strings are decoded here and replaced with placeholders before parsing. A placeholder is the padded hash of the
decoded text, so differently escaped forms of the same key still match. It is longer than any string left in the
document, so it cannot collide with one.
"""

from coopscope.functions.json_syntax import ANY_STRING
from coopscope.functions.sql import string, struct

# Strings with at least this many characters are extracted. Placeholders are exactly this long.
LONG_STRING_THRESHOLD = 10_000

# Matches one literal or escaped character. An escaped surrogate pair counts as a single character.
_CHARACTER = r'[^"\\]|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.'


def decoded(token: str) -> str:
    """Decode a valid JSON string token, in chunks short enough for the parser."""
    chunks = f"regexp_extract_all({token}, {string(f'(?:{_CHARACTER}){{1,{LONG_STRING_THRESHOLD}}}+')}, 0)"
    return f"""array_join(from_json('["' || array_join({chunks}, '","') || '"]', 'array<string>'), '')"""


def extract_long_strings(text: str) -> str:
    """Split valid JSON into an array of (written, text, stand_in). The last two are null between long strings."""
    token = f"if(part RLIKE {string(rf'\A{ANY_STRING}\z')}, part, NULL)"
    parts = f"transform({_split_at_long_strings(text)}, part -> {struct(written='part', text=decoded(token))})"
    placeholder = f"if(length(part.text) >= {LONG_STRING_THRESHOLD}, rpad(sha2(part.text, 256), {LONG_STRING_THRESHOLD}), NULL)"
    return f"transform({parts}, part -> {struct(written='part.written', text='part.text', stand_in=placeholder)})"


def with_placeholders(long_strings: str) -> str:
    """Rebuild JSON text from the output of `extract_long_strings`, replacing long strings with placeholders."""
    return f"""array_join(transform({long_strings}, part -> coalesce('"' || part.stand_in || '"', part.written)), '')"""


def restore_string(value: str, long_strings: str) -> str:
    """Restore a parsed key or string from the output of `extract_long_strings`, which may be null."""
    return f"coalesce({_lookup_placeholder(long_strings, value, 'text')}, {value})"


def restore_json(text: str, long_strings: str) -> str:
    """Restore the long strings in a JSON-serialized fragment of the parsed document."""
    original_token = _lookup_placeholder(
        long_strings, "substr(part, 2, length(part) - 2)", "written"
    )
    restored_json = f"array_join(transform({_split_at_long_strings(text)}, part -> coalesce({original_token}, part)), '')"
    return f"if({long_strings} IS NULL, {text}, {restored_json})"


def _split_at_long_strings(text: str) -> str:
    """Split valid JSON around every string whose length before decoding is at least `LONG_STRING_THRESHOLD`."""
    short_string_pattern = rf'"(?:[^"\\]|\\.){{0,{LONG_STRING_THRESHOLD - 1}}}+"'
    return f"regexp_extract_all({text}, {string(rf'(?:[^"]++|{short_string_pattern})++|{ANY_STRING}')}, 0)"


def _lookup_placeholder(long_strings: str, placeholder: str, field: str) -> str:
    return f"get({long_strings}, int(array_position({long_strings}.stand_in, {placeholder})) - 1).{field}"
