"""JSON syntax validation (RFC 8259) for documents that Spark's parser rejects.

The parser rejects both malformed and oversized documents. These expressions distinguish the two exactly, at
any length and depth, and reduce a valid document to fit the parser's limits.
"""

from coopscope.functions.sql import string

# Spark's parser limit on both nesting depth and the number of characters in a number.
PARSER_LIMIT = 1000
# Keys up to this length always parse: the limit is 50,000 UTF-16 code units, and a character uses at most two.
MAX_KEY_LENGTH = 25_000
# Number of levels retained when a document is nested too deeply.
MAX_NESTING_DEPTH = 500

# All quantifiers are possessive, which keeps matching iterative and linear for any input length.
ANY_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_KEY = rf"{_STRING}{_SPACE}:{_SPACE}"
_LEAF = rf"(?>{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}"
# A leaf value with its preceding opening brackets and following closing brackets.
_ITEM = rf"(?:\[{_SPACE}(?!\])|\{{{_SPACE}{_KEY})*+{_LEAF}(?:[\]}}]{_SPACE})*+"
_ITEMS = rf"\A{_SPACE}{_ITEM}(?:,{_SPACE}(?:{_KEY})?+{_ITEM})*+\z"
_REDUCTION_PASSES = 3
_SKELETON_PASSES = 32


def bracket_sequence(text: str) -> str:
    """Return the brackets that must balance for the text to be JSON, or null if a token is invalid or misplaced.

    A comma before a key becomes '}{' and any other becomes '][', which also checks that each comma is in the right
    container type. Innermost pairs are removed.
    """
    punctuation = (
        f"regexp_replace({text}, {string(rf'{ANY_STRING}|[^"\[\]{{}},:]++')}, '')"
    )
    brackets = f"replace(replace(replace({punctuation}, ',:', '}}{{'), ',', ']['), ':')"
    for _ in range(_REDUCTION_PASSES):
        brackets = f"replace(replace({brackets}, '{{}}'), '[]')"
    return f"if({text} RLIKE {string(_ITEMS)}, {brackets}, NULL)"


def is_balanced(brackets: str) -> str:
    """Return true if a `bracket_sequence` is balanced. Consecutive brackets are pushed and popped as one run."""
    runs = f"regexp_extract_all({brackets}, {string(r'[\[{]++|[\]}]++')}, 0)"
    stack_update = """CASE WHEN left(run, 1) IN ('[', '{') THEN binary(reverse(translate(run, '[{', ']}'))) || due
        WHEN startswith(due, binary(run)) THEN substr(due, length(run) + 1) END"""
    return f"(aggregate({runs}, X'', (due, run) -> {stack_update}) <=> X'')"


def is_valid_json(text: str) -> str:
    """Return true if the text is exactly one JSON value."""
    return is_balanced(bracket_sequence(text))


def chunk_skeleton(chunk: str, in_string: str) -> str:
    """Reduce a chunk to a compact structural skeleton. The chunk must end at a comma or at the end of the document.

    Applying `skeletons_to_json` to the concatenated skeletons gives valid JSON if and only if the document is valid.
    In a skeleton, 's' is a string, '0' any other value or list of values, and '?' an invalid token. `in_string` says
    whether the chunk starts inside a string. The caller must check separately that the last string is terminated.
    """
    text = f"if({in_string}, '\"', '') || {chunk}"
    scalar_pattern = f"{_NUMBER}|true|false|null"
    tokens_pattern = rf"\A(?:[ \t\n\r\[\]{{}},:]++|{scalar_pattern}|{_STRING.removesuffix('\"')}(?:\"|\z))*+\z"
    without_strings = f"regexp_replace({text}, {string(f'{ANY_STRING}?+')}, 's')"
    symbols = f"regexp_replace(regexp_replace({without_strings}, {string(scalar_pattern)}, '0'), {string(r'\s++')}, '')"
    container_pattern = string(
        r"\[(?:[0s](?:,[0s])*+)?+\]|\{(?:s:[0s](?:,s:[0s])*+)?+\}"
    )
    members_pattern = string(r",([0s],)(?:[0s],)++|,(s:[0s],)(?:s:[0s],)++")
    skeleton = f"""aggregate(sequence(1, {_SKELETON_PASSES}), substr({symbols}, 1 + int({in_string})),
        (marks, _) -> regexp_replace(regexp_replace(marks, {container_pattern}, '0'), {members_pattern}, ',$1$2'))"""
    return f"if({text} RLIKE {string(tokens_pattern)}, {skeleton}, '?')"


def skeletons_to_json(skeletons: str) -> str:
    """Convert concatenated skeletons to JSON text."""
    return f"""replace({skeletons}, 's', '""')"""


def prune_deep_values(text: str) -> str:
    """Empty the containers nested deeper than `MAX_NESTING_DEPTH` in a valid JSON array or object."""
    segments = f"regexp_extract_all({text}, {string(rf'\G(?:[^"\[\]{{}}]++|{ANY_STRING})*+[\[\]{{}}]')}, 0)"
    indexed_segments = f"transform({segments}, (part, place) -> struct(place, part))"
    # Each segment ends in a bracket. `rank` earlier ones have the same direction and `place - rank` the opposite.
    opens, closes = (
        f"filter({indexed_segments}, s -> right(s.part, 1) {operator} ('[', '{{'))"
        for operator in ("IN", "NOT IN")
    )
    retained_opens = (
        f"filter({opens}, (s, rank) -> 2 * rank - s.place <= {MAX_NESTING_DEPTH})"
    )
    closing_part = f"CASE sign(s.place - 2 * rank - {MAX_NESTING_DEPTH + 1}) WHEN -1 THEN s.part WHEN 0 THEN right(s.part, 1) END"
    retained_closes = f"transform({closes}, (s, rank) -> struct(s.place AS place, {closing_part} AS part))"
    return f"array_join(sort_array({retained_opens} || {retained_closes}).part, '')"


def round_long_numbers(text: str) -> str:
    """Round every overlong number in valid JSON to the nearest double."""
    short_number_pattern = rf"[0-9eE.+-]{{1,{PARSER_LIMIT - 1}}}+(?![0-9eE.+-])"
    parts = f"regexp_extract_all({text}, {string(rf'(?:[^"0-9-]++|{ANY_STRING}|{short_number_pattern})++|[0-9eE.+-]++')}, 0)"
    long_number_pattern = string(rf"\A[0-9eE.+-]{{{PARSER_LIMIT}}}")
    rounded = "replace(string(double(part)), 'Infinity', '1e999')"
    return f"array_join(transform({parts}, part -> if(part RLIKE {long_number_pattern}, {rounded}, part)), '')"


def blank_long_strings(text: str) -> str:
    """Replace keys and strings longer than `MAX_KEY_LENGTH` characters in valid JSON with empty strings."""
    prefix_pattern = rf'(?:[^"]++|"(?:[^"\\]|\\.){{0,{MAX_KEY_LENGTH}}}+")*+'
    return f"""regexp_replace({text}, {string(rf"\G({prefix_pattern}){ANY_STRING}")}, '$1""')"""
