"""Tests for column expressions against hand-computed cases and pure Python references."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coopscope.frames import create_local_df
from coopscope.functions.cells import verdict
from coopscope.functions.json_text import (
    JSON_TOO_LARGE_MESSAGE,
    escape_line_breaks,
    with_parsed_json,
)
from coopscope.functions.numbers import (
    finite_or_null,
    is_blank_number,
    parse_indonesian_number,
    truncate_to_long,
)
from coopscope.functions.sql import array, string
from coopscope.functions.text import (
    WHITE_SPACE,
    like_to_regex,
    quote_sql_literal,
    trim_whitespace,
)
from tests import brute_force
from tests.helpers import evaluate_expression

PARSEABLE = {
    "42": 42,
    "1.234": 1234,
    "1.234.567": 1234567,
    "Rp 1.234.567,89": 1234567.89,
    "Rp\xa05.000": 5000,
    "Rp. 5.000": 5000,
    "Rp. 50": 0.5,
    "12,5": 12.5,
    "3.14": 3.14,
    "-1.500": -1500,
    "1 234": 1234,
    "1e3": 1000,
    "1,234": 1.234,
    "1,234.56": 1.23456,
    "0.125": 125,
    "1.2345": 1.2345,
}
BLANK = [None, "", "-", "Rp -", " \t"]
UNPARSEABLE = ["1,234,567", "1.234.56", "85,5%", "rp 100", "Rp 1.500,-", "--"]
PARSEABLE_ONLY_IN_JAVA = ["5f", "5d", "NaN", "inf", "1e999", "0x1P3"]

AMOUNTS = (
    st.floats(-1e23, 1e23)
    | st.floats(1e16, 1e23)
    | st.decimals(-(10**13), 10**13, places=3).map(float)
)


def fixed_size_lists(values: st.SearchStrategy, size: int = 100) -> st.SearchStrategy:
    return st.lists(values, min_size=size, max_size=size)


def reference_round(value: Decimal, places: int) -> Decimal:
    with localcontext(prec=60):
        return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP) + 0


def test_parse_indonesian_number(spark):
    texts = [*PARSEABLE, *BLANK, *UNPARSEABLE, *PARSEABLE_ONLY_IN_JAVA]
    assert evaluate_expression(
        spark, finite_or_null(parse_indonesian_number("v")), texts
    ) == [PARSEABLE.get(text) for text in texts]
    assert evaluate_expression(spark, is_blank_number("v"), texts) == [
        text in BLANK for text in texts
    ]


@given(
    fixed_size_lists(
        st.lists(
            st.sampled_from([*"0179..,Rp \xa0\n-+ef", "500", "25"]), max_size=7
        ).map("".join),
        300,
    )
)
def test_parse_indonesian_number_matches_reference(spark, texts):
    assert evaluate_expression(
        spark, finite_or_null(parse_indonesian_number("v")), texts
    ) == list(map(brute_force.local_number, texts))


def test_truncate_to_long_drops_fraction_and_returns_zero_on_overflow(spark):
    values = [1.9, -1.9, None, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63)]
    assert evaluate_expression(spark, truncate_to_long("v"), values, "double") == [
        1,
        -1,
        0,
        0,
        0,
        0,
        0,
        -(2**63),
    ]


def test_verdict_classifies_rows(spark):
    cases = [
        ([], "empty"),
        ([" NO ", "x"], "header"),
        (["1", "Kota"], "header"),
        (["Total Provinsi"], "header"),
        (["7"], "skipped"),
        (["1", "KOTA A"], "rejected"),
        (["Total", *"12345678"], "rejected"),
        ([None] * 10, "usable"),
    ]
    rows, expected = zip(*cases, strict=True)
    assert evaluate_expression(spark, verdict("v"), rows, "array<string>") == list(
        expected
    )


def test_trimming_and_quoting(spark):
    assert evaluate_expression(
        spark, trim_whitespace("v"), [f"{WHITE_SPACE}a b{WHITE_SPACE}", "\u200ba"]
    ) == ["a b", "\u200ba"]
    assert evaluate_expression(spark, quote_sql_literal("v"), ["O'A\\", "", None]) == [
        "'O''A\\'",
        "''",
        "NULL",
    ]


def test_string_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "a\\nb",
        "\\%\\_",
        "line\r\nbreak",
        "${spark.master}",
        "\\u0041",
        '"',
        "\0",
    ]
    assert evaluate_expression(spark, array(map(string, texts)), [""]) == [texts]


@given(
    fixed_size_lists(st.text("aAbé\xc9\n\\.\U0001f600", max_size=5)),
    fixed_size_lists(st.text("aB%%_é\\.", max_size=4), 25),
)
def test_like_ignores_ascii_case_only_and_has_no_escape_character(
    spark, names, patterns
):
    def matches(name: str, pattern: str) -> bool:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return bool(re.fullmatch(regex, name, re.ASCII | re.DOTALL | re.IGNORECASE))

    predicates = array(
        f"v RLIKE {string(like_to_regex(pattern))}" for pattern in patterns
    )
    assert evaluate_expression(spark, predicates, names) == [
        [matches(name, pattern) for pattern in patterns] for name in names
    ]


def test_like_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    assert evaluate_expression(
        spark, f"v RLIKE {string(like_to_regex('%a' * 12 + '%b'))}", ["a" * 20_000]
    ) == [False]


@pytest.mark.parametrize(
    "text",
    [
        """'"' || repeat('x', 21000000) || '"'""",
        """'{"' || repeat('x', 60000) || '": 1}'""",
    ],
)
def test_oversized_valid_json_raises_instead_of_parsing_to_null(spark, text):
    df = spark.range(1).selectExpr(f"{text} || repeat(' ', int(id)) AS text")
    with pytest.raises(Exception, match=JSON_TOO_LARGE_MESSAGE):
        with_parsed_json(df, "document", "text").selectExpr(
            "document IS NULL"
        ).collect()
    assert (
        with_parsed_json(df, "document", "substr(text, 2)")
        .selectExpr("document IS NULL")
        .first()[0]
    )


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_json_parses_fully_or_returns_null(spark, configure, repeated_keys):
    configure({"spark.sql.variant.allowDuplicateKeys": repeated_keys})
    # The malformed documents are synthetic.
    malformed = [
        None,
        "",
        "{",
        "{} x",
        "{}{}",
        "{},1",
        "{}, 1]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    malformed += ["{}]", "{}}", '["a\tb"]', '["\\x"]', '1, "b": 2']
    df = create_local_df(
        spark,
        zip([*malformed, ' {"a": {"b": 1, "b": 2}, "c": 1, "c": [3]}\n']),
        "text string",
    )
    parsed = (
        with_parsed_json(df, "document", "text")
        .selectExpr("to_json(document)")
        .collect()
    )
    assert [text for (text,) in parsed] == [None] * len(malformed) + [
        '{"a":{"b":2},"c":[3]}'
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == repeated_keys


@given(
    fixed_size_lists(
        st.dictionaries(
            st.text('a"\\\n', max_size=3), st.text('b"\\\r\n', max_size=6), max_size=3
        ),
        40,
    )
)
def test_line_breaks_are_escaped_inside_strings_only(spark, documents):
    documents = [*documents, {"long": 'a\n"' * 50_000}]
    expected = [json.dumps(document, indent=1) for document in documents]
    unescaped = [
        re.sub(
            r"\\.",
            lambda match: {r"\n": "\n", r"\r": "\r"}.get(match[0], match[0]),
            text,
        )
        for text in expected
    ]
    assert evaluate_expression(spark, escape_line_breaks("v"), unescaped) == expected
