"""Expressions for parsing numbers and handling missing or non-finite values."""

from coopscope.functions.sql import string

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Non-numeric characters allowed in an Indonesian amount: the letters of "Rp" and whitespace.
_CURRENCY_OR_SPACE = r"[Rp\p{IsWhite_Space}]"


def is_finite(value: str) -> str:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null and non-finite values with 0."""
    return f"coalesce({finite_or_null(value)}, 0d)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null so that aggregates skip it."""
    return f"if(isnan({value}), NULL, {value})"


def truncate_to_long(value: str) -> str:
    """Truncate the value toward zero, returning 0 if it is missing or overflows 64 bits."""
    return f"if({value} >= -pow(2, 63) AND {value} < pow(2, 63), bigint({value}), 0L)"


def distance_sort_key(distance: str) -> str:
    """Return a sort key that treats distances in scaled space as equal if they differ only by rounding error."""
    return f"rint({distance} * 1e11)"


def parse_number(text: str) -> str:
    """Parse ASCII digits with optional sign, decimal point, exponent and surrounding spaces. Return NaN if invalid.

    A plain cast would also accept '5f', 'inf' and hexadecimal numbers.
    """
    invalid_pattern = string(rf"(?s)\A(?! *+{_NUMBER} *+\z).*+")
    return f"double(regexp_replace({text}, {invalid_pattern}, 'NaN'))"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer with optional sign and surrounding spaces. Return null if invalid or out of range."""
    return f"if({text} RLIKE {string(r'\A *+[+-]?+[0-9]++ *+\z')}, try_cast({text} AS bigint), NULL)"


def _strip_currency(text: str) -> str:
    return f"regexp_replace({text}, {string(_CURRENCY_OR_SPACE + '++')}, '')"


def _normalize_separators(digits: str) -> str:
    dot_is_thousands_separator = (
        f"contains({digits}, ',') OR length(substring_index({digits}, '.', -1)) = 3"
    )
    return f"replace(replace({digits}, if({dot_is_thousands_separator}, '.', ''), ''), ',', '.')"


def parse_indonesian_number(text: str) -> str:
    """Parse a number in Indonesian notation, such as 'Rp 1.234,5'. Return NaN if blank or invalid.

    Dots are thousands separators if there is a decimal comma or if exactly three characters follow the
    last dot. Otherwise a dot is a decimal point.
    """
    return parse_number(_normalize_separators(_strip_currency(text)))


def parse_indonesian_numbers(texts: str) -> str:
    """Parse an array of strings like `parse_indonesian_number`, returning null instead of NaN.

    For a whole row this is twice as fast as one expression per cell, whose generated code is too long
    for the JVM to optimize.
    """
    normalized = f"transform(transform({texts}, t -> {_strip_currency('t')}), t -> {_normalize_separators('t')})"
    return f"transform({normalized}, t -> if(t RLIKE {string(rf'\A{_NUMBER}\z')}, double(t), NULL))"


def is_blank_number(text: str) -> str:
    """Return true if a cell is null, empty or a dash, ignoring 'Rp' and whitespace."""
    return f"coalesce({text} RLIKE {string(rf'\A{_CURRENCY_OR_SPACE}*+-?+{_CURRENCY_OR_SPACE}*+\z')}, true)"
