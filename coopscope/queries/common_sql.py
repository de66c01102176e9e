"""DuckDB SQL fragments shared by the `*_sql` modules. The Spark code does not use them."""

from collections.abc import Callable, Iterable

from coopscope.schemas import COUNTS, FEATURES, MEASURES

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def map_columns(build_expr: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build a select list that applies `build_expr` to each column, preserving column names."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def filled(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"(CASE WHEN isfinite({value}) THEN {value} ELSE 0 END)"


def truncated(value: str) -> str:
    """Truncate a value to BIGINT, defaulting to 0 if it is null or cannot be cast."""
    return f"coalesce(try_cast(trunc({value}) AS BIGINT), 0)"


def exact_sum(value: str) -> str:
    """Sum values as decimals, casting through strings to avoid floating-point error."""
    return f"sum(({value})::VARCHAR::DECIMAL(38, 9))"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide decimals using integer arithmetic, rounding half away from zero. A zero denominator gives 0."""
    dividend, divisor = (
        f"(({value})::DECIMAL(28, 9) * 1000000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    scaled_quotient = f"sign({dividend}) * sign({divisor}) * ((2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(CASE WHEN {divisor} = 0 THEN 0 ELSE ({scaled_quotient})::DOUBLE / {10**scale} END)"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def strip_currency(text: str) -> str:
    """Remove the 'Rp' currency characters and whitespace from a numeric cell."""
    return f"regexp_replace(coalesce({text}, ''), '[Rp{_WHITESPACE_CHARS}]', '', 'g')"


def parse_locale_number(text: str) -> str:
    """Parse an Indonesian-formatted number, returning null for blank or invalid input."""
    return rf"""[
        try_cast(n AS DOUBLE) FOR n IN [
            replace(if(regexp_matches(s, ',|\.[^.]{{3}}$'), replace(s, '.', ''), s), ',', '.') FOR s IN [{strip_currency(text)}]
        ] IF regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(n AS DOUBLE))
    ][1]"""


def parse_numeric_cells(columns: Iterable[str]) -> str:
    """Build a select list that parses the third and later cells into numeric columns, defaulting to 0."""
    indexed_columns = enumerate(columns, start=3)
    return ", ".join(
        f"coalesce({parse_locale_number(f'cells[{index}]')}, 0) AS {name}"
        for index, name in indexed_columns
    )


def try_parse_json(text: str) -> str:
    """Parse text as JSON, returning null if it is invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text}::JSON END)"


def parse_geo_key(field: str) -> str:
    """Parse a field of `entry` as BIGINT, returning null unless it is an integer or a string of digits."""
    text = f"json_extract_string(entry, '{field}')"
    return f"""CASE WHEN json_type(entry, '{field}') IN ('BIGINT', 'UBIGINT')
        OR json_type(entry, '{field}') = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+')
        THEN try_cast({text} AS BIGINT) END"""


def json_string(value: str, path: str) -> str:
    """Extract the JSON string at `path`, returning null if it is missing or not a string."""
    return f"(CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END)"


def with_scaled_features(table: str) -> str:
    """Add a `point` feature vector to each row, standardized using statistics from the labelled regencies."""
    scaled_features = (
        f"if(scale.{name}.varies, ({filled(f'source.{name}')} - scale.{name}.mean) / scale.{name}.deviation, 0)"
        for name in FEATURES
    )
    scaler_stats = map_columns(
        lambda name: f"""{{'mean': avg({filled(name)}), 'deviation': stddev_pop({filled(name)}),
            'varies': min({filled(name)}) < max({filled(name)})}}""",
        FEATURES,
    )
    return f"""SELECT source.*, [{", ".join(scaled_features)}] AS point
        FROM {table} AS source, (SELECT {scaler_stats} FROM clustered_regencies WHERE cluster_label IS NOT NULL) AS scale"""


VERDICT = f"""CASE
    WHEN len(cells) = 0 THEN 'empty'
    WHEN regexp_matches(lower({trim_whitespace("cells[1]")}), '^no$|provinsi')
        OR lower({trim_whitespace("cells[2]")}) IN ('provinsi', 'kabupaten/kota', 'kabupaten', 'kota') THEN 'header'
    WHEN len(cells) = 1 THEN 'skipped'
    WHEN len(cells) <= 9 THEN 'rejected'
    ELSE 'usable' END"""

PARSED_REGENCIES = f"""
SELECT row_no, source_id, fetched_at, CASE source_id WHEN 2 THEN 38 WHEN 3 THEN 36 ELSE source_id END AS province_id,
    {truncated(parse_locale_number("cells[1]"))} AS regency_no, {trim_whitespace("cells[2]")} AS regency_name, {parse_numeric_cells(MEASURES)}
FROM raw_regencies WHERE {VERDICT} = 'usable'"""

CURRENT_PROVINCES = f"""
SELECT * REPLACE ({map_columns(filled, MEASURES)}) FROM province_stats
QUALIFY row_no = max(row_no) OVER (PARTITION BY province_id)"""

CURRENT_REGENCIES = f"""
SELECT * REPLACE ({map_columns(filled, MEASURES)}) FROM regency_stats
QUALIFY row_no = max(row_no) OVER (PARTITION BY province_id, regency_no)"""

LABELLED_POINTS = f"SELECT * FROM ({with_scaled_features('clustered_regencies')}) WHERE cluster_label IS NOT NULL"

CENTRES = f"""
SELECT cluster_label, count(*) AS member_count,
    [{", ".join(f"avg(point[{index + 1}])" for index in range(len(FEATURES)))}] AS centre
FROM ({LABELLED_POINTS}) GROUP BY cluster_label"""

INCOMING_PROVINCES = f"""
SELECT row_no, province_id AS id, province_name, {map_columns(truncated, COUNTS)}
FROM province_stats WHERE province_name IS NOT NULL"""

INCOMING_REGENCIES = f"""
SELECT row_no, province_id * 1000 + regency_no AS id, province_id, regency_name, {map_columns(truncated, COUNTS)},
    {filled("nilai_transaksi")} AS nilai_transaksi, coalesce(cluster_label, 0) AS cluster_label
FROM clustered_regencies WHERE regency_name IS NOT NULL AND regency_no BETWEEN 0 AND 999"""
