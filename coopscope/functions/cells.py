"""Expressions for classifying raw rows, which are arrays of cell strings."""

from coopscope.functions.sql import string
from coopscope.schemas import MEASURES

# A record consists of a row number, a name and the measures.
FIRST_MEASURE_CELL = 2
RECORD_WIDTH = FIRST_MEASURE_CELL + len(MEASURES)

# Header labels for the name column.
NAME_HEADERS = ("provinsi", "kabupaten/kota", "kabupaten", "kota")


def cell_at(cells: str, index: int | str) -> str:
    """Return the cell at a zero-based index, or an empty string if it is null or missing."""
    return f"coalesce(get({cells}, {index}), '')"


def is_header_like(cells: str) -> str:
    """Return true for a repeated header row or a province total's caption row, ignoring case."""
    first_cell_pattern = string(f"(?iu){_padded_regex('no')}|provinsi")
    second_cell_pattern = string(f"(?iu){_padded_regex('|'.join(NAME_HEADERS))}")
    return f"({cell_at(cells, 0)} RLIKE {first_cell_pattern} OR {cell_at(cells, 1)} RLIKE {second_cell_pattern})"


def _padded_regex(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def verdict(cells: str) -> str:
    """Classify a row as 'empty', 'header', 'skipped' (a single-cell note), 'rejected' (too few cells) or 'usable'."""
    return f"""CASE WHEN size({cells}) = 0 THEN 'empty'
        WHEN {is_header_like(cells)} THEN 'header'
        WHEN size({cells}) = 1 THEN 'skipped'
        WHEN size({cells}) < {RECORD_WIDTH} THEN 'rejected'
        ELSE 'usable' END"""
