"""Tests for CSV and JSON ingestion from the landing table and from paths, and for export round trips."""

import csv
import io
import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from coopscope.queries.ingestion import (
    csv_export_round_trip,
    csv_scan_raw,
    csv_scan_typed,
    geo_lookup_load,
)
from coopscope.schemas import COORDINATES, MEASURES, REGENCY_KEY
from coopscope.sources.folder import MissingInputError
from tests import brute_force
from tests.helpers import assert_same_rows, read_stored_rows

CELLS = st.text('ab,"\\\r\n #|é\ufeff\0', max_size=5)


def read_landed_csv_files(
    data_dir: str, kind: str
) -> list[tuple[int, list[list[str]]]]:
    files = read_stored_rows(data_dir, "landed_files")
    return [
        (file_no, brute_force.parse_csv_rows(text))
        for file_no, file_kind, text in files
        if file_kind == kind
    ]


def test_raw_scan(spark, data_dir):
    expected = [
        (file_no, record_no, len(cells), "|".join(cells))
        for file_no, rows in read_landed_csv_files(data_dir, "regency_csv")
        for record_no, cells in enumerate(rows[1:], start=1)
    ]
    assert_same_rows(csv_scan_raw(spark, data_dir), expected)


def test_typed_scan(spark, data_dir):
    def parse_record(fields: dict[str, str]) -> list:
        return [
            *(
                (
                    int(fields[key])
                    if re.fullmatch(r" *[+-]?[0-9]+ *", fields.get(key, ""))
                    else None
                )
                for key in REGENCY_KEY
            ),
            fields.get("regency_name") or None,
            *(
                (
                    (brute_force.parse_number(fields[name]) or 0.0)
                    if name in fields
                    else None
                )
                for name in MEASURES
            ),
            *(brute_force.parse_number(fields.get(name, "")) for name in COORDINATES),
        ]

    expected = [
        (
            file_no,
            record_no,
            *parse_record(
                dict(zip(rows[0], cells + [""] * len(rows[0]), strict=False))
            ),
        )
        for file_no, rows in read_landed_csv_files(data_dir, "stats_csv")
        for record_no, cells in enumerate(rows[1:], start=1)
    ]
    assert_same_rows(csv_scan_typed(spark, data_dir), expected)


def test_csv_export_is_idempotent(spark, awkward_dir, tmp_path):
    first_export = csv_export_round_trip(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        csv_export_round_trip(spark, awkward_dir, str(tmp_path)), first_export
    )


def test_files_from_path_are_numbered_in_natural_sort_order(spark, tmp_path):
    for filename, regency_no in (("part 10 %é.csv", 10), ("part 9.csv", 9)):
        (tmp_path / filename).write_text(
            f"\ufeffregency_no,regency_name\r\n{regency_no},é\r\n", encoding="utf-8"
        )
    assert_same_rows(
        csv_scan_raw(spark, "", path=str(tmp_path)),
        [(1, 1, 2, "9|é"), (2, 1, 2, "10|é")],
    )
    typed_df = csv_scan_typed(spark, "", path=str(tmp_path)).select(
        "file_no", "regency_no", "jumlah_koperasi"
    )
    assert_same_rows(typed_df, [(1, 9, None), (2, 10, None)])


def test_missing_csv_raises_but_missing_lookup_is_empty(spark, tmp_path):
    with pytest.raises(MissingInputError):
        csv_scan_raw(spark, "", path=str(tmp_path / "absent"))
    assert geo_lookup_load(spark, "", path=str(tmp_path / "absent")).collect() == []


def test_lookup_from_path_prefers_last_valid_file(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        '[{"province_id": 2, "latitude": 1, "longitude": 2}]'
    )
    (tmp_path / "2.json").write_text('[{"province_id": "2", "latitude": 3}]')
    # This file is intentionally truncated.
    (tmp_path / "3.json").write_text('[{"province_id": 2, "latitude": 5}')
    lookup_df = geo_lookup_load(spark, "", path=str(tmp_path), kind="province_geo")
    assert_same_rows(lookup_df, [("province_geo", 2, 0, 3.0, 0.0, 2)])
