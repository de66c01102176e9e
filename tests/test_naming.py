"""Tests for extracting cluster names from stored LLM responses. All responses are synthetic."""

import json

import pytest
from coopscope.queries.naming import profile_digest, response_payload_extract
from tests import brute_force
from tests.helpers import assert_same_rows, read_stored_rows


def read_expected_payloads(data_dir: str) -> dict[int, tuple]:
    return {
        run_id: brute_force.extract_payload(response)
        for run_id, *_, response in read_stored_rows(data_dir, "run_records")
    }


def test_payload_extraction_matches_reference(spark, data_dir):
    def summarize_labels(labels: dict | None) -> tuple:
        if labels is None:
            return None, None
        pairs = (
            f"{key}={brute_force.get_at_path(labels, key, 'label_name') or ''}"
            for key in sorted(labels)
        )
        return len(labels), "|".join(pairs)

    expected = [
        (run_id, status, report, *summarize_labels(labels))
        for run_id, (status, report, labels) in read_expected_payloads(data_dir).items()
    ]
    assert_same_rows(response_payload_extract(spark, data_dir), expected)
