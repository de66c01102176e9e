"""Tests for aligning labels between two clusterings. All LLM responses are synthetic."""

import json
import math
import random
from itertools import product

import pytest

from coopscope.operators.alignment import max_overlap_matching
from coopscope.plans.align import cluster_label_alignment, cluster_name_transfer
from tests.awkward_tables import make_response
from tests.helpers import assert_same_rows, write_tables


def reference_alignment(overlaps: dict[tuple[int, int], int]) -> dict[int, int]:
    labels = sorted({label for label, _ in overlaps})
    candidates = [
        [target for source, target in overlaps if source == label] + [math.inf]
        for label in labels
    ]
    matchings = (
        dict(pair for pair in zip(labels, targets) if math.inf not in pair)
        for targets in product(*candidates)
    )

    def sort_key(matching: dict[int, int]) -> tuple:
        return -sum(map(overlaps.get, matching.items())), [
            matching.get(label, math.inf) for label in labels
        ]

    return min(
        (
            matching
            for matching in matchings
            if len(set(matching.values())) == len(matching)
        ),
        key=sort_key,
    )


def test_max_overlap_matching_equals_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        label_pairs = product(range(-1, rng.randrange(4)), range(rng.randrange(6)))
        overlaps = {
            pair: rng.randrange(1, 4) for pair in label_pairs if rng.random() < 0.6
        }
        assert max_overlap_matching(overlaps) == reference_alignment(overlaps)


def test_run_labels_are_aligned_to_served_clusters(spark, tmp_path):
    # Greedy matching (7 to 0 first) gives a total overlap of three regencies; the optimal matching gives four.
    served_labels = [0, 0, 0, 0, 0, 2, 2, None]
    run_labels = [7, 7, 7, 8, 8, 7, 7, 9, 5, None]
    rows = [
        (0, 1, 0, 99),
        *((n + 1, 1, n, label) for n, label in enumerate(run_labels)),
        (50, 2, 77, 0),
    ]
    names = {
        "0": {"label_name": "nol"},
        "1": {"label_name": "satu"},
        "03": {"label_name": "bukan"},
    }
    tables = {
        "run_labels": rows,
        "served_regencies": [
            (n, 1, "A", 1, 1, 1, 1, 1.0, label) for n, label in enumerate(served_labels)
        ],
        "served_reports": [(1, "", json.dumps(names))],
    }
    alignment = {
        7: (2, 2, None),
        8: (0, 2, "nol"),
        5: (3, 0, None),
        9: (4, 0, None),
        None: (None, None, None),
    }
    expected = [
        *((1, n, label, *alignment[label]) for n, label in enumerate(run_labels)),
        (2, 77, 0, 3, 0, None),
    ]
    assert_same_rows(
        cluster_label_alignment(spark, write_tables(tmp_path, tables)), expected
    )


def test_cluster_names_transfer_by_regency_overlap(spark, tmp_path):
    assignments = [(1, 9), (1, 0), (2, 0), (3, 1), (4, 2), (1000, 3), (5, None)]
    names = {
        "4": {"label_name": "besar", "description": "d"},
        "0": {"label_name": "kecil"},
        "2": {"label_name": "x"},
    }
    valid_response = make_response(json.dumps({"labels": names}))
    tables = {
        "clustered_regencies": [
            (n, 1, regency_no, "A", *[1.0] * 10, label)
            for n, (regency_no, label) in enumerate(assignments)
        ],
        "run_labels": [
            (1, 5, 1001, 4),
            (2, 5, 1002, 4),
            (3, 5, 1003, 4),
            (4, 5, 1003, 0),
            (5, 6, 1001, 1),
        ],
        "run_records": [
            (5, None, None, valid_response),
            (6, None, None, "{}"),
            (7, None, None, valid_response),
        ],
    }
    unmatched = [
        (label, member_count, 5, None, 0, None, None)
        for label, member_count in ((2, 1), (3, 0), (9, 0))
    ]
    expected = [
        (0, 2, 5, 4, 2, "besar", "d"),
        (1, 1, 5, 0, 1, "kecil", None),
        *unmatched,
    ]
    assert_same_rows(
        cluster_name_transfer(spark, write_tables(tmp_path, tables), str(tmp_path)),
        expected,
    )
    saved_labels = json.loads((tmp_path / "carried_labels.json").read_text())
    assert saved_labels == {
        "0": names["4"],
        "1": {"label_name": "kecil", "description": None},
    }


@pytest.mark.parametrize("job", [cluster_label_alignment, cluster_name_transfer])
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
