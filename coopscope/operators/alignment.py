"""Align the labels of two clusterings by the regencies their clusters share.

Labels are not stable across fits, so a name stored for a label would end up on a different cluster. Spark aggregates
the regencies to one count per label pair, and one task per run solves the resulting small assignment problem.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from coopscope.frames import with_scalar_subqueries
from coopscope.functions.sql import named_columns

_PAIR_SCHEMA = "run_id bigint, cluster_label int, partner int, shared_count bigint"


def max_overlap_matching(overlaps: Mapping[tuple[int, int], int]) -> dict[int, int]:
    """Match labels one-to-one with overlapping partner labels, maximizing the total overlap.

    Ties are broken lexicographically: each label in ascending order takes the lowest possible partner, with unmatched
    ranking last. This tie-break is encoded in the low-order digits of the weights, so the optimum is unique.
    """
    labels, partners = (sorted({pair[side] for pair in overlaps}) for side in (0, 1))
    base = len(partners) + 1

    def edge_weight(row: int, column: int) -> int:
        overlap = overlaps.get((labels[row], partners[column]), 0)
        return overlap and overlap * base ** len(labels) + (
            len(partners) - column
        ) * base ** (len(labels) - 1 - row)

    padding = [0] * max(len(labels) - len(partners), 0)
    costs = [
        [-edge_weight(row, column) for column in range(len(partners))] + padding
        for row in range(len(labels))
    ]
    return {
        labels[row]: partners[column]
        for column, row in _solve_assignment(costs).items()
        if costs[row][column]
    }


def _solve_assignment(costs: Sequence[Sequence[int]]) -> dict[int, int]:
    """Assign each row a distinct column at minimum total cost (Hungarian algorithm). Return a column-to-row mapping."""
    row_by_column: dict[int, int] = {}
    row_potentials = [0] * len(costs)
    column_potentials = [0] * max(map(len, costs), default=0)
    for new_row in range(len(costs)):
        # Find the shortest augmenting path from the new row, which starts in dummy column -1, to an unassigned column.
        column, row_by_column[-1] = -1, new_row
        min_slack, visited, predecessors = (
            dict.fromkeys(range(len(column_potentials)), math.inf),
            [],
            {},
        )
        while column in row_by_column:
            visited.append(column)
            row = row_by_column[column]
            for candidate, best_slack in min_slack.items():
                if (
                    slack := costs[row][candidate]
                    - row_potentials[row]
                    - column_potentials[candidate]
                ) < best_slack:
                    min_slack[candidate], predecessors[candidate] = slack, column
            column = min(min_slack, key=min_slack.get)
            delta = min_slack.pop(column)
            min_slack = {
                candidate: slack - delta for candidate, slack in min_slack.items()
            }
            for visited_column in visited:
                row_potentials[row_by_column[visited_column]] += delta
                if visited_column >= 0:
                    column_potentials[visited_column] -= delta
        while column >= 0:
            row_by_column[column] = row_by_column[predecessors[column]]
            column = predecessors[column]
        del row_by_column[-1]
    return row_by_column


def _match_run_labels(overlaps: pa.Table) -> pa.Table:
    pairs = list(
        zip(
            overlaps["cluster_label"].to_pylist(),
            overlaps["partner"].to_pylist(),
            strict=True,
        )
    )
    matching = max_overlap_matching(
        dict(zip(pairs, overlaps["shared_count"].to_pylist(), strict=True))
    )
    return overlaps.filter([matching.get(label) == partner for label, partner in pairs])


def match_labels(regencies: DataFrame) -> DataFrame:
    """Return each run's `max_overlap_matching` as (run_id, cluster_label, partner, shared_count).

    The input has one row per run and regency, with the first three columns. Rows with a null label are ignored.
    """
    labelled = regencies.where("cluster_label IS NOT NULL AND partner IS NOT NULL")
    overlaps = labelled.groupBy("run_id", "cluster_label", "partner").agg(
        *named_columns(shared_count="count(*)")
    )
    return overlaps.groupBy("run_id").applyInArrow(_match_run_labels, _PAIR_SCHEMA)


def build_label_mapping(
    run_labels: DataFrame, served: DataFrame, reserved: DataFrame
) -> DataFrame:
    """Map each run's labels to the served labels, returning (run_id, cluster_label, aligned_label, shared_count).

    An unmatched label gets the next number, starting from 0, that is neither served nor in `reserved`.
    """
    partners = served.select(*named_columns(regency_id="id", partner="cluster_label"))
    matches = match_labels(run_labels.join(partners, "regency_id"))
    labels = run_labels.select("run_id", "cluster_label").dropna().distinct()
    used_labels = (
        served.select("cluster_label")
        .union(reserved)
        .agg(*named_columns(taken="collect_set(cluster_label)"))
    )
    unmatched_rank = "int(count_if(partner IS NULL) OVER (PARTITION BY run_id ORDER BY cluster_label))"
    ranked = labels.join(matches, ["run_id", "cluster_label"], "left").select(
        "*", *named_columns(place=unmatched_rank)
    )
    unused_label = (
        "get(array_except(sequence(0, size(taken) + place), taken), place - 1)"
    )
    columns = named_columns(
        aligned_label=f"coalesce(partner, {unused_label})",
        shared_count="coalesce(shared_count, 0)",
    )
    return with_scalar_subqueries(ranked, used_labels).select(
        "run_id", "cluster_label", *columns
    )
