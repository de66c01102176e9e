"""Stage a run's results for the serving tables, validate them, and upsert them by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.frames import prepare_for_skew_join
from coopscope.functions.numbers import finite_or_zero, truncate_to_long
from coopscope.functions.sql import array, named_columns, string
from coopscope.operators.ordering import keep_last
from coopscope.schemas import COUNTS, REGENCY_KEY, TABLE_SCHEMAS, get_key_column

# Id of the stored report that is currently displayed. A load overwrites this report.
ACTIVE_REPORT_ID = 1


def is_regency_number_in_range(id_multiplier: int) -> str:
    """Return a SQL predicate that checks a regency's number cannot collide with another province's ids."""
    return f"(regency_no >= 0 AND regency_no < {id_multiplier:d})"


def regency_id(id_multiplier: int) -> str:
    """Return the SQL expression for a regency's serving id. Overflow fails the job regardless of ANSI mode."""
    overflow_error = "raise_error('the regency ids of province ' || province_id || ' exceed 64 bits')"
    return f"coalesce(try_add(try_multiply(province_id, {id_multiplier:d}L), regency_no), {overflow_error})"


def integer_counts() -> dict[str, str]:
    """Return SQL expressions that truncate the four count columns to integers for the serving tables."""
    return {name: truncate_to_long(name) for name in COUNTS}


@dataclass(frozen=True)
class StagedRows:
    """Rows staged in a serving table's schema, plus the rejected rows with their `reason`.

    `origin` identifies the source row or run. Deduplication keeps the row with the highest origin per key.
    """

    table: str
    rows: DataFrame
    rejects: DataFrame | None = None

    @property
    def key(self) -> str:
        return get_key_column(self.table)

    def winners(self) -> DataFrame:
        return keep_last(self.rows, [self.key], ["origin"])


def _split_valid_rejected(
    rows: DataFrame, reason_sql: str
) -> tuple[DataFrame, DataFrame]:
    checked = rows.withColumn("reason", F.expr(reason_sql))
    return checked.where("reason IS NULL"), checked.where("reason IS NOT NULL")


def stage_provinces(provinces: DataFrame) -> StagedRows:
    """Stage cleaned provinces for loading, rejecting rows with a null name."""
    valid, rejects = _split_valid_rejected(
        provinces, "CASE WHEN province_name IS NULL THEN 'null_name' END"
    )
    rows = valid.select(
        *named_columns(
            id="province_id",
            province_name="province_name",
            **integer_counts(),
            origin="row_no",
        )
    )
    return StagedRows("served_provinces", rows, rejects)


def stage_regencies(clustered: DataFrame, id_multiplier: int) -> StagedRows:
    """Stage clustered regencies for loading, rejecting rows with a null name or an out-of-range number."""
    valid, rejects = _split_valid_rejected(
        clustered,
        f"""CASE WHEN regency_name IS NULL THEN 'null_name'
            WHEN NOT {is_regency_number_in_range(id_multiplier)} THEN 'number_out_of_range' END""",
    )
    rows = valid.select(
        *named_columns(
            id=regency_id(id_multiplier),
            province_id="province_id",
            regency_name="regency_name",
            **integer_counts(),
            nilai_transaksi=finite_or_zero("nilai_transaksi"),
            cluster_label="coalesce(cluster_label, 0)",
            origin="row_no",
        )
    )
    return StagedRows("served_regencies", rows, rejects)


def prepare_incoming_metrics(scores: DataFrame) -> StagedRows:
    """Stage the latest value of each metric from `metrics.flatten_scores` for loading."""
    latest = keep_last(scores, ["metric_key"], ["run_id"])
    return StagedRows(
        "served_metrics",
        latest.select("metric_key", "metric_value", *named_columns(origin="run_id")),
    )


def prepare_incoming_report(reply: DataFrame) -> StagedRows:
    """Stage the result of `naming.newest_reply` for loading."""
    # A plain literal id would be constant-folded into the upsert's join condition, forcing a nested loop join.
    report_id = named_columns(id=f"explode(array({ACTIVE_REPORT_ID}L))")
    return StagedRows(
        "served_reports",
        reply.select(
            *report_id, "report_text", "labels_json", *named_columns(origin="run_id")
        ),
    )


def _join_stored_and_incoming(
    stored: DataFrame, incoming: StagedRows, how: str = "full"
) -> DataFrame:
    """Join stored rows (`old`) to deduplicated incoming rows (`new`). Both have unique keys, so there is no skew."""
    old = stored.withColumn("was_stored", F.lit(True)).alias("old")
    return old.join(incoming.winners().alias("new"), incoming.key, how)


def upsert(stored: DataFrame, incoming: StagedRows) -> DataFrame:
    """Return the upserted table with `was_stored` and the incoming `origin`. Matched rows are replaced in full."""
    merged_columns = {
        name: f"if(origin IS NULL, old.{name}, new.{name})"
        for name in list(TABLE_SCHEMAS[incoming.table])[1:]
    }
    return _join_stored_and_incoming(stored, incoming).select(
        incoming.key, *named_columns(**merged_columns), "was_stored", "origin"
    )


def with_refreshed_flag(loaded: DataFrame, incoming: StagedRows) -> DataFrame:
    """Add a `refreshed` flag to a loaded table, true for rows whose key is in the incoming batch."""
    incoming_keys = (
        incoming.rows.select(incoming.key)
        .distinct()
        .withColumn("refreshed", F.lit(True))
    )
    return loaded.join(incoming_keys, incoming.key, "left").fillna({"refreshed": False})


def diff_incoming(stored: DataFrame, incoming: StagedRows) -> DataFrame:
    """Preview a load: mark each key 'inserted', 'retained', 'unchanged' or 'changed', and list its changed columns."""
    column_diffs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in list(TABLE_SCHEMAS[incoming.table])[1:]
    )
    changed_columns = f"if(was_stored AND origin IS NOT NULL, concat_ws(',', {', '.join(column_diffs)}), '')"
    change_kind = """CASE WHEN was_stored IS NULL THEN 'inserted' WHEN origin IS NULL THEN 'retained'
        WHEN changed_columns = '' THEN 'unchanged' ELSE 'changed' END"""
    compared = _join_stored_and_incoming(stored, incoming).select(
        incoming.key,
        "was_stored",
        "origin",
        *named_columns(changed_columns=changed_columns),
    )
    return compared.select(
        incoming.key, *named_columns(change_kind=change_kind), "changed_columns"
    )


def count_label_transitions(stored: DataFrame, incoming: StagedRows) -> DataFrame:
    """Count the served regencies for each (old, new) cluster label pair that a load would produce."""
    transitions = (
        _join_stored_and_incoming(stored, incoming, "inner")
        .groupBy(
            *named_columns(
                old_label="coalesce(old.cluster_label, 0)",
                new_label="new.cluster_label",
            )
        )
        .agg(*named_columns(regency_count="count(*)"))
    )
    return transitions.select(
        "*",
        *named_columns(
            old_label_share="regency_count / sum(regency_count) OVER (PARTITION BY old_label)"
        ),
    )


def _find_violations(
    table_name: str, rows: DataFrame, rules: dict[str, str]
) -> DataFrame:
    """Return one row per input row and violated rule. Each rule's condition is true when it is violated."""
    violation_array = array(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    exploded = rows.select(
        *named_columns(table_name=string(table_name)),
        "row_no",
        *named_columns(violation=f"explode({violation_array})"),
        "province_id",
    )
    return exploded.where("violation IS NOT NULL")


def _with_unique_key_flag(
    rows: DataFrame, key_source: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Add `alone`: true for a unique key, null for a duplicate. Joining on `row_no` avoids skew from hot keys."""
    key_stats = key_source.groupBy(*key_columns).agg(
        *named_columns(alone="count(*) = 1", row_no="min(row_no)")
    )
    return rows.join(
        key_stats.where("alone").select("row_no", "alone"), "row_no", "left"
    )


def audit_constraints(
    provinces: DataFrame,
    regencies: DataFrame,
    served_provinces: DataFrame,
    id_multiplier: int,
) -> DataFrame:
    """Return (table_name, row_no, violation, province_id) for every constraint violation in the incoming rows."""
    province_ids = (
        provinces.select("province_id").union(served_provinces.select("id")).distinct()
    )
    flagged_regencies = regencies.join(
        prepare_for_skew_join(province_ids).withColumn("has_province", F.lit(True)),
        "province_id",
        "left",
    )
    province_rules = {
        "null_name": "province_name IS NULL",
        "duplicate_key": "alone IS NULL",
    }
    regency_rules = {
        "null_name": "regency_name IS NULL",
        "number_out_of_range": f"NOT {is_regency_number_in_range(id_multiplier)}",
        "duplicate_key": "alone IS NULL",
        "no_province": "has_province IS NULL",
    }
    province_violations = _find_violations(
        "provinces",
        _with_unique_key_flag(provinces, provinces, ("province_id",)),
        province_rules,
    )
    return province_violations.union(
        _find_violations(
            "regencies",
            _with_unique_key_flag(flagged_regencies, regencies, REGENCY_KEY),
            regency_rules,
        )
    )
