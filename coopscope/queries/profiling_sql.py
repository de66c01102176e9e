"""DuckDB SQL equivalents of the `profiling` queries."""

from coopscope.queries.common_sql import (
    CURRENT_PROVINCES,
    CURRENT_REGENCIES,
    exact_sum,
    filled,
    rounded_ratio,
)
from coopscope.schemas import MEASURES


def _top_n_sql(list_name: str, level: str, measure: str, limit: int) -> str:
    return f"""
    SELECT '{list_name}' AS list_name, (row_number() OVER (ORDER BY {filled(measure)} DESC, row_no))::INT AS list_rank,
        row_no, {level}_name AS region_name, {filled(measure)} AS amount
    FROM {level}_stats QUALIFY list_rank <= {limit}"""


def _compliance_rate_sql(metric: str) -> str:
    return f"{rounded_ratio('100 * ' + exact_sum(f'koperasi_{metric}'), exact_sum('jumlah_koperasi'), 2)} AS pct_{metric}"


DESCRIBE_MEASURES = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level_name, '{measure}' AS measure_name, count(*) AS row_count, avg(v) AS mean_value,
        stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT {filled(measure)} AS v FROM {level}_stats)"""
    for level in ("province", "regency")
    for measure in MEASURES
)

RANKED_TOP_LISTS = f"""
{_top_n_sql("provinces_by_koperasi", "province", "jumlah_koperasi", 10)}
UNION ALL {_top_n_sql("regencies_by_koperasi", "regency", "jumlah_koperasi", 5)}
UNION ALL {_top_n_sql("regencies_by_nilai", "regency", "nilai_transaksi", 5)}"""

TOP_CHART_SERIES = f"""
SELECT list_name AS series_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY amount, row_no))::INT AS bar_position,
    row_no, region_name, amount
FROM (
    {_top_n_sql("provinces_by_koperasi", "province", "jumlah_koperasi", 10)}
    UNION ALL
    SELECT * REPLACE (amount / 1e6 AS amount) FROM ({_top_n_sql("regencies_by_nilai", "regency", "nilai_transaksi", 10)})
)"""

COMPLIANCE_BY_PROVINCE = f"""
WITH rates AS (
    SELECT province_id, count(*) AS regency_count, sum(jumlah_koperasi) AS total_koperasi,
        {_compliance_rate_sql("nib")}, {_compliance_rate_sql("npwp")}, {_compliance_rate_sql("rat")}
    FROM ({CURRENT_REGENCIES}) GROUP BY province_id
)
SELECT province_id, province_name, regency_count, total_koperasi, pct_nib, pct_npwp, pct_rat,
    row_number() OVER (ORDER BY pct_rat DESC, province_id) AS rat_rank
FROM rates LEFT JOIN ({CURRENT_PROVINCES}) USING (province_id)"""

PROVINCE_REGENCY_RECONCILE = f"""
WITH sums AS (
    SELECT province_id, count(*) AS regencies, sum(jumlah_koperasi) AS regency_koperasi,
        sum(nilai_transaksi) AS regency_nilai
    FROM ({CURRENT_REGENCIES}) GROUP BY province_id
)
SELECT province_id, jumlah_koperasi AS province_koperasi, nilai_transaksi AS province_nilai,
    coalesce(regencies, 0) AS regency_count, regency_koperasi, regency_nilai,
    CASE WHEN row_no IS NULL THEN 'regencies_only' WHEN regencies IS NULL THEN 'province_only'
        WHEN abs(jumlah_koperasi - regency_koperasi) >= 0.5 THEN 'differs' ELSE 'agrees' END AS status
FROM ({CURRENT_PROVINCES}) FULL JOIN sums USING (province_id)"""

TOP_REGENCIES_PER_PROVINCE = f"""
SELECT province_id,
    (row_number() OVER (PARTITION BY province_id ORDER BY nilai_transaksi DESC, regency_no))::INT AS list_rank,
    regency_no, regency_name, nilai_transaksi,
    coalesce(nilai_transaksi / nullif({exact_sum("nilai_transaksi")} OVER (PARTITION BY province_id), 0), 0)
        AS province_share
FROM ({CURRENT_REGENCIES}) QUALIFY list_rank <= 5"""
