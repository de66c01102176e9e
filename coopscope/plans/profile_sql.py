"""DuckDB reference SQL for the `profile` plan."""

from coopscope.queries.common_sql import exact_sum, filled, rounded_ratio, truncated


def _total_sql(column: str) -> str:
    return truncated(exact_sum(filled(column)))


def _compliance_sql(metric: str) -> str:
    compliant_count = _total_sql(f"koperasi_{metric}")
    return f"{compliant_count} AS total_{metric}, {rounded_ratio(f'100 * {compliant_count}', _total_sql('jumlah_koperasi'), 2)} AS pct_{metric}"


def _monetary_total_sql(column: str) -> str:
    return f"coalesce(sum({filled(column)}), 0) AS total_{column}"


def _top_region_sql(level: str) -> str:
    count = filled("jumlah_koperasi")
    return f"""
    (SELECT if(count(*) = 0, '', first({level}_name ORDER BY {count} DESC, row_no)) FROM {level}_stats)
        AS top_{level}_name,
    (SELECT {truncated(f"max({count})")} FROM {level}_stats) AS top_{level}_count"""


NATIONAL_PROFILE = f"""
SELECT count(*) AS total_provinces, (SELECT count(*) FROM regency_stats) AS total_regencies,
    {_total_sql("jumlah_koperasi")} AS total_koperasi, {_compliance_sql("nib")}, {_compliance_sql("npwp")}, {_compliance_sql("rat")},
    {_monetary_total_sql("simpanan_pokok")}, {_monetary_total_sql("simpanan_wajib")}, {_monetary_total_sql("nilai_transaksi")},
    {_top_region_sql("province")}, {_top_region_sql("regency")}
FROM province_stats"""
