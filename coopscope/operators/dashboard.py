"""Dashboard metrics and display text, computed from the serving tables. Sums and means ignore null and NaN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.frames import with_scalar_subqueries
from coopscope.functions.display import (
    fixed,
    grouped,
    rupiah,
    rupiah_billions,
    rupiah_trillions,
)
from coopscope.functions.exact import percentage, total
from coopscope.functions.numbers import finite_or_zero, nan_to_null
from coopscope.functions.sql import named_columns, string
from coopscope.operators.listing import with_province_name
from coopscope.operators.loading import ACTIVE_REPORT_ID
from coopscope.operators.naming import LABEL_FIELDS, label_entries
from coopscope.operators.ordering import top_rows
from coopscope.schemas import COUNT_TOTALS, PROFILE_MEANS

# Maps each score card to its stored metric key and the default text shown when that metric is missing.
SCORE_CARD_FORMATS = {
    "silhouette_text": ("silhouette_score", "0.0"),
    "calinski_harabasz_text": ("calinski_harabasz_index", "0.0"),
    "davies_bouldin_text": ("davies_bouldin_index", "0.0"),
    "clusters_text": ("number_of_clusters", "0"),
}


def build_summary(
    provinces: DataFrame, regencies: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row with table row counts, totals over all regencies, and the few stored scores as a `metrics` map."""
    totals = regencies.agg(
        *named_columns(
            total_regencies="count(*)",
            **{
                name: f"coalesce(sum({column}), 0)"
                for name, column in COUNT_TOTALS.items()
            },
            total_nilai_transaksi=total(nan_to_null("nilai_transaksi")),
        )
    )
    province_count = provinces.agg(*named_columns(total_provinces="count(*)"))
    scores = metrics.agg(
        *named_columns(
            metrics="map_from_entries(collect_list(struct(metric_key, metric_value)))"
        )
    )
    return with_scalar_subqueries(totals, province_count, scores).select(
        "total_provinces", *totals.columns, "metrics"
    )


def format_cards(totals: DataFrame) -> DataFrame:
    """Format the headline metrics from `build_summary` as display text."""
    with_percentages = totals.select(
        "*",
        *named_columns(
            **{
                f"{name}_pct": percentage(f"total_{name}", "total_koperasi", 1)
                for name in ("nib", "rat")
            }
        ),
    )
    scores = {
        card: f"coalesce(nullif(try_element_at(metrics, '{key}'), ''), '{default}')"
        for card, (key, default) in SCORE_CARD_FORMATS.items()
    }
    return with_percentages.select(
        *named_columns(
            koperasi_text=grouped("total_koperasi"),
            nib_text=grouped("total_nib"),
            rat_text=grouped("total_rat"),
            regions_text="total_provinces || ' Provinsi / ' || total_regencies || ' Kota'",
            nib_pct_text=f"{fixed('nib_pct', 1)} || '%'",
            rat_pct_text=f"{fixed('rat_pct', 1)} || '%'",
            transaksi_text=rupiah_trillions("total_nilai_transaksi"),
            **scores,
        )
    )


def served_cluster_means(regencies: DataFrame) -> DataFrame:
    """Compute each cluster's size and unrounded profile means. Rows with a null label form their own group."""
    means = {
        name: f"avg({nan_to_null(column)})" for name, column in PROFILE_MEANS.items()
    }
    return regencies.groupBy("cluster_label").agg(
        *named_columns(member_count="count(*)", **means)
    )


def build_top_lists(
    provinces: DataFrame, regencies: DataFrame, limit: int
) -> DataFrame:
    """Return the top provinces by cooperative count and the top listed regencies by transaction value."""

    def build_ranking(
        list_name: str, df: DataFrame, measure: str, *extra_cols: str
    ) -> DataFrame:
        amount = f"coalesce({nan_to_null(f'double({measure})')}, 0d)"
        candidates = df.select(
            "id",
            "province_name",
            *extra_cols,
            *named_columns(list_name=string(list_name), amount=amount),
        )
        return top_rows(candidates, [F.desc("amount"), "id"], limit)

    listed_regencies = with_province_name(regencies, provinces)
    rankings = build_ranking(
        "provinces", provinces, "jumlah_koperasi", "koperasi_rat"
    ).unionByName(
        build_ranking(
            "regencies",
            listed_regencies,
            "nilai_transaksi",
            "regency_name",
            "cluster_label",
        ),
        allowMissingColumns=True,
    )
    return rankings.select(
        "list_name",
        "list_rank",
        "id",
        "province_name",
        "regency_name",
        "amount",
        "koperasi_rat",
        "cluster_label",
    )


def format_display_columns(regencies: DataFrame) -> DataFrame:
    """Format each regency's cooperative count, transaction value and cluster for display. Missing values show as 0."""
    return regencies.withColumn(
        "amount", F.expr(finite_or_zero("nilai_transaksi"))
    ).select(
        "id",
        *named_columns(
            koperasi_text=grouped("coalesce(jumlah_koperasi, 0)"),
            nilai_text=rupiah("amount"),
            millions_text=fixed("amount", 2, power=6, commas=True),
            billions_text=rupiah_billions("amount"),
            trillions_text=rupiah_trillions("amount"),
            cluster_text="'Klaster ' || coalesce(cluster_label, 0)",
        ),
    )


def get_active_report(reports: DataFrame) -> DataFrame:
    """Return the active report, or an empty DataFrame if there is none."""
    return reports.where(f"id = {ACTIVE_REPORT_ID}")


def build_report_view(reports: DataFrame) -> DataFrame:
    """Return the active report with newlines unescaped, one row per named cluster and always at least one row."""
    report = get_active_report(reports).agg(
        *named_columns(report_text="max(report_text)", labels_json="max(labels_json)")
    )
    text = f"replace(coalesce(report_text, ''), {string(r'\n')}, {string('\n')})"
    return label_entries(report, keep_unlabelled=True).select(
        *named_columns(label_key="coalesce(label_key, '')"),
        *LABEL_FIELDS,
        *named_columns(report_text=text),
    )
