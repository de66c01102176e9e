"""Dashboard, search and pagination queries over the serving tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.operators import dashboard, listing
from coopscope.operators.listing import QueryParam
from coopscope.operators.ordering import with_global_row_number
from coopscope.operators.requests import Request, answer
from coopscope.session import run_concurrently
from coopscope.sources.folder import Folder
from coopscope.sources.served import read_serving_table

_WATCHED = ("id", "regency_name", "jumlah_koperasi")

# Default requests for `dynamic_filter` and default search terms for `regency_name_search`.
DEFAULT_REQUESTS = {
    "unlabelled": Request(_WATCHED, [("cluster_label", "is null")]),
    "large_towns": Request(
        _WATCHED,
        [
            ("cluster_label", "=", 1),
            ("jumlah_koperasi", ">=", 100),
            ("regency_name", "like", "KOTA%"),
        ],
        order_by=[("jumlah_koperasi", "desc")],
        limit=20,
        offset=2,
    ),
    "no_meetings": Request(
        _WATCHED, [("koperasi_rat", "<", 1), ("jumlah_koperasi", "<>", 0)]
    ),
    "lookup": Request(_WATCHED, [("id", "=", 7001)], limit=1),
}
DEFAULT_TERMS = ("zen", "Va_e", "kota%barat", "'", "\\")

# Frequently used regency requests, with their raw query parameters.
SAVED_SEARCH = {
    "province_id": "7",
    "cluster_label": "0",
    "search": "kab",
    "page": "2",
    "limit": "5",
}
SAVED_REQUESTS = {
    "search_only": {"search": "kota"},
    "label_zero": {"province_id": "", "cluster_label": "0", "page": "3", "limit": "25"},
    "past_end": {"province_id": "7", "page": "1000"},
    "no_match": {"province_id": "0", "search": "", "page": ""},
}


def _read_serving_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [
        read_serving_table(Folder(spark, data_dir), f"served_{table}")
        for table in tables
    ]


def _find_page(
    spark: SparkSession, data_dir: str, **arguments: QueryParam
) -> listing.Page:
    return listing.get_page(
        *_read_serving_tables(spark, data_dir, "regencies", "provinces"), **arguments
    )


def serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, national totals over the served regencies, and the stored metrics as 'key=value;...'."""
    summary_df = dashboard.build_summary(
        *_read_serving_tables(spark, data_dir, "provinces", "regencies", "metrics")
    )
    pairs_expr = "transform(sort_array(map_entries(metrics)), entry -> entry.key || '=' || entry.value)"
    return summary_df.select(
        "*", *named_columns(metrics_text=f"array_join({pairs_expr}, ';')")
    ).drop("metrics")


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPIs and model scores, formatted for display."""
    return dashboard.format_cards(
        dashboard.build_summary(
            *_read_serving_tables(spark, data_dir, "provinces", "regencies", "metrics")
        )
    )


def dashboard_top_lists(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the dashboard's top provinces and regencies, ranked over the full serving tables."""
    return dashboard.build_top_lists(
        *_read_serving_tables(spark, data_dir, "provinces", "regencies"), limit
    )


def serving_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member count and measure averages for each cluster in the serving table."""
    return dashboard.served_cluster_means(
        *_read_serving_tables(spark, data_dir, "regencies")
    )


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active report with its cluster names, formatted for display."""
    return dashboard.build_report_view(
        *_read_serving_tables(spark, data_dir, "reports")
    )


def measure_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each served regency's cooperative count, transaction value (in several units) and cluster label."""
    return dashboard.format_display_columns(
        read_serving_table(Folder(spark, data_dir), "served_regencies", spread=True)
    )


def province_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all served provinces with a row number ordered by name."""
    (provinces_df,) = _read_serving_tables(spark, data_dir, "provinces")
    return with_global_row_number(
        provinces_df, ["province_name", "id"], "list_position"
    ).select("list_position", *provinces_df.columns)


def regency_page(
    spark: SparkSession,
    data_dir: str,
    *,
    page: QueryParam = None,
    limit: QueryParam = None,
) -> DataFrame:
    """Return one page of regencies with their province and pagination totals. Defaults to the first ten.

    An empty page returns no rows; use `regency_request` to get its totals.
    """
    return _find_page(spark, data_dir, page=page, limit=limit).flattened()


def regency_search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    province_id: QueryParam = None,
    cluster_label: QueryParam = None,
    search: str | None = None,
    page: QueryParam = None,
    limit: QueryParam = None,
) -> DataFrame:
    """Return one page of regencies filtered by province, cluster and name. Missing or empty filters are ignored."""
    filters = {
        "province_id": province_id,
        "cluster_label": cluster_label,
        "search": search,
    }
    return _find_page(spark, data_dir, **filters, page=page, limit=limit).flattened()


def saved_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `regency_search_page` with the `SAVED_SEARCH` parameters."""
    return regency_search_page(spark, data_dir, **SAVED_SEARCH)


def regency_request(
    spark: SparkSession,
    data_dir: str,
    *,
    province_id: QueryParam = None,
    cluster_label: QueryParam = None,
    search: str | None = None,
    page: QueryParam = None,
    limit: QueryParam = None,
) -> DataFrame:
    """Return a paginated regency response with optional filters. Defaults to page 1 with a page size of 10.

    An empty page returns a single row with the totals, `list_position` 0 and no regency.
    """
    filters = {
        "province_id": province_id,
        "cluster_label": cluster_label,
        "search": search,
    }
    return _find_page(spark, data_dir, **filters, page=page, limit=limit).response()


def saved_regency_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, Mapping[str, QueryParam]] = SAVED_REQUESTS,
) -> DataFrame:
    """Run `regency_request` for each named request and union the results."""

    def run_request(name: str) -> DataFrame:
        return regency_request(spark, data_dir, **requests[name]).select(
            F.lit(name).alias("request_name"), "*"
        )

    return reduce(DataFrame.union, map(run_request, requests))


def regency_all_pages(
    spark: SparkSession, data_dir: str, *, limit: int = listing.PAGE_SIZE
) -> DataFrame:
    """Paginate the full regency listing up front, so deep pagination needs no additional queries."""
    return listing.paginate(
        *_read_serving_tables(spark, data_dir, "regencies", "provinces"), limit
    )


def regency_name_search(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Find listed regencies whose name contains any search term, treating '%' and '_' as wildcards."""
    matches_df = listing.search_names(
        *_read_serving_tables(spark, data_dir, "regencies", "provinces"), terms
    )
    return matches_df.select(
        "search_term", "id", "regency_name", "province_name", "cluster_label"
    )


def filter_counts(
    spark: SparkSession, data_dir: str, *, limit: int = listing.PAGE_SIZE
) -> DataFrame:
    """Count matching rows and pages for every combination of the province and cluster filters."""
    return listing.facet_counts(
        *_read_serving_tables(spark, data_dir, "regencies", "provinces"), limit
    )


def province_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's distribution of regencies across the named clusters and flag the dominant cluster."""
    regencies_df, provinces_df, reports_df = _read_serving_tables(
        spark, data_dir, "regencies", "provinces", "reports"
    )
    return listing.cluster_distribution(
        regencies_df, provinces_df, dashboard.get_active_report(reports_df)
    )


def dynamic_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "regencies",
    requests: Mapping[str, Request] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Run named requests against one serving table and union the results, each with its match count."""
    (df,) = _read_serving_tables(spark, data_dir, table)

    def run_request(name: str, request: Request) -> DataFrame:
        return answer(df, request).select(F.lit(name).alias("request_name"), "*")

    result_dfs = run_concurrently(
        spark, *(partial(run_request, *entry) for entry in requests.items())
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)
