"""Search and paginate the served regencies. Regencies without a matching served province are excluded.

The province table grows with the data, so it has no broadcast hint. Spark broadcasts it when it is small
enough, and otherwise splits the skewed partitions of a hot province.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.frames import with_scalar_subqueries
from coopscope.functions.sql import named_columns
from coopscope.functions.text import like_to_regex
from coopscope.operators.naming import with_cluster_names
from coopscope.operators.ordering import with_global_row_number, slice_rows

PAGE_SIZE = 10
NAME_ORDER = ("regency_name", "id")

# Query parameters may arrive as strings. None and '' mean the parameter was omitted; '0' is a value.
QueryParam = int | str | None


class Page(NamedTuple):
    """A page of rows, plus a single row of `total_rows` and `total_pages` that exists even if the page is empty."""

    rows: DataFrame
    totals: DataFrame
    page_no: int
    page_size: int

    def flattened(self) -> DataFrame:
        """Return the rows with the totals appended to each."""
        return with_scalar_subqueries(self.rows, self.totals)

    def response(self) -> DataFrame:
        """Return the rows with pagination metadata and totals. An empty page yields one row with `list_position` 0."""
        # Collect the page into one array, bounded by the page size, to combine it with the single totals row.
        collected = self.rows.agg(*named_columns(listed="collect_list(struct(*))"))
        pagination = named_columns(
            page_no=f"{self.page_no:d}L", page_limit=f"{self.page_size:d}L"
        )
        columns = [
            F.inline_outer(F.sort_array("listed")),
            *pagination,
            *self.totals.columns,
        ]
        return (
            with_scalar_subqueries(collected, self.totals)
            .select(*columns)
            .fillna({"list_position": 0})
        )


def with_province_name(regencies: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add `province_name`, dropping rows without a matching served province."""
    province_names = provinces.select(*named_columns(province_id="id"), "province_name")
    return regencies.join(province_names, "province_id").select(
        *regencies.columns, "province_name"
    )


def name_contains(term: str) -> Column:
    """Match regency names that contain the term. '%' and '_' are wildcards, and ASCII case is ignored."""
    return F.col("regency_name").rlike(like_to_regex(f"%{term}%"))


def _page_count(row_count_sql: str, page_size: int) -> str:
    return f"({row_count_sql} + {page_size - 1:d}) DIV {page_size:d}"


def _parse_int_param(value: QueryParam, default: int | None = None) -> int | None:
    return default if value is None or value == "" else int(value)


def get_page(
    regencies: DataFrame,
    provinces: DataFrame,
    *,
    province_id: QueryParam = None,
    cluster_label: QueryParam = None,
    search: str | None = None,
    page: QueryParam = None,
    limit: QueryParam = None,
) -> Page:
    """Return one page of the regencies that match the given filters, sorted by name."""
    page_no = _parse_int_param(page, 1)
    page_size = _parse_int_param(limit, PAGE_SIZE)
    if page_no < 1 or page_size < 1:
        raise ValueError(
            f"page and limit must be at least 1, not {page_no} and {page_size}"
        )
    if (province := _parse_int_param(province_id)) is not None:
        regencies = regencies.where(F.col("province_id") == province)
        # Ids are unique, so at most one row is broadcast. A shuffle join would send every match to one task.
        provinces = F.broadcast(provinces.where(F.col("id") == province))
    if (label := _parse_int_param(cluster_label)) is not None:
        regencies = regencies.where(F.col("cluster_label") == label)
    if search:
        regencies = regencies.where(name_contains(search))

    matches = with_province_name(regencies, provinces)
    rows = slice_rows(matches, NAME_ORDER, (page_no - 1) * page_size, page_size).select(
        "list_position", *matches.columns
    )
    totals = matches.agg(
        *named_columns(
            total_rows="count(*)", total_pages=_page_count("count(*)", page_size)
        )
    )
    return Page(rows, totals, page_no, page_size)


def search_names(
    regencies: DataFrame, provinces: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return one row per `search_term` and matching regency, using a single scan for all terms."""
    matched_terms = F.array(
        *(F.when(name_contains(term), term) for term in dict.fromkeys(terms))
    ).cast("array<string>")
    matches = regencies.select(
        F.explode(matched_terms).alias("search_term"), "*"
    ).where("search_term IS NOT NULL")
    return with_province_name(matches, provinces)


def paginate(
    regencies: DataFrame, provinces: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return every listed regency with its page number and its position on that page."""
    listing = with_province_name(regencies, provinces).select(
        "id", "regency_name", "province_name"
    )
    numbered = with_global_row_number(listing, NAME_ORDER, "place")
    paginated = numbered.select(
        *listing.columns,
        *named_columns(
            page_no=_page_count("place", page_size),
            page_position=f"int((place - 1) % {page_size:d} + 1)",
        ),
    )
    return with_scalar_subqueries(
        paginated,
        numbered.agg(*named_columns(total_pages=_page_count("count(*)", page_size))),
    )


def facet_counts(
    regencies: DataFrame, provinces: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count rows and pages for each combination of province and cluster filter, where '*' means no filter."""
    counts = regencies.groupBy("province_id", "cluster_label").agg(
        *named_columns(matches="count(*)")
    )
    facets = (
        with_province_name(counts, provinces)
        .selectExpr("*", "explode(array('*', string(province_id))) AS province_filter")
        .selectExpr(
            "province_filter",
            "explode(array('*', string(cluster_label))) AS cluster_filter",
            "matches",
        )
        .where("cluster_filter IS NOT NULL")
        .union(regencies.sparkSession.sql("VALUES ('*', '*', 0L)"))
    )
    return facets.groupBy("province_filter", "cluster_filter").agg(
        *named_columns(
            total_rows="sum(matches)",
            total_pages=_page_count("sum(matches)", page_size),
        )
    )


def cluster_distribution(
    regencies: DataFrame, provinces: DataFrame, report: DataFrame
) -> DataFrame:
    """Return the cluster distribution of each province's labelled regencies, with cluster names from `report`."""
    counts = (
        regencies.where("cluster_label IS NOT NULL")
        .groupBy("province_id", "cluster_label")
        .agg(
            *named_columns(
                member_count="count(*)",
                total_koperasi="coalesce(sum(jumlah_koperasi), 0)",
            )
        )
    )
    # After the aggregation a province has one row per cluster, so the window partitions are small.
    shares = counts.select(
        "*",
        *named_columns(
            province_share="member_count / sum(member_count) OVER (PARTITION BY province_id)",
            is_dominant="row_number() OVER (PARTITION BY province_id ORDER BY member_count DESC, cluster_label) = 1",
        ),
    )
    return with_cluster_names(with_province_name(shares, provinces), report).select(
        "province_id",
        "cluster_label",
        "province_name",
        "label_name",
        *shares.columns[2:],
    )
