"""Data quality checks for gaps in the crawl and for issues masked by cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.frames import (
    filter_without_pushdown,
    create_local_df,
    with_scalar_subqueries,
)
from coopscope.functions.cells import FIRST_MEASURE_CELL
from coopscope.functions.markup import announces_next_page, has_element
from coopscope.functions.sql import named_columns, struct
from coopscope.operators.cleaning import measure_cells, parse_regencies, usable_rows
from coopscope.operators.extraction import PAGE_ORDER
from coopscope.operators.loading import is_regency_number_in_range, regency_id
from coopscope.schemas import MEASURES
from coopscope.session import checkpoint_rows


def summarize_crawl_status(pages: DataFrame) -> DataFrame:
    """Summarize each source's fetches, missing pages, and whether its last page indicates a next page."""
    fetches = (
        pages.where("source_id IS NOT NULL")
        .select(
            *PAGE_ORDER,
            *named_columns(
                is_good=has_element("html", "table"),
                has_next=announces_next_page("html"),
            ),
        )
        .distinct()
    )
    by_page = fetches.groupBy("source_id", "page_no").agg(
        *named_columns(
            fetches="count(*)",
            failures="count_if(NOT is_good)",
            has_next="max_by(has_next, page_id) FILTER (WHERE is_good)",
        )
    )
    last_page = "coalesce(max(page_no) FILTER (WHERE failures < fetches), 0)"
    by_source = by_page.groupBy("source_id").agg(
        *named_columns(
            fetch_count="sum(fetches)",
            failed_count="sum(failures)",
            last_page=last_page,
            missing_pages=f"int(greatest({last_page}, 0) - count_if(failures < fetches AND page_no >= 1))",
            more_announced="coalesce(max_by(has_next, page_no) FILTER (WHERE failures < fetches), false)",
        )
    )
    return by_source.select(
        "*",
        *named_columns(
            is_complete="last_page > 0 AND missing_pages = 0 AND NOT more_announced"
        ),
    )


def summarize_header_layouts(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct headers of each list in the parsed pages, flagging the one used in the raw CSV."""
    headers = (
        parsed_pages.where("size(header) > 0")
        .select(
            *PAGE_ORDER,
            *named_columns(
                list_name="if(source_id IS NULL, 'provinces', 'regencies')",
                header_text="array_join(header, '|')",
            ),
        )
        .distinct()
    )
    by_source = headers.groupBy("list_name", "header_text", "source_id").agg(
        *named_columns(
            pages="count(*)",
            page_id="min(page_id)",
            first_seen=f"min(struct({', '.join(PAGE_ORDER)}))",
        )
    )
    layouts = by_source.groupBy("list_name", "header_text").agg(
        *named_columns(
            page_count="sum(pages)",
            source_count="count(source_id)",
            first_page_id="min(page_id)",
            first_seen="min(first_seen)",
        )
    )
    # The layouts are read twice, so checkpoint them to avoid parsing the pages again.
    layouts = checkpoint_rows(layouts)
    first_pages = layouts.groupBy("list_name").agg(
        *named_columns(first_seen="min(first_seen)")
    )
    header_page_ids = first_pages.agg(
        *named_columns(adopted="collect_list(first_seen.page_id)")
    )
    return with_scalar_subqueries(layouts, header_page_ids).selectExpr(
        "* EXCEPT (first_seen, adopted)",
        "array_contains(adopted, first_seen.page_id) AS is_adopted",
    )


def count_parse_failures(raw: DataFrame) -> DataFrame:
    """Count blank and unparseable cells per measure in the usable rows, with the first failure as an example."""
    # Grouping by the failed text instead of aggregating it avoids a sort-based aggregation over the cells.
    by_outcome = (
        measure_cells(usable_rows(raw))
        .groupBy(
            "cell_index",
            "is_blank",
            *named_columns(failed_text="if(parse_failed, cell_text, NULL)"),
        )
        .agg(*named_columns(cells="count(*)", row_no="min(row_no)"))
    )
    counts = by_outcome.groupBy("cell_index").agg(
        *named_columns(
            cell_count="sum(cells)",
            blank_count="sum(cells) FILTER (WHERE is_blank)",
            failed_count="sum(cells) FILTER (WHERE failed_text IS NOT NULL)",
            first_failed_text="min_by(failed_text, row_no) FILTER (WHERE failed_text IS NOT NULL)",
        )
    )
    measures = create_local_df(
        raw.sparkSession,
        enumerate(MEASURES, start=FIRST_MEASURE_CELL),
        "cell_index int, measure_name string",
    )
    return measures.join(counts, "cell_index", "left").drop("cell_index").fillna(0)


def compute_lookup_coverage(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count matched and unmatched regencies, and unused regency lookup entries, for each source."""
    regencies = (
        parse_regencies(raw, {})
        .select("source_id", "regency_no")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    lookup_entries = lookup.select(
        *named_columns(
            source_id="province_id", at_zero="latitude = 0 OR longitude = 0"
        ),
        "regency_no",
    )
    return (
        regencies.join(lookup_entries, ["source_id", "regency_no"], "full")
        .groupBy("source_id")
        .agg(
            *named_columns(
                regency_count="count(listed)",
                located_count="count_if(listed AND NOT at_zero)",
                zero_count="count_if(listed AND at_zero)",
                unmatched_count="count_if(at_zero IS NULL)",
                unused_count="count_if(listed IS NULL)",
            )
        )
    )


def find_id_collisions(
    raw: DataFrame, province_id_map: Mapping[int, int], id_multiplier: int
) -> DataFrame:
    """Return the serving ids shared by multiple raw rows, with the row that a load would keep."""
    candidates = filter_without_pushdown(
        parse_regencies(raw, province_id_map), is_regency_number_in_range(id_multiplier)
    )
    # An id can only come from its province's own source or from one of the few remapped sources. One flag per
    # source is cheaper than a second distinct count.
    source_ids = [
        "province_id",
        *(
            f"{old_id:d}L"
            for old_id, new_id in province_id_map.items()
            if old_id != new_id
        ),
    ]
    source_flags = {
        f"from_{index}": f"max(int(source_id = {source_id}))"
        for index, source_id in enumerate(source_ids)
    }
    by_name = candidates.groupBy(
        *named_columns(id=regency_id(id_multiplier)), "regency_name"
    ).agg(
        *named_columns(
            claims="count(*)",
            last_row="max(row_no)",
            last_source="max_by(source_id, row_no)",
            **source_flags,
        )
    )
    last_row_struct = struct(
        winner_row_no="last_row",
        winner_source_id="last_source",
        winner_name="regency_name",
    )
    by_id = by_name.groupBy("id").agg(
        *named_columns(
            row_count="sum(claims)",
            source_count=f"bigint({' + '.join(f'max({flag})' for flag in source_flags)})",
            name_count="count(*)",
            winner=f"max({last_row_struct})",
        )
    )
    return by_id.where("row_count > 1").selectExpr("* EXCEPT (winner)", "winner.*")
