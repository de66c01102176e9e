"""Tests for parsing fetched HTML pages against a reference DOM built with the standard library parser."""

import time
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from coopscope.queries.ingestion import html_table_extract
from coopscope.queries.quality import crawl_completeness, header_drift, unreadable_pages
from coopscope.settings import Settings
from tests import brute_force
from tests.awkward_tables import at, record, table
from tests.helpers import assert_same_rows, read_stored_rows


def html_elements(
    tag: str, content: st.SearchStrategy, max_children: int = 3
) -> st.SearchStrategy:
    attributes = st.sampled_from(["", ' title="a > <td>"', " x='</table>' y=1"])
    inner_html = st.lists(content, max_size=max_children).map("".join)
    return st.builds(
        lambda attrs, text: f"<{tag}{attrs}>{text}</{tag}>", attributes, inner_html
    )


def html_tables(content: st.SearchStrategy) -> st.SearchStrategy:
    rows = html_elements(
        "tr", html_elements("td", content) | html_elements("TH", content)
    )
    return html_elements(
        "table",
        rows
        | html_elements("thead", rows)
        | html_elements("tbody", rows)
        | html_elements("tfoot", rows),
    )


INLINE_HTML = st.sampled_from(
    [
        "a",
        " b ",
        "&nbsp;",
        "&lt;td&gt;",
        "1 < 2",
        "<b> c </b>",
        "<br/>",
        "<!-- <td> -->",
        "<script>'<table>'</script>",
    ]
)


def read_csv_output(output_dir: Path) -> tuple[set[tuple], list[tuple]]:
    """Return the distinct headers and all records from the CSV part files, read in filename order."""
    files = [
        brute_force.parse_csv_rows(path.read_bytes().decode())
        for path in sorted(output_dir.glob("part-*"))
    ]
    return {tuple(rows[0]) for rows in files if rows}, [
        tuple(row) for rows in files for row in rows[1:]
    ]


def enumerate_records(rows: list) -> list[tuple]:
    return [
        (record_no, len(cells), "|".join(cells))
        for record_no, cells in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize("index", [1, 2])
def test_html_table_extract(spark, data_dir, index):
    expected = []
    for page_id, *_, html in set(read_stored_rows(data_dir, "fetched_pages")):
        header, body = brute_force.extract_table(html, index)
        rows = (
            [
                header,
                *(cells for cells in body if not brute_force.is_header_like(cells)),
            ]
            if header
            else []
        )
        expected += [
            (page_id, row_no, len(cells), "|".join(cells))
            for row_no, cells in enumerate(rows)
        ]
    assert_same_rows(
        html_table_extract(spark, data_dir, Settings(table_index=index)), expected
    )


def test_crawl_completeness(spark, data_dir):
    def has_next_page(page: brute_force.Element) -> bool:
        for item in page.find_all("li"):
            classes = item.attributes.get("class", "").split()
            if "ant-pagination-next" in classes:
                return (
                    "ant-pagination-disabled" not in classes
                    and item.attributes.get("aria-disabled") != "true"
                )
        return False

    pages_by_source = defaultdict(dict)
    for page_id, source, page_no, _, html in read_stored_rows(
        data_dir, "fetched_pages"
    ):
        pages_by_source[source][page_no, page_id] = brute_force.parse_html(html)
    pages_by_source.pop(None, None)
    expected = []
    for source, pages in pages_by_source.items():
        valid_keys = sorted(
            key for key, page in pages.items() if page.find_all("table")
        )
        last_page_no = valid_keys[-1][0] if valid_keys else 0
        missing_count = len(
            set(range(1, last_page_no + 1)) - {page_no for page_no, _ in valid_keys}
        )
        has_more = bool(valid_keys) and has_next_page(pages[valid_keys[-1]])
        is_complete = last_page_no > 0 and not missing_count and not has_more
        expected.append(
            (
                source,
                len(pages),
                len(pages) - len(valid_keys),
                last_page_no,
                missing_count,
                has_more,
                is_complete,
            )
        )
    assert_same_rows(crawl_completeness(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    pages_by_header = defaultdict(list)
    baseline_headers = {}
    pages = sorted(
        set(read_stored_rows(data_dir, "fetched_pages")),
        key=lambda page: (page[1] or 0, page[2], page[0]),
    )
    for page_id, source, *_, html in pages:
        if header := brute_force.extract_table(html)[0]:
            table_name = "provinces" if source is None else "regencies"
            pages_by_header[table_name, "|".join(header)].append((page_id, source))
            baseline_headers.setdefault(table_name, "|".join(header))
    expected = [
        (
            table_name,
            header_text,
            len(occurrences),
            len({source for _, source in occurrences} - {None}),
            min(occurrences)[0],
            baseline_headers[table_name] == header_text,
        )
        for (table_name, header_text), occurrences in pages_by_header.items()
    ]
    assert_same_rows(header_drift(spark, data_dir), expected)
