"""Brute-force reference implementations of the jobs, independent of Spark and the library's code."""

import csv
import io
import json
import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def find_all(self, *tags: str) -> list["Element"]:
        elements = (child for child in self.children if isinstance(child, Element))
        return [
            match
            for child in elements
            for match in [child] * (child.tag in tags) + child.find_all(*tags)
        ]

    def text(self) -> str:
        parts = (
            child.text() if isinstance(child, Element) else child.strip()
            for child in self.children
        )
        return "" if self.tag in ("script", "style") else "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.path[-1].children.append(Element(tag, dict(attrs)))
        if tag not in ("meta", "br", "link", "img"):
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag == self.path[-1].tag:
            self.path.pop()

    def handle_comment(self, data: str) -> None:
        self.path[-1].children.append(Element("comment"))

    def handle_data(self, data: str) -> None:
        children = self.path[-1].children
        children.append(
            (children.pop() if children and isinstance(children[-1], str) else "")
            + data
        )


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def is_header_like(cells: list) -> bool:
    first, second = ((cell or "").strip().lower() for cell in [*cells, "", ""][:2])
    return (
        first == "no"
        or "provinsi" in first
        or second in {"provinsi", "kabupaten/kota", "kabupaten", "kota"}
    )


def extract_table(
    html: str | None, table_index: int = 2
) -> tuple[list[str], list[list[str]]]:
    """Return the header and all body rows of the selected table on a page."""
    tables = parse_html(html).find_all("table")[: max(table_index, 1)]
    if not tables:
        return [], []
    header = [
        cell.text()
        for thead in tables[-1].find_all("thead")[:1]
        for cell in thead.find_all("td", "th")
    ]
    row_elements = [*tables[-1].find_all("tbody"), tables[-1]][0].find_all("tr")
    rows = [
        cells
        for tr in row_elements
        if (cells := [cell.text() for cell in tr.find_all("td", "th")])
    ]
    header_row, *body_rows = [header] * bool(header) + rows or [[]]
    return header_row, body_rows


def extract_distinct_rows(
    pages: list[tuple],
) -> dict[int | None, list[tuple[str, ...]]]:
    """Return the deduplicated data rows for each source, in page order."""
    rows_by_source = {}
    for _, source_id, _, _, html in sorted(pages, key=lambda page: (page[2], page[0])):
        rows = (
            tuple(cells)
            for cells in extract_table(html)[1]
            if not is_header_like(cells)
        )
        rows_by_source.setdefault(source_id, {}).update(dict.fromkeys(rows))
    return {source_id: list(rows) for source_id, rows in rows_by_source.items()}


def parse_csv_rows(text: str | None) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if row
    ]


def parse_csv_file(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character, returning its records and whether it has an unclosed quote."""
    records = []
    cells = [""]
    state = "line"
    content = text.removeprefix("\ufeff")
    for index, char in enumerate(content):
        if state == "quoted":
            cells[-1], state = (
                (cells[-1], "closed") if char == '"' else (cells[-1] + char, "quoted")
            )
        elif char == '"' and state != "plain":
            cells[-1], state = cells[-1] + char * (state == "closed"), "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "cell"
        elif char == "\n":
            records = records + [cells] * (state != "line")
            cells = [""]
            state = "line"
        elif not content.startswith("\r\n", index):
            cells[-1], state = cells[-1] + char, "plain"
    return records + [cells] * (state != "line"), state == "quoted"


def parse_geo_entries(kind: str, text: str | None) -> list[tuple | None] | None:
    """Parse (province, regency, latitude, longitude) entries, with None for invalid keys. Return None for a malformed file."""

    def parse_key(value: object) -> int | None:
        number = (
            int(value)
            if isinstance(value, str) and re.fullmatch("[0-9]+", value)
            else value
        )
        return number if type(number) is int and -(2**63) <= number < 2**63 else None

    def parse_entry(fields: dict) -> tuple | None:
        keys = parse_key(fields.get("province_id")), (
            0 if kind == "province_geo" else parse_key(fields.get("regency_no"))
        )
        coordinates = (
            float(v) if type(v := fields.get(name)) in (int, float) else 0.0
            for name in ("latitude", "longitude")
        )
        return None if None in keys else (*keys, *coordinates)

    elements = parse_strict_json(text)
    return (
        [parse_entry(e) if isinstance(e, dict) else None for e in elements]
        if isinstance(elements, list)
        else None
    )


def audit_file(kind: str, text: str | None) -> tuple[str, int, int]:
    """Return a landed file's status, record count and invalid record count."""
    if kind not in ("province_geo", "regency_geo", "regency_csv", "stats_csv"):
        return "unknown_kind", 0, 0
    if not text:
        return "empty", 0, 0
    if kind.endswith("geo"):
        entries = parse_geo_entries(kind, text)
        return (
            ("broken", 0, 0)
            if entries is None
            else ("ok", len(entries), entries.count(None))
        )
    records, has_unclosed_quote = parse_csv_file(text)
    return (
        "unclosed_quote" if has_unclosed_quote else "ok",
        len(records[1:]),
        sum(len(r) != len(records[0]) for r in records),
    )


def parse_number(text: str) -> float | None:
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def local_number(text: str | None) -> float | None:
    digits = "".join(
        char for char in text or "" if char not in "Rp" and not char.isspace()
    )
    dot_is_thousands_sep = "," in digits or len(digits.rpartition(".")[2]) == 3
    return parse_number(
        digits.translate({ord(","): ".", ord("."): "" if dot_is_thousands_sep else "."})
    )


def parse_strict_json(text: str | None) -> object:
    """Parse JSON text, returning None if it is invalid. NaN and Infinity literals are rejected."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def get_at_path(value: object, *path: str | int, kind: type = str) -> object:
    """Return the value at `path` if it is an instance of `kind`, otherwise None."""
    for segment in path:
        if isinstance(segment, str):
            value = value.get(segment) if isinstance(value, dict) else None
        else:
            value = value[segment] if isinstance(value, list) and value else None
    return value if isinstance(value, kind) else None


def extract_payload(response_json: str | None) -> tuple[str, str | None, dict | None]:
    """Return the status, report and labels of a model response."""
    response = parse_strict_json(response_json)
    if not isinstance(response, dict):
        return "unreadable", None, None
    if response.get("success") is not True:
        return "failed", None, None
    text_paths = [("choices", 0, "message", "content"), ("response",), ("text",)]
    text = next(
        filter(None, (get_at_path(response, "result", *path) for path in text_paths)),
        None,
    )
    if text is None:
        return "no_text", None, None
    fence_match = re.fullmatch(
        r"(?=```)(?:```(?:json)?\n)?(.*?)(?:\n```)?", text.strip(), re.DOTALL
    )
    newline_escapes = {ord("\n"): r"\n", ord("\r"): r"\r"}
    body = fence_match[1] if fence_match else text.strip()
    payload = parse_strict_json(
        re.sub(
            r'"(?:[^"\\]|\\[^\r\n])*"',
            lambda match: match[0].translate(newline_escapes),
            body,
        )
    )
    if not isinstance(payload, dict):
        return "broken", None, None
    return (
        "ok",
        get_at_path(payload, "report") or "",
        get_at_path(payload, "labels", kind=dict) or {},
    )


def features(regencies: list[tuple]) -> np.ndarray:
    """Build the ten-column feature matrix from regency rows, replacing null and non-finite values with 0."""
    values = np.array([row[4:14] for row in regencies], dtype=float).reshape(-1, 10)
    return np.nan_to_num(values, posinf=0, neginf=0)


def z_scores(values: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres, axis=2)


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centres).argmin(axis=1)
        prev_centres = centres
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(prev_centres)
            ]
        )
        if ((centres - prev_centres) ** 2).sum() <= 1e-4:
            return centres, iteration
    return centres, 300


def find_min_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia across `n_init` independent runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centres = points[rng.choice(len(points), 1)]
        while (
            len(centres) < k
            and (
                squared_distances := pairwise_distances(points, centres).min(axis=1)
                ** 2
            ).any()
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        inertias.append(
            (
                pairwise_distances(points, run_lloyd(points, centres)[0]).min(axis=1)
                ** 2
            ).sum()
        )
    return min(inertias)
