"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the model responses and the deliberately malformed HTML, CSV and JSON.
"""

import json
import math
from datetime import datetime, timedelta

NAN, INF = math.nan, math.inf
HEADERS = [
    "No",
    "Kabupaten/Kota",
    "Koperasi",
    "NIB",
    "NPWP",
    "RAT",
    "Pokok",
    "Wajib",
    "Volume",
    "Nilai",
]
LEGEND_TABLE = "<table><tr><th>Tanda</th></tr><tr><td>-</td></tr></table>"
NEXT_PAGE_ENABLED = '<li class="ant-pagination-next" aria-disabled="false"></li>'
NEXT_PAGE_DISABLED = '<li class="ant-pagination-next ant-pagination-disabled"></li>'
REGENCY_NAMES = [
    "KAB. ZEN",
    "kota O'Vane barat",
    'KOTA "A", B\\',
    "KAB. DUA\nBARIS",
    "KAB. CR\r\nLF\rEND",
    "Va\U0001f600e 100%_",
    "\u212aOTA É\uff5e",
    "#KAB",
]


def record(number: object, name: str | None, size: int = 1) -> list[str | None]:
    """Build the ten cells of a raw regency or province row."""
    counts = [str(size * multiplier) for multiplier in (10, 7, 8, 3)]
    return [
        str(number),
        name,
        *counts,
        f"Rp {size}.000",
        f"Rp\xa0{size}.500,25",
        f"{size % 7}.200",
        f"{size * size},5",
    ]


def table(rows: list[list], header: list[str] | None = HEADERS) -> str:
    """Render rows as an HTML table. Cells are not escaped, so they may contain markup."""

    def render_row(cells: list, tag: str) -> str:
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"

    thead = f"<thead>{render_row(header, 'th')}</thead>" if header else ""
    return f"<table>{thead}<tbody>{''.join(render_row(row, 'td') for row in rows)}</tbody></table>"


def at(minutes: float) -> datetime:
    return datetime(2026, 3, 2, 23) + timedelta(minutes=minutes)


def make_features(size: float, geo_offset: float = 1.0) -> list[float]:
    """Build ten feature values: eight metrics derived from `size`, then latitude and longitude."""
    return [
        size,
        size * 0.75,
        size / 2,
        size // 7,
        size * 1e3,
        size**2,
        size % 5,
        size * 1000.25,
        -geo_offset,
        100 + geo_offset,
    ]


def make_response(text: object, field: str = "response") -> str:
    return json.dumps({"success": True, "result": {field: text}})


def scores(**values: object) -> str:
    return json.dumps({"clustering_metrics": values})


def make_elbow_curve(*inertias: float | None) -> list[tuple]:
    return list(enumerate(inertias, start=2))


_FIRST_PAGE = (
    LEGEND_TABLE
    + table([record(n, name, n * n) for n, name in enumerate(REGENCY_NAMES, start=1)])
    + LEGEND_TABLE
    + NEXT_PAGE_ENABLED
)
_BARE_TABLE = "<TABLE><TR><TH>No</TH></TR><tr></tr><tr><td title='a > <td>'>1 < 2<script>x</script></td></tr></TABLE>"
_UNUSUAL_PAGER = "<li class='x ant-pagination-next-not'></li><li aria-disabled='true' class=ant-pagination-next>"
_NOT_A_PAGER = """<li title=" class='ant-pagination-next'"></li><link class="ant-pagination-next">"""
_PAGES = [
    (
        1,
        None,
        1,
        LEGEND_TABLE
        + table(
            [record(7, "TUJUH"), record(38, "A|B"), ["Total Provinsi", "9"]],
            ["No", "Provinsi"],
        ),
    ),
    (
        2,
        None,
        2,
        table(
            [record(38, "A|B"), record(38, "a|b"), record(1, ""), ["5", "pendek"]],
            ["Kode", "Nama"],
        ),
    ),
    (9, 7, 1, _FIRST_PAGE),
    (9, 7, 1, _FIRST_PAGE),
    (
        3,
        7,
        3,
        table(
            [
                record(1, REGENCY_NAMES[0]),
                record(1, REGENCY_NAMES[0], 90),
                HEADERS,
                [""],
                ["a|b", "c"],
                ["a", "b|c"],
            ]
        )
        + NEXT_PAGE_ENABLED,
    ),
    (
        4,
        7,
        3,
        table(
            [
                record(1000, "JAUH"),
                [*record(9, " x <b>y</b>&nbsp;z&amp; <!-- no -->"), "lebih"],
            ]
        )
        + NEXT_PAGE_DISABLED,
    ),
    (5, 7, 4, None),
    (
        6,
        2,
        1,
        f"<script>'{LEGEND_TABLE}'</script><!-- {LEGEND_TABLE} -->"
        + table([HEADERS, record(1, "DARI DUA", 40)], None),
    ),
    (7, 38, 1, _BARE_TABLE),
    (
        8,
        38,
        2,
        LEGEND_TABLE
        + table([record(1, "DARI 38", 3), ["2", f"luar{LEGEND_TABLE}"]])
        + f"<!-- {NEXT_PAGE_DISABLED} -->"
        + NEXT_PAGE_ENABLED,
    ),
    (
        10,
        11,
        1,
        f"<h1>503</h1><p title='<table>'></p><script>'{LEGEND_TABLE}'</script>{NEXT_PAGE_ENABLED}",
    ),
    (11, 12, 0, "<table></table>" + _UNUSUAL_PAGER),
    (12, 13, 2, table([]) + _NOT_A_PAGER + NEXT_PAGE_DISABLED),
]

_CELLS = [
    *(record(n, name, n) for n, name in enumerate(REGENCY_NAMES, start=1)),
    record(1, REGENCY_NAMES[0]),
    record("1,9", "\xa0 KAB. Zen\t\u3000", 5),
    record("1.000", "SERIBU"),
    record(-1, "MINUS"),
    record("1e30", None),
    record("1e30", ""),
    record("Total", "KOTA A"),
    [*record(4, "PANJANG"), "12", "85,5%", "7,5", "sisa"],
    ["5", "ANEH", "-2,5", "NaN", "5f", "1e999", "Rp -", None, "Rp. 50", "0.125"],
    [
        "6",
        "ANEH",
        "1e3",
        "1,234,567",
        "1,234.56",
        "\u0661",
        "rp 100",
        "1 234",
        "1.2345",
        "Rp 1.500,-",
    ],
    [],
    [None],
    ["Tidak ada data"],
    [" NO "],
    ["1", " Kota\n"],
    HEADERS,
    record("Total PROVINSI", "X"),
    record(3, "PENDEK")[:9],
]

_GEO = """[{"province_id": 7, "regency_no": 1, "latitude": 1.5, "longitude": 100}, 5, [1], null, "x",
    {"province_id": "07", "regency_no": "2", "latitude": "3", "longitude": 1e2, "note": {"a": [1]}},
    {"province_id": 2, "regency_no": 1, "latitude": -2.25, "longitude": 99.5}, {"province_id": 1, "latitude": 4},
    {"province_id": null, "regency_no": 1}, {"province_id": " 3", "regency_no": 1},
    {"province_id": 3.5, "regency_no": 1},
    {"province_id": true, "regency_no": 1}, {"province_id": -1, "regency_no": 4, "latitude": 1, "longitude": 1}]"""
_STATS_CSV = (
    "\ufeffregency_name,extra,province_id,latitude,jumlah_koperasi,nilai_transaksi\r\n"
    '" a,""b""\n",x,7,1.500, 12 ,Rp 700\r\n'
    "\r\n,,7.0,NaN,5f,1e999\nsingkat\nb,,-3,+.5e1,1.,2,lebih"
)
_FILES = [
    ("regency_geo", _GEO),
    ("province_geo", _GEO),
    (
        "regency_geo",
        '[{"province_id": 7, "regency_no": 1, "latitude": null, "longitude": 101}]',
    ),
    (
        "regency_geo",
        '[{"province_id": 7, "regency_no": 3, "latitude": 1, "longitude": 1}, {"province_id": 7',
    ),
    (
        "regency_geo",
        '[{"province_id": 7, "regency_no": 4, "latitude": 1, "longitude": 1}] sisa',
    ),
    (
        "regency_geo",
        '{"province_id": 7, "regency_no": 5, "latitude": 1, "longitude": 1}',
    ),
    ("Regency_Geo", _GEO),
    (
        "regency_csv",
        '\ufeff"a\nb",c\n\n1,"x,""y""\r\nz",\\\r\n\r\n""\n,\n \n7,No,a "b" c\n1,2',
    ),
    ("regency_csv", "\n\nonly,header\n"),
    ("stats_csv", _STATS_CSV),
    *(
        (kind, text)
        for kind in ("province_geo", "regency_csv", "stats_csv")
        for text in (None, "", "\ufeff")
    ),
]

_REGENCIES = [
    *(
        (7, n % 9, REGENCY_NAMES[n % 8], *make_features(n * 3.0, n % 4), n % 2)
        for n in range(1, 17)
    ),
    (7, 1, None, *make_features(900.0), 5),
    (7, 1000, "SERIBU", *make_features(900.0), 5),
    (8, 0, "", *make_features(850.5), 5),
    (8, -1, "MINUS", *make_features(-2.75), -3),
    (9, 1, " KOSONG ", NAN, None, INF, -INF, NAN, None, INF, NAN, None, NAN, None),
    (1, 1, "SETENGAH", 2.675, 1.005, 0.1, 0.2, 0.0, 0.0, 0.0, 0.1, 0.0, 0.0, 9),
    (1, 2, "LAWAN", -2.675, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, -0.1, 0.0, 0.0, None),
    (4, 1, "SEPASANG", *make_features(301.3, 0.7), 11),
    (4, 2, "SEPASANG", *make_features(333.1, 2.9), 11),
]
_PROVINCES = [
    (7, "TUJUH", *make_features(100.5)[:8]),
    (7, None, *make_features(800.0)[:8]),
    (1, "O'SATU", 0.25, 0.7, 0.1, 0.2, NAN, None, INF, 1.5),
    (5, "", *make_features(800.0)[:8]),
    (5, "LIMA", None, NAN, -1.9, 0.1, 0.0, 0.0, 0.0, 0.0),
]

_LABELS = '{"0": {"label_name": "Kecil", "description": "caf\\u00e9"}, "01": {"label_name": "Bukan satu"}, "5": {}}'
_RUNS = [
    (
        make_elbow_curve(1000, 600, 250, 200, 170, 150, 140),
        scores(silhouette_score=0.41, number_of_clusters=3),
        None,
    ),
    (
        make_elbow_curve(1000, 750, 500, 260, 240, 225, 215)[::-1],
        scores(calinski_harabasz_score=41250000.5),
        "[1]",
    ),
    (
        make_elbow_curve(700, 590, 485, 385, 288, 193, 100),
        scores(calinski_harabasz_score=12, number_of_clusters=3.0),
        "{}",
    ),
    (
        make_elbow_curve(5, 5, 5, 5),
        scores(silhouette_score="0.9", davies_bouldin_score=None),
        make_response("{}")[:-1],
    ),
    (
        make_elbow_curve(9, 1),
        scores(silhouette_score=-0.0)[:-1],
        make_response("{}").replace("true", '"true"'),
    ),
    (
        [*make_elbow_curve(90, 30, None, NAN, 10, 9), (3, 20.0), (None, 1.0), None],
        scores(silhouette_score=-0.0),
        make_response(7),
    ),
    (None, None, make_response(" ", "text")),
    (
        [],
        "[]",
        make_response(
            [{"message": {"content": ""}}, {"message": {"content": "{}"}}], "choices"
        ),
    ),
    (
        make_elbow_curve(3),
        scores(davies_bouldin_score=1.5) + "x",
        make_response(' ```\n{"report": 5, "labels": [1]}\n``` '),
    ),
    (
        make_elbow_curve(1, 2, 4, 8),
        "",
        make_response(
            f'```json\n{{"report": "it\'s\r\n\\"two\\" lines",\n"labels": {_LABELS}}}'
        ),
    ),
    (
        make_elbow_curve(9, 9, 2, 2, 1),
        "null",
        make_response('Berikut: {"report": "x"}'),
    ),
    (
        make_elbow_curve(9, 3, 8, 2, 1),
        scores(),
        make_response('{"report": "tab\tinside"}'),
    ),
    (make_elbow_curve(9, 8, 1), scores(), make_response('{"report": "x"} {}')),
    (
        make_elbow_curve(9, 1, 1),
        scores(),
        make_response('```JSON\n{"report": "x"}\n```'),
    ),
]

_SERVED_REGENCIES = [
    *(
        (7000 + n, 7, REGENCY_NAMES[n % 8], 20 * n, n, n, n % 3, n * 1234567.125, 0)
        for n in range(1, 25)
    ),
    *(
        (38000 + n, 38, f"kOtA {n % 3}", 100 + n % 2, None, 0, None, None, 1)
        for n in range(1, 8)
    ),
    (1001, 1, "SETENGAH", 2, 1, 0, 0, 0.1, 9),
    (9001, 9, " KOSONG ", None, 0, 0, 0, NAN, None),
    (38100, 38, "", 1204, 5, 5, 0, 1234567890.5, None),
    (38101, 38, "NOL", -1204, 5, 5, 0, -0.004, 2),
    (38102, 38, "TENGAH", 0, 5, 5, 0, -1.005, 2),
    (38103, 38, "BESAR", 0, 5, 5, 0, 1005e9, 2),
]

TABLES = {
    "fetched_pages": [
        (page_id, source_id, page_no, at(page_id), html)
        for page_id, source_id, page_no, html in _PAGES
    ],
    "raw_provinces": [(3 * index, cells) for index, cells in enumerate(_CELLS)],
    "raw_regencies": [
        (100 * source_id + index, source_id, at(60 - 15 * (index % 6)), cells)
        for source_id in (7, 2, 38)
        for index, cells in enumerate(_CELLS)
    ],
    "landed_files": [(index, *file) for index, file in enumerate(_FILES)],
    "province_stats": [
        (index, *row, 0.0, 0.0, None, -1.0, 101.0)
        for index, row in enumerate(_PROVINCES)
    ],
    "regency_stats": [(2 * index, *row[:-1]) for index, row in enumerate(_REGENCIES)],
    "clustered_regencies": [(2 * index, *row) for index, row in enumerate(_REGENCIES)],
    "run_records": [(index, *run) for index, run in enumerate(_RUNS, start=1)],
    "served_provinces": [
        (7, "lama", 5, None, 1, 1),
        (38, "Zen", None, 0, 0, None),
        (8, "Zen", 5, 1, 1, 1),
    ],
    "served_regencies": _SERVED_REGENCIES,
    "served_metrics": [
        ("silhouette_score", ""),
        ("Silhouette_Score", "n/a"),
        ("davies_bouldin_index", "0.8"),
    ],
    "served_reports": [
        (1, "satu\\ndua \\\\n", _LABELS),
        (
            2,
            "",
            '{"1": {"label_name": "dulu"}, "1": {"description": "kini"}, "-2": 3, "x": null, "2147483648": {}}',
        ),
        (
            3,
            "",
            '{"0": {"label_name": 5, "description": ["x"]}, "": {"label_name": ""}}',
        ),
        (4, "", _LABELS[:-1]),
        (5, "", f"[{_LABELS}]"),
        (6, "", ""),
    ],
}
