"""Tests for the five corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from coopscope.llm import bpe
from coopscope.llm.queries import read_vocabulary
from coopscope.llm.tables import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_near_duplicates,
    random_text,
)

EXTRA_COLUMNS_DDL = "lang string, source string, n_chars long, rejected string"
NOTICE = "kalo mine suta riven"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (n, f"{random_text(n, 120)}\n{NOTICE}", "aa", "hot" if n % 4 else None)
        for n in range(60)
    ]
    rows += [
        (n, random_text(n, 120, syllables="sch ung ei ber ü"), "bb", "small")
        for n in range(60, 80)
    ]
    rows += [
        *(
            (100, None, None, None),
            (101, "", "aa", "hot"),
            (102, random_text(1, 50, syllables="да нет мир"), None, "hot"),
        ),
        *(
            (103, NOTICE, "aa", "hot"),
            (104, replace_random_words(random_text(1, 120), 1, 1), "aa", "hot"),
            rows[2],
        ),
        *(
            (105, random_text(105, 30_000), None, "hot"),
            (None, random_text(106, 50), "aa", "hot"),
        ),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(
        spark, [(*row, len(row[1] or ""), "mine") for row in rows], EXTRA_COLUMNS_DDL
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_every_stage_takes_effect(spark, corpus_dir, tokenizer_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        outputs[name] = docs_df.collect()

    clean_ids = {*range(80), 105, None}
    assert {row.doc_id for row in outputs["language_id"]} == clean_ids | {103, 104}
    assert {row.lang for row in outputs["language_id"]} == {"aa", "bb"}
    assert {row.doc_id for row in outputs["line_dedup"]} == clean_ids | {104}
    assert all(
        "\n" not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
    )
    assert {row.doc_id for row in outputs["near_dedup"]} == clean_ids and len(
        outputs["near_dedup"]
    ) == len(clean_ids)
    assert set(outputs["source_mixing"]) < set(outputs["near_dedup"])
    assert sum(row.source == "small" for row in outputs["source_mixing"]) > 20

    decoded = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), read_vocabulary()
    ).collect()
    assert sorted(row.decoded for row in decoded) == sorted(
        row.text for row in outputs["source_mixing"]
    )


def test_heavily_duplicated_article_keeps_one_copy_with_body_intact(spark):
    groups = [[random_text(n, 60)] for n in range(30)]
    groups += [
        make_near_duplicates(seed, *params)
        for seed, params in enumerate([(9, 0), (10, 0), (1_000, 0), (1_000, 2)])
    ]
    rows = [
        (
            10_000 * group_id + n,
            f"{body}\nPosted by {random_text(group_id, 1, 10**6)}\n{NOTICE}",
            "aa",
            "web",
            0,
            "mine",
        )
        for group_id, group in enumerate(groups)
        for n, body in enumerate(group)
    ]
    cleaned_df = materialize(
        corpus_pipeline.drop_boilerplate(
            spark, materialize(make_documents_df(spark, rows, EXTRA_COLUMNS_DDL)), ""
        )
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, cleaned_df, ""
    ).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df,
        [(10_000 * group_id, group[0]) for group_id, group in enumerate(groups)],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tokenizer_dir, name, stage):
    text_rows = [
        *((n, random_text(n, 60), "aa", "web", 1) for n in range(40)),
        (40, random_text(40, 30_000), "aa", "web", None),
    ]
    text_rows += [(None, random_text(41, 60), "aa", None, 1)]
    blank_rows = [
        (n, text, None, "web", 0)
        for n, text in enumerate([None, "", " \n"] * 5, start=50)
    ]
    rows = [*text_rows, *blank_rows, *text_rows[:9]]
    conflicting_columns = (
        "rejected",
        "dropped_lines",
        "kept",
        "copy_no",
        "token_ids",
        "text_hash",
        "document",
    )
    extra_ddl = ", ".join(
        [
            "lang string, source string, n_chars long",
            *(f"{column} string" for column in conflicting_columns),
        ]
    )
    docs_df = make_documents_df(
        spark, [(*row, *conflicting_columns) for row in rows], extra_ddl
    )

    result_df = stage(spark, docs_df, "")
    if name == "bpe_encoding":
        decoded_df = bpe.decode(result_df, read_vocabulary()).select(
            "doc_id", "decoded", "lang", "source"
        )
        assert_same_rows(
            decoded_df, [(row[0], row[1] or "", *row[2:4]) for row in rows]
        )
    elif name == "source_mixing":
        row_counts = Counter(map(tuple, result_df.collect()))
        assert set(row_counts) <= set(rows) and set(row_counts) & set(blank_rows)
        assert all(row_counts[row] % 2 == 0 for row in text_rows[:9])
    else:
        assert_same_rows(
            result_df,
            {
                "language_id": text_rows + text_rows[:9],
                "near_dedup": text_rows + blank_rows,
            }.get(name, rows),
        )
    assert stage(spark, docs_df.limit(0), "").collect() == []


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    make_documents_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
