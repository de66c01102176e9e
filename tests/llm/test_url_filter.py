"""Tests for URL filter rules and the fallback character n-gram models. All URLs are synthetic."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.llm.queries import URL_RULES, url_verdicts
from coopscope.llm.url_filter import (
    NUM_FOLDS,
    classify_urls,
    site_fold,
    strip_rule_parts,
)
from tests.llm.corpus import get_physical_plan, random_text

CASES = [
    ("http://A.Example.NET/en/X?q=/a#b", "a.example.net", "/en/X", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("x://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?x=/en/", "example.net", "", None),
    ("http://example.net:80/", "example.net:80", "/", None),
    ("http://internet/", "internet", "/", None),
    (
        "http://É.org/fr/\n\U0001f600://b.net/",
        "É.org",
        "/fr/\n\U0001f600://b.net/",
        "org/fr/",
    ),
    (
        "https://example.com/de/" + "x" * 50_000,
        "example.com",
        "/de/" + "x" * 50_000,
        "example.com/de/",
    ),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def test_parses_host_and_path_and_matches_longest_rule(spark):
    rows = [
        (page_id, case[0], "old", "mine", "mine") for page_id, case in enumerate(CASES)
    ]
    pages_df = create_local_df(
        spark,
        rows,
        "page_id long, url string, Host string, key string, judgement string",
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    results = sorted(classified_df.collect(), key=lambda row: row.page_id)
    assert [(row.url, row.host, row.path, row.rule) for row in results] == CASES
    assert all(
        row.verdict == URL_RULES.get(row.rule, row.verdict) in ("allow", "block")
        for row in results
    )
    assert all(
        0 <= row.block_probability <= 1 and row.key == row.judgement == "mine"
        for row in results
    )
    assert "Python" not in get_physical_plan(classified_df)


def reference_witten_bell(urls: list[str], alphabet_size: int):
    """Fit a Witten-Bell character trigram model and return a function giving a URL's mean log probability."""
    counts_by_context: dict[str, Counter] = {}
    for text in (f"##{url}?" for url in urls):
        for end in range(2, len(text)):
            for length in range(3):
                counts_by_context.setdefault(text[end - length : end], Counter())[
                    text[end]
                ] += 1

    def probability(context: str, character: str) -> float:
        backoff = (
            probability(context[1:], character) if context else 1 / (alphabet_size + 1)
        )
        counts = counts_by_context.get(context, Counter())
        return (
            (counts[character] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts.total() >= 2
            else backoff
        )

    def score(url: str) -> float:
        text = f"##{url}?"
        return fmean(
            math.log(probability(text[end - 2 : end], text[end]))
            for end in range(2, len(text))
        )

    return score


def test_models_match_reference_and_classify_unlabelled_urls(spark, as_if_large):
    syllables = {
        "allow": "news wiki book learn art map",
        "block": "xxx bet 777 pill win-",
    }
    true_labels = {
        f"{random_text(n, 1, 9_000, syllables[label])}.example/{n}": label
        for label in syllables
        for n in range(150)
    }
    rows = [
        (f"http://{url}", true_labels[url] if i % 3 else None)
        for i, url in enumerate(true_labels)
    ]
    pages_df = create_local_df(
        spark, rows + rows[1:2] * 150, "url string, label string"
    )
    fold = site_fold(F.concat("host", "path"))
    results = (
        classify_urls(pages_df, {}, label=F.col("label"), order=3)
        .withColumn("fold", fold)
        .collect()
    )

    assert len(results) == 450
    assert all(
        row.verdict == true_labels[row.host + row.path]
        for row in results
        if row.label is None
    )
    alphabet_size = len(set("?".join(true_labels)))
    for held_out in range(NUM_FOLDS):
        score_allow, score_block = (
            reference_witten_bell(
                [
                    r.host + r.path
                    for r in set(results)
                    if r.label == label and r.fold != held_out
                ],
                alphabet_size,
            )
            for label in syllables
        )
        for row in (row for row in results if row.fold == held_out):
            assert row.log_ratio == pytest.approx(
                score_block(row.host + row.path) - score_allow(row.host + row.path)
            )


def test_rule_length_ties_prefer_longer_host(spark):
    pages_df = create_local_df(spark, [("http://a.org/b/c",)], "url string")
    assert (
        classify_urls(pages_df, {"org/b/": "block", "a.org/": "allow"}).first().rule
        == "a.org/"
    )


def test_rule_parts_are_stripped_from_model_input(spark):
    cases = {
        ("www.toko.example.com", "/de/7"): "www.toko/7",
        ("toko.org", "/en/de/"): "toko/de/",
        ("network.internet", "/english"): "network.internet/english",
        ("example.net", ""): "",
    }
    df = create_local_df(spark, cases, "host string, path string")
    assert df.select(strip_rule_parts(df.host, df.path, URL_RULES)).collect() == list(
        zip(cases.values())
    )


def test_verdict_depends_on_site_name_not_top_level_domain(spark, tmp_path):
    syllables = {
        "allow": "news wiki book learn art map",
        "block": "xxx bet 777 pill win-",
    }
    site_verdicts = {
        random_text(n, 1, 9_000, syllables[verdict]): verdict
        for verdict in syllables
        for n in range(120)
    }
    # The rules block only under .com and allow only under .org. A third of the site names are unseen and appear under both.
    rules_by_verdict = {"block": ["example.com/de"], "allow": ["example.org/fr"]}
    expected_by_url = {
        f"https://{name}.{domain_path}/{n}": verdict
        for n, (name, verdict) in enumerate(site_verdicts.items())
        for domain_path in (
            rules_by_verdict[verdict]
            if n % 3
            else ["example.com/en", "example.org/en", "example.org/de"]
        )
    }
    create_local_df(
        spark, enumerate(expected_by_url), "page_id long, url string"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    results = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row.verdict for row in results] == list(expected_by_url.values())
    assert len(
        {(row.host.split(".")[0], round(row.log_ratio, 9)) for row in results}
    ) == len(site_verdicts)


def test_uninformative_labels_block_no_urls(spark):
    rows = [
        (
            f"http://{random_text(n // 5, 1, 10**6)}.org/{n}",
            (None, "allow", "block")[n // 5 % 3],
        )
        for n in range(3_000)
    ]
    classified_df = classify_urls(
        create_local_df(spark, rows, "url string, label string"),
        {},
        label=F.col("label"),
    )
    assert {row.verdict for row in classified_df.collect()} == {"allow"}


@pytest.mark.parametrize("urls", [[], ["http://a.net/", "http://a.com/"]])
def test_only_rules_block_when_training_data_lacks_a_class(spark, urls):
    results = classify_urls(
        create_local_df(spark, zip(urls), "url string"), URL_RULES
    ).collect()
    assert {row.url: (row.verdict, row.log_ratio) for row in results} == dict(
        zip(urls, [("block", 0), ("allow", 0)])
    )
