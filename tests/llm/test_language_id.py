"""Tests for Kneser-Ney models and language identification, using synthetic languages."""

import math
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from coopscope.llm.kneser_ney import (
    ALPHABET_SIZE,
    cross_entropies,
    fit_levels,
    probabilities,
)
from coopscope.llm.language_id import fit_language_identifier
from coopscope.llm.queries import language_predictions, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ei ber ü lo",
    "cc": "eau é oi que ment ne",
}


def grams(*texts: str) -> np.ndarray:
    return np.array([list(map(ord, text)) for text in texts], np.uint64)


def reference_ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_model(texts: list[str]):
    """Fit a dictionary-based, interpolated Kneser-Ney 4-gram model and return its cross-entropy function."""
    counts, counts_by_context, discounts = (
        Counter(gram for text in texts for gram in reference_ngrams(text)),
        defaultdict(Counter),
        {},
    )
    for length in (3, 2, 1, 0):
        count_freqs = Counter(counts.values())
        discounts[length] = (
            count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            if count_freqs[1] and count_freqs[2]
            else 0.5
        )
        for gram, count in counts.items():
            counts_by_context[gram[:-1]][gram[-1]] = count
        counts = Counter(gram[1:] for gram in counts)

    def probability(context: str, char: str) -> float:
        lower_order_prob = (
            probability(context[1:], char) if context else 1 / ALPHABET_SIZE
        )
        char_counts = counts_by_context[context]
        discount = discounts[len(context)]
        return (
            (
                max(char_counts[char] - discount, 0)
                + discount * len(char_counts) * lower_order_prob
            )
            / char_counts.total()
            if char_counts
            else lower_order_prob
        )

    return lambda text: fmean(
        -math.log2(probability(gram[:-1], gram[-1])) for gram in reference_ngrams(text)
    )


def test_cross_entropies_match_reference():
    samples = [
        [random_text(n, 30, syllables=syllables).title() for n in range(20)]
        for syllables in SYLLABLES.values()
    ]
    texts = [
        f"{random_text(n, n, syllables=syllables)}, 12 Mal x!"
        for syllables in [*SYLLABLES.values(), "да нет"]
        for n in (1, 50)
    ]
    actual, _ = cross_entropies(
        [fit_levels(sample, order=4) for sample in samples], texts
    )
    assert actual.T == pytest.approx(
        np.array([list(map(reference_model(sample), texts)) for sample in samples])
    )


def test_probabilities_match_hand_computed_values():
    # Bigrams: ' a' and 'ab' twice, 'b ' three times, ' c' and 'cb' once, so the discount is 2 / (2 + 2 * 2).
    # Unigrams: the continuation count is 2 for 'b' and 1 for the other three, so the discount is 3 / (3 + 2 * 1).
    levels = fit_levels(["AB, ab", "cb"], order=2)
    b_unigram_prob = (2 - 0.6) / 5 + 0.6 * 4 / 5 / ALPHABET_SIZE
    expected = [
        (2 - 1 / 3) / 2 + 1 / 3 / 2 * b_unigram_prob,
        1 / 3 / 3 * b_unigram_prob,
        b_unigram_prob,
    ]
    assert probabilities(levels, grams("ab", "bb", "zb")) == pytest.approx(expected)


@pytest.mark.parametrize("context", ["   ", "kal", "o m", "zzk", "zzz"])
def test_probabilities_sum_to_one_for_each_context(context):
    levels = fit_levels([random_text(1, 500)], order=4)
    continuations = grams(*(context + chr(code) for code in range(ALPHABET_SIZE)))
    assert probabilities(levels, continuations).sum() == pytest.approx(1)


def test_batch_scores_match_individual_scores():
    models = [fit_levels([random_text(1, 500)], order=4)]
    texts = [random_text(2, 9), "", "!", random_text(3, 9)]
    batch_scores, lengths = cross_entropies(models, texts)
    assert batch_scores.tolist() == [
        cross_entropies(models, [text])[0][0].tolist() for text in texts
    ]
    assert lengths.tolist() == [len(texts[0]) + 1, 0, 0, len(texts[3]) + 1]


def test_predict_handles_known_languages_unknown_languages_and_edge_cases(spark):
    labelled = [
        (n, random_text(n, 40, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    ignored = [(None, None, "dd"), (1, "123", "dd"), (2, "text", None)]
    identifier = fit_language_identifier(
        make_documents_df(spark, labelled * 2 + ignored, "lang string"), max_texts=50
    )
    assert identifier.languages == list(SYLLABLES)

    mixed_text = (
        random_text(1, 300, syllables=SYLLABLES["aa"])
        + " "
        + random_text(1, 30_000, syllables=SYLLABLES["bb"])
    )
    known = [
        (random_text(n, 12, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(100, 130)
    ]
    texts = [
        *(text for text, _ in known),
        mixed_text,
        random_text(1, 40, syllables="да нет мир"),
        "12 + 3 \u0301",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(
        spark,
        [(*row, "old", "mine") for row in enumerate(texts)],
        "score string, record string",
    )
    predictions = sorted(identifier.predict(docs).collect(), key=lambda row: row.doc_id)

    assert [row.lang_pred for row in predictions[:91] if not row.rejected] == [
        *(lang for _, lang in known),
        "bb",
    ]
    assert (
        predictions[91].rejected
        and predictions[91].lang_pred in SYLLABLES
        and predictions[91].score < 0.01
    )
    no_letter_results = {
        (row.lang_pred, row.score, row.cross_entropy, row.rejected)
        for row in predictions[92:96]
    }
    assert no_letter_results == {("und", 0, None, True)}
    assert all(row.lang_pred in SYLLABLES for row in predictions[96:])
    assert all(0 <= row.score <= 1 and row.record == "mine" for row in predictions)


def test_predicts_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(make_documents_df(spark, [], "lang string"))
    assert identifier.predict(make_documents_df(spark, [(1, "text")])).collect() == [
        (1, "text", "und", 0.0, None, True)
    ]
    assert identifier.predict(make_documents_df(spark, [])).collect() == []


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    labelled_df = make_documents_df(
        spark,
        [(n, random_text(n, 40), lang) for lang in "cba" for n in range(20)],
        "lang string",
    )
    assert (
        fit_language_identifier(labelled_df)
        .predict(make_documents_df(spark, [(1, random_text(99, 20))]))
        .first()
        .lang_pred
        == "a"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_identifier(labelled_df, max_languages=2)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rows = [
        (n, random_text(n, 40, syllables=SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    relabelled = [
        (n, text, lang if zlib.crc32(str(n).encode()) % 5 else "zz")
        for n, text, lang in rows
    ]
    results = []
    for name, table in (("true", rows), ("false", relabelled)):
        make_documents_df(spark, table, "lang string").write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        results.append(
            sorted(language_predictions(spark, str(tmp_path / name)).collect())
        )
    assert_same_rows(*results)


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out")
        .select("lang", "lang_pred", "rejected")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.02
