"""Classify URLs by rules, falling back to character n-gram models trained on the URLs the rules allow and block.

Two variable-order Markov models with Witten-Bell smoothing are trained on all distinct labelled URLs. A URL's score
is its log-likelihood ratio per character. Only built-in Spark functions run on the rows.

The models must not simply relearn the rules or memorize hosts. To prevent leakage, the URL parts named by rules are
stripped, and each URL is scored by models trained only on other sites (cross-fitting). The out-of-fold scores of the
labelled URLs therefore reflect performance on unseen sites, and are used to calibrate scores into probabilities.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopscope.llm.columns import ascii_lower, unique_column_name, with_struct_fields
from coopscope.llm.tables import ScratchTables, lookup, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Padding markers. Neither can occur in a host or a path.
_START, _END = "#", "?"
# Sites are hashed into this many folds. Each fold is scored by models trained on the others.
NUM_FOLDS = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or has no '://'."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return ascii_lower(host), path


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """The longest rule, such as 'example.org/en/', that names the host or a parent domain and begins the path.

    Of equally long ones, that with the longer host wins. Null if none fits.
    """
    candidates = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"))):
        domain = rule[: rule.index("/")]
        prefix = rule[rule.index("/") :]
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            prefix
        )
        candidates.append(F.when(is_match, rule))
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def strip_rule_parts(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Concatenate host and path after removing the trailing host labels and path prefix that appear in any rule."""

    def build_alternation(texts: Iterable[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, sorted(set(texts), key=lambda text: (-len(text), text))))})"

    if not rules:
        return F.concat(host, path)
    label_pattern = build_alternation(
        label for rule in rules for label in rule.partition("/")[0].split(".")
    )
    prefix_pattern = build_alternation(rule[rule.index("/") :] for rule in rules)
    stripped_host = F.regexp_replace(
        host, rf"(?:(?:\A|\.){label_pattern}(?![^.]))++\z", ""
    )
    return F.concat(stripped_host, F.regexp_replace(path, rf"\A{prefix_pattern}", "/"))


def site_fold(text: Column | str) -> Column:
    """Assign a fold to `strip_rule_parts` output. Hashing the longest host label keeps subdomains with their site."""
    labels = F.split(F.substring_index(text, "/", 1), r"\.")
    site = F.array_max(
        F.transform(
            labels, lambda label: F.struct(F.length(label), label.alias("label"))
        )
    )["label"]
    return F.pmod(F.xxhash64(site), F.lit(NUM_FOLDS))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    *,
    label: Column | None = None,
    order: int = 4,
    min_context: int = 2,
    block_threshold: float = 0.75,
) -> DataFrame:
    """Add host, path, rule, verdict, log_ratio and block_probability to rows with a `url`.

    `rules` maps a rule to 'allow' or 'block'. The models are trained on rows that match a rule or for which `label`
    gives a verdict. They predict each character from up to `order` - 1 preceding ones, backing off when a context
    was seen fewer than `min_context` times. A positive `log_ratio` favours blocking. A URL that matches no rule
    is allowed unless its block probability exceeds `block_threshold`, by default odds of three to one.

    A null or malformed URL is classified with an empty host and path. Long URLs are never truncated. Duplicate URLs
    count once in training and get the same verdict. `log_ratio` is 0 unless each verdict has examples in at least
    two folds. `block_probability` is 0.5 unless the scores separate the labelled classes. Empty input returns no rows.
    Input columns with the same names as the added columns are overwritten.
    """
    if order < 1 or any(
        "/" not in rule or verdict not in VERDICTS for rule, verdict in rules.items()
    ):
        raise ValueError(
            "order must be at least 1, and rules must map 'host/path' to 'allow' or 'block'"
        )
    host, path = split_url(F.col("url"))
    with_rule = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    rule_verdict = F.when(F.col("rule").isin(block_rules), BLOCK).when(
        F.col("rule").isNotNull(), ALLOW
    )
    key = F.md5(F.concat("host", "path")).alias("key")
    text = strip_rule_parts(F.col("host"), F.col("path"), rules)
    train_label = rule_verdict if label is None else F.coalesce(rule_verdict, label)
    scores = _score_addresses(
        with_rule.select(key, text.alias("text"), train_label.alias("label")),
        order,
        min_context,
    )

    keyed = with_rule.select(
        F.struct("*").alias("page"), key, rule_verdict.alias("by_rule")
    )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    result = F.struct(
        F.coalesce("by_rule", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )
    name = unique_column_name(with_rule, "judgement")
    return with_struct_fields(
        lookup(keyed, scores, "key").select("page.*", result.alias(name)), F.col(name)
    ).drop(name)


def _score_addresses(labelled: DataFrame, order: int, min_context: int) -> DataFrame:
    """Return a materialized table with the log ratio and block probability of each distinct URL."""
    with ScratchTables(labelled.sparkSession) as scratch:
        deduplicated = labelled.groupBy("key", "text").agg(
            F.count("*").alias("copies"), F.max("label").alias("label")
        )
        urls = scratch.store(deduplicated.withColumn("fold", site_fold("text")))
        fold_counts = [
            F.count_distinct(F.when(F.col("label") == verdict, F.col("fold")))
            for verdict in VERDICTS
        ]
        has_enough_folds = min(urls.agg(*fold_counts).first()) >= 2

        padded = F.concat(F.lit(_START * (order - 1)), "text", F.lit(_END))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order:d}}}))."), 1)
        occurrences = urls.select(
            "key", "copies", "label", "fold", F.explode(ngrams).alias("gram")
        )
        class_counts = [
            F.count_if(F.col("label") == verdict).alias(verdict) for verdict in VERDICTS
        ]
        ngram_counts = scratch.store(
            occurrences.groupBy("fold", "gram").agg(
                F.count("*").alias("uses"), *class_counts
            )
        )
        ratios = scratch.store(
            _ngram_log_ratios(ngram_counts, order, min_context, scratch)
        )
        scores = scratch.store(
            lookup(
                occurrences.withColumn("gram", _prefix_with_fold("gram")),
                ratios,
                "gram",
            )
            .groupBy("key", "copies", "label")
            .agg(
                (F.avg("log_ratio") if has_enough_folds else F.lit(0.0)).alias(
                    "log_ratio"
                )
            )
        )
        slope, midpoint = _calibrate(scores)
        probability = 1 / (1 + F.exp(-slope * (F.col("log_ratio") - midpoint)))
        new_columns = {"uses": F.col("copies"), "block_probability": probability}
        return materialize(
            scores.withColumns(new_columns).select("key", "log_ratio", *new_columns)
        )


def _prefix_with_fold(column: str) -> Column:
    return F.concat(F.col("fold").cast("string"), F.lit(":"), column).alias(column)


def _ngram_log_ratios(
    ngram_counts: DataFrame, order: int, min_context: int, scratch: ScratchTables
) -> DataFrame:
    """Compute the out-of-fold log-likelihood ratio (block vs. allow) of the last character of each fold's n-grams.

    Probabilities are interpolated over the n-gram's suffixes: probability = share + rest * lower-order probability.
    """
    length = F.explode(F.sequence(F.lit(1), F.lit(order))).alias("length")
    suffixes = ngram_counts.select("*", length).withColumn(
        "suffix", F.right("gram", "length")
    )
    is_same_fold = F.col("fold") == F.col("source")
    counts = (
        suffixes.groupBy(F.col("fold").alias("source"), "suffix")
        .agg(
            F.count("*").alias("uses"),
            *(F.sum(verdict).alias(verdict) for verdict in VERDICTS),
        )
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1))))
        .groupBy("fold", "suffix")
        .agg(
            F.sum(F.when(is_same_fold, F.col("uses"))).alias("uses"),
            *(
                F.sum(F.when(is_same_fold, 0).otherwise(F.col(verdict))).alias(verdict)
                for verdict in VERDICTS
            ),
        )
    )

    # Window partitions stay small: a context has at most one row per next character.
    context_window = Window.partitionBy(
        "fold", F.left("suffix", F.length("suffix") - 1)
    )
    steps = {}
    for verdict in VERDICTS:
        token_count = F.sum(verdict).over(context_window)
        type_count = F.count_if(F.col(verdict) > 0).over(context_window)
        has_min_count = token_count >= max(min_context, 1)
        discounted_probability = F.when(
            has_min_count, F.col(verdict) / (token_count + type_count)
        ).otherwise(0.0)
        backoff_weight = F.when(
            has_min_count, type_count / (token_count + type_count)
        ).otherwise(1.0)
        steps[verdict] = F.struct(
            discounted_probability.alias("share"), backoff_weight.alias("rest")
        )
    model = scratch.store(
        counts.withColumns(steps)
        .where("uses > 0")
        .select(_prefix_with_fold("suffix"), "uses", *VERDICTS)
    )

    uniform_prior = F.lit(
        1 / (ngram_counts.select(F.right("gram", F.lit(1))).distinct().count() + 1)
    )

    def log_probability(verdict: str) -> Column:
        return F.log(
            F.aggregate(
                "steps",
                uniform_prior,
                lambda acc, step: step[verdict].share + step[verdict].rest * acc,
            )
        )

    queries = suffixes.select(
        _prefix_with_fold("gram"),
        F.col("uses").alias("gram_uses"),
        "length",
        _prefix_with_fold("suffix"),
    )
    return (
        lookup(queries, model, "suffix")
        .groupBy("gram", F.col("gram_uses").alias("uses"))
        .agg(F.sort_array(F.collect_list(F.struct("length", *VERDICTS))).alias("steps"))
        .select(
            "gram",
            "uses",
            (log_probability(BLOCK) - log_probability(ALLOW)).alias("log_ratio"),
        )
    )


def _calibrate(scores: DataFrame) -> tuple[float, float]:
    """Return the slope and midpoint of the logistic calibration curve, assuming normal classes with equal variance.

    The curve is flat unless blocked URLs score higher on average than allowed ones.
    """
    by_label = scores.where(F.col("label").isin(*VERDICTS)).groupBy("label")
    rows = sorted(by_label.agg(F.avg("log_ratio"), F.var_samp("log_ratio")).collect())
    if len(rows) == 2:
        (_, allow_mean, allow_variance), (_, block_mean, block_variance) = rows
        if block_mean > allow_mean and allow_variance and block_variance:
            return (
                2 * (block_mean - allow_mean) / (allow_variance + block_variance),
                (allow_mean + block_mean) / 2,
            )
    return 0.0, 0.0
