"""Score documents with a Katz backoff word n-gram model, either trained on the corpus or loaded from storage.

No sampling or pruning is applied. Each order is a table partitioned by context and built after the next lower order,
whose probabilities it needs to normalise its backoff weights. Documents are packed into blocks (`token_blocks`),
whose n-grams are shuffled (`ngram_routes`) to shards (`ngram_tables`). A single round trip both counts an n-gram and
looks up its weight.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.llm import ngram_tables as tables
from coopscope.llm.ngram_routes import (
    REQUEST_COLUMNS,
    PartitionLayout,
    shuffle_to_shards,
    packet_schema,
)
from coopscope.llm.packed import binary_schema, iter_rows
from coopscope.llm.tables import ScratchTables, materialize
from coopscope.llm.token_blocks import (
    BLOCK_SCHEMA,
    ENCODED_BLOCK_SCHEMA,
    SCORE_SCHEMA,
    TokenBlock,
    encode_block,
    pack_blocks,
)
from coopscope.sources.folder import Folder

TASK_TOKENS = 1 << 20
FAN_OUT = 256

# A context becomes a hot key at this fraction of a shard's size.
_HOT_SHARE = 1 / 8
# It must also exceed 1 / n of all tokens, so there are fewer than n hot keys and their sums can be sent to every task.
_MAX_HOT_CONTEXTS = 1 << 19


def score_documents(
    docs: DataFrame,
    is_train: Column,
    *,
    order: int = 2,
    model_dir: str | None = None,
    task_tokens: int = TASK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train a model on the rows where `is_train` is true and return materialized scores for every (doc_id, text) row.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Returns doc_id,
    trained, n_tokens, n_known (in-vocabulary tokens), train_tokens, and two log10 probabilities of the text: `score`
    under the model and `base_score` under add-one smoothed unigrams. The remaining unigram probability mass is split
    among V + 1 out-of-vocabulary words, where V is the vocabulary size.

    If `model_dir` is set, the model is saved there for `score_with_model`: `model.json`, plus one `ngrams_<order>`
    table per order with a row for each n-gram seen in training.

    A null or empty text has only the end-of-text token, and texts are never truncated. A null `is_train` is false,
    ids may be null or duplicated, and duplicate rows are each counted. Other columns are dropped, and empty input
    produces no rows. Without training rows both scores are 0. `task_tokens` is roughly how many tokens a task holds
    at once, and `fan_out` is how many tasks it sends to; neither affects the result.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    output_folder = Folder(docs.sparkSession, model_dir) if model_dir else None
    return _ScoringPass(order, task_tokens, fan_out, keep_in=output_folder).run(
        docs, is_train
    )


def score_with_model(
    docs: DataFrame,
    model_dir: str,
    *,
    task_tokens: int = TASK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score documents as held-out data using a model saved by `score_documents`."""
    model_folder = Folder(docs.sparkSession, model_dir)
    scoring_pass = _ScoringPass(
        model_folder.read_record("model")["order"],
        task_tokens,
        fan_out,
        given=model_folder,
    )
    return scoring_pass.run(docs, F.lit(False)).drop("trained")


class _OrderSummary(NamedTuple):
    """Training n-gram statistics and hot-context sums for one order, plus the next order's hot contexts (`busy`)."""

    tokens: int
    distinct: int
    discounts: np.ndarray
    busy: np.ndarray
    hot_sums: pd.DataFrame


@dataclass(frozen=True)
class _ScoringPass:
    """One pass over all orders, using weights from a pretrained model (`given`) or else from the documents' counts."""

    order: int
    task_tokens: int
    fan_out: int
    given: Folder | None = None
    keep_in: Folder | None = None

    def run(self, docs: DataFrame, is_train: Column) -> DataFrame:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")
        texts = docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col("doc_id").cast("long"),
            F.coalesce(is_train, F.lit(False)).alias("train"),
            "text",
        )
        with ScratchTables(docs.sparkSession) as scratch:
            hashed = scratch.store(
                texts.mapInArrow(partial(pack_blocks, self.task_tokens), BLOCK_SCHEMA)
            )
            # Hashes are incompressible, so their count can be derived from the byte length.
            sizes = hashed.selectExpr(
                "sum(aggregate(lengths, 0L, (sum, n) -> sum + n))",
                "sum(length(words)) DIV 8",
            )
            n_tokens, n_block_words = (size or 0 for size in sizes.first())
            total_tokens = n_tokens + (
                self.given.read_record("model")["train_tokens"] if self.given else 0
            )
            hot_threshold = max(
                _HOT_SHARE * self.task_tokens, total_tokens / _MAX_HOT_CONTEXTS
            )

            layouts = [
                unigram_layout := self._layout(
                    1, 2 * n_block_words, np.zeros(0, np.int64)
                )
            ]
            unigram_responses, unigrams = self._ask(
                _Blocks(hashed, layouts), hot_threshold, scratch
            )
            cogrouped = hashed.groupBy("block").cogroup(
                unigram_responses.groupBy("sender")
            )
            encoded = scratch.store(
                cogrouped.applyInArrow(
                    lambda row, response: encode_block(row, response, unigram_layout),
                    ENCODED_BLOCK_SCHEMA,
                )
            )
            scratch.discard(hashed)

            blocks, hot_contexts = (
                _Blocks(encoded, layouts, [unigrams.discounts], [], unigrams.distinct),
                unigrams.busy,
            )
            for order in range(2, self.order + 1):
                blocks = blocks._replace(
                    layouts=[
                        *blocks.layouts,
                        self._layout(order, n_tokens, hot_contexts),
                    ]
                )
                responses, (_, _, discounts, hot_contexts, _) = self._ask(
                    blocks, hot_threshold, scratch
                )
                all_responses = [
                    *blocks.answers,
                    responses.withColumn("order", F.lit(order)),
                ]
                blocks = blocks._replace(
                    discounts=[*blocks.discounts, discounts], answers=all_responses
                )
            if self.keep_in:
                metadata = {
                    "order": self.order,
                    "train_tokens": unigrams.tokens,
                    "known_words": unigrams.distinct,
                }
                self.keep_in.write_record("model", metadata)

            scores = blocks.apply(
                partial(
                    TokenBlock.scores,
                    base_total=unigrams.tokens + unigrams.distinct + 1,
                ),
                SCORE_SCHEMA,
            )
            return materialize(
                scores.withColumn("train_tokens", F.lit(unigrams.tokens).cast("long"))
            )

    def _given_ngrams(self, order: int) -> DataFrame:
        return self.given.spark.read.schema(tables.NGRAM_SCHEMA).parquet(
            self.given.path(f"ngrams_{order}.parquet")
        )

    def _layout(
        self, order: int, n_requests: int, hot_contexts: np.ndarray
    ) -> PartitionLayout:
        n_records = n_requests + (
            self._given_ngrams(order).count() if self.given else 0
        )
        return PartitionLayout.of(
            order,
            np.append(hot_contexts, 0),
            n_records // self.task_tokens + 1,
            self.fan_out,
        )

    def _ask(
        self, blocks: "_Blocks", hot_threshold: float, scratch: ScratchTables
    ) -> tuple[DataFrame, _OrderSummary]:
        """Look up the blocks' highest-order n-grams in the shards and return the responses and that order's summary."""
        layout = blocks.layouts[-1]
        value_columns = (
            tables.PRETRAINED_COLUMNS if self.given else tables.COUNT_COLUMNS
        )
        packets = blocks.apply(
            partial(TokenBlock.packets, values=value_columns),
            packet_schema(*value_columns),
        )
        if self.given:
            ngrams = self._given_ngrams(layout.order).withColumn(
                "sender", -1 - F.monotonically_increasing_id()
            )
            to_packets = partial(tables.given_packets, layout, self.task_tokens)
            packets = packets.union(ngrams.mapInArrow(to_packets, packets.schema))
        shards, return_route = shuffle_to_shards(packets, layout, scratch)

        lower_discounts = blocks.discounts[-1] if blocks.discounts else np.ones(1)
        summarise = partial(tables.summaries, layout, lower_discounts, hot_threshold)
        summary = _merge_summaries(
            scratch.store(
                shards.drop(*REQUEST_COLUMNS).mapInArrow(
                    summarise, tables.SUMMARY_SCHEMA
                )
            )
        )
        if self.given:
            compute_weights = partial(
                tables.given_weights, lower_discounts, summary.hot_sums
            )
        else:
            compute_weights = partial(
                tables.counted_weights,
                summary.discounts,
                lower_discounts,
                summary.hot_sums,
            )
        if self.keep_in:
            to_rows = partial(
                tables.ngram_rows, layout, summary.discounts, compute_weights
            )
            self.keep_in.write_table(
                f"ngrams_{layout.order}",
                shards.drop(*REQUEST_COLUMNS).mapInArrow(to_rows, tables.NGRAM_SCHEMA),
            )

        response_columns = (
            (*tables.RESPONSE_COLUMNS, "numbers")
            if layout.order == 1
            else tables.RESPONSE_COLUMNS
        )
        schema = f"{shards.select('stop', *REQUEST_COLUMNS).schema.toDDL()}, {binary_schema(*response_columns)}"
        weighted = scratch.store(
            shards.mapInArrow(
                partial(tables.with_answers, layout, compute_weights), schema
            )
        )
        scratch.discard(shards)
        return return_route.answer(weighted, *response_columns), summary


class _Blocks(NamedTuple):
    """Materialized token blocks and their shard responses for orders 2 and above."""

    rows: DataFrame
    layouts: Sequence[PartitionLayout]
    discounts: Sequence[np.ndarray] = ()
    answers: Sequence[DataFrame] = ()
    known_words: int = 0

    def apply(self, func: Callable[[TokenBlock], pa.Table], schema: str) -> DataFrame:
        layouts = self.layouts
        discounts = self.discounts
        oov_fraction = 1 / (self.known_words + 1)

        def apply_without_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield from func(
                    TokenBlock(row, layouts, discounts, None, oov_fraction)
                ).to_batches()

        def apply_with_responses(row: pa.Table, responses: pa.Table) -> pa.Table:
            return func(TokenBlock(row, layouts, discounts, responses, oov_fraction))

        if not self.answers:
            return self.rows.mapInArrow(apply_without_responses, schema)
        all_responses = reduce(DataFrame.union, self.answers).groupBy("sender")
        return (
            self.rows.groupBy("block")
            .cogroup(all_responses)
            .applyInArrow(apply_with_responses, schema)
        )


def _merge_summaries(summaries: DataFrame) -> _OrderSummary:
    sums = [
        F.sum(F.col("tally")[count]) for count in range(tables.MAX_DISCOUNTED_COUNT + 3)
    ]
    n_tokens, *count_of_counts = (
        value or 0 for value in summaries.agg(F.sum("tokens"), *sums).first()
    )
    terms = summaries.select(F.inline("hot")).select(
        "context", F.posexplode("sums").alias("term", "value")
    )
    term_sums = (
        terms.groupBy("context", "term")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    next_hot_contexts = summaries.select(F.explode("busy")).toArrow()[0].to_numpy()
    hot_sums = term_sums.pivot(index="context", columns="term", values="value")
    return _OrderSummary(
        n_tokens,
        sum(count_of_counts[1:]),
        tables.good_turing_discounts(count_of_counts),
        next_hot_contexts,
        hot_sums,
    )
