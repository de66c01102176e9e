"""Pack documents into token blocks and look up their n-grams in a sharded Katz model. Runs on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from coopscope.llm.ngram_routes import (
    PartitionLayout,
    distinct_pairs,
    extend,
    restore_request_order,
)
from coopscope.llm.ngram_tables import RESPONSE_COLUMNS, discounted_probabilities
from coopscope.llm.packed import ArrowRows, binary_schema, pack_columns, unpack_column
from coopscope.llm.words import (
    HashedWords,
    lengths_to_offsets,
    concat_ranges,
    text_chunks,
)

BLOCK_SCHEMA = "block long, doc_ids array<long>, trains array<boolean>, lengths array<long>, tokens binary, words binary"
ENCODED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, {binary_schema(*RESPONSE_COLUMNS)}"
SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def pack_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack (row_no, doc_id, train, text) rows into blocks. `tokens` indexes the distinct word hashes in `words`."""
    documents, hashes, lengths = [], [], []

    def flush_block() -> pa.RecordBatch:
        rows = pa.concat_batches(documents)
        tokens, words = pd.factorize(np.concatenate(hashes).view(np.int64))
        arrays = {
            "doc_ids": rows["doc_id"],
            "trains": rows["train"],
            "lengths": np.concatenate(lengths),
        }
        del documents[:], hashes[:], lengths[:]
        return pa.record_batch(
            {"block": rows["row_no"][:1]}
            | pack_columns(arrays | {"tokens": tokens, "words": words})
        )

    for chunk in text_chunks(batches, block_tokens):
        words = HashedWords.of(pc.ascii_lower(chunk["text"]))
        documents.append(chunk.drop_columns("text"))
        # Hash 0 is the end-of-text marker.
        hashes.append(np.insert(words.hashes, words.firsts + words.counts, 0))
        lengths.append(words.counts + 1)
        if sum(map(len, hashes)) >= block_tokens:
            yield flush_block()
    if documents:
        yield flush_block()


def encode_block(
    block: pa.Table, responses: pa.Table, layout: PartitionLayout
) -> pa.Table:
    """Replace a block's word hashes with vocabulary ids and attach each word's unigram response."""
    hashes = unpack_column(block, "words")
    unigrams = restore_request_order(
        responses,
        layout.digits(0, np.zeros_like(hashes), hashes),
        ("numbers", *RESPONSE_COLUMNS),
    )
    block_columns = {name: block[name] for name in block.column_names}
    return pa.table(
        block_columns | pack_columns({"words": unigrams.pop("numbers"), **unigrams})
    )


@dataclass(frozen=True)
class TokenBlock:
    """A token block and the responses received so far from the shards of order 2 and above."""

    row: ArrowRows
    layouts: Sequence[PartitionLayout]
    # Good-Turing discount factors for each order that has responses.
    discounts: Sequence[np.ndarray]
    answers: pa.Table | None = None
    # Fraction of the leftover unigram probability mass assigned to an out-of-vocabulary word.
    unknown_share: float = 0.0

    @cached_property
    def lengths(self) -> np.ndarray:
        return unpack_column(self.row, "lengths")

    @cached_property
    def tokens(self) -> np.ndarray:
        return unpack_column(self.row, "tokens")

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts and words of the distinct n-grams, and each token's n-gram index."""
        words = unpack_column(self.row, "words")
        if order == 1:
            return np.zeros_like(words), words, self.tokens
        words = words[self.tokens]
        positions = concat_ranges(0, self.lengths)
        contexts = np.zeros_like(words)
        for lag in range(order - 1, 0, -1):
            contexts = extend(contexts, np.roll(words, lag) * (positions >= lag))
        unique_idx, ngram_idx = distinct_pairs(contexts, words)
        return contexts[unique_idx], words[unique_idx], ngram_idx

    def answered(self, order: int) -> list[np.ndarray]:
        """Return the `RESPONSE_COLUMNS` values for each token's n-gram."""
        if order == 1:
            return [
                unpack_column(self.row, name)[self.tokens] for name in RESPONSE_COLUMNS
            ]
        *ngrams, ngram_idx = self.grams(order)
        responses = self.answers.filter(pc.field("order") == order)
        digits = self.layouts[order - 1].digits(0, *ngrams)
        return [
            values[ngram_idx]
            for values in restore_request_order(
                responses, digits, RESPONSE_COLUMNS
            ).values()
        ]

    def probabilities(self, order: int) -> np.ndarray:
        """Return each token's Katz probability.

        Seen n-grams get their discounted probability; unseen ones get the backoff weight times the lower-order one.
        """
        if order == 0:
            return np.full(len(self.tokens), self.unknown_share)
        counts, totals, backoff = self.answered(order)
        discounted = discounted_probabilities(counts, totals, self.discounts[order - 1])
        return np.where(counts > 0, discounted, backoff * self.probabilities(order - 1))

    def packets(self, values: Sequence[str]) -> pa.Table:
        """Build packets of the highest-order n-grams with the columns in `values`, which default to 0 if unknown.

        `uses` is an n-gram's frequency in all texts, and `counts` is its frequency in the training texts. For n-grams
        that occur in a training text, `lower_counts` and `lower_totals` hold the response from the next lower order.
        """
        layout = self.layouts[-1]
        contexts, words, ngram_idx = self.grams(layout.order)
        is_train = np.repeat(unpack_column(self.row, "trains"), self.lengths)
        arrays = {"contexts": contexts, "words": words} | {
            name: np.zeros_like(words) for name in values
        }
        arrays |= {
            "counts": np.bincount(
                train_idx := ngram_idx[is_train], minlength=len(words)
            ),
            "uses": np.bincount(ngram_idx),
        }
        if "lower_counts" in values and layout.order > 1:
            counts, totals, _ = self.answered(layout.order - 1)
            arrays["lower_counts"][train_idx], arrays["lower_totals"][train_idx] = (
                counts[is_train],
                totals[is_train],
            )
        return layout.packets(self.row["block"][0].as_py(), arrays)

    def scores(self, base_total: int) -> pa.Table:
        counts = unpack_column(self.row, "counts")[self.tokens]
        starts = lengths_to_offsets(self.lengths)[:-1]
        return pa.table(
            {
                "doc_id": pc.list_flatten(self.row["doc_ids"]),
                "trained": unpack_column(self.row, "trains"),
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / base_total), starts
                ),
                "score": np.add.reduceat(
                    np.log10(self.probabilities(len(self.layouts))), starts
                ),
            }
        )
