"""Executor-side functions that compute weights for a Katz model shard's n-grams and convert them to and from rows.

The probability of an observed n-gram is its discounted count divided by its context total. It is shuffled as those
two integers, which take a third of the bytes of their quotient. An unseen n-gram gets its context's backoff weight.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from coopscope.llm.ngram_routes import REQUEST_COLUMNS, PartitionLayout, extend
from coopscope.llm.packed import pack_columns, iter_rows, unpack_column

# Columns shuffled with the n-grams during training, when scoring with a pretrained model, and in shard responses.
COUNT_COLUMNS = ("counts", "uses", "lower_counts", "lower_totals")
PRETRAINED_COLUMNS = ("counts", "uses", "numbers", "totals", "backoff")
RESPONSE_COLUMNS = ("counts", "totals", "backoff")

# Schema of a saved model. A unigram's `word` is a hash of its text, and `number` is the word ID used by higher orders.
NGRAM_SCHEMA = "context long, word long, number long, count long, total long, probability double, backoff double"
SUMMARY_SCHEMA = "tokens long, tally array<long>, busy array<long>, hot array<struct<context: long, sums: array<double>>>"

# Good-Turing discounting applies to counts up to and including this value.
MAX_DISCOUNTED_COUNT = 5
# Word ID shared by all words outside a pretrained model's vocabulary.
_UNKNOWN = -1

# Maps a shard to the context total and backoff weight of each of its n-grams.
WeightFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def good_turing_discounts(count_histogram: Sequence[int]) -> np.ndarray:
    """Compute Katz discount factors from the number of n-grams with each count.

    The result is indexed by count, starting at 0, and its last entry applies to all higher counts. If the histogram
    is too irregular to give factors between 0 and 1, fewer counts are discounted. The final fallback is an absolute
    discount of 0.5.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        frequencies = np.array(count_histogram[1 : cutoff + 2], float)
        if (
            frequencies.all()
            and (correction := (cutoff + 1) * frequencies[-1] / frequencies[0]) < 1
        ):
            factors = (
                (counts + 1) * frequencies[1:] / (counts * frequencies[:-1])
                - correction
            ) / (1 - correction)
            if ((factors > 0) & (factors < 1)).all():
                return np.array([1, *factors, 1])
    return np.array([1, *(1 - 0.5 / np.arange(1, MAX_DISCOUNTED_COUNT + 1)), 1])


def discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Return the discounted probability of each n-gram, or 0 if it is unseen."""
    return (
        counts
        * discounts[np.minimum(counts, len(discounts) - 1)]
        / np.maximum(totals, 1)
    )


def summaries(
    layout: PartitionLayout,
    below: np.ndarray,
    busy_from: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard statistics to merge: token count, count histogram, next-order hot contexts and hot-context sums."""
    for shard in iter_rows(batches):
        contexts = unpack_column(shard, "contexts")
        counts = unpack_column(shard, "counts")
        is_frequent = unpack_column(shard, "uses") > busy_from
        sums = _context_sums(shard, below, layout.is_hot(contexts))[0]
        summary = {
            "tokens": counts.sum(),
            "tally": np.bincount(
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
                minlength=MAX_DISCOUNTED_COUNT + 3,
            ),
            "busy": extend(
                contexts[is_frequent], _assign_word_ids(layout, shard)[is_frequent]
            ),
            "hot": list(zip(sums.index, sums.to_numpy(), strict=True)),
        }
        hot_context_type = pa.struct(
            {"context": pa.int64(), "sums": pa.list_(pa.float64())}
        )
        types = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int64(), hot_context_type))]
        yield pa.RecordBatch.from_pylist(
            [summary], pa.schema(zip(summary, types, strict=True))
        )


def counted_weights(
    discounts: np.ndarray, below: np.ndarray, hot: pd.DataFrame, shard: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the totals and backoff weights that make each context's probabilities sum to 1."""
    sums, context_indices = _global_context_sums(shard, below, hot)
    (context_counts, lower_order_mass), by_count = (
        sums[:, :2].T,
        sums[:, 2 : len(discounts)],
    )
    reserved = by_count @ (1 - discounts[1:-1])
    # If discounting reserves no mass for a context's unseen words, add a pseudocount of 1 for them.
    pseudocount = reserved == 0
    backoff = (
        (reserved + pseudocount)
        / (context_counts + pseudocount)
        / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    )
    return (context_counts + pseudocount).astype(np.int64)[context_indices], backoff[
        context_indices
    ]


def given_weights(
    below: np.ndarray, hot: pd.DataFrame, shard: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a pretrained model's totals and backoff weights. Unknown contexts get a backoff weight of 1."""
    sums, context_indices = _global_context_sums(shard, below, hot)
    n_known, backoff_sum = sums.T
    return (
        unpack_column(shard, "totals"),
        np.divide(
            backoff_sum, n_known, out=np.ones_like(backoff_sum), where=n_known > 0
        )[context_indices],
    )


def _context_sums(
    shard: pa.RecordBatch,
    below: np.ndarray,
    selection: np.ndarray | slice = slice(None),
) -> tuple[pd.DataFrame, np.ndarray]:
    """Aggregate the selected n-grams by context, returning the sums and each n-gram's row index into them.

    During training, the columns are the context count, the lower-order probability mass of its observed words (using
    the discounts in `below`), and its occurrences in n-grams of each discountable count. For a pretrained model, they
    are the number of known n-grams and the sum of their backoff weights.
    """
    context_indices, contexts = pd.factorize(
        unpack_column(shard, "contexts")[selection]
    )
    counts = unpack_column(shard, "counts")[selection]
    if "backoff" in shard.column_names:
        terms = [counts > 0, unpack_column(shard, "backoff")[selection]]
    else:
        lower_probs = discounted_probabilities(
            unpack_column(shard, "lower_counts")[selection],
            unpack_column(shard, "lower_totals")[selection],
            below,
        )
        terms = [
            counts,
            lower_probs,
            *(n * (counts == n) for n in range(1, MAX_DISCOUNTED_COUNT + 1)),
        ]
    return (
        pd.DataFrame(
            np.column_stack([np.bincount(context_indices, values) for values in terms]),
            contexts,
            dtype=float,
        ),
        context_indices,
    )


def _global_context_sums(
    shard: pa.RecordBatch, below: np.ndarray, hot: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return `_context_sums`, replacing the partial sums of hot contexts with their totals across all shards."""
    local_sums, context_indices = _context_sums(shard, below)
    global_sums = hot.reindex(
        index=local_sums.index, columns=local_sums.columns
    ).to_numpy(float)
    return (
        np.where(np.isnan(global_sums), local_sums.to_numpy(), global_sums),
        context_indices,
    )


def _assign_word_ids(layout: PartitionLayout, shard: pa.RecordBatch) -> np.ndarray:
    """Return each n-gram's word ID. IDs follow frequency rank within the shard, so frequent words get small IDs."""
    if layout.order > 1:
        return unpack_column(shard, "words")
    if "numbers" in shard.column_names:
        return np.where(
            pretrained_ids := unpack_column(shard, "numbers"), pretrained_ids, _UNKNOWN
        )
    ranks = np.argsort(np.argsort(-unpack_column(shard, "uses"), kind="stable"))
    return ranks * layout.shards + shard["stop"][0].as_py() + 1


def with_answers(
    layout: PartitionLayout, weigh: WeightFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's request columns with its `RESPONSE_COLUMNS`, plus word IDs for unigrams."""
    for shard in iter_rows(batches):
        counts, (totals, backoff) = unpack_column(shard, "counts"), weigh(shard)
        arrays = {
            "counts": counts,
            "totals": totals,
            "backoff": backoff * (counts == 0),
        }
        if layout.order == 1:
            arrays["numbers"] = _assign_word_ids(layout, shard)
        yield pa.record_batch(
            {name: shard[name] for name in ("stop", *REQUEST_COLUMNS)}
            | pack_columns(arrays)
        )


def ngram_rows(
    layout: PartitionLayout,
    discounts: np.ndarray,
    weigh: WeightFn,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams observed in the training data as `NGRAM_SCHEMA` rows."""
    for shard in iter_rows(batches):
        counts, (totals, backoff) = unpack_column(shard, "counts"), weigh(shard)
        keys = {
            "context": unpack_column(shard, "contexts"),
            "word": unpack_column(shard, "words"),
            "number": _assign_word_ids(layout, shard),
        }
        weights = {
            "probability": discounted_probabilities(counts, totals, discounts),
            "backoff": backoff,
        }
        yield pa.record_batch(
            keys | {"count": counts, "total": totals} | weights
        ).filter(counts > 0)


def given_packets(
    layout: PartitionLayout, sender_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack `NGRAM_SCHEMA` rows with a `sender` column into `PRETRAINED_COLUMNS` packets, about `sender_rows` rows at a time."""
    source_columns = ("context", "word", "count", "count", "number", "total", "backoff")
    buffer = []

    def flush() -> list[pa.RecordBatch]:
        rows = pa.concat_batches(buffer)
        buffer.clear()
        arrays = dict(
            zip(
                ("contexts", "words", *PRETRAINED_COLUMNS),
                (rows[name].to_numpy() for name in source_columns),
                strict=True,
            )
        )
        return layout.packets(rows["sender"][0].as_py(), arrays).to_batches()

    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= sender_rows:
            yield from flush()
    if buffer:
        yield from flush()
