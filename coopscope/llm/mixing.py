"""Resample sources to target weights by repeating each document a Poisson-distributed number of times.

Rows are processed with built-in Spark functions only. All randomness is derived from hashes, so the output rows
and their order are deterministic across task retries and partitionings.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.llm.columns import unique_column_name
from coopscope.llm.tables import NARROW_ROW_BYTES, ScratchTables, lookup, materialize

# A Poisson sample is within this many standard deviations, plus this fixed margin, of its mean, except with
# probability below 2^-53.
_TAIL_DEVIATIONS, _TAIL_COUNTS = 9, 20
# Copy numbers are generated in chunks of this size, so arrays stay bounded however often a document is repeated.
_RUN = 4096


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    volume: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Resample and shuffle documents so that each `source` has its target share in expectation.

    Shares are proportional to `weights`, and unlisted sources have weight 0. Without weights, shares are proportional
    to source size raised to `exponent`: 0 makes them equal and 1 leaves them unchanged. A document's `size` defaults
    to its character count, and the expected output size is `volume` times the input size.
    Adds repetition_rate, n_copies, copy_no (1-based) and shuffle_key, overwriting any columns of the same name.

    Null is treated as a separate source. A null or empty text has size 0 and is sampled at its source's rate;
    a source with total size 0 is dropped. The size of long texts is not capped. Duplicate rows get the same number
    of copies, and their copies tie on `shuffle_key` and end up adjacent. Empty input gives empty output.
    """
    if not all(0 <= value < math.inf for value in (volume, *(weights or {}).values())):
        raise ValueError("volume and weights must be finite and not negative")
    doc_size = F.greatest(F.length("text") if size is None else size, F.lit(0))
    # Wrap the source in a single-element array to make the join key null-safe.
    source_key = F.array(F.col("source").cast("string")).alias("source")
    with ScratchTables(docs.sparkSession) as scratch:
        sizes = scratch.store(
            docs.groupBy(source_key).agg(
                F.sum(doc_size).alias("size"), F.count("*").alias("uses")
            )
        )
        cdfs = materialize(
            _poisson_cdfs(
                _sampling_rates(sizes.where("size > 0"), weights, exponent, volume)
            )
        )
    max_cdf_length = cdfs.agg(F.max(F.size("cumulative"))).first()[0] or 0

    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    keyed_docs = docs.select(F.struct("*").alias("document"), source_key, sample_hash)
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    sampled_count = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )
    plan_col, chunk_col, copy_col = (
        unique_column_name(docs, name) for name in ("plan", "run", "copy")
    )
    sampling_plan = F.struct(
        "draw", "repetition_rate", sampled_count.alias("n_copies")
    ).alias(plan_col)
    n_copies = F.col(plan_col)["n_copies"]
    output_cols = {
        "repetition_rate": F.col(plan_col)["repetition_rate"],
        "n_copies": n_copies,
        "copy_no": F.col(copy_col),
        "shuffle_key": F.xxhash64(F.col(plan_col)["draw"], copy_col),
    }
    return (
        lookup(keyed_docs, cdfs, "source", NARROW_ROW_BYTES + 8 * max_cdf_length)
        # Spark fails to prune struct fields below two generators, so flatten the document struct first.
        .select("document.*", sampling_plan)
        .withColumn(
            chunk_col,
            F.explode(
                F.when(n_copies > 0, F.sequence(F.lit(1), n_copies, F.lit(_RUN)))
            ),
        )
        .withColumn(
            copy_col,
            F.explode(
                F.sequence(chunk_col, F.least(F.col(chunk_col) + _RUN - 1, n_copies))
            ),
        )
        .withColumns(output_cols)
        .drop(plan_col, chunk_col, copy_col)
        .orderBy("shuffle_key")
    )


def _sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    volume: float,
) -> DataFrame:
    """Compute the expected number of copies per document for each source."""
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        weight_rows = [([source], float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sizes.sparkSession, weight_rows, "source array<string>, weight double"
        )
        weighted = sizes.join(weights_df, "source", "left")
    total_size, total_weight = weighted.agg(
        F.sum("size").cast("double"), F.sum("weight")
    ).first()
    target_size = F.col("weight") * (
        volume * total_size / total_weight if total_weight else 0.0
    )
    return weighted.where(target_size > 0).select(
        "source", "uses", (target_size / F.col("size")).alias("repetition_rate")
    )


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute the Poisson CDF for each source, starting at count `fewest`.

    Each probability is derived from the previous one in log space, because exp(-rate) underflows for large rates.
    """
    rate = F.col("repetition_rate")
    count = F.col("count")
    half_width = _TAIL_DEVIATIONS * F.sqrt(rate) + _TAIL_COUNTS
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.withColumn("fewest", F.greatest(F.floor(rate - half_width), F.lit(0)))
        .withColumn("count", F.explode(F.sequence("fewest", F.ceil(rate + half_width))))
        .withColumn(
            "step", F.when(count > F.col("fewest"), F.log(rate / count)).otherwise(0.0)
        )
        .withColumn("mass", F.exp(F.sum("step").over(cumulative_window)))
        .withColumn(
            "chance",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "uses", "repetition_rate", "fewest")
        .agg(F.sort_array(F.collect_list("chance")).alias("cumulative"))
    )
