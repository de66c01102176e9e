"""Five-stage pipeline that converts raw documents to token ids for training. Part of `coopscope.llm`.

Every stage takes (spark, docs, sf_dir), and all but the last return the `documents` schema. Every stage processes
whole texts of any length, drops extra columns regardless of name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.frames import filter_without_pushdown
from coopscope.llm import bpe
from coopscope.llm.language_id import fit_language_identifier
from coopscope.llm.line_templates import drop_template_lines
from coopscope.llm.mixing import mix_sources
from coopscope.llm.near_dedup import drop_near_duplicates
from coopscope.llm.queries import read_documents, read_vocabulary
from coopscope.llm.tables import ScratchTables, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents, drop texts in unknown languages, and fill in missing labels.

    Null texts and texts without letters are also dropped. If no document is labelled, the result is empty.
    Duplicate rows are either all kept or all dropped.
    """
    accepted_df = filter_without_pushdown(
        fit_language_identifier(docs).predict(docs), "NOT rejected"
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result.

    Exact and near-duplicates count once, so their content is preserved for the next stage. Null and empty texts are kept.
    """
    cleaned_df = filter_without_pushdown(
        drop_template_lines(docs), r"size(dropped_lines) = 0 OR text RLIKE r'\S'"
    )
    n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group and one copy of duplicate rows.

    Null texts, texts without words and rows without an id are excluded from grouping.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and shuffle documents so that each source's share is proportional to the square root of its size.

    Copies keep the original id. Documents with a null source are treated as one source. Null and empty texts are
    upsampled like the rest of their source, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids. Null and empty texts yield no tokens, and duplicate rows are preserved."""
    encoded_df = bpe.encode(docs, read_vocabulary())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
