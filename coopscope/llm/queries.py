"""Queries that apply the corpus operators to a data folder's tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.llm import bpe
from coopscope.llm.columns import split_words
from coopscope.llm.exact_dedup import LOCATOR_COLUMNS, ExactDeduplicator
from coopscope.llm.fingerprints import compare_texts
from coopscope.llm.katz import score_documents
from coopscope.llm.language_id import fit_language_identifier
from coopscope.llm.line_templates import drop_template_lines
from coopscope.llm.minhash import MinHash
from coopscope.llm.mixing import mix_sources
from coopscope.llm.near_dedup import group_near_duplicates
from coopscope.llm.neighbours import with_next_text
from coopscope.llm.periodic_runs import collapse_runs
from coopscope.llm.prefix_trie import build_prefix_trie
from coopscope.llm.substring_dedup import remove_repeated_spans
from coopscope.llm.top_k import quantize, top_inner_products
from coopscope.llm.url_filter import ALLOW, BLOCK, classify_urls
from coopscope.sources.folder import Folder, MissingInputError, choose_scan_partitions

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder using its stored schema."""
    return spark.read.parquet(Folder(spark, data_dir).path(f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table. A few modest-sized files are repartitioned across all cores; large tables are not shuffled."""
    docs = read_table(spark, data_dir, "documents")
    num_partitions = choose_scan_partitions(docs)
    return docs.repartition(num_partitions, "doc_id") if num_partitions else docs


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"name the folder of {TOKENIZER_FILE} as tokenizer_dir or in TOKENIZER_DIR"
        )
    return bpe.load_vocabulary(Path(folder) / TOKENIZER_FILE)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by its longest matching rule, falling back to character models of the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the corpus from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id(5) == 0)
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return identifier.predict(docs.select("doc_id", "held_out", "text")).drop("text")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were removed."""
    return drop_template_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document, returning word counts and a digest of the remainder."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words=50
    )
    return deduplicated.withColumn("kept", split_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its BPE token IDs and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on five-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), MinHash(threshold=0.85)
    ).drop("text_hash")


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a Katz bigram model trained on six sevenths of the corpus.

    If `model_dir` is given, the model is persisted there.
    """
    held_out = _fold_id(7) == 2
    scores = score_documents(
        read_documents(spark, data_dir), ~held_out, model_dir=model_dir
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def neighbour_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv fingerprint and its similarity to that of the next document by ID."""
    paired = with_next_text(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "next_text", "next"
    )
    return compare_texts(paired, "next").drop("next_fingerprint")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, with components quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation prefix and the number of words that prefix sharing would save."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def exact_copy_groups(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group. With a `state_dir`, only new files are read."""
    deduplicator = ExactDeduplicator(
        spark, Folder(spark, data_dir).path("documents.parquet"), state_dir
    )
    deduplicator.update()
    return (
        deduplicator.verdicts()
        .drop(*LOCATOR_COLUMNS)
        .withColumnRenamed("digest", "text_sha256")
    )


def repetition_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's runs of repeated words and collapse each run to a single period."""
    return collapse_runs(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )
