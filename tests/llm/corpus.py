"""Small test corpora. All texts, words and addresses in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from coopscope.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünï\u00a0çödé \U0001f600\x00\x1c x",
    "x" * 70_000,
    "again " * 3_000,
]


def random_text(
    seed: int,
    n_words: int,
    vocab_size: int = 5_000,
    syllables: str = "ka lo mi ne su ta ri ven dor",
) -> str:
    """Generate random words without digits. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def make_word(word_id: int) -> str:
        return (
            make_word(word_id // len(syllable_list))
            if word_id >= len(syllable_list)
            else ""
        ) + syllable_list[word_id % len(syllable_list)]

    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = random_text(seed + index, 1, 10**6, "za zo zu zi")
    return " ".join(words)


def make_near_duplicates(seed: int, count: int, n_edits: int) -> list[str]:
    """Generate copies of a ten-paragraph article, each with a unique date line and `n_edits` random word edits."""
    rng, copies = random.Random(seed), []
    article = [random_text(1_000 + 10 * seed + n, 40).split() for n in range(10)]
    for copy_no in range(count):
        paragraphs = list(map(list, article))
        for words in rng.choices(paragraphs, k=n_edits):
            index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[index : index + n_deleted] = random_text(
                rng.randrange(10**6), n_inserted, 10**6, "za zo zu zi"
            ).split()
        copies.append(
            "\n".join([f"Fetched on day {copy_no}", *map(" ".join, paragraphs)])
        )
    return copies


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with `doc_id`, `text` and any extra columns."""
    return create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).repartition(3)


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
