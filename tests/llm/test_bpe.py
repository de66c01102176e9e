"""Tests for BPE, using the tokenizers library as the reference."""

import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from coopscope.frames import create_local_df
from coopscope.llm import bpe
from coopscope.llm.queries import TOKENIZER_FILE, read_vocabulary, token_digests
from coopscope.sources.folder import MissingInputError
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, make_documents_df


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))


def test_encode_matches_library_and_round_trips(spark, library):
    rng = random.Random(1)
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll say 'tis  done\n\n  we'VE 12345 \u00a0\u2028 \x1f a<|endoftext|> b <|endoftext|><|endoftext|",
        *(
            unit * count
            for unit in ("a", " ", "=", "ab", "0", "\n", "é")
            for count in range(1, 40)
        ),
        *(
            "'s".join(characters[start : start + 4096])
            for start in range(0, len(characters), 4096)
        ),
        *(
            library.decode(rng.choices(range(50_257), k=200)).replace(
                " ", " " * (n % 2)
            )
            for n in range(200)
        ),
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, text, "old") for doc_id, text in enumerate(texts)],
        "token_ids string",
    )
    vocabulary = read_vocabulary()
    actual = sorted(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect(),
        key=lambda row: row.doc_id,
    )
    for text, row in zip(texts, actual, strict=True):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")


def test_decode_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        *(rng.choices(range(300), k=12) for _ in range(200)),
        [50_256, 60_000, 64],
        [],
    ]
    df = create_local_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "place int, token_ids array<int>",
    )
    actual = [
        row.decoded
        for row in bpe.decode(df, read_vocabulary()).orderBy("place").collect()
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(tokenizer_dir / "word_bpe_49k.json")


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        read_vocabulary()


def test_round_trip_handles_nulls_duplicates_and_column_collisions(spark, library):
    def pack_token_ids(text: str | None) -> bytes:
        return b"".join(
            struct.pack("<I", n)
            for n in library.encode(text or "", add_special_tokens=False).ids
        )

    rows = [(None, text, "old", "old", "mine") for text in EDGE_CASE_TEXTS] * 2
    docs = make_documents_df(
        spark, rows, "packed_ids string, decoded string, record string"
    )
    result_df = bpe.encode_and_decode(docs, read_vocabulary())
    assert_same_rows(
        result_df,
        [
            (None, text, pack_token_ids(text), text or "", "mine")
            for text in EDGE_CASE_TEXTS
        ]
        * 2,
    )


def test_handles_empty_input(spark, tokenizer_dir):
    assert (
        bpe.encode_and_decode(make_documents_df(spark, []), read_vocabulary()).collect()
        == []
    )


def test_token_digests_match_library(spark, sample_dir, library):
    expected = []
    for doc_id, text in run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(token_digests(spark, sample_dir).collect()) == expected
