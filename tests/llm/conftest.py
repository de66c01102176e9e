import os
from pathlib import Path

import pytest

from coopscope.llm import tables


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Force the large-table code paths by limiting broadcasts to a few hot keys."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 8 * tables.NARROW_ROW_BYTES)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])
