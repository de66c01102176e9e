"""Tests for the CLI, settings validation and the session's checkpoint directory."""

from types import SimpleNamespace

import pytest

from coopscope import cli
from coopscope.session import get_checkpoint_dir
from coopscope.settings import Settings
from tests.helpers import read_stored_rows


def test_query_accepts_options_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "regency_page",
            awkward_dir,
            "--set",
            "page=2",
            "--set",
            "limit=3",
            "--out",
            str(tmp_path),
        ]
    )
    assert sorted(row[0] for row in read_stored_rows(tmp_path, "regency_page")) == [
        4,
        5,
        6,
    ]
    assert "list_position" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "served_regencies"), (["--set", "colour=red"], "colour")],
)
def test_invalid_invocation_exits_with_error_message(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["regency_page", str(tmp_path), *options])
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("text", "message"),
    [("k = 3", "unknown"), ("starts = 0", "at least 1"), ("max_k = 1", "below")],
)
def test_invalid_settings_are_rejected(text, message):
    with pytest.raises(ValueError, match=message):
        Settings.from_toml(text)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
