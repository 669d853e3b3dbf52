import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.plans.catalogue import discover_jobs


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_rejects_unsupported_job_option(odd_dir):
    with pytest.raises(SystemExit, match="top_items takes no settings"):
        cli.main(["run", "top_items", "--data", odd_dir, "--set", "num_leaves=4"])


def test_missing_input_does_not_create_output_dir(spark, tmp_path):
    with pytest.raises(SystemExit, match="missing input.*retail_calendar.csv"):
        cli.main(
            ["forecast", "--input", str(tmp_path), "--output", str(tmp_path / "run")]
        )
    assert not (tmp_path / "run").exists()
