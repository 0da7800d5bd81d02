import inspect

import pandas as pd
import pytest

from creditloom import cli
from creditloom.catalog import JOBS


def test_job_runs_with_parameters_and_writes_output(spark, tiny_dir, tmp_path, capsys):
    cli.main(["sample_applicants", tiny_dir, "--out", str(tmp_path), "--set", "n=7"])
    assert "name_contract_type" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "results/sample_applicants")) == 7


def test_settings_override_preserves_unspecified_fields():
    overrides = ['settings={"max_rounds": 9}', 'exclude=["code_gender"]']
    arguments = cli.parse_job_arguments(
        JOBS["train_boosted_weighted"], overrides, "out"
    )
    assert (arguments["settings"].max_rounds, arguments["settings"].max_depth) == (9, 6)
    assert (arguments["exclude"], arguments["out_dir"]) == (["code_gender"], "out")


def test_unknown_parameter_error_lists_valid_parameters(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sample_applicants", "anywhere", "--set", "size=7"])
    assert "it takes: n, seed" in capsys.readouterr().err


def test_all_jobs_appear_in_help_and_require_only_session_and_data_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in JOBS.items():
        assert name in help_text
        inspect.signature(job).bind("session", "folder")
