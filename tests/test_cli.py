"""Test the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from vicinage.cli import build_parser, main
from vicinage.plans import evaluation


def test_options_are_parsed_using_job_parameter_types():
    command = "evaluate_regression data --k 7 --test-rows none --fraction 0.1 --quoted"
    options = build_parser().parse_args(command.split())
    assert options.job is evaluation.evaluate_regression
    assert (options.k, options.test_rows, options.fraction) == (7, None, 0.1)
    assert (options.quoted, options.compat, options.output) == (True, False, None)
    assert build_parser().parse_args("cross_validate_k data --ks 3 9".split()).ks == [
        3,
        9,
    ]


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["price_with_model", "data"])
    assert "--model" in capsys.readouterr().err


def test_job_prints_and_saves_output(spark, folders, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("vicinage.cli.build_session", lambda: spark)
    output_path = str(tmp_path / "saved")
    main(
        [
            "isolated_points",
            folders["small_sample"],
            "--top",
            "3",
            "--save",
            output_path,
        ]
    )
    assert "isolation_rank" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["default_k", folders["small_sample"], "--save", output_path])
    assert spark.read.parquet(output_path).count() == 3
