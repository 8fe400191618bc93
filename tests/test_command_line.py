"""The command line runs a period and corrects it."""

from bizregister.__main__ import main


def test_run_and_correct(spark, data_root, scratch_dir, capsys):
    folder = f"{data_root}/sf0.001"
    place = ["--period", "201809", "--output", scratch_dir]
    assert main(["run-period", "--inputs", folder, *place, "--continue-on-missing-paye", "--keep-results"]) == 0
    assert main(["correct-period", *place, "--returns", f"{folder}/paye_returns.parquet"]) == 0
    assert "corrected 0 enterprise cells" in capsys.readouterr().out
