"""Test the command-line interface."""

import pytest

from slopewise import cli, session


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_writes_output_and_result_tables(
    spark, odd_dir, tmp_path, capsys, caplog, monkeypatch
):
    caplog.set_level("INFO", "slopewise")
    monkeypatch.setattr(session, "DEFAULT_SETTINGS", {})
    cli.main(
        [
            "validate_forms",
            "--data-dir",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert "is_valid" in capsys.readouterr().out
    result, output = (
        spark.read.parquet(str(tmp_path / name)) for name in ("validate_forms", "forms")
    )
    assert result.count() == output.count() > 0
    assert f"Quarantined {result.filter('NOT is_valid').count()} rows" in caplog.text
