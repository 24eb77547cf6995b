"""The command line lists and runs jobs."""

from __future__ import annotations

import pytest

from pleito.__main__ import jobs, main


def test_run_writes_a_layer(spark, small_dir, tmp_path, capsys):
    out = tmp_path / "spend"
    assert main(["run", "firm_spend", small_dir, "--output", str(out)]) == 0
    from pleito.sources import storage
    assert storage.read_layer(spark, str(out)).count() > 0


def test_a_month_is_closed_from_the_command_line(spark, small_dir, tmp_path, capsys):
    place = ["--root", str(tmp_path), "--database", "fecho_cli"]
    assert main(["run", "monthly_close", small_dir, "--closing", "2024-02-29", *place]) == 0
    assert "2024-02-29" in capsys.readouterr().out
    assert [str(r[0]) for r in spark.table("fecho_cli.carteira_fechada").select("fechamento").distinct().collect()] == ["2024-02-29"]
    with pytest.raises(SystemExit):
        main(["run", "firm_spend", small_dir, "--closing", "2024-02-29"])
