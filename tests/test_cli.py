"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from regiomart import jobs
from regiomart.__main__ import main
from regiomart.schemas import TABLE_NAMES
from regiomart.upkeep import clean_tables_build, read_clean_tables


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"state_diagnostics", "dashboard_mart_build", "streaming_state_revenue", "trade_balance", "clean_tables_build"} <= set(listed)


def test_runs_a_job_into_a_new_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "balance")
    assert main(["trade_balance", os.path.join(data_root, "sf0.001"), "--state", "SP", "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.balance == row.sold - row.bought


def test_runs_from_own_names_clean_tables_and_the_stored_fact(spark, data_root, tmp_path):
    folder, own, root = os.path.join(data_root, "odd"), str(tmp_path / "own"), str(tmp_path / "work")
    os.makedirs(own)
    for name in TABLE_NAMES:
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(own, f"my_{name}.parquet"))
    names = ["--names", *[f"{n}=my_{n}.parquet" for n in TABLE_NAMES]]
    jobs.national_fact_build(spark, folder, root=root).count()
    clean_tables_build(spark, folder, root=root).count()

    def result(out, *args):
        assert main(["trade_balance", *args, "--out", str(tmp_path / out)]) == 0
        return tuple(spark.read.parquet(str(tmp_path / out)).first())

    want = tuple(jobs.trade_balance(spark, folder).first())
    assert result("named", own, *names) == want == result("fact", root, "--stored", "fact")
    clean = result("clean", root, "--stored", "clean")
    assert clean == tuple(jobs.trade_balance(spark, read_clean_tables(spark, root)).first()) and clean != want
    with pytest.raises(FileNotFoundError):
        main(["trade_balance", own, "--stored", "fact"])
    with pytest.raises(TypeError):
        jobs.gross_revenue(spark, jobs.national_fact(spark, folder))
