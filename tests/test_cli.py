"""The command-line entry point runs the scheduled jobs and fails loudly on an incomplete run."""

from __future__ import annotations

import pytest

from tradeyard.__main__ import main
from tradeyard.sources import curated as sink
from tradeyard.sources.workspace import new_location


def _args(job, tables, loc, *extra):
    return [job, "--tables", tables, "--raw", f"{loc}/raw", "--curated", f"{loc}/cur",
            "--set-aside", f"{loc}/aside", *extra]


def test_refresh_and_daily(spark, sf01_dir, capsys):
    loc = new_location(spark, "cli")
    assert main(_args("refresh", sf01_dir, loc, "--run", "r20270109-0240", "--month", "202612")) == 0
    assert "published" in capsys.readouterr().out
    rows = sink.read_curated(spark, f"{loc}/cur").count()
    assert main(_args("daily", sf01_dir, loc, "--run", "r20270109-0240", "--at", "2027-01-09T02:40:00Z")) == 0
    assert sink.read_curated(spark, f"{loc}/cur").count() == rows > 0


def test_daily_with_incomplete_run_fails(spark, sf01_dir):
    from tradeyard.plans.refresh import IncompleteFetchError

    loc = new_location(spark, "cli")
    with pytest.raises(IncompleteFetchError):
        main(_args("daily", sf01_dir, loc, "--run", "r20270105-0020", "--at", "2027-01-05T00:20:00Z"))
