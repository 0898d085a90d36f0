"""The scheduled fraud chain and the command-line runner."""

from __future__ import annotations

import random

import pytest

from vigil.__main__ import main

HEADER = ("tranaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,"
          "tx_time_days,tx_fraud,tx_fraud_scenario\n")


def test_cli_rejects_unknown_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["nowhere.job", "/tmp"])
    with pytest.raises(SystemExit):
        main(["transactions.no_such_job", "/tmp"])


def test_cli_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "dups")
    main(["transactions.duplicate_row_count", small_dir, "--output", out])
    row = spark.read.parquet(out).first()
    assert row["rows"] - row["distinct_rows"] == row["duplicates"]
