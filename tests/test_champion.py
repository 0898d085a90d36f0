"""Stored model versions and their champion.  All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from vigil.plans.champion import  promote_champion
from vigil.schemas import CUSTOMER_SCHEMA


def customers(spark, n, flip=False):
    rng, rows = random.Random(n), []
    for i in range(n):
        age = float(rng.randint(20, 70))
        rows.append((i, "Name", rng.randint(400, 800), rng.choice(["A", "B"]), rng.choice(["F", "M"]), age, rng.randint(0, 10),
                     100.0, 1, 1.0, 0.0, 5.0, int((age > 45) != flip)))
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_report_of_both_versions(spark, tmp_path):
    rows = promote_champion(customers(spark, 200), str(tmp_path / "registry"), rounds=2, depth=2).orderBy("version").collect()
    assert [(r.version, r.n_train, r.n_test) for r in rows] == [(1, 67, 66), (2, 134, 66)]
    assert [r.is_champion for r in rows] == [rows[1].accuracy <= rows[0].accuracy, rows[1].accuracy > rows[0].accuracy]
