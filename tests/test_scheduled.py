"""Scheduled cleansing over several starts.  All rows are made up for the tests."""

from __future__ import annotations

from vigil.plans.scheduled import cleanse_landed_files, cleansed_run, registered_runs
from vigil.schemas import TRANSACTION_COLUMNS


def land(folder, name, ids, extra=()):
    rows = [f"{i},2023-01-0{1 + i % 9} 10:00:00,{i},{i % 7},{10 + i % 5}.5,100,1,0,0" for i in ids]
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([",".join(TRANSACTION_COLUMNS), *rows, *extra]) + "\n")


def test_each_file_is_taken_once_over_fresh_starts(spark, tmp_path):
    landing, workspace = tmp_path / "landing", str(tmp_path / "work")
    land(landing, "2023-01-01.csv", range(40), ["7,2023-01-08 10:00:00,7,0,12.5,100,1,0,0", "99,,1,1,1.0,1,1,0,0"])
    assert cleanse_landed_files(spark, str(landing), workspace) == 1
    first = sorted(map(tuple, cleansed_run(spark, workspace, 1).collect()))
    land(landing, "2023-01-02.csv", range(40, 60))
    # What a run left that failed before its entry in the register.
    spark.range(5).write.parquet(f"{workspace}/raw/run=2")
    spark.range(5).write.parquet(f"{workspace}/clean/run_id=2")
    for run in (2, 3):
        assert cleanse_landed_files(spark.newSession(), str(landing), workspace) == run
    runs = sorted(map(tuple, registered_runs(spark, workspace).collect()))
    assert runs == [(1, 1, 42, 42, 40, 40, ["2023-01-01.csv"]), (2, 1, 20, 62, 60, 60, ["2023-01-02.csv"]),
                    (3, 0, 0, 62, 60, 60, [])]
    assert sorted(map(tuple, cleansed_run(spark, workspace, 1).collect())) == first


def test_a_schedule_may_start_before_any_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert registered_runs(spark, str(tmp_path / "work")).count() == 0
    assert cleanse_landed_files(spark, str(tmp_path / "landing"), str(tmp_path / "work")) == 1
    assert tuple(registered_runs(spark, str(tmp_path / "work")).first())[:6] == (1, 0, 0, 0, 0, 0)
