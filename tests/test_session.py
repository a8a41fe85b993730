"""Work tables: what stays after a job, and what goes."""

import threading
from pathlib import Path

import pytest

from accesslens import session
from accesslens.plans import jobs


def work_folders(spark):
    root = session.checkpoint_root(spark).removeprefix("file:")
    return {path.name for path in Path(f"{root}/accesslens").glob("*")}


def write(spark, name, keep=False):
    path = session.new_work_dir(spark, name, keep)
    spark.range(3).write.parquet(path)
    return path


def test_scratch_tables_go_and_results_stay(spark):
    before = work_folders(spark)
    outside = write(spark, "outside")
    with session.scratch_tables(spark):
        write(spark, "scratch")
        kept = write(spark, "kept", keep=True)
        with session.scratch_tables(spark):
            write(spark, "inner")
        session.new_work_dir(spark, "never-written")
        other = threading.Thread(target=write, args=(spark, "thread"))
        other.start()
        other.join()
    left = {name.split("-")[0] for name in work_folders(spark) - before}
    assert left == {"outside", "kept", "thread"}
    assert spark.read.parquet(outside).count() == spark.read.parquet(kept).count() == 3


def test_scratch_tables_go_after_a_failure(spark):
    before = work_folders(spark)
    with pytest.raises(ValueError, match="stop"), session.scratch_tables(spark):
        write(spark, "scratch")
        raise ValueError("stop")
    assert work_folders(spark) == before


def test_reports_leave_no_parsed_log_behind(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    # made-up log lines, one deliberately broken
    (tmp_path / "logs/a.log").write_text('{"event":"startup","nu":1}\n{"event":"startup"}\nbroken\n')
    before = work_folders(spark)
    totals = jobs.new_user_report(spark, jobs.LogInput(str(tmp_path / "logs")), f"{tmp_path}/out", f"{tmp_path}/bad")
    assert {tuple(row) for row in totals.collect()} == {(0, 1), (1, 1)}
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1
    assert work_folders(spark) == before
