"""The scheduled load: complete days once, also after a lost run."""

import datetime as dt
import os

import pytest

from lakebatch import cli
from lakebatch.plans import schedule
from lakebatch.plans.ingest import IngestConfig
from tests.landing_fixture import event, write_landing

COMPLETE, OTHER, SHORT = (dt.date(2024, 2, d) for d in (27, 28, 29))


def _day(day, hours, first):
    # made-up lines; each file ends with a cut-off one
    return {
        f"{day}-{h}.json.gz": [event(first + h, "PushEvent", f"{day}T{h:02}:10:00Z", size=h), '{"id":"' + str(h)] for h in range(hours)
    }


@pytest.fixture()
def land(tmp):
    files = {**_day(COMPLETE, 24, 0), **_day(SHORT, 3, 50)}
    files["2024-02-27-5.json.gz"].append(event(49, "WatchEvent", "2024-02-26T23:00:00Z"))
    return write_landing(os.path.join(tmp, "landing"), files)


def _paths(tmp):
    return IngestConfig(src_dir=os.path.join(tmp, "landing"), tgt_dir=os.path.join(tmp, "raw"), day_column="day"), os.path.join(tmp, "q"), os.path.join(tmp, "log")


def _run(spark, paths):
    with pytest.raises(schedule.DaysNotReady) as failure:
        schedule.scheduled_load(spark, *paths)
    assert failure.value.days == [SHORT]


def _report(spark, paths):
    listing = schedule.file_listing(spark, paths[0].src_dir).withColumnRenamed("file_name", "object_key")
    return {r.day: tuple(r[1:]) for r in schedule.load_report(spark, *paths, listing).collect()}


def test_complete_days_load_once_and_others_fail_the_run(spark, land, tmp):
    paths = _paths(tmp)
    for _ in range(2):
        _run(spark, paths)
        assert _report(spark, paths) == {COMPLETE: (24, "loaded", 49, 25, 24), SHORT: (3, "not_ready", 6, 0, 0)}
    write_landing(land, _day(OTHER, 24, 100))
    _run(spark, paths)
    assert _report(spark, paths)[OTHER] == (24, "loaded", 48, 24, 24)
    raw = spark.read.parquet(paths[0].tgt_dir)
    assert raw.select("id").distinct().count() == raw.count() == 49 and "day" in raw.columns


@pytest.mark.parametrize("lost", ["before writing", "between the writes", "before the log"])
def test_a_lost_run_leaves_no_line_twice_or_out(spark, land, tmp, monkeypatch, lost):
    paths = _paths(tmp)
    write_log = schedule._write_log

    def log(s, folder, rows):
        if rows[0][1] == "loaded":
            raise OSError("lost")
        write_log(s, folder, rows)

    def fail(*_, **__):
        raise OSError("lost")

    with monkeypatch.context() as patch:
        if lost == "before the log":
            patch.setattr(schedule, "_write_log", log)
        else:
            patch.setattr(schedule, "_load" if lost == "before writing" else "write_partitioned", fail)
        with pytest.raises(OSError):
            schedule.scheduled_load(spark, *paths)
    _run(spark, paths)
    assert _report(spark, paths)[COMPLETE] == (24, "loaded", 49, 25, 24)


def test_command_line_loads_and_reports_failure(spark, land, tmp, capsys):
    args = ["--src", land, "--tgt", os.path.join(tmp, "raw"), "--quarantine", os.path.join(tmp, "q"), "--log", os.path.join(tmp, "log")]
    assert cli.main(["--env", "DEV", "scheduled-load", *args, "--day-column", "d"]) == 1
    out = capsys.readouterr()
    assert "2024-02-29" in out.err and "loaded" in out.out
    assert spark.read.parquet(os.path.join(tmp, "raw")).where("d = 27").count() == 24
