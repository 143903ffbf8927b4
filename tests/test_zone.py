"""Rewriting raw-zone partitions: compaction, erasure and what readers see meanwhile."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakebatch.plans import compaction, erasure, repair
from lakebatch.plans import ingest as ing
from lakebatch.sinks import zone
from tests.landing_fixture import FILES, event, write_landing

DAYS = ["2023-12-31", "2024-02-28", "2024-02-29"]


@pytest.fixture()
def raw(spark, tmp):
    # made-up lines: one actor fills a day alone, another is only in a cut-off line
    files = {
        **FILES,
        "2024-02-29-2.json.gz": [event(20, "PushEvent", "2024-03-01T10:00:00Z", actor=7), event(21, "PushEvent", "2024-02-29T10:00:00Z", actor=7)],
        "2024-02-29-3.json.gz": ['{"id":"22","type":"PushEvent","actor":{"id":7,"lo', '{"id":"23","actor":{"id":null},"x":{"actor":{"id":7}}', '{"actor":{"id":77'],
    }
    cfg = ing.IngestConfig(src_dir=write_landing(os.path.join(tmp, "landing"), files), tgt_dir=os.path.join(tmp, "raw"))
    for day in DAYS:
        ing.ingest(spark, cfg, [day])
    return cfg.tgt_dir


def _rows(df):
    return sorted(df.select("id", "_corrupt_record", "year", "month", "dayofmonth").collect(), key=repr)


def _files(raw):
    return {os.path.relpath(f, raw) for f in glob.glob(f"{raw}/year=*/**/part-*.parquet", recursive=True)}


def test_erasure_removes_listed_actors_only(spark, raw):
    before, files = _rows(spark.read.parquet(raw)), _files(raw)
    ids = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "actor_id long")
    report = {(r.year, r.month, r.dayofmonth): tuple(r[3:]) for r in erasure.erase_actors(spark, raw, ids).collect()}
    assert report[(2024, 3, 1)] == (1, 1, 0) and report[(2024, 2, 29)] == (3, 1, 2)
    assert report[(None, None, None)][1] == 1 and report[(2023, 12, 31)][1] == 0
    left = _rows(spark.read.parquet(raw))
    gone = [r for r in before if r.id in ("20", "21") or '"id":"22"' in (r._corrupt_record or "")]
    assert len(gone) == 3 and left == [r for r in before if r not in gone]
    # no file still holds an erased row; untouched partitions keep their files
    for f in _files(raw):
        assert spark.read.parquet(os.path.join(raw, f)).where("actor.id = 7").count() == 0
    kept = {f for f in files if "dayofmonth=28" in f or "year=2023" in f}
    assert kept and kept <= _files(raw)


def test_second_erasure_changes_nothing(spark, raw):
    ids = spark.createDataFrame([(7,)], "actor_id long")
    erasure.erase_actors(spark, raw, ids)
    files = _files(raw)
    again = erasure.erase_actors(spark, raw, ids)
    assert again.agg(F.sum("rows_erased")).first()[0] == 0 and _files(raw) == files


def test_readers_see_old_or_new_rows_during_a_rewrite(spark, raw, monkeypatch):
    old = _rows(zone.read_zone(spark, raw))
    seen, write_log, install = [], zone._write_log, zone._install

    def log_later(s, path, row):
        seen.append(_rows(zone.read_zone(spark, raw)))
        write_log(s, path, row)

    monkeypatch.setattr(zone, "_write_log", log_later)
    monkeypatch.setattr(zone, "_install", lambda *a: seen.append(_rows(zone.read_zone(spark, raw))) or install(*a))
    erasure.erase_actors(spark, raw, spark.createDataFrame([(7,)], "actor_id long"))
    new = _rows(zone.read_zone(spark, raw))
    assert len(new) == len(old) - 3 and seen == [old, new, new]


def test_a_rewrite_cut_off_after_the_switch_is_finished_later(spark, raw, monkeypatch):
    def fail(*_):
        raise OSError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(zone, "_install", fail)
        with pytest.raises(OSError):
            erasure.erase_actors(spark, raw, spark.createDataFrame([(7,)], "actor_id long"))
    new = _rows(zone.read_zone(spark, raw))
    assert len(_rows(spark.read.parquet(raw))) == len(new) + 3
    compaction.compact(spark, raw)
    assert _rows(spark.read.parquet(raw)) == new == _rows(zone.read_zone(spark, raw))


def test_repair_restores_lines_loaded_too_often_or_never(spark, raw, tmp):
    cfg = ing.IngestConfig(src_dir=os.path.join(tmp, "landing"), tgt_dir=os.path.join(tmp, "other"))
    ing.ingest(spark, cfg, ["2024-02-28"])
    ing.ingest(spark, cfg, ["2024-02-28", "2023-12-31"])
    files = _files(cfg.tgt_dir)
    report = {(r.year, r.month, r.dayofmonth): tuple(r[3:]) for r in repair.repair_raw_zone(spark, cfg, DAYS).collect()}
    assert report[(2023, 12, 31)] == (1, 0, 0, 1) and report[(2024, 3, 1)] == (0, 0, 1, 1) and report[(2024, 2, 27)] == (2, 1, 0, 1)
    assert _rows(spark.read.parquet(cfg.tgt_dir)) == _rows(spark.read.parquet(raw))
    assert {f for f in files if "year=2023" in f} <= _files(cfg.tgt_dir)
    files = _files(cfg.tgt_dir)
    again = repair.repair_raw_zone(spark, cfg, DAYS)
    assert again.agg(F.sum("rows_removed") + F.sum("rows_added")).first()[0] == 0 and _files(cfg.tgt_dir) == files


def test_a_wrong_count_leaves_the_zone_unchanged(spark, raw):
    files, folder = _files(raw), "/year=2024/month=2/dayofmonth=28"
    with pytest.raises(RuntimeError, match="unchanged"):
        zone.replace_partitions(spark, raw, zone.read_partitions(spark, raw, [folder]).limit(1), [folder], 99)
    assert _files(raw) == files and zone.read_zone(spark, raw).count() == spark.read.parquet(raw).count()


def test_a_rewrite_leaves_as_many_files_as_its_copy(spark, tmp):
    raw = os.path.join(tmp, "raw")
    rows = spark.range(80).selectExpr("id", "2024 AS year", "2 AS month", "28 AS dayofmonth")
    rows.coalesce(1).write.partitionBy("year", "month", "dayofmonth").parquet(raw)
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 40))  # a task for each file, as for large ones
    try:
        zone.replace_partitions(spark, raw, rows.repartition(8), ["/year=2024/month=2/dayofmonth=28"], 80)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert len(_files(raw)) == 8 and spark.read.parquet(raw).distinct().count() == 80
