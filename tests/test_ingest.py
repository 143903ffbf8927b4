import datetime as dt
import decimal
import os

import pytest

from lakebatch.plans import compaction
from lakebatch.plans import ingest as ing
from lakebatch.sources import landing
from lakebatch.streaming.ingest import ingest_incremental
from tests.landing_fixture import FILES, event, n_lines, write_landing


@pytest.fixture()
def land(tmp):
    return write_landing(os.path.join(tmp, "landing"))


def _counts(spark, raw):
    return {(r.year, r.month, r.dayofmonth): r["count"] for r in ing.count_by_partition(spark.read.parquet(raw)).collect()}


def test_day_prefix_selects_only_that_day(spark, land):
    df = landing.from_files(spark, land, landing.prefix_glob("2024-02-28"))
    assert df.count() == n_lines(prefix="2024-02-28-")
    month = landing.line_counts(spark, landing.paths_for(land, ["2024-02"]))
    assert sorted(r.file_name for r in month.collect()) == sorted(k for k in FILES if k.startswith("2024-02-"))


def test_prefix_matching_nothing_is_an_error(spark, land):
    with pytest.raises(Exception):
        landing.from_files(spark, land, landing.prefix_glob("2030-01-01")).count()


def test_ingest_keeps_every_line_and_partitions_by_written_date(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    written = ing.ingest(spark, cfg, ["2024-02-28"])
    assert written == n_lines(prefix="2024-02-28-")
    counts = _counts(spark, cfg.tgt_dir)
    # 01:00-05:00 is 06:00 UTC, still the 28th as written; the stray event of the 27th keeps its day.
    assert counts[(2024, 2, 28)] == 2
    assert counts[(2024, 2, 27)] == 1
    assert counts[(None, None, None)] == 3  # bad line and two null times
    raw = spark.read.parquet(cfg.tgt_dir)
    assert dict(raw.dtypes)["year"] == "int"


def test_append_doubles_and_reload_does_not(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    days = ["2024-02-28", "2024-02-29"]
    ing.ingest(spark, cfg, days)
    once = _counts(spark, cfg.tgt_dir)
    ing.ingest(spark, cfg, ["2024-02-29"])
    twice = _counts(spark, cfg.tgt_dir)
    assert twice[(2024, 2, 29)] == 2 * once[(2024, 2, 29)]
    ing.reload_days(spark, cfg, ["2024-02-29"], available=days)
    ing.reload_days(spark, cfg, ["2024-02-29"], available=days)
    again = _counts(spark, cfg.tgt_dir)
    assert again[(2024, 2, 29)] == once[(2024, 2, 29)]
    # the event of the 28th found in the 29th's file survives a reload of either day
    ing.reload_days(spark, cfg, ["2024-02-28"], available=days)
    assert _counts(spark, cfg.tgt_dir)[(2024, 2, 28)] == once[(2024, 2, 28)]


def _listing(spark, keys, empty=()):
    return spark.createDataFrame([(k, 0 if k in empty else 100) for k in keys], "object_key string, size_bytes bigint")


@pytest.mark.parametrize("n, ready", [(0, False), (23, False), (24, True), (25, False)])
def test_readiness_needs_exactly_24_objects(spark, n, ready):
    keys = [f"2024-02-28-{h % 24}{'-r1' if h >= 24 else ''}.json.gz" for h in range(n)]
    row = ing.readiness(_listing(spark, keys + ["2024-02-280-1.json.gz", "x-2024-02-28-1.json.gz"]), ["2024-02-28"]).first()
    assert row.n_objects == n and row.ready_to_process is ready
    assert row.n_hours == min(n, 24)


def test_gate_failure_writes_nothing(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    keys = [f"2024-02-28-{h}.json.gz" for h in range(23)]
    with pytest.raises(ing.DayNotReady) as failure:
        ing.ingest_gated(spark, cfg, "2024-02-28", _listing(spark, keys))
    assert failure.value.report["rows_written"] == 0
    assert not os.path.exists(cfg.tgt_dir)
    report = ing.ingest_gated(spark, cfg, "2024-02-28", _listing(spark, keys + ["2024-02-28-23.json.gz"]))
    assert report["rows_written"] == n_lines(prefix="2024-02-28-")


def test_empty_object_counts_as_landed_but_not_usable(spark):
    keys = [f"2024-02-28-{h}.json.gz" for h in range(24)]
    listing = _listing(spark, keys, empty={"2024-02-28-5.json.gz"})
    row = ing.readiness(listing, ["2024-02-28"]).first()
    assert row.ready_to_process and row.n_empty == 1
    gaps = ing.missing_hours(listing, ["2024-02-28"]).first()
    assert gaps.missing_hours == [5] and gaps.repeated_hours == []


def test_reconcile_flags_a_doubled_day_and_counts_null_dates(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    days = ["2023-12-31", "2024-02-28", "2024-02-29"]
    ing.ingest(spark, cfg, days)
    ing.ingest(spark, cfg, ["2024-02-29"])
    lines = landing.read_landing(spark, land, f"created_at string, {landing.CORRUPT_COLUMN} string")
    rows = {r.day: r for r in ing.reconcile(lines, spark.read.parquet(cfg.tgt_dir)).collect()}
    assert rows[None].matches and rows[None].src_rows == 3
    assert not rows[dt.date(2024, 2, 29)].matches
    assert rows[dt.date(2023, 12, 31)].matches


def test_quarantine_splits_bad_lines(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    q = os.path.join(tmp, "quarantine")
    good, bad = ing.ingest_with_quarantine(spark, cfg, ["2024-02-28"], q)
    assert bad == 1 and good + bad == n_lines(prefix="2024-02-28-")
    row = spark.read.json(q).first()
    assert row.file_name == "2024-02-28-0.json.gz" and row.bad_line.startswith('{"id":"3"')
    assert "_corrupt_record" not in spark.read.parquet(cfg.tgt_dir).columns


def test_inventory_lists_files_with_lines(spark, land):
    inv = {r.file_name: r for r in landing.landing_inventory(spark, land).collect()}
    assert inv["2024-02-29-1-r1.json.gz"].hour == 1 and inv["2024-02-29-1-r1.json.gz"].n_lines == 1
    assert inv["2024-02-28-0.json.gz"].n_lines == 3 and inv["2024-02-28-0.json.gz"].bytes > 0


def test_partition_inventory_caps_files(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"), max_files=2)
    ing.ingest(spark, cfg, ["2023-12-31", "2024-02-28", "2024-02-29"])
    inv = ing.partition_inventory(spark.read.parquet(cfg.tgt_dir)).collect()
    assert all(1 <= r.n_files <= 2 for r in inv)
    assert sum(r.n_rows for r in inv) == n_lines()


def test_compaction_keeps_rows_and_reduces_files(spark, land, tmp):
    raw = os.path.join(tmp, "raw")
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=raw)
    for name in FILES:
        df = ing.with_calendar(spark.read.json(os.path.join(land, name)))
        df.write.mode("append").partitionBy("year", "month", "dayofmonth").parquet(raw)
    before = spark.read.parquet(raw).groupBy("year", "month", "dayofmonth").count().collect()
    report = {(r.year, r.month, r.dayofmonth): r for r in compaction.compact(spark, raw).collect()}
    after = spark.read.parquet(raw).groupBy("year", "month", "dayofmonth").count().collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)
    assert all(r.files_after <= 2 for r in report.values())
    assert any(r.files_before > r.files_after for r in report.values())
    assert cfg.tgt_dir == raw


def test_schema_merge_reports_fields_per_day(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    schemas = ing.load_days_separately(spark, cfg, ["2024-02-28", "2024-02-29"])
    report = {r.path: r for r in ing.merged_schema_report(spark, cfg.tgt_dir, schemas).collect()}
    assert report["payload.forkee_id"].n_days == 1
    assert report["id"].n_days == 2 and report["year"].n_days == 2
    assert report["payload.size"].type == "bigint"


def test_describe_schema_rows(spark, land):
    rows = {r.path: r for r in landing.describe_schema(spark, land).collect()}
    assert rows["repo"].type == "struct" and rows["repo.id"].type == "bigint"
    assert rows["_corrupt_record"].type == "string"
    assert all(r.nullable for r in rows.values())


def test_with_calendar_ignores_offsets_and_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05T23:30:00-05:00",), ("2024-02-30T10:00:00Z",), ("unknown",), (None,)], "created_at string")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [(r.year, r.month, r.dayofmonth) for r in ing.with_calendar(df).collect()]
        assert got == [(2024, 3, 5), (None, None, None), (None, None, None), (None, None, None)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "day" in ing.with_calendar(df, day_column="day").columns


def test_reload_without_a_day_list_skips_days_without_files(spark, land, tmp):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    ing.ingest(spark, cfg, ["2023-12-31", "2024-02-28", "2024-02-29"])
    once = _counts(spark, cfg.tgt_dir)
    ing.reload_days(spark, cfg, ["2023-12-31"])
    assert _counts(spark, cfg.tgt_dir) == once


def test_undeclared_fields_are_kept(spark, tmp):
    # made-up lines with fields that the declared schema lacks
    line = {**event(1, "PushEvent", "2024-02-28T00:10:00Z", size=2, labels=["a"]), "reactions": {"heart": 3}}
    plain = event(2, "PushEvent", "2024-02-28T00:11:00Z", size=1)
    land = write_landing(os.path.join(tmp, "landing"), {"2024-02-28-0.json.gz": [line, plain]})
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    ing.ingest(spark, cfg, ["2024-02-28"])
    rows = {r.id: r for r in spark.read.parquet(cfg.tgt_dir).collect()}
    assert rows["1"].reactions.toPython() == {"heart": 3} and rows["1"].payload.labels.toPython() == ["a"] and rows["1"].payload.size == 2
    assert rows["2"].reactions is None

    stream = os.path.join(tmp, "stream")
    ingest_incremental(spark, land, stream, os.path.join(tmp, "c")).awaitTermination()
    rows = {r.id: r for r in spark.read.parquet(stream).collect()}
    assert sorted(map(tuple, rows["1"].undeclared)) == [("payload.labels", '["a"]'), ("reactions", '{"heart":3}')]
    assert rows["2"].undeclared == [] and rows["2"].payload.size == 1


def test_incremental_ingest_loads_each_file_once(spark, tmp):
    land, raw, chk = (os.path.join(tmp, n) for n in ("landing", "raw", "c"))
    names = sorted(FILES)
    for part in (names[:2], names[2:], ["2024-02-28-2.json.gz"]):
        write_landing(land, {n: FILES.get(n, []) for n in part})
        ingest_incremental(spark, land, raw, chk, max_files=1).awaitTermination()
    counts = _counts(spark, raw)
    assert sum(counts.values()) == n_lines() and counts[(2024, 2, 29)] == 2


def test_reload_keeps_events_that_landed_much_later(spark, tmp):
    files = {"2024-02-28-0.json.gz": [event(1, "PushEvent", "2024-02-28T00:10:00Z")],
             "2024-03-09-0.json.gz": [event(2, "PushEvent", "2024-02-28T00:20:00Z")]}
    land = write_landing(os.path.join(tmp, "landing"), files)
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    ing.ingest(spark, cfg, ["2024-02-28", "2024-03-09"])
    ing.reload_days(spark, cfg, ["2024-02-28"])
    assert _counts(spark, cfg.tgt_dir) == {(2024, 2, 28): 2}


def test_reload_with_an_index_opens_only_the_files_of_a_day(spark, land, tmp, monkeypatch):
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"), date_index=os.path.join(tmp, "dates"))
    ing.ingest(spark, cfg, ["2023-12-31", "2024-02-28", "2024-02-29"])
    once = _counts(spark, cfg.tgt_dir)
    opened, read_paths = [], ing.read_paths
    monkeypatch.setattr(ing, "read_paths", lambda s, c, paths: opened.append([os.path.basename(p) for p in paths]) or read_paths(s, c, paths))
    for day in ("2024-02-28", "2023-12-31", "2022-01-01"):
        ing.reload_days(spark, cfg, [day])
    assert opened == [["2024-02-28-0.json.gz", "2024-02-28-1.json.gz", "2024-02-29-0.json.gz"], ["2023-12-31-23.json.gz"]]
    assert _counts(spark, cfg.tgt_dir) == once
    # a file that lands later is found, and one that is replaced is read anew
    write_landing(land, {"2024-03-09-0.json.gz": [event(20, "PushEvent", "2023-12-31T00:20:00Z")],
                         "2024-02-29-0.json.gz": [event(21, "PushEvent", "2023-12-31T00:21:00Z")]})
    os.utime(os.path.join(land, "2024-02-29-0.json.gz"), (1_900_000_000,) * 2)
    ing.reload_days(spark, cfg, ["2023-12-31"])
    assert opened[-1] == ["2023-12-31-23.json.gz", "2024-02-29-0.json.gz", "2024-03-09-0.json.gz"]
    assert _counts(spark, cfg.tgt_dir) == {**once, (2023, 12, 31): 3}


def test_valid_line_with_an_unexpected_value_is_not_quarantined(spark, tmp):
    # made-up lines: a size that is no number, a list instead of an object, and a cut-off line
    odd = event(1, "PushEvent", "2024-02-28T00:10:00Z", size="many")
    land = write_landing(os.path.join(tmp, "landing"), {"2024-02-28-0.json.gz": [odd, "[1]", '{"id":"3","type":"Pu', "{}"]})
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    assert ing.ingest_with_quarantine(spark, cfg, ["2024-02-28"], os.path.join(tmp, "q")) == (2, 2)
    assert sorted(r.bad_line for r in spark.read.json(os.path.join(tmp, "q")).collect()) == ["[1]", '{"id":"3","type":"Pu']
    row = spark.read.parquet(cfg.tgt_dir).where("id = '1'").first()
    assert row.type == "PushEvent" and row.payload.size is None and "many" in row.unfitting_line and row.dayofmonth == 28


def test_only_whole_objects_are_valid_lines(spark, tmp):
    # made-up lines, deliberately damaged
    bad = ["", "  ", '{"id":"2"} trailing', '{"id":"3"}{"id":"4"}', '{"id":"5"}]', '{"id":"6"}}', '{"id":"7"},{"id":"8"}', '[{"id":"9"}]',
           "{'id':'10'}", "null", "7", '{"id":NaN}', '{"id":"11"']
    good = ['{"id":"1"}', ' {"id":"12","x":{"y":[1,{}]}}\t', "{}", '{"id":"}]{["}']
    land = write_landing(os.path.join(tmp, "landing"), {"2024-02-28-0.json.gz": bad + good})
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    assert ing.ingest_with_quarantine(spark, cfg, ["2024-02-28"], os.path.join(tmp, "q")) == (len(good), len(bad))
    assert sorted(r.bad_line for r in spark.read.json(os.path.join(tmp, "q")).collect()) == sorted(bad)


def test_a_field_that_changes_kind_between_loads_is_read_back_complete(spark, tmp):
    # made-up feed: one field is a number, then text, then an object
    values = [3, "three", {"n": 3.5}]
    files = {f"2024-02-2{i}-0.json.gz": [{**event(i, "PushEvent", f"2024-02-2{i}T00:10:00Z", odd=v), "extra": v}] for i, v in enumerate(values)}
    land = write_landing(os.path.join(tmp, "landing"), files)
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"), max_files=1)
    for _ in range(2):
        for day in ("2024-02-20", "2024-02-21", "2024-02-22"):
            ing.ingest(spark, cfg, [day])
    compaction.compact(spark, cfg.tgt_dir)
    rows = spark.read.option("mergeSchema", "true").parquet(cfg.tgt_dir).orderBy("id").collect()
    expected = [v if not isinstance(v, dict) else {"n": decimal.Decimal("3.5")} for v in values for _ in range(2)]
    assert [r.extra.toPython() for r in rows] == expected == [r.payload.odd.toPython() for r in rows]
