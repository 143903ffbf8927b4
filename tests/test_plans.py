"""Plan shape: what reaches the scan, where the shuffles are, what is broadcast."""

import re

from lakebatch import jobs
from tests.compare import data_dir


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_event_reports_read_only_needed_nested_fields(spark, capsys):
    plan = _plan(jobs.events_per_type_per_day(spark, data_dir("sf0.001")), capsys)
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "repo:struct<id:bigint>" in schema
    assert "payload" not in schema and "actor" not in schema
    assert "IsNotNull(event_id)" in plan


def test_dedup_is_combined_map_side(spark, capsys):
    plan = _plan(jobs.hourly_event_counts(spark, data_dir("sf0.001")), capsys)
    assert plan.count("HashAggregate") >= 2


def test_small_dimension_is_broadcast(spark, capsys):
    plan = _plan(jobs.daily_category_revenue(spark, data_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, capsys):
    plan = _plan(jobs.top_repos_per_day(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan


def test_revenue_join_prunes_columns(spark, capsys):
    plan = _plan(jobs.customer_lifetime_value(spark, data_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert any("order_item_subtotal" in s and "order_item_product_price" not in s for s in schemas)


def test_one_day_is_written_without_a_shuffle_and_a_backfill_with_one(spark, capsys, tmp):
    import os

    from lakebatch.plans import ingest as ing
    from lakebatch.sinks.files import write_layout
    from tests.landing_fixture import write_landing

    land = write_landing(os.path.join(tmp, "landing"))
    cfg = ing.IngestConfig(src_dir=land, tgt_dir=os.path.join(tmp, "raw"))
    day = _plan(write_layout(ing.read_days(spark, cfg, ["2024-02-28"]), spread=False), capsys)
    assert "Exchange" not in day and "Coalesce" in day
    days = _plan(write_layout(ing.read_days(spark, cfg, ["2024-02-28", "2024-02-29"]), spread=True), capsys)
    assert len(re.findall(r"\+- Exchange \(", days)) == 1 and "hashpartitioning(year" in days


def test_only_lines_outside_the_file_of_their_day_are_shuffled(spark, capsys, tmp):
    import datetime as dt
    import os

    from lakebatch.plans import ingest as ing
    from tests.landing_fixture import event, write_landing

    # made-up events: 40 on the day of their file, one that landed a day late, one without a date, a damaged line
    files = {f"2024-02-2{d}-{h}.json.gz": [event(100 * d + 10 * h + i, "PushEvent", f"2024-02-2{d}T0{h}:0{i}:00Z") for i in range(5)]
             for d in (7, 8) for h in range(4)}
    files["2024-02-28-0.json.gz"] += [event(1, "PushEvent", "2024-02-27T23:59:00Z"), event(2, "PushEvent", None), '{"id":"3","ty']
    cfg = ing.IngestConfig(src_dir=write_landing(os.path.join(tmp, "landing"), files), tgt_dir=os.path.join(tmp, "raw"), max_files=3)
    lines = ing.read_days(spark, cfg, ["2024-02-27", "2024-02-28"])
    assert ing.named_days(lines) == [dt.date(2024, 2, 27), dt.date(2024, 2, 28)]
    rows = ing.lay_out_days(lines, cfg, ing.named_days(lines))
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, lines.collect()))
    shuffled = re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", _plan(rows, capsys))
    assert set(shuffled) == {"3"}

    assert ing.ingest(spark, cfg, ["2024-02-27", "2024-02-28"]) == 43
    stored = {r.dayofmonth: r for r in ing.partition_inventory(spark.read.parquet(cfg.tgt_dir)).collect()}
    assert {day: r.n_rows for day, r in stored.items()} == {27: 21, 28: 20, None: 2}
    assert all(r.n_files <= 3 for r in stored.values())
