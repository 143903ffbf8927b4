"""Streaming jobs replayed over a small landing folder, with a restart half way."""

import datetime as dt
import os
import shutil
from lakebatch.streaming.alerts import read_unanswered_items, unanswered_items
from lakebatch.streaming.revenue import daily_revenue, read_daily_revenue
from tests.landing_fixture import event, write_landing

# Made-up events: actor 1 active in two sessions, one event landing a day late, one repeated copy.
LATE_FILES = {
    "2024-02-28-10.json.gz": [event(1, "PushEvent", "2024-02-28T10:00:00Z", actor=1, repo=1),
                              event(2, "WatchEvent", "2024-02-28T10:20:00Z", actor=1, repo=2)],
    "2024-02-28-11.json.gz": [event(3, "PushEvent", "2024-02-28T10:50:00Z", actor=1, repo=1),
                              event(2, "WatchEvent", "2024-02-28T10:20:00Z", actor=1, repo=2)],
    "2024-02-28-13.json.gz": [event(4, "PushEvent", "2024-02-28T13:00:00Z", actor=1, repo=3)],
    "2024-02-29-12.json.gz": [event(5, "PushEvent", "2024-02-28T11:15:00Z", actor=1, repo=4),
                              event(6, "PushEvent", "2024-02-29T12:00:00Z", actor=2, repo=4)],
}


def _replay(spark, tmp, files, start):
    land = write_landing(os.path.join(tmp, "landing"), files)
    src = os.path.join(tmp, "src")
    os.makedirs(src)
    names = sorted(files, key=lambda k: (k[:10], int(k[11:].split("-")[0].split(".")[0]), k))
    for i, name in enumerate(names):
        os.utime(os.path.join(land, name), (1_700_000_000 + 60 * i,) * 2)
    half = len(names) // 2
    for part in (names[:half], names[half:]):
        for name in part:
            shutil.copy2(os.path.join(land, name), os.path.join(src, name))
        q = start(src)
        q.awaitTermination()
        assert q.exception() is None
    return land


def test_upsert_replaces_null_keys(spark, tmp):
    from lakebatch.streaming.tables import read_result, upsert

    table = os.path.join(tmp, "t")
    for n in (1, 2, 3):
        batch = spark.createDataFrame([(None, n, 0), (7, n, 1)], "k long, v long, b int")
        upsert(batch, table, ["k"], "b")
    got = sorted((r.k or -1, r.v) for r in read_result(spark, table, "b").collect())
    assert got == [(-1, 3), (7, 3)]


# Made-up events: ten days on, a new event of the first morning and a copy of an old one land.
VERY_LATE_FILES = {
    **LATE_FILES,
    "2024-03-05-10.json.gz": [event(7, "PushEvent", "2024-03-05T10:00:00Z", actor=1, repo=1)],
    "2024-03-06-10.json.gz": [event(8, "PushEvent", "2024-03-06T10:00:00Z", actor=2, repo=1)],
    "2024-03-09-10.json.gz": [event(9, "PushEvent", "2024-02-28T10:05:00Z", actor=1, repo=2),
                              event(1, "PushEvent", "2024-02-28T10:00:00Z", actor=1, repo=1)],
}


def test_a_late_reaction_withdraws_an_alert(spark, tmp):
    # made-up items: 1 stays without a reaction, 2 gets a comment that lands days later, 3 is closed by its
    # author, 4 is answered only by its author, 5 after a day and a second, 6 is still young
    def item(eid, number, at, kind="IssuesEvent", actor=1, action="opened"):
        return event(eid, kind, at, actor=actor, repo=1, number=number, action=action, title=f"item {number}")

    comment = {"kind": "IssueCommentEvent", "action": "created"}
    files = {
        "2024-02-28-10.json.gz": [item(n, n, "2024-02-28T10:00:00Z") for n in range(1, 6)],
        "2024-02-29-9.json.gz": [item(13, 3, "2024-02-29T10:00:00Z", action="closed"), item(14, 4, "2024-02-28T11:00:00Z", **comment)],
        "2024-03-01-9.json.gz": [item(15, 5, "2024-02-29T10:00:01Z", actor=2, **comment), item(6, 6, "2024-03-01T09:00:00Z")],
        "2024-03-05-9.json.gz": [item(12, 2, "2024-02-28T12:00:00Z", actor=2, **comment), item(1, 1, "2024-02-28T10:00:00Z")],
    }
    alerts, seen = os.path.join(tmp, "t"), []

    def start(src):
        if os.path.exists(alerts):
            seen.append(sorted(r.number for r in read_unanswered_items(spark, alerts).collect()))
        query = unanswered_items(spark, src, alerts, os.path.join(tmp, "c"), max_files=1)
        query.awaitTermination()
        seen.append(sorted(r.number for r in read_unanswered_items(spark, alerts).collect()))
        return query

    _replay(spark, tmp, files, start)
    assert seen == [[1, 2, 4, 5], [1, 2, 4, 5], [1, 4, 5]]


def test_daily_revenue_takes_many_small_files_at_once(spark, tmp):
    src, table = os.path.join(tmp, "items"), os.path.join(tmp, "t")
    orders = spark.createDataFrame([(n, f"2024-03-0{1 + n % 2} 00:00:00.0") for n in range(60)], "order_id long, order_date string")
    os.makedirs(src)
    for half in (range(30), range(30, 60)):
        for n in half:
            with open(os.path.join(src, f"{n}.json"), "w") as f:
                f.write(f'{{"order_item_order_id": {n}, "order_item_subtotal": 1.5}}\n')
        query = daily_revenue(spark, src, orders, table, os.path.join(tmp, "c"))
        query.awaitTermination()
        assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [30]
    got = {str(r.order_day): (r.revenue, r.n_item_rows) for r in read_daily_revenue(spark, table).collect()}
    assert got == {"2024-03-01": (45.0, 30), "2024-03-02": (45.0, 30)}


def _state_parts(query):
    return {o.numShufflePartitions for p in query.recentProgress for o in p.stateOperators}


def test_alerts_keep_no_more_parts_of_state_than_cores(spark, tmp):
    settings, cores = dict(spark.conf.getAll), spark.sparkContext.defaultParallelism
    assert int(settings["spark.sql.shuffle.partitions"]) > cores
    seen = []
    _replay(spark, tmp, LATE_FILES, lambda s: seen.append(unanswered_items(spark, s, os.path.join(tmp, "t"), os.path.join(tmp, "c"))) or seen[-1])
    assert [_state_parts(q) for q in seen] == [{cores}] * 2
    # queries after it keep their settings
    assert dict(spark.conf.getAll) == settings
