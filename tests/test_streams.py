"""Streaming jobs: multi-file streams, restarts and replayed batches.

Feed files are written into a landing folder one delivery at a time; the
stream is run, stopped, given more files and run again.  Each final table
must equal the batch computation over all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelstats.operators import feed as feed_ops
from panelstats.plans import county_analyses as ca
from panelstats.sources import tables
from panelstats.streaming import feed_streams as fs

from .conftest import as_bag
from .test_plans import plan, shuffle_keys

D = dt.date
UTC = dt.timezone.utc

ARROW_FEED = pa.schema(
    [
        ("date", pa.date32()),
        ("county", pa.string()),
        ("state_name", pa.string()),
        ("geo_id", pa.int64()),
        ("confirmed_cases", pa.int64()),
        ("deaths", pa.int64()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def delivery(geo, day, cases, deaths=0, lag_days=1, state="S1"):
    loaded = dt.datetime(day.year, day.month, day.day, 9, tzinfo=UTC) + dt.timedelta(days=lag_days)
    return (day, f"County {geo}", state, geo, cases, deaths, loaded)


def files():
    """Four made-up delivery files: daily rows, then a late row, a revision and rejects."""
    d = [D(2021, 5, i) for i in range(1, 9)]
    first = [delivery(1, d[0], 10), delivery(2, d[0], 3, state="S2"), delivery(1, d[1], 14)]
    second = [delivery(1, d[2], 13), delivery(2, d[2], 8, state="S2"), delivery(None, d[2], 2)]
    third = [delivery(1, d[3], 40), delivery(2, d[1], 5, state="S2", lag_days=3), delivery(1, d[3], -1)]
    fourth = [delivery(1, d[2], 12, lag_days=6), delivery(2, d[4], 30, deaths=None, state="S2"), delivery(1, d[4], 41)]
    return [first, second, third, fourth]


def land(folder: str, index: int, rows) -> None:
    cols = list(zip(*rows))
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_FEED)], schema=ARROW_FEED)
    path = os.path.join(folder, f"delivery-{index:03d}.parquet")
    pq.write_table(table, path)
    # streams take files by age; files written within one clock tick would have none
    written = time.time() - 1000 + index
    os.utime(path, (written, written))


@pytest.fixture
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return folder


def all_rows(spark):
    return spark.createDataFrame([r for f in files() for r in f], tables.SCHEMAS[tables.COUNTY_DAILY])


def run_in_two_parts(spark, landing, runner, out):
    parts = files()
    for i, rows in enumerate(parts[:2]):
        land(landing, i, rows)
    runner(spark, landing, out, max_files_per_trigger=1)
    for i, rows in enumerate(parts[2:], start=2):
        land(landing, i, rows)
    return runner(spark, landing, out, max_files_per_trigger=1)


def forget_last_commit(out: str) -> None:
    """Remove the checkpoint's record of the last finished batch, as a crash before it would."""
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_current_table_survives_restart_and_replay(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    got = run_in_two_parts(spark, landing, fs.ingest_county_stream, out)
    want = as_bag(feed_ops.current_rows(all_rows(spark)).select(*feed_ops.CURRENT_COLUMNS).collect())
    assert as_bag(got.collect()) == want
    forget_last_commit(out)
    again = fs.ingest_county_stream(spark, landing, out, max_files_per_trigger=1)
    assert as_bag(again.collect()) == want
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == feed_ops.rejected_rows(all_rows(spark)).count()


def test_deltas_are_revised_by_late_rows(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "deltas")
    got = run_in_two_parts(spark, landing, fs.stream_county_deltas, out)
    want = ca.county_changes(feed_ops.current_rows(all_rows(spark))).select(*fs.DELTA_COLUMNS)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_monthly_high_follows_revisions(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "highs")
    got = run_in_two_parts(spark, landing, fs.stream_county_monthly_high, out)
    want = ca.county_monthly_high(feed_ops.current_rows(all_rows(spark))).select(*fs.HIGH_COLUMNS)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_state_totals_follow_late_rows(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "totals")
    got = run_in_two_parts(spark, landing, fs.stream_state_totals, out)
    want = ca.state_rollup_from_counties(feed_ops.current_rows(all_rows(spark))).select(*fs.TOTAL_COLUMNS)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_delivery_counts_are_final_after_restart(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    got = run_in_two_parts(spark, landing, fs.stream_delivery_counts, out)
    rows = [r for f in files() for r in f]
    want = {}
    for r in rows:
        key = (r[2], r[6].date())
        deliveries, counties, unassigned = want.get(key, (0, set(), 0))
        if r[3] is not None:
            counties = counties | {r[3]}
        want[key] = (deliveries + 1, counties, unassigned + (r[3] is None))
    expected = sorted((k[0], k[1], v[0], len(v[1]), v[2]) for k, v in want.items())
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert sum(r["deliveries"] for r in got.collect()) == len(rows)


def test_alerts_cover_the_scored_outliers(spark, landing, scratch_dir):
    # One made-up county with a steady rise and one jump, delivered over two files.
    days = [D(2021, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    counts = [10 * i for i in range(20)]
    counts[15:] = [c + 500 for c in counts[15:]]
    rows = [delivery(7, d, c) for d, c in zip(days, counts)]
    land(landing, 0, rows[:10])
    land(landing, 1, rows[10:])
    out = os.path.join(scratch_dir, "alerts")
    alerts = fs.stream_anomaly_alerts(spark, landing, out, max_files_per_trigger=1).collect()
    assert [(r["date"], r["measure"]) for r in alerts] == [(days[15], "confirmed_cases")]


def test_state_panel_stream_keeps_one_row_per_state_and_date(spark, scratch_dir, small_dir):
    out = os.path.join(scratch_dir, "panel")
    src = tables.table_path(small_dir, tables.STATE_DAILY)
    got = fs.ingest_state_panel_stream(spark, src, out)
    want = tables.state_daily(spark, small_dir).distinct()
    assert got.count() == want.count()
    assert as_bag(got.collect()) == as_bag(want.select(*fs.PANEL_COLUMNS).collect())
    again = fs.ingest_state_panel_stream(spark, src, out)
    assert again.count() == want.count()


def test_a_revision_does_not_repeat_later_alerts(spark, landing, scratch_dir):
    days = [D(2021, 5, 1) + dt.timedelta(days=i) for i in range(30)]
    cases = [10 * i for i in range(30)]
    cases[20:] = [c + 5000 for c in cases[20:]]
    land(landing, 0, [delivery(1, d, c) for d, c in zip(days, cases)])
    land(landing, 1, [delivery(1, days[2], 21, lag_days=40)])
    found = fs.stream_anomaly_alerts(spark, landing, os.path.join(scratch_dir, "out"), max_files_per_trigger=1).collect()
    assert [(r.date, r.measure, r.batch_id) for r in found] == [(days[20], "confirmed_cases", 0)]


def test_totals_follow_a_county_to_another_state(spark, landing, scratch_dir):
    day = D(2021, 5, 1)
    land(landing, 0, [delivery(1, day, 10), delivery(2, day, 5)])
    land(landing, 1, [delivery(1, day, 10, lag_days=3, state="S2")])
    found = fs.stream_state_totals(spark, landing, os.path.join(scratch_dir, "out"), max_files_per_trigger=1)
    assert {r.state_name: r.confirmed_cases for r in found.collect()} == {"S1": 5, "S2": 10}


def test_moments_follow_late_rows_revisions_and_replays(spark, landing, scratch_dir):
    """Rows of three months in four files, the middle month last, so changes reach over gaps."""
    days = [D(2021, 3, 1) + dt.timedelta(days=i * 4) for i in range(20)]
    rows = [delivery(g, d, 100 * g + i * i, deaths=None if i == 5 else i // 3) for g in (1, 2) for i, d in enumerate(days)]
    parts = [[r for r in rows if r[0].month == 5], [r for r in rows if r[0].month == 3], [delivery(1, days[1], 90, lag_days=30)], [r for r in rows if r[0].month == 4]]
    for i, part in enumerate(parts):
        land(landing, i, part)
    out = os.path.join(scratch_dir, "moments")
    found = fs.stream_change_moments(spark, landing, out, max_files_per_trigger=1)
    changes = ca.county_changes(feed_ops.current_rows(spark.createDataFrame([r for p in parts for r in p], tables.SCHEMAS[tables.COUNTY_DAILY])))
    want = []
    for measure in ("confirmed_cases", "deaths"):
        by = changes.groupBy("geo_id").agg({f"{measure}_day": "count"}).collect()
        stats = {r[0]: r for r in changes.selectExpr("geo_id", f"{measure}_day x").groupBy("geo_id").agg({"x": "stddev_samp", "geo_id": "count"}).collect()}
        means = {r[0]: r[1] for r in changes.selectExpr("geo_id", f"{measure}_day x").groupBy("geo_id").avg("x").collect()}
        want += [(r[0], measure, r[1], means[r[0]], stats[r[0]]["stddev_samp(x)"]) for r in by]
    assert as_bag(found.collect()) == as_bag(want)
    forget_last_commit(out)
    again = fs.stream_change_moments(spark, landing, out, max_files_per_trigger=1)
    assert as_bag(again.collect()) == as_bag(want)
    assert spark.read.parquet(os.path.join(out, "scores")).where("batch_id = 2").count() == 4


def test_month_edges_are_found_before_rows_are_shuffled(spark, landing, scratch_dir, monkeypatch):
    plans = []
    upsert = fs.upsert

    def seen(updates, path, *rest):
        if path.endswith("month_edges"):
            plans.append(plan(updates))
        return upsert(updates, path, *rest)

    monkeypatch.setattr(fs, "upsert", seen)
    run_in_two_parts(spark, landing, fs.stream_county_deltas, os.path.join(scratch_dir, "out"))
    assert plans and all("partial_min" in text and "Window" not in text for text in plans)


@pytest.mark.parametrize("runner", [fs.ingest_county_stream, fs.stream_county_monthly_high])
def test_a_batch_is_merged_by_month(spark, landing, scratch_dir, monkeypatch, runner):
    merged, reduce = [], feed_ops.latest_delivery
    monkeypatch.setattr(feed_ops, "latest_delivery", lambda *a: merged.append(plan(reduce(*a))) or reduce(*a))
    land(landing, 0, files()[0])
    runner(spark, landing, os.path.join(scratch_dir, "out"))
    assert len(merged) == 1 and not any(" date#" in keys for keys in shuffle_keys(merged[0]))


@pytest.mark.parametrize("runner", [fs.stream_county_deltas, fs.stream_state_totals])
def test_a_first_batch_looks_nothing_up(spark, landing, scratch_dir, monkeypatch, runner):
    looked_up, around = [], fs._series_around
    monkeypatch.setattr(fs, "_series_around", lambda *a: looked_up.append(a) or around(*a))
    out = os.path.join(scratch_dir, "out")
    land(landing, 0, files()[0])
    runner(spark, landing, out)
    assert not looked_up
    land(landing, 1, files()[1])
    runner(spark, landing, out)
    assert len(looked_up) == 1


def test_alerts_score_the_changes_that_went_into_the_moments(spark, landing, scratch_dir, monkeypatch):
    written, write = [], fs._write_scores
    monkeypatch.setattr(fs, "_write_scores", lambda scored, *a: written.append(plan(scored)) or write(scored, *a))
    land(landing, 0, files()[0])
    fs.stream_anomaly_alerts(spark, landing, os.path.join(scratch_dir, "alerts"))
    assert len(written) == 1 and "InMemoryTableScan" in written[0]
