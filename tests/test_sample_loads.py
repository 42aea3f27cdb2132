"""Incremental loads against a plain replay, also when they stop half way. All samples are made up for the test."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tracemill.streaming import sample_loads as sl

SCHEMA = "run_id string, name string, labels array<struct<key:string,value:string>>, ts_ms bigint, value double"
NAN = float("nan")


def made_up_samples():
    """Two runs on different days, one with gaps of an hour and of days; repeated rows, nulls, NaN and samples right on the window bounds."""
    rng = random.Random(4)
    rows = []
    for run, start, minutes in [("a", 1_700_000_033, 40), ("007", 1_700_500_000, 95)]:
        for s in range(0, minutes * 60, 30):
            if run == "007" and 900 < s < 4500:
                continue
            value = rng.choice([None, NAN, 1.0, 2.0])
            rows += [(run, "up", [("pod", rng.choice("xy"))], (start + s) * 1000 + rng.choice([0, 1]), value)] * rng.choice([1, 1, 3])
        rows += [(run, "up", None, (start // 60 * 60 + 480 + d) * 1000, 5.0) for d in (-60, 0, 60)]
    return rows + [("a", "up", [], -5, 1.0), ("007", "up", [], 1_700_900_000_123, 1.0)]


def plain(rows):
    """Loads of each run by the window rules: run, load, window, rows read and rows added."""
    out = []
    key = lambda r: (r[1], str(r[2]), r[3], str(r[4]))
    for run in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == run and r[3] >= 0]
        first, newest = min(r[3] for r in own) // 60_000 * 60, max(r[3] for r in own)
        n, cursor, held = 0, None, set()
        while cursor is None or cursor * 1000 < newest:
            n += 1
            end = (first + 600 * n - 120) // 60 * 60
            start = (end - 600 if cursor is None else cursor - 60) // 60 * 60
            read = [key(r) for r in own if start * 1000 <= r[3] <= end * 1000]
            if read:
                out.append((run, n, start, end, len(read), len(set(read) - held)))
            held |= set(read)
            cursor = end
    return sorted(out)


def test_replay_matches_window_rules(spark):
    rows = made_up_samples()
    samples = spark.createDataFrame(rows, SCHEMA)
    state = tempfile.mkdtemp(prefix="loads-")
    assert sorted(map(tuple, sl.replay_loads(samples, state).collect())) == plain(rows)
    stored = sl.loaded_samples(samples, state)
    assert stored.count() == stored.distinct().count() == samples.where("ts_ms >= 0").distinct().count()
    assert {r.run_id for r in stored.select("run_id").distinct().collect()} == {"a", "007"}
    assert sorted(map(tuple, sl.replay_loads(samples, state).collect())) == plain(rows)  # nothing is left to load


@pytest.mark.parametrize("stopped_at", [1, 3])
def test_stop_between_samples_and_cursor(spark, monkeypatch, stopped_at):
    """The samples of a load are written, but its cursors aren't: the load is done again and adds nothing twice."""
    rows = made_up_samples()
    samples = spark.createDataFrame(rows, SCHEMA)
    state = tempfile.mkdtemp(prefix="loads-")
    coalesce, done = type(samples).coalesce, []

    def stop(self, n):
        done.append(n)
        if len(done) == stopped_at:
            raise KeyboardInterrupt
        return coalesce(self, n)

    monkeypatch.setattr(type(samples), "coalesce", stop)
    with pytest.raises(KeyboardInterrupt):
        sl.replay_loads(samples, state)
    assert sl.finished_loads(spark, state).select("load_no").distinct().count() == stopped_at - 1
    monkeypatch.undo()
    assert sorted(map(tuple, sl.replay_loads(samples, state).collect())) == plain(rows)
    assert sl.loaded_samples(samples, state).count() == samples.where("ts_ms >= 0").distinct().count()


def test_live_load_picks_up_late_samples(spark):
    """A sample that arrives within the overlap is added by the next load; one without any new window changes nothing."""
    state = tempfile.mkdtemp(prefix="loads-")
    early = spark.createDataFrame([("r", "up", [], 400_000, 1.0)], SCHEMA)
    runs = early.select("run_id")
    assert sl.load_increment(early, runs, 600, state)
    late = early.union(spark.createDataFrame([("r", "up", [], 430_000, 2.0)], SCHEMA))
    assert sl.load_increment(late, runs, 660, state)
    assert [r.ts_ms for r in sl.loaded_samples(late, state).orderBy("ts_ms").collect()] == [400_000, 430_000]
    assert not sl.load_increment(late, runs, 100, state)
    assert sl.saved_cursors(sl.finished_loads(spark, state)).first().last_end_s == 540
    assert sl.loaded_samples(late, state).where(F.col("value") == 1.0).count() == 1


def test_loads_share_the_samples_set_apart_for_them(spark, monkeypatch):
    """All samples are read for a few loads at a time, and each load reads only what was set apart."""
    samples = spark.createDataFrame(made_up_samples(), SCHEMA).where("run_id = '007' and ts_ms < 1700800000000")
    read, load = [], sl.load_increment
    monkeypatch.setattr(sl, "load_increment", lambda s, *a, **b: (read.append((id(s), s.count())), load(s, *a, **b))[1])
    sl.replay_loads(samples, tempfile.mkdtemp(prefix="loads-"))
    assert len({table for table, _ in read}) < len(read)
    assert max(n for _, n in read) < samples.count()
