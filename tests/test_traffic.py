"""Access-log parsing, dense series and schedules on hand-built lines and brute force over the tables."""

import pandas as pd
import pytest

from tracemill.operators import schedules as sc

LINES = "file_name string, line_no bigint, source string, value string"


def lines(spark, values, file_name="east/a.log", source="east"):
    return spark.createDataFrame([(file_name, i + 1, source, v) for i, v in enumerate(values)], LINES)


def _brute_schedule(pdf, step=10, peak=1000):
    out = []
    for ds, g in pdf.groupby("dataset"):
        g = g.assign(epoch=pd.to_datetime(g["timestamp"], utc=True)).sort_values(["epoch", "timestamp"]).reset_index(drop=True)
        g["n"] = range(len(g))
        g["t_s"] = g["n"] // step * step
        steps = g.groupby("t_s")["request_count"].apply(lambda s: int(s.fillna(0).sum())).reset_index(name="req_count")
        steps["rps_avg"] = steps["req_count"] / step
        top = steps["rps_avg"].max()
        steps["users"] = [max(0, int(round(peak * (r / top)))) for r in steps["rps_avg"]]
        steps["dataset"] = ds
        out.append(steps)
    return pd.concat(out)


def test_regularize_schedule_rules(spark):
    pts = spark.createDataFrame(
        [("f", 0, 0.0, 5.7), ("f", 1, 10.9, -3.0), ("f", 2, 30.0, 7.0), ("f", 3, 30.0, 8.0), ("f", 4, None, 1.0), ("g", 0, 4.0, 2.0)],
        "schedule_file string, point_pos int, t_s double, users double",
    )
    rows = [(r.schedule_file, r.slot, r.step_s, r.t_s, r.users) for r in sc.regularize_schedule(pts).orderBy("schedule_file", "slot").collect()]
    assert rows == [("f", 0, 10, 0, 5), ("f", 1, 10, 10, 0), ("f", 2, 10, 20, 0), ("f", 3, 10, 30, 8), ("g", 0, 10, 0, 2)]
    ext = {r.schedule_file: r for r in sc.schedule_extent(pts).collect()}
    assert (ext["f"].points, ext["f"].first_t_s, ext["f"].last_t_s, ext["f"].step_s) == (4, 0, 30, 10)
    assert ext["g"].step_s is None
