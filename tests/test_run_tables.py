"""Written run tables read back as they were, in both formats."""

import pytest

from tracemill.sources.sinks import write_table
from tracemill.sources.tables import read_run_tables


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_ids_that_look_like_numbers(spark, tmp_path, fmt):
    table = spark.createDataFrame([("007", "basket", 1.5, 3), ("7", "orders", None, 4)], "run_id string, service string, rps double, n int")
    write_table(table, f"{tmp_path}/features", ["run_id"], fmt)
    got = read_run_tables(spark, str(tmp_path), "features", fmt, table.schema)
    assert got.schema == table.schema and sorted(got.collect()) == sorted(table.collect())
