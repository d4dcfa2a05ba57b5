"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from storepulse import jobs
from storepulse.reference import QUERY_SQL, reference_sql
from tests.compare import diff_rows
from tests.conftest import data_dir

TABLES = ["hub_messages", "device_readings", "device_registry"]
JOB_QUERIES = sorted(name for name in QUERY_SQL if hasattr(jobs, name))
STATEMENTS = reference_sql()
# Jobs that write many partition folders run on the smallest tables only.
WRITE_HEAVY = {"build_silver_layer", "build_gold_layer", "refresh_all_layers",
               "partition_silver_by_region", "partition_silver_by_region_date",
               "zorder_cluster_silver", "partition_pruned_read", "monthly_backfill",
               "stream_silver_upsert"}
CASES = [("sf0.001", n) for n in JOB_QUERIES] + [("odd", n) for n in JOB_QUERIES
                                                 if n not in WRITE_HEAVY]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("dataset, name", CASES)
def test_job_matches_reference_sql(spark, dataset, name):
    folder = data_dir(dataset)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    columns, want = duck_rows(folder, STATEMENTS[name])
    assert df.columns == columns
    assert diff_rows(got, want) == []
