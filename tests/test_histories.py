"""Histories merged in steps equal those computed at once."""

import pytest
from pyspark.sql import functions as F

from encore.plans import histories
from encore.plans import sql as reference_sql
from encore.plans.refresh import ServingStore
from encore.sources.tables import Tables
from tests.compare import assert_same_bag, data_dir, spark_rows, sql_rows


@pytest.mark.parametrize("merge, read, name", [
    (histories.merge_versions, histories.show_versions, "performance_history_scd2"),
    (histories.merge_current, histories.current_shows, "upsert_current_performances"),
])
def test_merging_in_steps_equals_the_whole(spark, tmp_path, merge, read, name):
    base = data_dir("odd")
    t, store = Tables(spark, base), ServingStore(spark, str(tmp_path))
    order = [r[0] for r in t.fetch_runs.orderBy("started_at", "run_id").select("run_id").collect()]
    # Single fetches first, then several at once, then all others, then none.
    for upto in (1, 2, 3, 4, 40, len(order) // 2, len(order), len(order)):
        merge(store, t.fetch_runs.where(F.col("run_id").isin(order[:upto])), t.performance_rows)
    assert_same_bag(spark_rows(read(store)), sql_rows(base, reference_sql.load(name)))
    written = spark.read.parquet(f"{tmp_path}/{'ended_versions' if 'version' in merge.__name__ else 'vanished_shows'}")
    assert written.count() < read(store).count() * 2
