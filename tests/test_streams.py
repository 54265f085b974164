"""Continuous jobs give the batch answer under any landing split and a restart.

The raw rows are landed as several files in arrival order (each run's rows
in one file, as one landing), the job is run over the first files, stopped,
and run again with the same folder after the rest have landed.
"""

import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from encore.plans import sql as reference_sql
from encore.plans import streams
from encore.session import checkpoint_root
from encore.streaming import ingest
from tests.compare import assert_same_bag, data_dir, spark_rows, sql_rows

COPIED = ["fetch_runs", "subscriptions"]


def landing_folder(scale, table, order_key, pieces):
    """A copy of ``scale`` whose ``table`` is a folder of ``pieces`` files in
    arrival order; returns (folder, list of (file name, rows))."""
    src = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="encore-landing-")
    for name in COPIED:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(src, f"{table}.parquet"))
    order = order_key(rows)
    rows = rows.take(order)
    bounds = [round(i * rows.num_rows / pieces) for i in range(pieces + 1)]
    files = []
    for i in range(pieces):
        files.append((f"part-{i:03d}.parquet", rows.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return folder, files


def by_run_completion(rows):
    """Row order that keeps each run together, runs by their last landing."""
    runs = pa.table({"run_id": rows["run_id"], "loaded_at": rows["loaded_at"]}).group_by("run_id").aggregate(
        [("loaded_at", "max")])
    done = dict(zip(runs["run_id"].to_pylist(), runs["loaded_at_max"].to_pylist()))
    keys = [(done[r], r) for r in rows["run_id"].to_pylist()]
    return sorted(range(rows.num_rows), key=lambda i: keys[i])


def split_at_runs(files):
    """Move rows so that no run spans two files."""
    merged = pa.concat_tables([t for _, t in files])
    runs = merged["run_id"].to_pylist()
    out, start = [], 0
    targets = [sum(t.num_rows for _, t in files[:i + 1]) for i in range(len(files))]
    for name, end in zip([n for n, _ in files], targets):
        while 0 < end < len(runs) and runs[end] == runs[end - 1]:
            end += 1
        end = max(end, start)
        out.append((name, merged.slice(start, end - start)))
        start = end
    return out


# The file source takes new files in modification-time order, which has
# millisecond resolution; landings get whole seconds apart in name order.
LANDED_AT = 1_790_000_000


def write_landing(path, table, order):
    pq.write_table(table, path)
    os.utime(path, (LANDED_AT + order, LANDED_AT + order))


def land(folder, table, files):
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for name, t in files:
        if t.num_rows:
            write_landing(os.path.join(target, name), t, int(name.split("-")[1].split(".")[0]))


def test_request_stream_split_and_restart(spark):
    from encore.operators import catalog, snapshots
    from encore.sources.tables import Tables
    from encore.streaming import requests as request_stream
    checkpoint_root(spark)
    scale = "odd"
    base = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="encore-landing-")
    tables = {name: pq.read_table(os.path.join(base, f"{name}.parquet"))
              for name in ("registration_requests", "subscription_requests")}
    seqs = sorted(set(tables["registration_requests"]["request_seq"].to_pylist())
                  | set(tables["subscription_requests"]["request_seq"].to_pylist()))
    # Both tables are cut at the same request_seq bounds, so requests arrive in order.
    parts = 4
    cuts = [seqs[k * len(seqs) // parts] for k in range(1, parts)]

    def land_part(i):
        lo = None if i == 0 else cuts[i - 1]
        hi = None if i == parts - 1 else cuts[i]
        for name, rows in tables.items():
            keep = pa.array([(lo is None or v >= lo) and (hi is None or v < hi)
                             for v in rows["request_seq"].to_pylist()])
            os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
            write_landing(os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"), rows.filter(keep), i)

    t = Tables(spark, base)
    titles = catalog.title_catalog(snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows))
    root = tempfile.mkdtemp(prefix="encore-requests-")
    land_part(0)
    for later in ([], [1, 2, 3]):
        for i in later:
            land_part(i)
        # A base after two batches: the final tables are that base plus the
        # changes of the last batch.
        query = request_stream.start_request_stream(
            streams.table_stream(spark, folder, "registration_requests", max_files=1),
            streams.table_stream(spark, folder, "subscription_requests", max_files=1),
            t.bot_users, t.subscriptions, titles, root, compact_after=2)
        query.awaitTermination()
    assert_requests_applied(spark, root, base, t, titles)


def assert_requests_applied(spark, root, base, t, titles):
    """The stream's outcomes, users and subscriptions are those of the batch job."""
    from encore.operators import requests as bulk
    from encore.plans import jobs
    from encore.streaming import requests as request_stream
    got = request_stream.outcomes(spark, root).select("request_seq", "chat_id", "command", "status", "target")
    assert_same_bag(spark_rows(got), spark_rows(jobs.apply_bot_requests(spark, base)))
    users, subs = request_stream.final_tables(spark, root, t.bot_users, t.subscriptions)
    want_users, want_subs, _ = bulk.apply_bot_requests(t.bot_users, t.subscriptions, t.registration_requests,
                                                       t.subscription_requests, titles)
    assert_same_bag(spark_rows(users), spark_rows(want_users))
    assert_same_bag(spark_rows(subs), spark_rows(want_subs))


@pytest.mark.parametrize("scale, whole, split", [
    ("sf0.001", "registration_requests", "subscription_requests"),
    ("odd", "subscription_requests", "registration_requests"),
])
def test_requests_that_arrive_late_are_applied(spark, scale, whole, split):
    """One table lands at once, the other in three parts, newest first, and one part lands twice."""
    from encore.operators import catalog, snapshots
    from encore.sources.tables import Tables
    from encore.streaming import requests as request_stream
    checkpoint_root(spark)
    base = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="encore-landing-")
    rows = pq.read_table(os.path.join(base, f"{split}.parquet")).sort_by([("request_seq", "descending")])
    third = -(-rows.num_rows // 3)
    parts = [rows.slice(k * third, third) for k in (0, 1, 0, 2)]
    t = Tables(spark, base)
    titles = catalog.title_catalog(snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows)).persist()
    root = tempfile.mkdtemp(prefix="encore-requests-")
    land(folder, whole, [("part-0.parquet", pq.read_table(os.path.join(base, f"{whole}.parquet")))])
    for landed in ([0, 1], [2, 3]):
        land(folder, split, [(f"part-{k}.parquet", parts[k]) for k in landed])
        request_stream.start_request_stream(
            streams.table_stream(spark, folder, "registration_requests", max_files=1),
            streams.table_stream(spark, folder, "subscription_requests", max_files=1),
            t.bot_users, t.subscriptions, titles, root, compact_after=2).awaitTermination()
    assert_requests_applied(spark, root, base, t, titles)


def by_landing(rows):
    """Row order of arrival: by loaded_at, ties in table order."""
    landed = rows["loaded_at"].to_pylist()
    return sorted(range(rows.num_rows), key=lambda i: landed[i])


def test_distinct_rows_keep_late_landings(spark):
    """Rows land newest first, days apart, and one part lands twice with a restart between."""
    checkpoint_root(spark)
    folder, files = landing_folder("odd", "performance_rows", by_landing, 3)
    parts = [rows for _, rows in reversed(files)]
    root = tempfile.mkdtemp(prefix="encore-distinct-")
    for landed in ([0, 1], [2, 3]):
        land(folder, "performance_rows", [(f"part-{k}.parquet", (parts + parts[:1])[k]) for k in landed])
        ingest.start_dedupe(streams.table_stream(spark, folder, "performance_rows", max_files=1), root).awaitTermination()
    assert_same_bag(spark_rows(ingest.distinct_rows(spark, root)),
                    sql_rows(data_dir("odd"), reference_sql.load("stream_dedupe_rows")))
