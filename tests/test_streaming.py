"""Streaming cleaning equals batch cleaning, however input is split and restarted."""

import os

import pyarrow.parquet as pq
import pytest

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.operators.cleaning import outcome_counts
from ridescope.operators.demand import daily_rides
from ridescope.plans import jobs, tables
from ridescope.sources import sinks
from ridescope.streaming import incremental


def _split(src, dst_dir, parts):
    """Copy one feed file into several files of consecutive rows (file order kept)."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


def test_stream_restart_neither_loses_nor_repeats(spark, data_root, scratch_dir, monkeypatch):
    src = f"{data_root}/sf0.001"
    sources = {}
    for layout, name in tables.FEED_TABLES.items():
        folder = f"{scratch_dir}/in/{layout}"
        os.makedirs(folder)
        _split(f"{src}/{name}.parquet", folder, 4)
        sources[layout] = folder
    index = tables.place_index(spark, src)
    zones = broadcast_if_small(tables.zones(spark, src))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    # The first run fails in its second batch, after the trips are written and before the rejects are.
    stream = incremental.classified_stream(spark, sources, index, zones, max_files_per_trigger=1)
    written = incremental.rejected_trips

    def fail(batch):
        if len(os.listdir(f"{out}/rejects")) > 0:
            raise RuntimeError("stopped by the test")
        return written(batch)

    os.makedirs(f"{out}/rejects")
    monkeypatch.setattr(incremental, "rejected_trips", fail)
    with pytest.raises(Exception, match="stopped by the test"):
        incremental.start_clean_stream(stream, out, ck).awaitTermination()
    monkeypatch.undo()
    # Restart from the checkpoint and read everything.
    stream = incremental.classified_stream(spark, sources, index, zones, max_files_per_trigger=1)
    incremental.start_clean_stream(stream, out, ck).awaitTermination()
    got = sinks.read_trips(spark, f"{out}/trips")
    want = tables.trips(spark, src)
    assert sorted(got.collect()) == sorted(want.collect())
    rejects = sinks.read_rejects(spark, f"{out}/rejects")
    n_rejected = sum(r.n_rows for r in outcome_counts(tables.classified(spark, src)).collect()
                     if r.outcome.startswith("bad_"))
    assert rejects.count() == n_rejected
    # Batch loads and streams write one table.
    jobs.clean_feed_job(spark, "uber_2014", f"{src}/uber_feed_2014.parquet", out, places_path=f"{src}/geo_places.parquet", delivery="again")
    n_again = sinks.read_stored_trips(spark, f"{out}/trips").where("delivery = 'again'").count()
    assert sinks.read_trips(spark, f"{out}/trips").count() == want.count() + n_again and n_again > 0


def test_stream_daily_rides_equals_batch(spark, data_root):
    src = f"{data_root}/sf0.001"
    got = incremental.stream_daily_rides(spark, src)
    want = daily_rides(tables.trips(spark, src))
    assert sorted(got.collect()) == sorted(want.collect())
