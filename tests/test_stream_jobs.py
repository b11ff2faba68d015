"""The stream jobs read a table stored as one file or as a folder of part files alike."""

from __future__ import annotations

import os
import tempfile

from spendmart.jobs import streams


def test_ride_stream_reads_folders_of_part_files(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="spendmart-test-")
    for name, parts in (("ride_feed_lines", 3), ("taxi_rides", 2)):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    one, many = (sorted(map(repr, streams.ride_feed_stream(spark, d).collect())) for d in (tiny_dir, folder))
    assert one == many
    assert len(one) > spark.read.parquet(os.path.join(tiny_dir, "taxi_rides.parquet")).count()
