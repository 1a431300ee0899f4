"""Streams equal their batch forms, including late rows, repeats and a restart."""

import os

import pyarrow.parquet as pq
import pytest
from vitrine.operators import responses as RS
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming.discovery import stream_discover_ids
from vitrine.streaming.responses import run_stream_resolution, stream_resolve_responses


def _land_in_parts(tables, name, folder, parts, only=None):
    """Split a landed table into ``parts`` files, rows in reverse order, under subfolders.

    ``only`` lands just those part numbers (the rest can land later).
    """
    table = pq.read_table(table_path(tables, name))
    n = table.num_rows
    rows = table.take(list(range(n - 1, -1, -1)))
    step = (n + parts - 1) // parts
    for i in range(parts):
        if only is not None and i not in only:
            continue
        sub = os.path.join(folder, f"part{i}")
        os.makedirs(sub, exist_ok=True)
        pq.write_table(rows.slice(i * step, step), os.path.join(sub, f"{name}.parquet"))


def test_stream_winners_equal_batch_after_restart(spark, tables, tmp_path):
    configure(spark)
    landing = str(tmp_path / "landing")
    _land_in_parts(tables, "fetch_responses", landing, 3, only={0, 1})
    out = work_dir(spark, "test-stream-winners")
    opts = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
    run_stream_resolution(spark, landing, out, **opts)
    _land_in_parts(tables, "fetch_responses", landing, 3, only={2})
    got = run_stream_resolution(spark, landing, out, **opts).read()
    want = RS.resolve_responses(read_table(spark, tables, "fetch_responses"))
    cols = ["request_seq", "source", "requested_id", "attempt", "body"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_other_streams_read_a_folder_of_files(spark, tables, tmp_path):
    configure(spark)
    landing = str(tmp_path / "landing")
    for name in ("fetch_responses", "catalog_pages"):
        read_table(spark, tables, name).repartition(4).write.parquet(table_path(landing, name))
    for stream in (stream_resolve_responses, stream_discover_ids):
        found = _rows(stream(spark, landing))
        assert found and found == _rows(stream(spark, tables))
