import os
import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators.positions import ordered_positions
from vitrine.plans import candidates
from vitrine.sources import id_lists

# Made-up list lines: ids, padding, every kind of line end inside a line, and words.
PIECES = ["12", " 7 ", "-3", "", "\t", "слово", "9" * 20, "+5", "1\r2", "3\x0b4", "5\x85", " 6", "\x1c", "7\r", "8\x0c\r", "日"]


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "700")
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value else spark.conf.unset(key)


def integer(text):
    text = text.strip()
    digits = text.lstrip("+-") if text[:1] in "+-" else text
    value = int(text) if digits.isascii() and digits.isdigit() and len(text) - len(digits) <= 1 else None
    return value if value is not None and abs(value) < 1 << 63 else None


@pytest.mark.parametrize("encoding,python", [
    ("UTF-8", "utf-8"), ("UTF-16", "utf-16"), ("UTF-16", "utf-16-be-bom"), ("UTF-16LE", "utf-16-le"),
    ("windows-1251", "cp1251")])
def test_lines_equal_python_in_any_encoding(spark, tmp_path, small_splits, encoding, python):
    rng = random.Random(1)
    pieces = [p for p in PIECES if python != "cp1251" or not set("日 \x85") & set(p)]
    want = []
    for name in ("a.txt", "b.txt", "c.txt"):
        text = "".join(rng.choice(pieces) + rng.choice(["\n", "\n", "\r\n"]) for _ in range(600)) + "11"
        data = b"\xfe\xff" + text.encode("utf-16-be") if python == "utf-16-be-bom" else text.encode(python)
        if python == "utf-16-be-bom" or name != "c.txt":
            (tmp_path / name).write_bytes(data)
        else:
            (tmp_path / name).write_bytes("5\n".encode(python))
            text = "5\n"
        want += [(name, no, integer(line), "ok" if integer(line) is not None else "not_integer")
                 for no, line in enumerate(text.splitlines(), 1) if line.strip()]
    got = id_lists.scan_encoded_id_lists(spark, str(tmp_path), encoding)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("data,encoding", [
    (b"12\n\xff\xfe\n", "UTF-8"), ("12\n5".encode("utf-16-le") + b"\x00", "UTF-16LE")])
def test_bytes_that_do_not_fit_are_an_error(spark, tmp_path, data, encoding):
    (tmp_path / "a.txt").write_bytes(data)
    with pytest.raises(Exception, match=encoding):
        id_lists.scan_encoded_id_lists(spark, str(tmp_path), encoding).collect()


def test_a_file_in_the_other_byte_order_is_an_error(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("12\n".encode("utf-16"))
    (tmp_path / "b.txt").write_bytes(b"\xfe\xff" + "12\n".encode("utf-16-be"))
    with pytest.raises(Exception, match="UTF-16"):
        id_lists.scan_encoded_id_lists(spark, str(tmp_path), "UTF-16").collect()


def test_large_files_are_numbered_split_by_split(spark, tmp_path, small_splits):
    lines = [str(k) if k % 3 else "" for k in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    got = id_lists.read_id_list_lines(spark, str(tmp_path)).collect()
    assert sorted((r.seq, r.line) for r in got) == list(enumerate(lines))


def test_positions_over_many_parts_and_groups(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "700")
    try:
        rows = spark.range(5000).select(
            (F.col("id") * 7 % 5000).alias("k"), F.when(F.col("id") * 7 % 5000 > 40, F.col("id") * 7 % 3).alias("g"))
        got = ordered_positions(rows, "k", by=["g"]).collect()
        seen = {}
        for r in sorted(got, key=lambda r: r.k):
            assert r.pos == seen.get(r.g, 0)
            seen[r.g] = r.pos + 1
        assert len(got) == 5000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_candidate_ids(spark, monkeypatch):
    wanted = [(1, 10), (2, 25), (3, None), (4, 0), (5, -2), (6, 4000), (7, 1)]
    requests = spark.createDataFrame(wanted, "request_id long, cnt int")
    want = id_lists.candidate_ids(requests, seed=3).collect()
    drawn = {(r.request_id, r.draw): r.id for r in want}
    assert sorted(drawn) == [(k, d) for k, n in wanted for d in range(1, (n or 0) + 1)] and len(want) == len(drawn)
    assert all(800_000 <= x <= 500_000_000 for x in drawn.values())
    tenths = [sum(800_000 + t * 49_920_000 <= x < 800_000 + (t + 1) * 49_920_000 for x in drawn.values()) for t in range(10)]
    assert all(abs(n / len(drawn) - 0.1) < 2 / len(drawn) ** 0.5 for n in tenths)
    monkeypatch.setattr(id_lists, "DRAWS_PER_BLOCK", 16)
    monkeypatch.setattr(id_lists, "DRAWS_PER_TASK", 100)
    blocks = id_lists.candidate_ids(requests.repartition(5).orderBy(F.desc("request_id")), seed=3)
    assert blocks.rdd.getNumPartitions() > 30
    assert sorted(blocks.collect()) == sorted(want)
    assert sorted(id_lists.candidate_ids(requests, seed=4).collect()) != sorted(want)
    assert id_lists.candidate_ids(requests.limit(0)).count() == 0


def test_candidate_ids_are_written_as_an_id_list(spark, tables, monkeypatch):
    paths = []
    written = id_lists.write_id_list
    monkeypatch.setattr(candidates, "write_id_list", lambda ids, path: paths.append(path) or written(ids, path))
    ids = sorted(r.id for r in candidates.generate_candidate_ids(spark, tables, seed=1).collect())
    read = id_lists.scan_id_lists(spark, paths[0])
    assert sorted(r.id for r in read.collect()) == ids
    assert os.path.basename(paths[0]) == "ids"
