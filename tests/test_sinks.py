"""Dataset, JSONL and id-list files: writes, read-backs and their errors."""

import json
import os

import pytest

from vitrine.operators import staging as S
from vitrine.plans import extract, fetching, loading
from vitrine.session import configure, work_dir
from vitrine.sources import id_lists
from vitrine.sources.exports import write_sorted_ids


def test_partitioned_read_back(spark, tables):
    configure(spark)
    df = loading.write_partitioned(spark, tables)
    written = loading.first_lite_rows(spark, tables)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, written.collect()))
    with pytest.raises(ValueError):
        loading.write_partitioned(spark, tables, columns=("root",))


def test_jsonl_round_trip(spark, tables):
    configure(spark)
    back = extract.write_jsonl_query(spark, tables).collect()
    recs = {r.seq: r for r in fetching.assemble_products(spark, tables).collect()}
    assert len(back) == len(recs)
    for r in back:
        obj = json.loads(r.line)
        assert set(obj) == {"seq", "id", "name", "brand", "supplier", "description", "price",
                            "sale_price", "rating", "feedbacks", "category_id",
                            "category_parent_id", "root", "kind_id", "sources"}
        rec = recs[obj["seq"]]
        assert (obj["id"], obj["name"], obj["price"], obj["description"]) == \
            (rec.id, rec.name, rec.price, rec.description)
        assert obj["sources"]["card_api"] == json.loads(rec.sources.card_api)
        assert "\\u04" not in r.line


def test_sorted_id_exports(spark):
    configure(spark)
    ids = spark.createDataFrame([(5,), (2,), (9,), (2,)], "id long")
    out = write_sorted_ids(ids, work_dir(spark, "test-export"))
    assert [(r.pos, r.id) for r in out.ids.orderBy("pos").collect()] == [(0, 2), (1, 5), (2, 9)]
    lines = spark.read.text(out.lines_path).collect()
    assert sorted(int(r.value) for r in lines) == [2, 5, 9]
    parts = sorted(f for f in os.listdir(out.json_path.replace("file:", "")) if f.startswith("part-"))
    text = "".join(open(os.path.join(out.json_path.replace("file:", ""), f)).read() for f in parts)
    assert json.loads(text) == [2, 5, 9]


def test_id_list_files(spark, tmp_path):
    configure(spark)
    folder = tmp_path / "lists"
    folder.mkdir()
    (folder / "a.txt").write_text("12\n\n -3 \nhttps://x.test/catalog/7/\n")
    (folder / "b.txt").write_text("5\n")
    rows = sorted((r.list_name, r.seq, r.id, r.status) for r in id_lists.scan_id_lists(spark, str(folder)).collect())
    assert rows == [("a.txt", 0, 12, "ok"), ("a.txt", 2, -3, "ok"), ("a.txt", 3, None, "not_integer"),
                    ("b.txt", 0, 5, "ok")]
    with pytest.raises(id_lists.IdListError):
        id_lists.read_id_list_lines(spark, str(tmp_path / "missing"))
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "x.txt").write_text("")
    with pytest.raises(id_lists.IdListError):
        id_lists.read_id_list_lines(spark, str(empty))


def test_jsonl_files_feed_a_load(spark, tmp_path):
    configure(spark)
    folder = tmp_path / "staged"
    folder.mkdir()
    # Made-up staged records for the test.
    recs = [{"id": 1, "price": 10, "name": "Item one", "description": "A description"},
            {"id": 1, "price": 11, "name": "Item one", "description": "A description"}]
    (folder / "p0.jsonl").write_text("\n".join(json.dumps(r) for r in recs) + "\n\n")
    lines = id_lists.read_jsonl_lines(spark, str(folder))
    rows = loading.run_rows(S.parse_staged(lines), by=()).collect()
    assert [(r.id, r.price, r.shard) for r in rows] == [(1, 11, 1)]
