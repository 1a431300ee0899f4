import json

import pytest
from vitrine.session import configure
from vitrine.sources.categories import CategoryFileError, read_category_file

PAGE_COLS = ("category_id long, page int, region_rank int, status int, content_type string, "
             "body string, fetched_at string")


def test_category_file_errors(spark, tmp_path):
    configure(spark)
    with pytest.raises(CategoryFileError, match="not found"):
        read_category_file(spark, str(tmp_path / "missing.json"))
    bad = tmp_path / "bad.json"
    bad.write_text("not json")
    with pytest.raises(CategoryFileError, match="not valid JSON"):
        read_category_file(spark, str(bad))
    obj = tmp_path / "obj.json"
    obj.write_text('{"id": 1}')
    with pytest.raises(CategoryFileError, match="not a JSON list"):
        read_category_file(spark, str(obj))
    empty = tmp_path / "empty.json"
    empty.write_text("[]")
    with pytest.raises(CategoryFileError, match="no valid entry"):
        read_category_file(spark, str(empty))
    good = tmp_path / "good.json"
    good.write_text(json.dumps([{"id": 10, "name": "A"}, {"name": "x"}, "s", {"id": 13, "name": "B"}]))
    assert [r.id for r in read_category_file(spark, str(good)).collect()] == [10, 13]
