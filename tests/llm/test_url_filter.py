import pytest

from vitrine.llm.url_filter import UrlRule, judge_urls, train

RULES = (UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"))
CASES = {
    "https://Blog.Example.ORG/es/1?x=://b": ("blog.example.org", "/es/1", "example.org/es/", "block"),
    "https://casino-win.example.org/a": ("casino-win.example.org", "/a", "org/", "allow"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org?q=/es/": ("example.org", "", None, "allow"),
    "https://www.casino-bonus.example.com/en/5": ("www.casino-bonus.example.com", "/en/5", None, "block"),
    "https://news.example.com/en/5#top": ("news.example.com", "/en/5", None, "allow"),
    "no scheme/path": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a\nb://É.org/\n?": ("É.org", "/\n", "org/", "allow"),
    "http://" + "a" * 20000 + ".net/": ("a" * 20000 + ".net", "/", None, "allow"),
}


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_parts_rules_and_model(spark, model):
    urls = [*CASES, *CASES]
    pages = spark.createDataFrame(
        [(i, u, 1.0, "x") for i, u in enumerate(urls)], "page_id long, url string, score double, host string")
    rows = judge_urls(pages, model, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[urls[r.page_id]]
    assert judge_urls(pages.limit(0), model, RULES).count() == 0
