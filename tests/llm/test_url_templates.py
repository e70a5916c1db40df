import re

from followrank.llm.url_templates import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def plain_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    return re.sub("[A-Z]", lambda m: m.group().lower(), host), re.match(r"[^?#]*", rest[len(host) :]).group()


def test_rules_decide_first(spark):
    urls = [
        "https://a.example.org/es/x", "https://example.org/en/12?q", "https://example.org/en/2", "http://Example.ORG", "http://org/", "ftp://badexample.org/es/1",
        "http://example.org.net/es/", None, "", "no scheme/es/", "x://", "a://b://c/d", "http://h?x/y", "http://h#x", "http://h/a\nb/c",
    ]
    rows = [(i, u, "x", 0) for i, u in enumerate(urls)] + [(0, urls[0], "x", 0)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, template int"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path) == plain_parts(r.url)
    by_id = {r.page_id: (r.rule, r.verdict) for r in found}
    assert [by_id[i] for i in range(7)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, by_id[3][1]), ("org/", "allow"), ("org/", "allow"), (None, by_id[6][1]),
    ]


def test_templates_judge_the_rest(spark):
    # Made-up shop: blocked sections on one host tell about the same sections elsewhere.
    rows = [f"http://{h}/{part}/{i}/view" for h in ("a.org", "b.net") for part in ("spam", "news", "blog") for i in range(60)]
    found = judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), {"org/": "allow", "a.org/spam/": "block"}).collect()
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in found} == {
        (h, part, "block" if part == "spam" else "allow") for h in ("a.org", "b.net") for part in ("spam", "news", "blog")
    }
    assert {r.template for r in found if r.host == "a.org"} == {"/spam/*/view", "/blog|news/*/view"}
    assert {r.template for r in found if r.host == "b.net"} == {"/spam/*/view", "/blog/*/view", "/news/*/view"}


def test_without_rules_or_rows(spark):
    assert [r.verdict for r in judge_urls(spark.createDataFrame([("http://a/b",)], "url string"), {}).collect()] == ["allow"]
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
