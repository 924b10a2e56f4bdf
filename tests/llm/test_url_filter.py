import re

from cases import as_rows

from dialsense.llm import url_filter as U

# Invented URLs.
URLS = ["http://www.a.example.org/es/1", "https://EXAMPLE.org/es/x?q=1", "http://example.org/en/12#f", "http://example.org/en/2",
        "http://badexample.org/es/", "http://org/", "http://x.org", "http://a.com/fr/1", "http://a.com/de/1", "http://a.com/en",
        "ftp://m.b.net/listed.html", "http://b.net/listed?utm=1", "http://b.net/other", "no scheme", "", None, "://", "a://b://c/d",
        "http://É.com/fr/", "http://x.com?u=http://y.org/", "http://b.net\n/listed"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p) for h, p in (("org", "/"), ("example.org", "/es/"), ("example.org", "/en/1"),
                                             ("com", "/fr/"), ("com", "/de/"))
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, default=(0, None))[1]


def test_rules_and_listed_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, word string")
    listed = spark.createDataFrame([("b.net/listed",), ("b.net/listed",), (None,), ("a.example.org/es/1",)], "url string")
    judged = U.judge_pages(pages, listed)
    assert as_rows(judged, "page_id", "host", "path", "rule") == sorted(
        ((i, *expected(u)) for i, u in enumerate(URLS * 2)), key=repr)
    verdicts = {r.page_id: r.verdict for r in judged.collect()}
    assert [i for i in range(len(URLS)) if verdicts[i] == "block"] == [0, 1, 2, 8, 10, 11]
    assert U.judge_pages(pages, listed.limit(0)).count() == len(URLS) * 2
    assert U.judge_pages(pages.limit(0), listed).count() == 0


def test_the_filter_passes_every_listed_url(spark):
    listed = spark.range(5000).selectExpr("concat('h.net/', id) AS url")
    pages = listed.selectExpr("monotonically_increasing_id() AS page_id", "concat('http://', url) AS url")
    assert U.judge_pages(pages, listed).where("verdict = 'block'").count() == 5000
