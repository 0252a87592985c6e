"""URL verdicts agree with trying every rule on every URL."""

import random
import re

from fleetlabel.llm.url_rules import ALLOW, BLOCK, SPAM_PATTERNS, HostPathRule, PatternRule, judge_urls

RULES = [HostPathRule("org/", ALLOW), HostPathRule("example.org/es/", BLOCK), HostPathRule("example.org/en/1", BLOCK),
         HostPathRule("com/fr/", ALLOW), HostPathRule("com/de/", BLOCK), HostPathRule("b.com/Fr/x", BLOCK), HostPathRule("a-b.net", BLOCK)]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for r in RULES:
        h, slash, p = r.text.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append(((len(r.text), len(h)), r.text, r.verdict))
    if fits:
        return (host, path, *max(fits)[1:])
    hit = any(re.search(p.regex, (url or "").lower()) for p in SPAM_PATTERNS)
    return host, path, None, BLOCK if hit else ALLOW


def test_against_every_rule(spark):
    rng = random.Random(3)
    hosts = ["example.org", "www.Example.ORG", "example.com", "notexample.org", "b.com", "a-b.net", "org", "x.cheap-pills.net", "xorg", "a.b.com:80", "é.org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/198", "/en/2", "/fr/", "/fr", "/de/é", "/Fr/x", "/Fr/xy", "/es", "//es/", "/casino"]
    urls = [None, "", "example.org/es/1", "://", "http://", "http://org/?://com/fr/", "mailto:a@b.org"]
    urls += [rng.choice(["http://", "HTTPS://", "://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/es/", "#a", "?a#b"]) for _ in range(600)]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert rows == {i: _expected(u) for i, u in enumerate(urls)}


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages, [], []).first().verdict == ALLOW
    assert judge_urls(pages, [], [PatternRule("a[.]org", "org")]).first().verdict == BLOCK
