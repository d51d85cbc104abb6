"""Address rules against a plain version, and the learnt verdicts on hosts kept from training."""

from __future__ import annotations

import random
import re

from careledger.llm.url_filter import RULES, UrlModel, filter_urls, label_by_words


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url[url.index("://") + 3 :]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = (None, None)
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and len(rule) > len(best[0] or ""):
            best = rule, verdict
    return host, path, *best


ODD = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1", "https://example.com/en/", "https://example.com/en",
    "https://notexample.com/en/1", "https://a.www.example.com/en/x?y#z", "https://x.net/es/", "https://net/fr/1", "https://x.net",
    "https://x.com", "https://x.com?u=http://y.net/es/", "x://y.net/fr/\n2", "https://Ünï.net/ES/1", "ftp://x.org/" + "ab/" * 50_000,
    "://x.com/", "a\n://b.com/c",
]


def test_rules_match_a_plain_version(spark):
    rows = [(i, url, "made-up", "made-up") for i, url in enumerate(ODD + ODD[:3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    found = filter_urls(pages, UrlModel(label_by_words(pages))).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, verdict = plain_rule(rows[row.page_id][1])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def made_up_urls(seed, count):
    """Plain hosts, and hosts of joined words with numbers and many parameters; all made up."""
    pick = random.Random(seed)
    for _ in range(count):
        word = "".join(pick.choices("aeinorst", k=pick.randrange(4, 9)))
        if pick.random() < 0.3:
            yield f"http://{word}-{pick.randrange(999)}.example.org/{pick.randrange(10**6)}?a={pick.random()}&b=1&c=2", True
        else:
            yield f"https://{word}.example.org/{word}/{pick.choice(['', 'about', 'p?id=1'])}", False


def test_learns_from_labels(spark):
    model = UrlModel(spark.createDataFrame(list(made_up_urls(1, 1500)), "url string, blocked boolean"))
    held_out = list(made_up_urls(2, 500))
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(held_out)], "page_id long, url string")
    found = filter_urls(pages, model).collect()
    assert sum((r.verdict == "block") == held_out[r.page_id][1] for r in found) >= 0.95 * len(held_out)


def test_labels_by_words(spark):
    urls = spark.createDataFrame([("https://Free-Bets.example.org/",), ("https://alphabets.org/casino",), (None,)], "url string")
    assert {r.url: r.blocked for r in label_by_words(urls).collect()} == {
        "https://Free-Bets.example.org/": True, "https://alphabets.org/casino": False,
    }


def test_empty_table_and_one_kind_of_label(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(none, UrlModel(label_by_words(none))).count() == 0
    one = spark.createDataFrame([(1, "https://x.org/")], "page_id long, url string")
    for blocked, verdict in ((True, "block"), (False, "allow")):
        model = UrlModel(spark.createDataFrame([("https://y.org/", blocked)], "url string, blocked boolean"))
        assert filter_urls(one, model).first().verdict == verdict
