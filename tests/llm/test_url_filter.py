"""URL verdicts against plain matching. The addresses are made up for the test."""

import random
import re

import pytest

from storepulse.llm.url_filter import RULES, UrlRule, WildcardAutomaton, judge_urls

SCHEMA = "page_id long, url string, rule string, host int"


def plainly(url, rules, default="allow"):
    """Host, path, rule and verdict by one regular expression for each rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    as_pattern = lambda text: re.escape(text).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    fitting = [r for r in rules if re.match(rf"(?s)[^/]*\.{as_pattern(r.host + r.path)}", f".{host}{path}")]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else default


URLS = [
    None, "", "no scheme/org/", "http://", "http://a.org", "http://a.org/", "HTTP://WWW.Example.ORG/es/1", "http://example.org/en/12",
    "http://notexample.org/es/", "http://example.org/en/2", "x://a.com/fr/", "x://a.com/de/y?z", "x://a.com/b.org/", "x://com/de/",
    "x://a.com#/de/", "x://É.Org/é", "x://a.org:80/", "x://y://a.org/", "\nx://a.org/\n", "x://.org/", "x://org/" + "long/" * 5000, "x://a.com/x.com/de/",
]


def test_pages(spark):
    rows = [(i, url, "clash", i) for i, url in enumerate(URLS)] + [(None, URLS[5], None, None)] * 2
    found = judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, found)) == sorted(
        str(type(found[0])(page_id=i, host=h, path=p, rule=r, verdict=v)) for i, url, *_ in rows for h, p, r, v in [plainly(url, RULES)]
    )
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_many_rules_over_several_words(seed):
    rng = random.Random(seed)
    text = lambda letters, most: "".join(rng.choice(letters) for _ in range(rng.randint(1, most)))
    rules = [UrlRule(rng.choice(["allow", "block"]), text("ab.*?", 4), "/" + text("ab/*?", 3)) for _ in range(60)]
    automaton = WildcardAutomaton(rules)
    addresses = [f".{text('abc.', 6)}/{text('abc/', 8)}" for _ in range(400)]
    fits = automaton.fits(addresses)
    for address, row in zip(addresses, fits):
        expected = [plainly("x://" + address[1:], [r])[2] is not None for r in rules]
        assert row.tolist() == expected, address


def test_no_rules(spark):
    found = judge_urls(spark.createDataFrame([(1, "http://a.b/", "", 0)], SCHEMA), rules=(), default="block").collect()
    assert [tuple(r) for r in found] == [(1, "a.b", "/", None, "block")]
