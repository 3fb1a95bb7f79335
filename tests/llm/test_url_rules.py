from hypothesis import given
from hypothesis import strategies as st

from tideline.llm.url_rules import PAGE_RULES, Rule, RuleTrie, split_address, url_verdicts


def fits(rule, host, path):
    return (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)


def by_scan(rules, host, path):
    """Every rule tried in turn; the longest host wins, then the longest path."""
    found = max((r for r in rules if fits(r, host, path)), key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return found and (found.host + found.path, found.verdict)


labels = st.sampled_from(["com", "net", "a", "b", ""])
hosts = st.lists(labels, min_size=1, max_size=4).map(".".join)
paths = st.lists(st.sampled_from(["en", "e", "fr", ""]), max_size=4).map(lambda parts: "".join("/" + p for p in parts))


@given(st.dictionaries(st.tuples(hosts, paths), st.sampled_from(["allow", "block"]), max_size=8), hosts, paths)
def test_trie_agrees_with_a_scan_of_the_rules(rules, host, path):
    rules = [Rule(verdict, *place) for place, verdict in rules.items()]
    assert RuleTrie(rules).find(host, path) == by_scan(rules, host, path)


def test_address_parts():
    assert split_address("HTTP://WWW.Example.com/En/x?q#f") == ("www.example.com", "/En/x")
    assert split_address("a://b?x/y") == ("b", "")
    assert split_address("a://É.com#/x") == ("É.com", "")
    assert split_address("example.com/en/") == split_address("") == split_address(None) == ("", "")


def test_odd_rows_and_clashing_columns(spark):
    urls = [None, "", "x", "http://example.com", "http://example.com/", "http://WWW.example.com/en/1", "http://m.example.com/en/1", "http://a.net/fr/", "http://anet/fr/"]
    pages = spark.createDataFrame([(i if i else None, u, "x", "y") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, verdict string")
    rows = [tuple(r) for r in url_verdicts(pages, PAGE_RULES).collect()]
    assert sorted(rows[:9], key=str) == sorted(rows[9:], key=str)
    assert {(r[0], r[3], r[4]) for r in rows} == {
        (None, None, "allow"), (1, None, "allow"), (2, None, "allow"), (3, None, "allow"), (4, "com/", "allow"),
        (5, "www.example.com/en/", "allow"), (6, "example.com/en/", "block"), (7, "net/fr/", "block"), (8, None, "allow"),
    }
    assert url_verdicts(pages.limit(0), PAGE_RULES).collect() == []
