"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql import functions as F

from caretrail.llm.jobs import URL_RULES
from caretrail.llm.url_filter import RULE_SCHEMA, classify_pages
from caretrail.llm.urls import resolve_url
from tests.llm.texts import ascii_lower

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target):
    return f'<head><link rel="stylesheet" href="/s.css"><LINK href="{target}"\nREL=canonical></head>'


def brute_force_rule_match(url, rules):
    """Return the URL's host and path, plus the name and action of the longest matching rule, if any."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (-len(domain + prefix), action, domain + prefix)
        for domain, prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, action, rule = min(matching_rules, default=(0, None, None))
    return host, path, rule, action


def ruling_of(row):
    return row.host, row.path, row.rule, row.rule and row.verdict


def test_classification_matches_brute_force_with_thousands_of_rules_per_site(
    frame, as_on_a_cluster
):
    rng = random.Random(1)
    hosts = ["test", "big.test", "a.big.test"]

    def generate_path(min_length, max_length):
        return "/" + "".join(
            rng.choices("abé😀/", k=rng.randint(min_length, max_length))
        )

    rules = [
        (rng.choice(hosts), generate_path(3, 7), rng.choice(["allow", "block"]))
        for _ in range(3000)
    ]
    urls = [
        f"http://{rng.choice([*hosts, 'notbig.test', 'other'])}{generate_path(0, 9)}"
        for _ in range(1000)
    ]
    pages_df = frame(
        PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    actual = sorted(
        classify_pages(
            pages_df, frame(RULE_SCHEMA, rules), common_redirects=False
        ).collect()
    )
    assert list(map(ruling_of, actual)) == [
        brute_force_rule_match(url, rules) for url in urls
    ]


def test_longest_matching_rule_takes_precedence(corpus, frame):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://bare.net?x/y": ("bare.net", "", None, "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://example.com/de/a://b.org/fr/": (
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/den": ("example.com", "/den", None, "allow"),
        "http://x.org/fr/"
        + "a" * 100_000: ("x.org", "/fr/" + "a" * 100_000, "org/fr/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("TIE.test", None, "block"),
        ("tie.test", "", "allow"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    pages_df = corpus(
        [(None, url, None) for url in cases] * 2, PAGES_SCHEMA
    ).withColumn("host", F.lit(1))
    actual = classify_pages(
        pages_df, frame(RULE_SCHEMA, [*URL_RULES * 2, *edge_case_rules])
    ).collect()
    assert Counter(row[1:5] for row in actual) == Counter([*cases.values()] * 2)


def test_block_propagates_to_all_aliases_unless_one_is_allowed(corpus, frame):
    make_refresh_html = "<meta content=\"0; URL='{}'\" http-equiv=Refresh>".format
    blocked_canonical_html = make_canonical_html("http://bad.net/")
    cases = [
        ("http://a.test/x/1", make_canonical_html("../2?a=1&amp;b=2"), "block", "net/"),
        (
            "https://a.test:443/2?a=1&utm_source=feed&b=2#top",
            make_refresh_html("//short.test/z"),
            "block",
            "net/",
        ),
        ("http://www.a.test/x/1/index.html", None, "block", "net/"),
        (
            "http://a.test/2?a=2",
            f"<!-- {blocked_canonical_html} --><script>'{blocked_canonical_html}'</script><a href='http://bad.net/'>",
            "allow",
            None,
        ),
        *(
            (f"http://fan{i}.test/", blocked_canonical_html, "block", "net/")
            for i in range(100)
        ),
        (
            "http://mirror.test/",
            make_canonical_html("http://x.org/fr/"),
            "allow",
            "org/fr/",
        ),
        ("http://spam.net/", make_canonical_html("http://mirror.test"), "block", None),
        (
            "http://example.net/en/",
            make_canonical_html("http://other.net/"),
            "allow",
            None,
        ),
        ("http://self.test/", make_canonical_html("#top"), "allow", None),
        (None, blocked_canonical_html, "allow", None),
    ]
    pages_df = corpus(
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)], PAGES_SCHEMA
    )
    redirects_df = frame(
        "url string, target string",
        [("http://short.test/z", "http://uncrawled.net/"), (None, None)],
    )
    actual = (
        classify_pages(pages_df, frame(RULE_SCHEMA, URL_RULES), redirects_df)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.alias_rule) for row in actual] == [
        case[2:] for case in cases
    ]


def test_resolve_url_matches_urljoin(frame):
    references = (
        "g ./g/ /g //g/h ?y #s g?y/../x#s . .. ../g ../../../g /./g ftp://x/y".split()
    )
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q#f", "https://a")
        for reference in references
    ]
    actual = (
        frame("base string, ref string", pairs)
        .select(resolve_url(F.col("base"), F.col("ref")))
        .collect()
    )
    assert [url for (url,) in actual] == [urljoin(*pair) for pair in pairs]
