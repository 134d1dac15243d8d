"""Test the URL filter against a pure-Python reference implementation. All URLs are synthetic."""

import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from musterbook.llm.queries import url_verdicts
from musterbook.llm.url_filter import classify_urls, build_rules_table
from tests.llm.support import get_physical_plan, add_conflicting_columns
from tests.support import values

RULES = [
    ("allow", "org/"),
    ("block", "example.org/en/1"),
    ("allow", "example.org/en/1"),
    ("allow", "a.example.org/en"),
    ("block", "Ads.test"),
    ("block", "com/dé/"),
    *(("block", f"site{i}.test/") for i in range(300)),
]
HOSTS = [
    "org",
    "Example.ORG",
    "a.example.org",
    "x.y.a.example.org",
    "badexample.org",
    "org.",
    "example.org:80",
    "ads.test",
    "site7.test",
    "É.com",
    "",
    "a." * 5000 + "org",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en/1",
    "/en/14?x=/es/",
    "/EN/1",
    "/dé/#a",
    "?/en/1",
    "#/",
    "/a\nb",
    "/r/http://x.org/",
]
URLS = [
    None,
    "",
    "example.org/en/1",
    "://",
    *(f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)),
]


def reference_url_filter(url, rules=RULES):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host = host.encode().lower().decode()
    path = slash + path
    matches = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host.lower()}") and path.startswith(
            slash + rule_path
        ):
            matches.append((len(rule), len(rule_host), verdict, rule))
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


@pytest.fixture
def pages(spark):
    ids = [None, 1, *range(1, len(URLS))]
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({"page_id": ids, "url": [URLS[0], *URLS]}))
    )


def test_verdicts_match_reference_despite_hash_prefix_collisions(spark, pages):
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*RULES, ("block", None), strict=True)), ["verdict", "rule"])
    )
    classified_df = classify_urls(pages, rules_df, prefix_bytes=1)
    assert values(classified_df) == Counter(
        (page.page_id, *reference_url_filter(page.url)) for page in pages.collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(classified_df)
    )


def test_empty_rules_use_default_verdict(spark, pages):
    classified_df = classify_urls(pages, build_rules_table(spark, []), default="block")
    assert set(values(classified_df, "rule", "verdict")) == {(None, "block")}


def test_rejects_unknown_verdict(spark, pages):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, build_rules_table(spark, [("deny", "org/")]))


def test_url_verdicts_applies_all_five_rules(spark, tmp_path):
    rules = [
        ("allow", "org/"),
        ("block", "example.org/es/"),
        ("block", "example.org/en/1"),
        ("allow", "com/fr/"),
        ("block", "com/de/"),
    ]
    paths = ["/es/", "/es", "/fr/1", "/de/x"]
    urls = [
        *URLS,
        *(
            f"http://{host}{path}"
            for host, path in product(["www.example.org", "a.com", "a.net"], paths)
        ),
    ]
    spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = url_verdicts(spark, str(tmp_path))
    assert values(classified_df) == Counter(
        (page_id, *reference_url_filter(url, rules)) for page_id, url in enumerate(urls)
    )
    assert len(values(classified_df, "rule")) == len(rules) + 1
