import random

import pytest
from pyspark.sql.functions import col

from coverledger.errors import InputError
from coverledger.llm.bloom_cascade import BloomCascade
from coverledger.llm.reports import URL_RULES
from coverledger.llm.url_filter import classify_urls
from tests.llm.corpora import documents

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = documents(spark, list(enumerate(urls)), PAGES)
    classified_df = classify_urls(
        pages_df, documents(spark, list(rules), RULES), **options
    )
    return [row[2:] for row in sorted(classified_df.collect())]


def test_multilevel_bloom_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") % 20 == 0
    cascade = BloomCascade.of(
        universe.filter(is_member), universe, universe_size=200_000
    )
    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.contains(col("key")) != is_member).isEmpty()
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 10_000


def test_parses_and_classifies_example_urls(spark):
    expected = {
        "https://M.EXAMPLE.org/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "a://com/de/\nb://org/": ("com", "/de/\nb://org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.com/de/"
        + "x" * 100_000: ("a.com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, expected, URL_RULES) == list(expected.values())


@pytest.mark.parametrize("rules_per_pass", [1000, 70])
def test_large_rule_set_matches_brute_force_reference(spark, rules_per_pass):
    rng = random.Random(7)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "d"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    pages = [make_host_and_path() for _ in range(1500)]
    urls = [f"http://{host}{path}" for host, path in pages]
    actual = run_url_filter(
        spark, urls, rules, default="block", rules_per_pass=rules_per_pass
    )
    for (host, path), row in zip(pages, actual, strict=True):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        assert row == (host, path, rule, verdict)


def test_handles_duplicate_null_empty_and_invalid_rules(spark):
    rules = [("A.com", None, "block")] * 2 + [
        (None, "/", "block"),
        ("b.com", "/", None),
    ]
    urls = ["http://a.com", "http://b.com/"]
    assert [row[2:] for row in run_url_filter(spark, urls, rules)] == [
        ("a.com", "block"),
        (None, "allow"),
    ]
    assert [row[2:] for row in run_url_filter(spark, urls, [])] == [(None, "allow")] * 2
    with pytest.raises(InputError, match="Not a usable rule"):
        run_url_filter(spark, urls, [("a.com", "/", "deny")])
