from collections import Counter

from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.llm import corpus
from tillflow.llm.urls import ALLOW, BLOCK, BlockedBloomFilter, Rule, classify_urls

RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def make_pages_df(spark, urls):
    return corpus.make_documents_df(
        spark, [(1, url) for url in urls]
    ).withColumnRenamed("text", "url")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "a" * 100_000
    non_canonical_url = "ftp://me@WWW.spam.org.:443//a/?utm_id=1&y=2&x=1#z"
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", ALLOW),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://É.org/a://b\nc#d": ("É.org", "/a://b\nc", None, ALLOW),
        "http://listed.com/page": ("listed.com", "/page", "com/", ALLOW),
        non_canonical_url: ("me@www.spam.org.:443", "//a/", None, BLOCK),
        "http://spam.org/a?x=1": ("spam.org", "/a", None, ALLOW),
        f"http://spam.org{long_path}": ("spam.org", long_path, None, ALLOW),
        "spam.org/a?x=1&y=2": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_pages_df(
        spark, ["https://spam.org/a?x=1&y=2", "http://listed.com/page", None, ""] * 2
    )
    classified_df = classify_urls(
        make_pages_df(spark, list(cases) * 2), blocklist_df, RULES
    )
    rows = collect_rows(classified_df.select("url", "host", "path", "rule", "verdict"))
    assert Counter(rows) == {(url, *expected): 2 for url, expected in cases.items()}
    corpus.assert_extra_columns_preserved(classified_df, replaced=("verdict", "listed"))
    corpus.assert_native_plan(classified_df)


def test_verdicts_are_exact_with_saturated_bloom_filter_and_skewed_urls(
    spark, as_if_huge
):
    urls = [f"http://site.org/{n}" for n in range(900)] + ["http://site.org/3"] * 450
    blocklist = urls[:900:3]
    classified_df = classify_urls(
        make_pages_df(spark, urls), make_pages_df(spark, blocklist), bits_per_key=1
    )
    expected = Counter((url, BLOCK if url in blocklist else ALLOW) for url in urls)
    assert Counter(collect_rows(classified_df.select("url", "verdict"))) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select(col("id").cast("string").alias("key"), "id")
    bloom = BlockedBloomFilter(keys_df.where("id < 10000"), 10_000, bits_per_key=12)
    candidates_df = bloom.probe(keys_df, col("key"), "possible").where("possible")
    counts = dict(candidates_df.groupBy(col("id") < 10_000).count().collect())
    assert counts[True] == 10_000 and 0 < counts[False] < 300


def test_handles_empty_blocklist_and_empty_input(spark):
    pages_df = make_pages_df(spark, ["http://site.org/"])
    empty_df = make_pages_df(spark, [])
    assert [row.verdict for row in classify_urls(pages_df, empty_df).collect()] == [
        ALLOW
    ]
    assert classify_urls(empty_df, pages_df).collect() == []
