import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import assert_columns_unchanged, table, with_conflicting_columns
from wordprior.llm.bloom import BlockedBloomFilter
from wordprior.llm.url_filter import SiteRule, canonicalize_url, filter_urls
from wordprior.runtime import BROADCAST_SETTING


def create_urls_df(spark, *urls):
    """Create a DataFrame with a single ``url`` column. All URLs in these tests are synthetic."""
    return table(spark, zip(urls), "url string")


def create_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr("id", "'http://site.test/' || id AS url")


def test_canonicalizes_url_variants(spark):
    cases = [
        ("HTTPS://me@WWW.Shop.test.:443//a//b/index.html#top", "shop.test/a/b"),
        ("http://shop.test/a?utm_x=1&z=1&a=2", "shop.test/a?a=2&z=1"),
        ("http://shop.test:8080/A/?ref=x", "shop.test:8080/A"),
        ("http://shop.test?refund=1", "shop.test?refund=1"),
        ("shop.test/a", None),
        ("file:///a", None),
    ]
    urls_df = create_urls_df(spark, *dict(cases))
    assert_rows_equal(urls_df.select("url", canonicalize_url(col("url"))), cases)


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        SiteRule("block", "test"),
        SiteRule("allow", "shop.test", "/en/"),
        SiteRule("allow", "a.b.example"),
        SiteRule("block", "b.example", "/x/"),
    ]
    long_path = "/p" * 200_000
    cases = [
        (
            "http://M.Shop.TEST/en/1?q#f",
            "m.shop.test",
            "/en/1",
            "shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/1", "myshop.test", "/en/1", "test/", "block"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
        ("http://shop.test?to=/en/", "shop.test", "", None, "allow"),
        ("http://a.b.example/x/", "a.b.example", "/x/", "b.example/x/", "block"),
        ("https://www.bad.example/1/#x", "www.bad.example", "/1/", None, "block"),
        ("https://www.bad.example/1/#x", "www.bad.example", "/1/", None, "block"),
        ("http://bad.example/12", "bad.example", "/12", None, "allow"),
        ("a://ÄB\n/c://d", "Äb\n", "/c://d", None, "allow"),
        (f"http://c.example{long_path}", "c.example", long_path, None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist_df = create_urls_df(
        spark,
        *["http://bad.example/1"] * 2,
        "x://m.shop.test/en/1?q",
        "no scheme",
        None,
    )
    result_df = filter_urls(
        create_urls_df(spark, *(case[0] for case in cases)), blocklist_df, rules
    )
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)


@pytest.mark.parametrize("budget", [1, 10**7], ids=["saturated", "roomy"])
def test_bloom_filter_false_positives_do_not_block_urls(spark, setting, budget):
    with setting(BROADCAST_SETTING, budget):
        result_df = filter_urls(
            create_numbered_urls_df(spark, 6000),
            create_numbered_urls_df(spark, 0, 9000, 3),
        )
    assert_rows_equal(
        result_df.select("id", "listed"), [(i, i % 3 == 0) for i in range(6000)]
    )
    assert "ShuffledHashJoin" in get_physical_plan(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(5000).toDF("key"), 5000)
    candidates_df = bloom.probe(spark.range(105_000), col("id"), "passes").where(
        "passes"
    )
    assert candidates_df.where("id < 5000").count() == 5000
    assert candidates_df.count() < 5300


def test_handles_empty_inputs_and_conflicting_columns(spark):
    assert (
        filter_urls(create_urls_df(spark), create_urls_df(spark, "a://b")).count() == 0
    )
    columns = "key", "value", "digest", "block", "bits", "listed_passes"
    pages_df = with_conflicting_columns(
        create_urls_df(spark, "a://b"), "host", "listed", "verdict", *columns
    )
    result_df = filter_urls(pages_df, create_urls_df(spark))
    assert_columns_unchanged(result_df, *columns)
    assert_rows_equal(result_df.select("host", "verdict"), [("b", "allow")])
