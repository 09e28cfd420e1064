"""The URL filter on made-up addresses."""

import pytest
from pyspark.sql import functions as F

from salesight.llm.url_filter import Rule, Splitter, count_words, judge_urls, url_parts

RULES = (Rule("block", "net"), Rule("allow", "good.net", "/en/"))


def test_names_split_into_their_likeliest_words():
    split = Splitter({"the": 1000, "river": 50, "bank": 50, "on": 500, "a": 900})
    assert split["theriverbank"] == ("the", "river", "bank")
    assert split["casinoriver"] == ("casino", "river")
    assert split.words("onlinébank.Example/77-42") == ["onlin", "é", "bank", "example", "0", "0"]
    assert split[""] == ()


def test_most_frequent_words(spark):
    texts = spark.createDataFrame([("the the the THE cat cat. a1dog",), ("cat",), (None,), ("z" * 30,)], "text string")
    assert count_words(texts) == {"the": 4, "cat": 3, "a": 1, "dog": 1}
    assert count_words(texts, 3) == {"the": 4, "cat": 3}
    assert count_words(texts.limit(0)) == {}


def test_url_parts(spark):
    urls = ["HTTP://WWW.Äa.Com/Path?x#y", "http://h#/p", "http://h?/p", "no address", None, "", "a://b://c/d", "://h/\n/x"]
    host, path = url_parts(F.col("url"))
    found = [tuple(r) for r in spark.createDataFrame([(u,) for u in urls], "url string").select(host, path).collect()]
    assert found == [("www.Äa.com", "/Path"), ("h", ""), ("h", ""), ("", ""), ("", ""), ("", ""), ("b:", "//c/d"),
                     ("h", "/\n/x")]


def test_rules_come_before_the_learned_verdict(spark):
    # Made-up sites: two names hold a known word; "megafarm" shares only their other words.
    good = [f"http://{name}.org/news/{i}" for name in ("gardenclub", "rivertown", "booksandtea", "oldmill") for i in range(3)]
    bad = ["http://casinomegafarm.org/", "http://pokermegafarm.com/", "http://spammegafarm.com/x"]
    odd = ["http://megafarm.com/", "http://sub.good.net/en/1", "http://good.net/fr/1", "http://net?x", None, "x" * 50_000]
    pages = spark.createDataFrame(list(enumerate(good + bad + odd)) + [(0, good[0]), (None, good[0])], "page_id long, url string")
    texts = spark.createDataFrame([("mega farm garden club river town books and tea old mill news " * 40,), (None,)], "text string")
    rows = judge_urls(pages.withColumn("host", F.lit(1)).withColumn("odds", F.lit("x")), texts, RULES).collect()
    assert len(rows) == pages.count()
    by_id = {r.page_id: r for r in rows}
    assert all(by_id[i].verdict == "allow" for i in range(len(good)))
    assert all(by_id[len(good) + i].verdict == "block" for i in range(4))
    rest = [(by_id[i].rule, by_id[i].verdict) for i in range(len(good) + 4, len(good) + 9)]
    assert rest == [("good.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]


@pytest.mark.parametrize("urls", [[], [(1, None)]])
def test_tables_without_addresses(spark, urls):
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame([], "text string"), RULES).collect()
    assert [r.verdict for r in rows] == ["allow"] * len(urls)
