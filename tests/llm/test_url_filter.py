"""Test URL filtering against brute force and check that the Bloom filter cascade is exact. The sites are fictional."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matside.llm import queries
from matside.llm.bloom import build_cascade
from matside.llm.url_filter import apply_url_rules, create_rules_df
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpora import make_corpus_df, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(make_corpus_df(spark, urls).toDF("page_id", "url"))


def brute_force_url_filter(page_id, url, rules, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return {
        "page_id": page_id,
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
    }


@pytest.mark.parametrize("by_join, default", [(False, "allow"), (True, "block")])
def test_longest_matching_rule_takes_precedence(spark, hot_keys, by_join, default):
    rng = random.Random(1)

    def random_host(label_counts):
        return ".".join(
            rng.choices(["a", "b", "ab", "net", "é"], k=rng.choice(label_counts))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/🤼"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host([2, 3]), random_path())
        for _ in range(400)
    ]
    urls = [
        f"https://{random_host([1, 2, 3, 4]).upper()}{random_path()}{rng.choice(['', '?/x', '#/'])}"
        for _ in range(3_000)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://a.b:80/x",
        "x://a.b./x",
        "x:///a.b",
        "?u=x://a.b/x\ny",
    ]
    urls += [f"x://{'a.' * 50_000}b/x", f"x://a.b{'/long' * 1_001}"]
    rules += [("block", f"{'a.' * 200}b", ""), ("block", "a.b", "/long" * 1_000)]
    rows = [*enumerate(urls), *[(7, urls[7])] * 30, (None, urls[8])]
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*rules)), ["verdict", "host", "path"])
    )
    actual_df = apply_url_rules(
        pages(spark, rows), with_conflicting_columns(rules_df), default, by_join=by_join
    )
    assert_same_rows(
        actual_df, [brute_force_url_filter(*row, rules, default) for row in rows]
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(
        universe_df.filter("id % 40 = 0").select("key"),
        5_000,
        universe_df.select("key"),
        200_000,
    )
    assert (
        len(cascade.levels) > 3
        and sum(level.bits for level in cascade.levels) < 20 * 5_000
    )
    assert universe_df.filter(
        cascade.holds(F.col("key")) != (F.col("id") % 40 == 0)
    ).isEmpty()


def test_plan_is_single_scan_without_python_udfs(spark, corpus_dir):
    plan = get_executed_plan(queries.url_verdicts(spark, corpus_dir))
    assert not re.search("Join|Exchange|Python|Arrow|html", plan)


def test_empty_tables_and_malformed_rules(spark):
    single_page_df = pages(spark, [(1, "x://a.net/b")])
    assert apply_url_rules(single_page_df, create_rules_df(spark, [])).collect() == [
        (1, "a.net", "/b", None, "allow")
    ]
    assert apply_url_rules(
        pages(spark, []), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="choose by_join"):
        apply_url_rules(
            single_page_df,
            create_rules_df(spark, queries.URL_RULES),
            max_cascade_bytes=0,
        )
    with pytest.raises(Exception, match="malformed URL rule: deny net /"):
        apply_url_rules(single_page_df, create_rules_df(spark, [("deny", "net", "/")]))
