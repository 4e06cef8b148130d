"""URL filtering with host lists longer than one filter cascade holds, against plain membership."""

import random

import pytest
from pyspark.sql import functions as F

from tabflow.llm.url_filter import Rule, judge_urls


@pytest.fixture(scope="module")
def hosts():
    rng = random.Random(5)
    return [f"{''.join(rng.choices('abcdefgh', k=7))}.{rng.choice(['com', 'org', 'net'])}" for _ in range(6000)]


@pytest.mark.parametrize("part_keys", [10_000, 700])
def test_listed_hosts_are_told_apart_exactly(spark, hosts, part_keys):
    listed = set(hosts[::3])
    pages = [(i, f"HTTPS://{host.upper()}/a?b") for i, host in enumerate([*hosts, *hosts[:500]])] + [(-1, None), (-2, "no scheme")]
    table = [(h.title(), "x") for h in listed] + [("absent.example", "x"), (None, "x"), (hosts[0], "x")]
    found = judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        [Rule("allow", "net", "/a")],
        spark.createDataFrame(table, "host string, listed string"),
        part_keys=part_keys,
    ).collect()
    assert len(found) == len(pages)
    for row in found:
        host = [*hosts, *hosts[:500]][row.page_id] if row.page_id >= 0 else ""
        ruled = host.endswith(".net")
        assert (row.host, row.rule) == (host, "net/a" if ruled else None)
        assert row.verdict == ("block" if host in listed and not ruled else "allow")


def test_a_part_without_pages_or_hosts_is_no_error(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://b.com/")], "page_id long, url string")
    found = judge_urls(pages, [], F.lit(True), part_keys=1).collect()
    assert {(r.page_id, r.verdict) for r in found} == {(1, "block"), (2, "block")}
