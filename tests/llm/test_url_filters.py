"""Tests for URL filtering. All URLs and rules are synthetic."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from shelfwork.definitions import definition
from shelfwork.llm import digest_index, queries
from shelfwork.llm.url_filters import MAX_INDEX_BYTES, build_url_filter
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpus import count_rows, fold

RULES = {
    "test/": "allow",
    "ads.test": "block",
    "ok.ads.test/": "allow",
    "a.test/x": "block",
    "test/x/y": "allow",
    "test/x/y/é": "block",
    "É.test/": "block",
}
HOSTS = [
    "test",
    "ADS.Test",
    "ok.ads.test",
    "bads.test",
    "a.test",
    "b.a.test",
    "test.other",
    "",
]
HOSTS += [
    "É.test",
    "é.test",
    "ads.test:80",
    "ads.test.",
    ".test",
    "x." * 50_000 + "ads.test",
]
PATHS = [
    "",
    "/",
    "/x",
    "/X",
    "/x/y",
    "/x/y/é/z?q",
    "?/x",
    "#/x",
    "/x#y",
    "/\n" + "z" * 100_000,
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [None, None, "", "ads.test/x", "://ads.test", "a/b?to=x://ads.test/x://test/"]


def reference_verdict(url: str | None, default: str) -> tuple:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path, matches = fold(host), slash + rest, []
    for rule in RULES:
        domain = rule.partition("/")[0]
        if f".{host}".endswith(f".{domain}") and path.startswith(rule[len(domain) :]):
            matches.append((len(rule), len(domain), rule))
    rule = max(matches)[2] if matches else None
    return host, path, rule, RULES.get(rule, default)


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, "rule string, verdict string")


@pytest.mark.parametrize(
    ("max_index_bytes", "default"),
    [(MAX_INDEX_BYTES, "allow"), (0, "block")],
    ids=["index", "join"],
)
def test_edge_case_urls_match_brute_force(spark, monkeypatch, max_index_bytes, default):
    monkeypatch.setattr(digest_index, "SHARD_BYTES", 100)
    edge_case_rules = [
        ("ADS.test", "allow"),
        ("test/", "allow"),
        (None, "block"),
        ("other", None),
    ]
    rules_df = create_rules_df(spark, [*RULES.items(), *edge_case_rules])
    url_filter = build_url_filter(rules_df, default, max_index_bytes)
    assert (
        len(url_filter.index.files) > 2 if max_index_bytes else url_filter.index is None
    )

    schema = "url string, host int, page int, match int, `key.dotted` int"
    pages_df = spark.createDataFrame([(url, 1, 2, 3, 4) for url in URLS], schema)
    expected_verdicts = [
        (url, 2, 3, 4, *reference_verdict(url, default)) for url in URLS
    ]
    assert count_rows(url_filter.judge(pages_df)) == Counter(expected_verdicts)
    expected_allowed = [
        (row[0], 1, 2, 3, 4) for row in expected_verdicts if row[-1] == "allow"
    ]
    assert count_rows(url_filter.keep_allowed(pages_df)) == Counter(expected_allowed)
    assert url_filter.judge(pages_df.limit(0)).collect() == []


def test_probe_resolves_hash_collisions_by_key():
    shard = pa.record_batch({"digest": [-5, 7, 7, 7, 9], "key": list("abcde")})
    hits = digest_index.probe(
        shard, np.array([7, 7, 7, -5, 9, 8, 10]), pa.array(list("dxbaxce"))
    )
    assert sorted(hits) == [0, 1, 3]


def test_index_unpickles_without_library_installed():
    pickled_index = cloudpickle.dumps(digest_index.DigestIndex((), 1))
    script = "import pickle, sys; sys.modules['shelfwork'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_index, check=True)


def test_uses_default_without_rules_and_rejects_unknown_verdicts(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    verdicts_df = build_url_filter(create_rules_df(spark, []), "block").judge(pages_df)
    assert rows(verdicts_df, "rule", "verdict") == [(None, "block")]
    with pytest.raises(ValueError, match="'ban'"):
        build_url_filter(
            create_rules_df(spark, [("a.test", "ban"), ("a.test", "block")])
        )


def test_sample_verdicts_match_reference_sql_without_shuffle(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(verdicts_df, definition("llm/url_verdicts"), sample_dir)
