"""URL allowlists and blocklists.

A rule is a host with an optional path prefix, such as ``example.org/forum/``. It matches that host
and all its subdomains. Matching takes two lookups: the URL's domain suffixes give the lengths of
the path prefixes that have rules, then its path truncated to those lengths gives the matching rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    translate,
)

from shelfwork.llm.digest_index import DigestIndex, build_digest_index
from shelfwork.operators.ranking import first_per_key
from shelfwork.storage.scratch import materialize

Verdict = Literal["allow", "block"]

# Maximum size of an index that is copied to every executor's local disk.
MAX_INDEX_BYTES = 1 << 31

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class UrlFilter:
    """Compiled rules that allow or block pages by their ``url``.

    The host runs from the first ``://`` to any of ``/?#``, is ASCII-lowercased, and includes any
    port or user name. The path runs from there to any of ``?#``. Both are empty if the URL is null
    or has no ``://``. The longest matching rule applies, with ties going to the longer host. If no
    rule matches, the verdict is ``default``.

    Each row is evaluated independently, including duplicates. Empty input produces empty output.
    """

    entries: DataFrame
    index: DigestIndex | None
    longest_host: int
    default: Verdict

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``host``, ``path``, ``rule`` (null if none matches) and ``verdict``."""
        added_cols = ("host", "path", "rule", "verdict")
        other_cols = (
            col("page")[name].alias(name) for name in pages.drop(*added_cols).columns
        )
        return self._judged(pages).select(*other_cols, *added_cols)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the allowed rows unchanged."""
        return self._judged(pages).filter("verdict = 'allow'").select("page.*")

    def _judged(self, pages: DataFrame) -> DataFrame:
        url = coalesce("url", lit(""))
        parsed_pages = pages.select(
            struct("*").alias("page"),
            _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        matched = (
            self._probed(parsed_pages) if self.index else self._joined(parsed_pages)
        )
        verdict = coalesce("match.verdict", lit(self.default)).alias("verdict")
        return matched.select("page", "host", "path", "match.rule", verdict)

    def _probed(self, parsed_pages: DataFrame) -> DataFrame:
        index = self.index
        max_host_length = self.longest_host

        @arrow_udf("struct<rule: string, verdict: string>")
        def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            matches = _match_longest_rules(
                index, max_host_length, hosts.to_pylist(), paths.to_pylist()
            )
            return pa.array(matches, _MATCH_TYPE)

        return parsed_pages.withColumn(
            "match", match.asNondeterministic()("host", "path")
        )

    def _joined(self, parsed_pages: DataFrame) -> DataFrame:
        """Match rules using joins instead of the index, once per distinct host and path."""
        labels = f"split(right(host, {self.longest_host + 1}), '[.]') AS labels"
        domains = "transform(labels, (_, n) -> array_join(slice(labels, n + 1, size(labels)), '.'))"
        distinct_urls = parsed_pages.select("host", "path").distinct()
        matching_rules = (
            distinct_urls.selectExpr("*", labels)
            .selectExpr("host", "path", f"explode({domains}) AS domain")
            .join(self.entries.selectExpr("key AS domain", "path_lengths"), "domain")
            .selectExpr(
                "*",
                "explode(transform(path_lengths, n -> domain || left(path, n))) key",
            )
            .join(self.entries.select("key", "verdict").dropna(), "key")
        )
        longest_first = [F.length("key").desc(), F.length("domain").desc()]
        matches = first_per_key(
            matching_rules, ["host", "path"], longest_first
        ).selectExpr("host", "path", "struct(key AS rule, verdict) AS match")
        return parsed_pages.join(materialize(matches), ["host", "path"], "left")


def build_url_filter(
    rules: DataFrame, default: Verdict = "allow", max_index_bytes: int = MAX_INDEX_BYTES
) -> UrlFilter:
    """Build a URL filter from rows of ``rule`` and ``verdict``.

    Rows with a null in either column are ignored, and block takes precedence if a rule has both
    verdicts. Filtering needs no shuffle if the index fits in ``max_index_bytes``, and falls back to
    joins otherwise.
    """
    host = substring_index("rule", "/", 1)
    parsed_rules = rules.dropna(subset=["rule", "verdict"]).select(
        _lower_ascii(host).alias("host"),
        substr("rule", F.length(host) + 1).alias("path"),
        "verdict",
    )
    stack_expr = "stack(2, host || path, verdict, NULL, host, NULL, length(path))"
    entries = materialize(
        parsed_rules.selectExpr(f"{stack_expr} AS (key, verdict, path_length)")
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
            expr(
                "max(verdict) FILTER (WHERE verdict NOT IN ('allow', 'block')) AS unknown"
            ),
        )
    )
    index_bytes, max_host_length, invalid_verdict = entries.selectExpr(
        "ifnull(sum(octet_length(key) + 4 * size(path_lengths) + 32), 0)",
        "ifnull(max(length(substring_index(key, '/', 1))), 0)",
        "max(unknown)",
    ).first()
    if {default, invalid_verdict} - {"allow", "block", None}:
        raise ValueError(
            f"a verdict is 'allow' or 'block', not {invalid_verdict or default!r}"
        )
    entries = entries.drop("unknown")
    index = (
        build_digest_index(entries, index_bytes)
        if index_bytes <= max_index_bytes
        else None
    )
    return UrlFilter(entries, index, max_host_length, default)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rules(
    index: DigestIndex, max_host_length: int, hosts: list[str], paths: list[str]
) -> Iterator[tuple[str, str] | None]:
    domains = {
        host: _get_domain_suffixes(host[-max_host_length - 1 :]) for host in set(hosts)
    }
    domain_entries = index.find(
        list({domain for suffixes in domains.values() for domain in suffixes})
    )

    def iter_candidates(host: str, path: str) -> Iterator[str]:
        for domain in filter(domain_entries.__contains__, domains[host]):
            yield from (
                domain + path[:length]
                for length in domain_entries[domain]["path_lengths"]
            )

    rule_entries = index.find(
        list({key for url in zip(hosts, paths) for key in iter_candidates(*url)})
    )
    verdicts = {
        key: entry["verdict"] for key, entry in rule_entries.items() if entry["verdict"]
    }
    for url in zip(hosts, paths):
        rule = max(
            filter(verdicts.__contains__, iter_candidates(*url)), key=len, default=None
        )
        yield None if rule is None else (rule, verdicts[rule])


def _get_domain_suffixes(host: str) -> list[str]:
    """Return the host and all its parent domains, longest first."""
    labels = host.split(".")
    return [".".join(labels[start:]) for start in range(len(labels))]
