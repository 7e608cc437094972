"""Allow and block rules for web addresses, looked up in a trie.

The trie's first levels are host labels from the top-level domain down, the
next ones path segments. A rule covers its host with all subdomains, and every
path that starts with its own. Of the rules that fit an address the deepest in
the trie wins, whether it allows or blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.text import ascii_lower


@dataclass
class Node:
    """Trie node: children by host label or whole path segment, and the rules that end here.

    ``rules`` maps the start of the next path segment to a rule and its
    verdict, None to rules without a path.
    """

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str | None, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: dict[str, str]) -> Node:
    """Trie of rules written like ``example.com/en/``, each with its verdict."""
    root = Node()
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, start = path.split("/") if slash else [None]
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.rules[start] = (rule, verdict)
    return root


def look_up(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule that decides on an address and its verdict, or None."""
    found, above = None, trie
    for label in reversed(host.split(".")):
        node = above = above.labels.get(label)
        if node is None:
            break
        segments = path.split("/")[1:] if path.startswith("/") else []
        found = node.rules.get(None, found)
        for segment in segments:
            fitting = [start for start in node.rules if start is not None and segment.startswith(start)]
            found = node.rules[max(fitting, key=len)] if fitting else found
            node = node.segments.get(segment)
            if node is None:
                break
    return found


def host_of(url: Column) -> Column:
    """Host of an address, A-Z lower-cased; empty without ``://`` or for null."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path of an address, up to its query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: dict[str, str], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (a struct of all columns of ``pages``), ``host``, ``path``, ``rule`` and ``verdict``.

    Addresses that no rule fits, null ones among them, have no ``rule`` and
    the verdict ``default``. The trie goes to every executor once; its size
    is that of the rule list, which the caller holds in memory.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [look_up(trie.value, host, path) for host, path in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.array([{"rule": f and f[0], "verdict": f[1] if f else default} for f in found],
                        pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    url = F.col("row")[url_col]
    return (pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
            .select("row", host_of(url).alias("host"), path_of(url).alias("path"))
            .withColumn("found", F.arrow_udf(decide, "rule string, verdict string")(F.col("host"), F.col("path")))
            .select("row", "host", "path", "found.rule", "found.verdict"))
