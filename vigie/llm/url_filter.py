"""URL filter: allow and block rules in a trie over reversed host labels and path segments.

A rule names a host and a path, written like ``example.org/en/``.  It covers the
host with all its subdomains, and every path that starts with the rule's path.
Of several rules that cover a URL the longest decides: first by host, then by path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Rules that one trie may hold: it is broadcast, at a few hundred bytes a rule.
MAX_RULES = 1_000_000


@dataclass
class PathNode:
    """Rules that share these whole path segments; ``ends`` has the beginnings of the next segment that they ask for."""

    segments: dict[str, PathNode] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


@dataclass
class HostNode:
    labels: dict[str, HostNode] = field(default_factory=dict)
    paths: PathNode | None = None


def build_trie(rules: tuple[tuple[str, str], ...]) -> HostNode:
    """The trie of the rules.  Of rules with equal host and path, a block wins."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a trie holds {MAX_RULES}")
    root = HostNode()
    for verdict, rule in sorted(rules):  # 'block' comes after 'allow' and replaces it
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, HostNode())
        node.paths = node.paths or PathNode()
        *whole, end = path.split("/")
        at = node.paths
        for segment in whole:
            at = at.segments.setdefault(segment, PathNode())
        at.ends[end] = (rule, verdict)
    return root


def _longest_path(node: PathNode, path: str) -> tuple[str, str] | None:
    if not path.startswith("/"):
        return None
    found = None
    segments = path[1:].split("/")
    for i, segment in enumerate(segments):
        fitting = [end for end in node.ends if segment.startswith(end)]
        if fitting:
            found = node.ends[max(fitting, key=len)]
        if i == len(segments) - 1 or segment not in node.segments:
            break
        node = node.segments[segment]
    return found


def longest_rule(root: HostNode, host: str, path: str) -> tuple[str, str] | None:
    """The rule that decides on this host and path, with its verdict."""
    covering, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        if node.paths is not None:
            covering.append(node.paths)
    return next((found for paths in reversed(covering) if (found := _longest_path(paths, path))), None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for a text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: tuple[tuple[str, str], ...] = RULES,
    otherwise: str = "allow",
) -> DataFrame:
    """``row`` (the page as it was) with ``host, path, rule, verdict``.

    ``rule`` is null where no rule covers the URL; the verdict is then ``otherwise``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = trie.value
        for hosts, paths in batches:
            found = [longest_rule(root, h, p) or (None, otherwise) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = host_and_path(F.col("row")[url_col])
    rows = pages.select(F.struct(*pages.columns).alias("row")).withColumns({"host": host, "path": path})
    return rows.withColumn("decision", decide("host", "path")).select("row", "host", "path", "decision.*")
