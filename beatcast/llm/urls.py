"""URL allowlists and blocklists, stored in a broadcast trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from beatcast.llm.text import sanitize_text

ALLOW, BLOCK = "allow", "block"
# Each rule uses up to a kilobyte of memory per Python worker.
MAX_RULES = 500_000
DECISION_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})

# A node is a dict of children keyed by host label or path segment. Neither can contain a slash, so "/" is a sentinel key
# linking a host to its path trie, and a path to the rules ending in its next segment, keyed by prefix length, then prefix.
PATH_TRIE_KEY = "/"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Iterable[UrlRule], max_rules: int = MAX_RULES) -> dict:
    """Build the rule trie. Raise if there are more than ``max_rules``, since every executor holds all rules in memory."""
    root: dict = {}
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    for count, (verdict, host, path) in enumerate(rules, 1):
        if count > max_rules:
            raise ValueError(f"There are more than {max_rules} URL rules")
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a valid URL rule: {verdict} {host} {path}")
        host = host.translate(lowercase_table)
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            PATH_TRIE_KEY,
            *segments,
            PATH_TRIE_KEY,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        # Tuple ordering gives rule precedence; "block" sorts after "allow".
        entry = (len(host + path), len(host), verdict, host + path)
        node[last_segment] = max(entry, node.get(last_segment, entry))
    return root


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Derive ``host``, ``path``, ``rule`` and ``verdict`` from ``url``, replacing any columns with those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule applies; ties prefer
    the longer host, then block rules. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules, max_rules))

    @arrow_udf("struct<rule: string, verdict: string>")
    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = (
            max(
                _find_matching_rules(trie.value, host, path),
                default=(0, 0, default, None),
            )
            for host, path in urls
        )
        return pa.array(
            [(rule, verdict) for *_, verdict, rule in best_matches], DECISION_TYPE
        )

    host, path = (
        regexp_extract(sanitize_text("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    decision = evaluate_rules("host", "path")
    return parsed.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def _find_matching_rules(root: dict, host: str, path: str) -> Iterator[tuple]:
    host_node = root
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(PATH_TRIE_KEY)
        for segment in path.split("/"):
            if path_node is None:
                break
            for prefix_length, rules_by_prefix in path_node.get(
                PATH_TRIE_KEY, {}
            ).items():
                if entry := rules_by_prefix.get(segment[:prefix_length]):
                    yield entry
            path_node = path_node.get(segment)
