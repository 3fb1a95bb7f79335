"""Allow and block lists for page addresses.

Rules are kept in one trie over the host's labels, last label first, with the
rule paths at the node of their host. A look-up walks the labels of an address
once, whatever the number of rules, and keeps the deepest rule that fits. The
trie is broadcast; its size is the size of the rule list the caller passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import table

ALLOW, BLOCK = "allow", "block"
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER_ASCII = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


class Rule(NamedTuple):
    """``verdict`` for every address of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The lists that the page job applies.
PAGE_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


class RuleTrie:
    """Rules by reversed host label, then by path segment."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule allows or blocks, it cannot {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.translate(LOWER_ASCII).split(".")):
                node = node.setdefault(label, {})
            *whole, last = rule.path.split("/")
            node = node.setdefault(("paths",), {})
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(("ends",), {})
            # Of two equal rules that disagree, the blocking one holds.
            if ends.get(last, (None, ALLOW))[1] == ALLOW:
                ends[last] = (rule.host.translate(LOWER_ASCII) + rule.path, rule.verdict)

    @staticmethod
    def _in_path(node: dict, path: str) -> tuple[str, str] | None:
        """The longest rule below one host that ``path`` starts with."""
        best = None
        for segment in path.split("/"):
            fitting = [end for end in node.get(("ends",), ()) if segment.startswith(end)]
            if fitting:
                best = node[("ends",)][max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return best

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits, the longer host deciding first."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if ("paths",) in node:
                best = self._in_path(node[("paths",)], path) or best
        return best


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    found = ADDRESS.search(url) if url else None
    return (found[1].translate(LOWER_ASCII), found[2]) if found else ("", "")


def url_verdicts(pages: DataFrame, rules: Iterable[Rule], *, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    An address that no rule fits, a null one and one without ``://`` get the
    ``default`` verdict and a null rule. Repeated pages keep one row each,
    null ids stay null, and other columns of ``pages`` are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for batch in urls:
            places = [split_address(url) for url in batch]
            found = [find(*place) or (None, default) for place in places]
            yield pd.DataFrame([place + verdict for place, verdict in zip(places, found)], columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select(F.col(id_col), judge(F.col(url_col)).alias("_judged")).select(id_col, "_judged.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of :data:`PAGE_RULES` on every page of the ``pages`` table."""
    return url_verdicts(table(spark, folder, "pages"), PAGE_RULES)
