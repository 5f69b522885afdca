"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule names a host, with all its subdomains, and the beginning of a path. Each rule is filed under
the one of its literal tokens that fewest URLs contain. The tokens of a URL fetch the few rules that
can fit it, and only these run as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches a URL's host, a slash (which no host has) and its path."""
        return rf"(?:[^/]*\.)?{re.escape(self.host)}/{re.escape(self.path)}"

    @property
    def tokens(self) -> set[str]:
        """Tokens that every fitting URL has as a whole; one at the open end of the path may go on."""
        path = TOKEN.findall(self.path)
        return {*TOKEN.findall(self.host), *(path[:-1] if self.path[-1:].isalnum() else path)}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[int]]:
    """The places of the rules in the list under each rule's rarest token, or ``""`` for one without tokens."""
    index: dict[str, list[int]] = defaultdict(list)
    for i, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(i)
    return dict(index)


def count_tokens(parts: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """How many URLs have each token of the rules. The rules' tokens are joined as a table."""
    spark, literal = parts.sparkSession, sorted({t for r in rules for t in r.tokens})
    if not literal:
        return {}
    tokens = F.array_distinct(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(TOKEN.pattern), F.lit(0)))
    wanted = spark.createDataFrame(pd.DataFrame({"token": literal}))
    seen = parts.select(F.explode(tokens).alias("token")).join(F.broadcast(wanted), "token", "left_semi")
    return {r.token: r["count"] for r in seen.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule wins, of equally long ones the first in the list; without any, ``rule``
    is null and the verdict is ``default``. Null URLs and those without ``://`` have an empty host
    and path. Columns with these four names are replaced, all others stay. The caller's list is broadcast
    once with its index, so the plan is the same for any number of rules; a rule is compiled when a
    task's URLs first fetch it.
    """
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ranked = sorted(rules, key=lambda r: -len(r.name))  # stable: equal lengths keep their order
    shared = pages.sparkSession.sparkContext.broadcast((ranked, file_rules(ranked, count_tokens(parts, ranked))))
    compiled: dict[int, re.Pattern] = {}

    @F.pandas_udf("name string, verdict string")
    def first_rule(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        listed, index = shared.value

        def fits(i: int, text: str) -> bool:
            if i not in compiled:
                compiled[i] = re.compile(listed[i].pattern)
            return compiled[i].match(text) is not None

        def find(text: str) -> tuple[str | None, str]:
            candidates = sorted(i for t in {"", *TOKEN.findall(text)} for i in index.get(t, ()))
            rule = next((listed[i] for i in candidates if fits(i, text)), None)
            return (rule.name, rule.verdict) if rule else (None, default)

        return pd.DataFrame([find(text) for text in host + "/" + path], columns=["name", "verdict"])

    judged = parts.withColumn("rule", first_rule("host", "path"))
    return judged.withColumns({"rule": F.col("rule.name"), "verdict": F.col("rule.verdict")})
