"""URL filter: written rules first, then association rules mined from the URLs that they decide.

Written rules name a host and the start of a path.  They cover only part of the web,
so URLs that they decide serve as labels: FP-growth finds combinations of URL
parts that occur often and nearly always with the same verdict.  Such a
combination becomes a rule for the URLs that no written rule covers, unless a part of
it says the same as surely.  Rules are looked up by their rarest part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_table, stored

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
VERDICTS = ("verdict=allow", "verdict=block")

# The verdict, host and start of path of the rules that pages are judged by.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case, and path; both empty without a scheme."""
    rest = url.partition("://")[2] if isinstance(url, str) else ""
    end = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    path = rest[end:]
    return rest[:end].translate(LOWER), path[:min((k for k in map(path.find, "?#") if k >= 0), default=len(path))]


def written_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule that fits and its verdict; rules holds (path, verdict) by host."""
    best, verdict = None, None
    at = 0
    while host and at >= 0:
        suffix = host[at:]
        for start, says in rules.get(suffix, ()):
            if path.startswith(start) and (best is None or len(suffix + start) > len(best)):
                best, verdict = suffix + start, says
        at = host.find(".", at) + 1 or -1
    return best, verdict


def url_parts(host: str, path: str, query: str) -> list[str]:
    """What rules are mined from: the parts of the host, every folder, the file's ending and the names in the query."""
    labels, segments = host.split("."), path.strip("/").split("/")
    name, _, ending = segments[-1].rpartition(".")
    parts = [("top", labels[-1]), ("domain", ".".join(labels[-2:])), ("site", ".".join(labels[-3:])),
             ("host", labels[0] if len(labels) > 3 else ""), ("ending", ending if name else ""),
             *(("folder", s) for s in segments[:-1]), *(("query", q.partition("=")[0]) for q in query.split("&"))]
    return sorted({f"{k}={v}" for k, v in parts if v})


def query_of(url: str | None) -> str:
    """What stands between the first ? and the fragment."""
    return url.partition("#")[0].partition("?")[2] if isinstance(url, str) else ""


@dataclass
class MinedRules:
    """Combinations of URL parts with their verdict and confidence, filed under their rarest part."""

    filed: dict[str, list[tuple[frozenset, str, float]]] = field(default_factory=dict)
    otherwise: str = "allow"

    def verdict(self, parts: list[str]) -> str:
        """That of the surest rule whose parts are all there; of equally sure ones, the more special."""
        held = set(parts)
        fitting = [(sure, len(needs), says) for p in parts for needs, says, sure in self.filed.get(p, ()) if needs <= held]
        return max(fitting)[2] if fitting else self.otherwise


def mine_rules(labelled: DataFrame, least_support: float = 0.002, least_confidence: float = 0.8) -> MinedRules:
    """Mine rules from labelled URLs (parts, verdict).

    A rule's parts and verdict stand together in at least least_support of the URLs,
    and least_confidence of the URLs with these parts have the verdict.  Least support
    bounds the number of rules, whatever the number of URLs: with k common parts in a
    URL there are at most 2 ** k / least_support.  Without labelled URLs there are none.
    """
    if labelled.isEmpty():
        return MinedRules()
    items = labelled.select(F.array_append("parts", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    support = {r["items"][0]: r["freq"] for r in model.freqItemsets.where("size(items) = 1").collect()}
    found = (model.associationRules.where(F.col("consequent")[0].isin(*VERDICTS))
             .select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence").collect())
    rules = MinedRules()
    kept: dict[frozenset, tuple[str, float]] = {}
    for row in sorted(found, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        needs, says = frozenset(row.antecedent), row.verdict.partition("=")[2]
        general = (kept.get(frozenset(part)) for size in range(1, len(needs)) for part in combinations(needs, size))
        if any(rule and rule[0] == says and rule[1] >= row.confidence for rule in general):
            continue
        kept[needs] = says, row.confidence
        rarest = min(needs, key=lambda part: (support[part], part))
        rules.filed.setdefault(rarest, []).append((needs, says, row.confidence))
    return rules


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...], least_support: float = 0.002,
               least_confidence: float = 0.8) -> DataFrame:
    """Judge the url of every page (page_id, url).

    rules are (verdict, host, start of path); each covers its host and all
    subdomains, and the longest that fits decides.  Other URLs get the verdict of the
    surest mined rule, or allow where none fits.  Returns page_id, host, path, rule (the
    written one, else null) and verdict, one row per input row.  A null url or one without a scheme
    has an empty host and path.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for says, host, start in rules:
        by_host.setdefault(host, []).append((start, says))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [host_and_path(u) for u in batch["url"]]
            said = [written_rule(*s, by_host) for s in split]
            yield pd.DataFrame({"page_id": batch["page_id"].array, "host": [h for h, _ in split],
                                "path": [p for _, p in split], "rule": [r for r, _ in said],
                                "verdict": [v for _, v in said], "parts": [url_parts(*s, query_of(u)) for s, u in zip(split, batch["url"])]})

    schema = "page_id decimal(20,0), host string, path string, rule string, verdict string, parts array<string>"
    parsed = stored(pages.select(F.col("page_id").cast("decimal(20,0)"), "url").mapInPandas(read, schema), "urls")
    mined = mine_rules(parsed.where("verdict is not null").select("parts", "verdict"), least_support, least_confidence)
    shared = pages.sparkSession.sparkContext.broadcast(mined)

    @F.pandas_udf("string")
    def mined_verdict(parts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.verdict(list(p)) for p in parts], dtype=object)

    return parsed.select(F.col("page_id").cast("bigint"), "host", "path", "rule",
                         F.coalesce("verdict", mined_verdict("parts")).alias("verdict"))


def judged_pages(spark, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
