"""URL filtering by rules and, beyond them, by the reputation of hosts.

Labelled pages are few and unevenly spread, so a host's own share of bad pages
says little by itself.  It is shrunk towards that of its registered domain,
which is shrunk towards its suffix, and that towards all pages.  At each level
the children follow a beta-binomial law around their parent's rate, and how
tightly they do is estimated from the data.  A page is blocked when even a
cautious bound of its host's posterior rate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.session import cut_lineage


class Rule(NamedTuple):
    """``verdict`` (allow or block) for urls of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_LEVELS = {"suffix": -1, "domain": -2, "host": None}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host (A-Z in lower case) and path; both empty if null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(rules: Sequence[Rule], field: str = "") -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or one field of it; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(str(x))):
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field) if field else str(rule))).otherwise(found)
    return found


def host_rates(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages for every host.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null for pages without a
    label) per page.  Returns ``host``, ``bad_rate`` and ``weight``, the mean
    and the size (a + b) of its beta posterior.  A host without labelled pages
    has what its domain, suffix or all pages tell.
    """
    counts = outcomes.groupBy("host").agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad"), F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"),
    )
    # One row per host from here on; written once, as each level reads it.
    counts = cut_lineage(counts)
    every = counts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    size = (every.pages or 0) + 1
    base = ((every.bad or 0) + 0.5) / size
    parent, rates = None, None
    for level in _LEVELS:
        own = counts.groupBy(*([parent] if parent else []), level).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if parent:
            own = own.join(rates.withColumnsRenamed({"bad_rate": "prior", "weight": "known"}), parent)
        else:
            own = own.withColumns({"prior": F.lit(base), "known": F.lit(float(size))})
        # Spread of the children around their parents, beyond what chance gives.
        chance = F.col("prior") * (1 - F.col("prior"))
        spread, alone, more = own.where("pages > 0").select(
            F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / F.col("pages")),
            F.sum(chance),
            F.sum(chance * (F.col("pages") - 1)),
        ).first()
        alike = min(max((spread - alone) / more, 0.001), 0.9) if more else 0.5
        # However alike the children are, the prior tells no more than the parent is known.
        strength = F.least(F.lit((1 - alike) / alike), "known")
        rates = own.select(
            level,
            ((strength * F.col("prior") + F.col("bad")) / (strength + F.col("pages"))).alias("bad_rate"),
            (strength + F.col("pages")).alias("weight"),
        )
        parent = level
    return rates


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    most_bad: float = 0.5,
    sigmas: float = 1.64,
) -> DataFrame:
    """Allow or block every url: by the longest rule that fits, else by its host's reputation.

    Pages under a rule are the labelled outcomes that reputations are learned
    from.  A page without a rule is blocked if its host's share of bad pages,
    less ``sigmas`` posterior deviations, is still above ``most_bad``.

    Returns the id column, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``bad_rate``.  A url that is null or has no ``://`` has an
    empty host and path and is judged as a host of its own.  Null ids and
    repeated rows are kept; other input columns are ignored, whatever their names.
    """
    host, path = host_and_path(pages[url_column].cast("string"))
    parts = pages.select(pages[id_column], host.alias("host"), path.alias("path"))
    ruled = parts.withColumns({"rule": matching_rule(rules), "ruled": matching_rule(rules, "verdict")})
    rates = host_rates(ruled.select("host", (F.col("ruled") == "block").alias("bad")))
    rate = F.col("bad_rate")
    bound = rate - sigmas * F.sqrt(rate * (1 - rate) / (F.col("weight") + 1))
    learned = F.when(bound > most_bad, "block").otherwise("allow")
    return ruled.join(rates, "host").select(
        id_column, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "bad_rate"
    )
