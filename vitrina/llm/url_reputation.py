"""URL filtering by rules and by the reputation of hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; '' without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, NULL if none does; for lists of up to some hundred rules."""
    chosen = F.lit(None).cast("struct<verdict: string, rule: string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(chosen)
    return chosen


def _strength(groups: DataFrame, fallback: float = 2.0) -> tuple[float, float]:
    """Mean and strength (a + b) of the beta distribution behind (n, k) of many groups, by moments.

    Two rows of sums reach the driver.  With too few outcomes to tell, the
    mean is 0.5 and the strength ``fallback``.
    """
    s = groups.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("k").alias("k"),
        F.sum(F.col("n").cast("double") ** 2).alias("nn"), F.sum(F.col("k").cast("double") ** 2 / F.col("n")).alias("kk_n"),
    ).first()
    if not s["n"]:
        return 0.5, fallback
    mean = (s["k"] + 1) / (s["n"] + 2)
    spare = s["n"] - s["nn"] / s["n"]
    if s["groups"] < 2 or spare <= 0:
        return mean, fallback
    between = s["kk_n"] - s["k"] ** 2 / s["n"]
    rho = (between - (s["groups"] - 1) * mean * (1 - mean)) / (spare - s["groups"] + 1 or 1) / (mean * (1 - mean))
    rho = min(max(rho, 0.01), 0.99)
    weight = F.col("n") / (1 + (F.col("n") - 1) * rho)  # pages of one group tell less the more groups differ
    mean = groups.where("n > 0").agg(F.sum(weight * F.col("k") / F.col("n")) / F.sum(weight)).first()[0]
    return mean, (1 - rho) / rho


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, k, blocked, spread) for every host of ``outcomes`` (host, label 0, 1 or NULL).

    ``n`` and ``k`` count the host's labelled pages and those labelled 1.
    ``blocked`` is the mean and ``spread`` the standard deviation of a beta
    posterior of the host's share of pages labelled 1.  Its prior is centred on
    the posterior of the registered domain (the last two labels), that one's on
    the suffix (the last label), and the suffix's on the whole table; how much
    a prior counts follows from how much the groups of its level differ.
    """
    parts = F.split("host", r"\.")
    hosts = outcomes.groupBy("host").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("k"))
    hosts = hosts.select("*", F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2), ".").alias("domain"),
                         F.element_at(parts, -1).alias("suffix"))
    levels = {}
    for level, above in (("domain", "suffix"), ("suffix", None)):
        keys = [level] + ([above] if above else [])
        levels[level] = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    whole, strength = _strength(levels["suffix"])

    def posterior(groups: DataFrame, prior: Column, size: float, name: str) -> DataFrame:
        return groups.withColumn(name, (F.col("k") + prior * size) / (F.col("n") + size))

    suffixes = posterior(levels["suffix"], F.lit(whole), strength, "of_suffix").select("suffix", "of_suffix")
    domain_size, host_size = _strength(levels["domain"])[1], _strength(hosts)[1]
    domains = posterior(levels["domain"].join(suffixes, "suffix"), F.col("of_suffix"), domain_size, "of_domain")
    found = posterior(hosts.join(domains.select("domain", "of_domain"), "domain"), F.col("of_domain"), host_size, "blocked")
    spread = F.sqrt(F.col("blocked") * (1 - F.col("blocked")) / (F.col("n") + host_size + 1))
    return found.select("host", "n", "k", "blocked", spread.alias("spread"))


def judged(pages: DataFrame, rules: list[Rule], most: float = 0.5, deviations: float = 1.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked, bound) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Its verdicts are also the labelled
    outcomes from which hosts get their reputation; a page without a rule is
    blocked if even the lower posterior bound (``deviations`` standard
    deviations below the mean) of its host's share of blocked pages is above
    ``most``.  A NULL url or one without ``://`` has host and path '' and is
    judged like a page of the host ''.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    label = (F.col("_rule.verdict") == BLOCK).cast("int")
    hosts = host_reputation(ruled.select("host", label.alias("label"))).withColumn(
        "bound", F.greatest(F.col("blocked") - deviations * F.col("spread"), F.lit(0.0))
    )
    own = F.when(F.col("bound") > most, BLOCK).otherwise(ALLOW)
    return ruled.join(hosts.select("host", "blocked", "bound"), "host").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", own).alias("verdict"), "blocked", "bound",
    )
