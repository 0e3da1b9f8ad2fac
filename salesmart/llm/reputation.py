"""URL filters: hand-written rules first, then each host's reputation.

A host's reputation is the share of its labelled pages that turned out bad, shrunk by beta-binomial
priors: the host's prior comes from its registered domain, the domain's from its public suffix, the
suffix's from all pages. How strongly a level is drawn to the one above follows from how much its
members really differ. A page is blocked only if even the lower bound of its host's share is too high,
so a host with few labels is judged by its surroundings.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.operators.joins import broadcast_if_small
from salesmart.session import materialize, work_dir

# Public suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.in", "co.jp", "co.kr",
    "co.nz", "co.za", "com.ar", "com.br", "com.cn", "com.mx", "com.sg", "com.tr", "com.tw",
)
# A level's likeness where nothing is known of it, and its bounds. 0: its members are alike.
UNKNOWN_LIKENESS, LEAST_LIKENESS, MOST_LIKENESS = 0.1, 1e-4, 0.9


@dataclass(frozen=True)
class Rule:
    """A verdict on a host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the next `?` or `#`; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or the last two if domains are registered under both."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*DOUBLE_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*DOUBLE_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str) -> Column:
    """`value` ('rule' or 'verdict') of the longest rule that fits, else null.

    Of two rules of one length the one that sorts first wins.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(str(r)), str(r), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found.append(F.when(fits, F.lit(str(rule) if value == "rule" else rule.verdict)))
    return F.coalesce(*found)


def _likeness(units: DataFrame, parent: str) -> DataFrame:
    """One row with `strength`, the number of pages that a parent's share counts for in its members.

    `units` has `bad` and `n` for every member of `parent`. The members' shares scatter around their
    parent's by chance alone, and more if they really differ; the excess gives the strength.
    """
    spread = units.where("n > 0").groupBy(parent).agg(
        F.count("*").alias("k"), F.sum("n").alias("total"), F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        F.sum(F.col("bad") ** 2 / F.col("n")).alias("between"), F.sum("bad").alias("hits"),
    )
    share = F.col("hits") / F.col("total")
    chance = share * (1 - share)
    excess = F.col("between") - F.col("hits") * share - chance * (F.col("k") - 1)
    room = chance * (F.col("total") - F.col("squares") / F.col("total") - (F.col("k") - 1))
    likeness = F.coalesce(F.try_divide(F.sum(excess), F.sum(room)), F.lit(UNKNOWN_LIKENESS))
    bounded = F.least(F.greatest(likeness, F.lit(LEAST_LIKENESS)), F.lit(MOST_LIKENESS))
    return spread.agg((1 / bounded - 1).alias("strength"))


def _shrink(units: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """`units` with `share`, their bad share drawn to their parent's, and `weight`, the prior's pages."""
    above = broadcast_if_small(parents.select(parent, F.col("share").alias("_above")))
    joined = units.join(above, parent).crossJoin(F.broadcast(_likeness(units, parent)))
    share = (F.col("bad") + F.col("strength") * F.col("_above")) / (F.col("n") + F.col("strength"))
    return joined.select(units["*"], share.alias("share"), F.col("strength").alias("weight"))


def host_reputations(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """`host`, `n` labelled pages, `bad` ones, `share` expected to be bad, and `bound`: the share is
    above it with probability `confidence`.

    `outcomes` has a row per page: `host`, and `bad`, true, false or null for a page without a label.
    Hosts without labels take the reputation of their domain. Rows are counted map-side, so a host
    that holds a third of all pages does no harm. No outcomes at all give no rows.
    """
    folder = work_dir(outcomes.sparkSession, "reputation")
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    hosts = materialize(counts.select("host", domain_of(F.col("host")).alias("domain"),
                                      suffix_of(F.col("host")).alias("suffix"), F.lit(0).alias("all"), "n", "bad"), f"{folder}/hosts")

    def total(*by: str) -> DataFrame:
        return hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    # One good and one bad page more keep the share of all pages off 0 and 1.
    top = total("all").withColumn("share", (F.col("bad") + 1) / (F.col("n") + 2))
    suffixes = _shrink(total("all", "suffix"), top, "all")
    domains = materialize(_shrink(total("suffix", "domain"), suffixes, "suffix"), f"{folder}/domains")
    shrunk = _shrink(hosts, domains, "domain")
    pages = F.col("n") + F.col("weight")
    bound = lower_bound(F.col("share") * pages, (1 - F.col("share")) * pages, confidence)
    return shrunk.select("host", "n", "bad", "share", bound.alias("bound"))


def beta_cdf(x: float, a: float, b: float) -> float:
    """Probability that a beta variable is below `x`, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    value, above, below = 1.0, 1.0, 0.0
    for step in range(10_000):
        k = step // 2
        if step == 0:
            term = 1.0
        elif step % 2:
            term = -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1))
        else:
            term = k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k))
        below = 1 / ((1 + term * below) or 1e-300)
        above = (1 + term / above) or 1e-300
        value *= above * below
        if step and abs(above * below - 1) < 1e-12:
            break
    return front * (value - 1)


def beta_quantile(p: float, a: float, b: float) -> float:
    """The value that a beta variable stays below with probability `p`."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if beta_cdf(middle, a, b) < p else (low, middle)
    return (low + high) / 2


def lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with probability `confidence`."""

    @F.arrow_udf(DoubleType())
    def bound(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([beta_quantile(1 - confidence, *ab) for ab in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return bound(a, b)


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), limit: float = 0.5,
          confidence: float = 0.95, url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """Every page's id with `host`, `path`, `rule` (the one that decides, else null) and `verdict`.

    `outcomes` has `host` and `bad`, a row per page (see `host_reputations`). Without a rule a page is
    blocked if its host's bad share exceeds `limit` with probability `confidence`. Pages of hosts that
    `outcomes` doesn't know are allowed; so are null urls without outcomes. Repeated rows stay.
    """
    url = F.col(f"`{url_col}`")
    read = pages.select(F.col(f"`{id_col}`").alias(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    bad_hosts = host_reputations(outcomes, confidence).where(F.col("bound") > limit).select("host", F.lit("block").alias("_by_host"))
    bad_hosts = materialize(bad_hosts, work_dir(pages.sparkSession, "reputation") + "/blocked")
    judged = read.join(broadcast_if_small(bad_hosts), "host", "left")
    host, path = F.col("host"), F.col("path")
    verdict = F.coalesce(matching_rule(host, path, rules, "verdict"), F.col("_by_host"), F.lit("allow"))
    return judged.select(id_col, "host", "path", matching_rule(host, path, rules, "rule").alias("rule"), verdict.alias("verdict"))
