"""URL rules, and trust that spreads over the links between hosts.

Rules decide the urls they fit. For the others, hosts that rules allow are trusted
and hosts that rules block are distrusted. Trust flows along links, as in a
personalised PageRank; distrust flows against them, from a blocked host to those
that link to it. Each wave passes on a share of what it brought, so the waves die
out. A host where distrust outweighs trust by a threshold is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text import ascii_lower
from dealflow.sources.storage import ensure_checkpoint_dir

#: Host and path, with the verdict for urls on the host or below it whose path starts so.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: Waves end when all that are still to come can't change any host's trust or distrust by more than this.
LEAST_CHANGE = 0.01
BLOCK_AT = 0.5
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (lower case) and ``path`` (without query and fragment) of ``url``; both are
    empty for NULL and for text without ``://``."""
    url = F.coalesce("url", F.lit(""))
    after = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)),
        "path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1),
    })


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """``host``, ``target`` and ``n``: links from a host's pages to other hosts."""
    targets = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))
    found = pages.where("host <> ''").select("host", targets.alias("target"))
    return found.withColumn("target", ascii_lower(F.col("target"))).where("host <> target").groupBy("host", "target").agg(F.count("*").alias("n"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, least: float = LEAST_CHANGE) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after all waves. ``seeds`` has these columns, from 0 to 1."""
    ensure_checkpoint_dir(seeds.sparkSession)
    links = links.checkpoint()
    out = links.groupBy("host").agg(F.sum("n").alias("all"))
    into = links.groupBy("target").agg(F.sum("n").alias("all"))
    forth = links.join(out, "host").select("host", F.col("target").alias("next"), (F.col("n") / F.col("all")).alias("forth"), F.lit(0.0).alias("back"))
    back = links.join(into, "target").select(F.col("target").alias("host"), F.col("host").alias("next"), F.lit(0.0).alias("forth"), (F.col("n") / F.col("all")).alias("back"))
    ways = forth.unionByName(back).groupBy("host", "next").agg(F.sum("forth").alias("forth"), F.sum("back").alias("back")).checkpoint()

    def mass(w: DataFrame) -> float:
        return w.agg(F.greatest(F.sum("trust"), F.sum("distrust"))).first()[0] or 0.0

    wave = total = seeds.select("host", "trust", "distrust").checkpoint()
    while True:
        wave = wave.join(ways, "host").groupBy(F.col("next").alias("host")).agg(
            (damping * F.sum(F.col("trust") * F.col("forth"))).alias("trust"),
            (damping * F.sum(F.col("distrust") * F.col("back"))).alias("distrust"),
        ).checkpoint()
        total = total.unionByName(wave).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")
        ).checkpoint()
        # many small shares can meet in one host, so the sum over hosts counts, not the largest
        if mass(wave) * damping <= least * (1 - damping):
            return total


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, block_at: float = BLOCK_AT) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and
    ``distrust``.

    ``rule`` is the longest rule that fits, else NULL; its verdict holds. Other pages are blocked if
    their host's distrust exceeds its trust by ``block_at`` or more, else allowed; the seeds are the
    shares of a host's pages that rules allow and block. Pages without a host have neither and are
    allowed. Links are read from ``html``; NULL has none. Repeated rows are judged alike."""
    placed = with_host_and_path(pages.select("page_id", "url", "html"))
    judged = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")] if rules else F.lit(None).cast("string")
    judged = judged.withColumn("by_rule", by_rule)

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("by_rule") == verdict, 1.0).otherwise(0.0))

    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_trust(seeds, host_links(placed)).withColumnRenamed("host", "of_host")
    joined = judged.drop("html").join(scores, F.col("host") == F.col("of_host"), "left").fillna(0.0, ["trust", "distrust"])
    method = F.when(F.col("distrust") - F.col("trust") >= block_at, "block").otherwise("allow")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("by_rule", method).alias("verdict"), "trust", "distrust")
