"""URL filter: rules for hosts and paths, and a tree of path templates that extends them to urls no rule fits.

Urls that a rule fits are the labelled ones.  The paths of every host form a tree
whose branches are path segments.  Going down level by level, numbers and
segments too rare to stand for themselves become wildcards, and sibling branches
merge when the segments below them are spread alike and their labels do not
disagree.  What is left of a path is its template; a template whose labelled urls
are nearly all blocked, after smoothing, is rejected with every url in it.

Everything here is DataFrame functions.  Urls are first counted by host and
path shape, so the tree grows from counts, however many urls one host has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matterlens.llm.storage import read_table, stored

ALLOW, BLOCK = "allow", "block"

#: Host, then path, each as a beginning: of the host's last names, and of the path.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BINS = 8
_NODE = ["host", "node"]


@dataclass(frozen=True)
class TreeSettings:
    """When branches stand for themselves, merge and are rejected."""

    depth: int = 6  # levels of the tree; the segments below the last share one wildcard
    least_rows: int = 20  # a segment with fewer urls at its place is a wildcard,
    least_share: float = 0.02  # and so is one with a smaller share of them
    tolerance: float = 0.15  # how far the spread below a branch may be from that of its siblings
    prior: float = 10.0  # labelled urls, half of them blocked, that smoothing adds to each template
    reject_from: float = 0.8  # smoothed share of blocked urls


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for this host, or a domain above it, with which the path begins; null if there is none."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))))


def path_shape(path: Column, depth: int) -> Column:
    """The path's segments with ``#`` for every number, joined by ``/``; those below ``depth`` as one ``**``."""
    segments = F.filter(F.split(F.regexp_replace(path, r"\d+", "#"), "/"), lambda segment: segment != "")
    rest = F.when(F.size(segments) > depth, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(F.slice(segments, 1, depth), rest), "/")


def _purity(blocked: Column, labelled: Column, settings: TreeSettings) -> Column:
    """Share of blocked urls among the labelled ones, drawn towards a half where few are labelled."""
    return (blocked + settings.prior / 2) / (labelled + settings.prior)


def _branches(shapes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """``host, node, segment, step``: how the tree names the frequent segments below each of its nodes.

    At most ``1 / least_share`` segments of a node are frequent, so the windows
    over siblings are small, whatever the host.
    """
    below = F.pmod(F.xxhash64(F.get("segments", F.lit(level + 1))), F.lit(_BINS))
    counts = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    spread = [F.sum(F.when(below == b, F.col("urls")).otherwise(0)).alias(f"below{b}") for b in range(_BINS)]
    children = stored(
        shapes.where(F.size("segments") > level).withColumn("segment", F.col("segments")[level]).groupBy(*_NODE, "segment").agg(*counts, *spread),
        "path-branches",
    )
    total = children.groupBy(*_NODE).agg(F.sum("urls").alias("total"))
    frequent = children.where(F.col("urls") >= settings.least_rows).join(total, _NODE).where(F.col("urls") >= settings.least_share * F.col("total"))
    purity = _purity(F.col("blocked"), F.col("labelled"), settings)
    leaning = F.when(purity >= settings.reject_from, BLOCK).when(purity <= 1 - settings.reject_from, ALLOW).otherwise("open")
    siblings = Window.partitionBy(*_NODE, "leaning")
    apart = sum(F.abs(F.col(f"below{b}") / F.col("urls") - F.sum(f"below{b}").over(siblings) / F.sum("urls").over(siblings)) for b in range(_BINS)) / 2
    alike = apart <= settings.tolerance + F.sqrt(_BINS / F.col("urls"))
    compared = frequent.withColumn("leaning", leaning).withColumn("alike", alike)
    merged = F.array_join(F.array_sort(F.collect_set(F.when(F.col("alike"), F.col("segment"))).over(siblings)), "|")
    return compared.select(*_NODE, "segment", F.when(F.col("alike"), merged).otherwise(F.col("segment")).alias("step"))


def path_templates(urls: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """``host, shape, template, purity``: the template of every host and path shape, and its smoothed share of blocked urls.

    ``urls`` has ``host``, ``shape`` (see :func:`path_shape`) and ``verdict``, null
    for urls without a label.  In templates ``#`` stands for numbers, ``*`` for
    rare segments, and ``a|b`` for merged branches.
    """
    labelled, blocked = F.col("verdict").isNotNull().cast("int"), F.coalesce(F.col("verdict") == BLOCK, F.lit(False)).cast("int")
    counted = urls.groupBy("host", "shape").agg(F.count("*").alias("urls"), F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
    segments = F.when(F.col("shape") == "", F.array().cast("array<string>")).otherwise(F.split("shape", "/"))
    shapes = stored(counted.withColumn("segments", segments).withColumn("node", F.lit("")), "path-shapes")
    for level in range(shapes.agg(F.max(F.size("segments"))).first()[0] or 0):
        steps = _branches(shapes, level, settings).withColumnRenamed("segment", "here")
        grown = shapes.withColumn("here", F.get("segments", F.lit(level))).join(steps, [*_NODE, "here"], "left")
        step = F.when(F.col("here").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("step", F.lit("*"))))
        shapes = stored(grown.select("host", "shape", "urls", "labelled", "blocked", "segments", F.concat("node", step).alias("node")), "path-nodes")
    purity = shapes.groupBy(*_NODE).agg(_purity(F.sum("blocked"), F.sum("labelled"), settings).alias("purity"))
    return shapes.select("host", "shape", "node").join(purity, _NODE).select("host", "shape", F.col("node").alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Allow or block every url: ``page_id, host, path, rule, verdict, template``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, repeated rows
    stay and count.  ``rules`` maps a host with a beginning of its paths
    (``example.org/shop/``) to ``allow`` or ``block``; it covers subdomains, and the
    longest fitting rule decides.  Where none fits, a url is blocked if its
    template is rejected.  A null url, or one without ``://``, has an empty host
    and path.  Without any labelled url nothing is rejected.
    """
    cut = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = cut.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path"), settings.depth))
    given = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    urls = ruled.withColumn("verdict", given)
    learnt = F.when(F.col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
    return urls.join(path_templates(urls, settings), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict"), "template"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's url under ``RULES`` and the template tree learnt from them."""
    return judge_urls(read_table(spark, source_dir, "pages"), RULES)
