"""Judge web addresses by rules and by a tree of path templates learned per host.

Addresses that a rule decides label the tree. From the root of each host, the path segments that
follow a branch are taken apart: where there are many different ones, they are variable, and all
that are blocked about equally often merge into one wildcard. A template is rejected if the share
of blocked addresses in it is high, after smoothing. Branches in which all addresses or none are
blocked are not taken apart any further. Rules on hosts and paths come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, join_spread, read_table

# (host, path, verdict): a rule fits the host with all its subdomains and every path that starts so.
DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
WILDCARD, END = "*", ""  # no segment is empty, so an empty one marks paths that end in a branch
CERTAIN = 6.63  # squared standard errors by which rates of equal branches differ in one of 100 cases


def host_of(url: Column) -> Column:
    """What stands between :// and the next /, ? or #, with A-Z lowered; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits columns host and path, as (rule, verdict); null if none does."""
    rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):  # later ones win
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rule)
    return rule


def differs_from_rest(bad: Column, pages: Column, all_bad: Column, all_pages: Column) -> Column:
    """Whether a branch is blocked more or less often than those beside it, beyond chance."""
    rest_bad, rest = all_bad - bad, all_pages - pages
    rate = all_bad / all_pages
    chance = rate * (1 - rate) * (1 / pages + F.try_divide(F.lit(1), rest))
    return F.coalesce(F.pow(bad / pages - F.try_divide(rest_bad, rest), 2) > CERTAIN * chance, F.lit(False))


def learn_templates(paths: DataFrame, many: int, least_pages: int) -> DataFrame:
    """(host, segments, template, bad, pages): the branch of the tree that each path ends up in, with its counts.

    ``paths`` has one row per host and array of segments, with its ``pages`` and how many are ``bad``.
    A segment among ``many`` different ones becomes a wildcard, unless it has ``least_pages`` or
    more that are blocked more or less often than the rest.
    """
    active = checkpointed(paths.withColumn("template", F.expr("cast(array() as array<string>)")))
    branch, settled, depth = ["host", "template"], [], 0
    while not active.isEmpty():
        counted = active.groupBy(*branch).agg(F.sum("pages").alias("all_pages"), F.sum("bad").alias("all_bad"))
        placed = join_spread(active, counted, branch, "segments")
        mixed = F.col("all_bad").between(1, F.col("all_pages") - 1) & (F.size("segments") >= depth)
        settled.append(placed.where(~mixed).select("host", "segments", "template", F.col("all_bad").alias("bad"), F.col("all_pages").alias("pages")))

        open_paths = placed.where(mixed).withColumn("step", F.coalesce(F.get("segments", F.lit(depth)), F.lit(END)))
        steps = open_paths.groupBy(*branch, "step", "all_pages", "all_bad").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        different = steps.groupBy(*branch).agg(F.count_if(F.col("step") != END).alias("different"))
        own = (F.col("pages") >= least_pages) & differs_from_rest(F.col("bad"), F.col("pages"), F.col("all_bad"), F.col("all_pages"))
        name = F.when((F.col("different") < many) | (F.col("step") == END) | own, F.col("step")).otherwise(WILDCARD)
        names = steps.join(different, branch).select(*branch, "step", name.alias("name"))
        moved = join_spread(open_paths, names, [*branch, "step"], "segments")
        active = checkpointed(moved.select("host", "segments", "pages", "bad", F.concat("template", F.array("name")).alias("template")))
        depth += 1
    return reduce(DataFrame.union, settled) if settled else active.select("host", "segments", "template", "bad", "pages")


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES, many: int = 10, least_pages: int = 5,
    usual_rate: float = 0.1, prior_weight: float = 5.0, reject_at: float = 0.6,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every row of ``pages`` (page_id, url).

    The verdict is that of the longest fitting rule, else the learned template's. ``purity`` is
    the share of a template's addresses that rules block, drawn towards ``usual_rate`` as if by
    ``prior_weight`` more of them; from ``reject_at`` on, its other addresses are blocked, too.
    Addresses that no rule decides count as not blocked. Hosts without blocked addresses, or with
    no others, have nothing to learn: their template is null. A null address, or one without
    ``://``, has an empty host and path and is judged the same way.
    """
    rule = matching_rule(rules)
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select(
        "*", F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"), rule["rule"].alias("rule"), rule["verdict"].alias("ruled")
    )
    counts = [F.count("*").alias("pages"), F.count_if(F.col("ruled") == "block").alias("bad")]
    mixed = parsed.groupBy("host").agg(*counts).where("bad > 0 and bad < pages").select("host")
    learned = learn_templates(join_spread(parsed, mixed, ["host"], "segments").groupBy("host", "segments").agg(*counts), many, least_pages)
    purity = (F.col("bad") + prior_weight * usual_rate) / (F.col("pages") + prior_weight)
    found = learned.select("host", "segments", F.array_join(F.array_remove("template", END), "/").alias("template"), purity.alias("purity"))
    return parsed.join(found, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("purity") >= reject_at, "block").otherwise("allow")).alias("verdict"), "template", "purity"
    )


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
