"""URL filters: given rules first, then association rules mined from them.

URLs that a given rule judges are labelled examples. So are those that a rule
passes over: one that blocks a folder of a host says that the host's other
folders need no block. FP-growth finds the combinations of URL tokens that come
with a block label often enough and almost always; a URL that no given rule
fits is blocked if it holds all tokens of such a combination.
Only the smallest combinations are kept, for a larger one blocks nothing more.
An index from tokens to combinations finds them without testing each URL
against each combination.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.session import cut_lineage
from runcast.sources.tables import read_table

#: Host, path and verdict of the given rules. A rule holds for its host and
#: all subdomains where the path starts with its own; the longest wins.
GIVEN_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Of the labelled URLs, the share that must hold a combination; of those that
#: hold it, the share that must be blocked.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.95
BLOCK = "block!"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url and one without ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def given_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (``rule``, ``verdict``) that fits ``host`` and
    ``path``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = _on_host(host) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _on_host(host: str) -> Column:
    return (F.col("host") == host) | F.col("host").endswith("." + host)


def example_label(rules: list[tuple[str, str, str]]) -> Column:
    """What ``host``, ``path`` and their ``given`` rule teach: its verdict,
    ``allow`` if a rule blocks other folders of the host only, or null."""
    passed = reduce(or_, [_on_host(host) for host, _, verdict in rules if verdict == "block"], F.lit(False))
    return F.coalesce("given.verdict", F.when(passed, "allow"))


def _tokens() -> Column:
    """The labels of the host and the folders and file ending of the path."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host "), x))
    parts = F.split("path", "/")
    folders = F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.concat(F.lit("path "), x))
    ending = F.array(F.concat(F.lit("ending "), F.regexp_extract("path", r"\.(\w+)$", 1)))
    return F.array_distinct(F.filter(F.concat(host, folders, ending), lambda x: ~x.endswith(" ")))


def smallest_rules(rules: DataFrame) -> DataFrame:
    """``rules`` (``rule_id``, ``tokens``) without those that hold all tokens
    of another one."""
    index = rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    larger = index.select(F.col("rule_id").alias("larger"), F.col("size").alias("of"), "token")
    held = index.join(larger, "token").where("size < of").groupBy("rule_id", "larger").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    return rules.join(held.where("n = size").select(F.col("larger").alias("rule_id")), "rule_id", "left_anti")


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``labelled`` has ``tokens`` and ``verdict``. Returns one row for each
    ``token`` of a rule: ``rule_id`` and the rule's ``size`` in tokens."""
    label = F.when(F.col("verdict") == "block", F.array(F.lit(BLOCK))).otherwise(F.array().cast("array<string>"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(labelled.select(F.concat("tokens", label).alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCK).select(F.array_sort("antecedent").alias("tokens"))
    rules = smallest_rules(cut_lineage(rules.select(F.xxhash64("tokens").alias("rule_id"), "tokens")))
    # Written, so that its size is known when it is joined.
    return cut_lineage(rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``pages`` has ``page_id`` and ``url``; other columns are ignored.
    Returns for each row ``page_id``, ``host``, ``path``, ``rule`` (the given
    rule that decided, or null) and ``verdict``."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = GIVEN_RULES if rules is None else rules
    judged = split.withColumn("given", given_rule(rules))
    places = cut_lineage(judged.groupBy("host", "path").agg(F.first("given").alias("given"), F.count("*").alias("n")).withColumn("tokens", _tokens()))
    index = mine_rules(places.select("tokens", example_label(rules).alias("verdict")).where("verdict is not null"))
    held = places.where("given is null").select("host", "path", F.explode("tokens").alias("token")).join(index, "token")
    blocked = held.groupBy("host", "path", "rule_id").agg(F.count("*").alias("n"), F.first("size").alias("size")).where("n = size").select("host", "path", F.lit(True).alias("mined")).distinct()
    return judged.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "given.rule", F.coalesce("given.verdict", F.when(F.col("mined"), "block"), F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
