"""URL filtering by listed rules and by association rules mined from their verdicts.

Listed rules decide the URLs that they fit.  From these, FP-growth finds
combinations of URL tokens that nearly always come with one verdict, and they judge
the rest.  Rules are filed in an inverted index under one of their tokens, so a URL
is compared only with rules that it may fit.  All of it is Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import stored
from vigil.sources.tables import read_table

# Host and path that a rule covers, joined by "/", and its verdict.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
          "com/fr/": "allow", "com/de/": "block"}
# A combination counts if this share of the judged URLs has it, and a rule if this
# share of them has its verdict.
SUPPORT, CONFIDENCE = 0.005, 0.9
DEFAULT = "allow"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)\A.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(after, r"\A[^/]*", 0), LETTERS, LETTERS.lower())
    path = F.regexp_extract(after, r"(?s)\A[^/]*(.*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers host and path, else null.  A rule covers its host
    with all subdomains, where the path starts with its own; of two equally long ones the
    first in text order counts."""
    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith("/" + start)
    return reduce(lambda rest, rule: F.when(fits(rule), F.lit(rule)).otherwise(rest),
                  sorted(rules, key=lambda r: (-len(r), r), reverse=True), F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """What a URL is known by: its top-level, registered and full domain, the first two
    steps of its path and the shape of the last one, with digits written as 0.

    Seven tokens at most, so that URLs that share a template can't have more than 127
    combinations in common."""
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    tail = lambda n: F.substring_index(host, ".", -n)
    step = lambda n: F.regexp_replace(F.get(steps, F.lit(n)), "[0-9]+", "0")
    named = {"top": F.when(host != "", tail(1)), "domain": F.when(F.size(labels) > 1, tail(2)),
             "host": F.when(F.size(labels) > 2, host), "first": step(0), "second": step(1),
             "last": F.when(F.size(steps) > 2, F.regexp_replace(F.element_at(steps, -1), "[0-9]+", "0")),
             "depth": F.size(steps).cast("string")}
    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value) for name, value in named.items()]))


def mine_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from ``judged`` (``tokens``, ``verdict``): ``antecedent``, ``verdict``,
    ``confidence`` and ``support``.

    A rule is left out if one with fewer tokens says the same at least as surely.  Each
    URL has at most 127 combinations, so there are no more than 127 / ``support`` rules,
    however many URLs."""
    items = judged.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict=")).select(
        F.array_sort("antecedent").alias("antecedent"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"),
        "confidence", "support")
    rules = stored(found.where("not exists(antecedent, t -> startswith(t, 'verdict='))"), "url_rules")
    # Every part of a combination with one token less that is a rule itself.
    parts = (rules.select("antecedent", "verdict", "confidence", F.explode("antecedent").alias("token"))
             .select(F.col("antecedent").alias("whole"), F.array_remove("antecedent", F.col("token")).alias("antecedent"),
                     "verdict", F.col("confidence").alias("own")))
    spare = (parts.join(rules, ["antecedent", "verdict"]).where("confidence >= own")
             .select(F.col("whole").alias("antecedent"), "verdict").distinct())
    return rules.join(spare, ["antecedent", "verdict"], "left_anti")


def rule_index(rules: DataFrame) -> Column:
    """All rules by the last of their tokens, as one value: a URL that fits a rule has
    that token too.  Its size is bounded as :func:`mine_rules` says."""
    by_token = rules.groupBy(F.element_at("antecedent", -1).alias("token")).agg(
        F.collect_list(F.struct("confidence", "support", "verdict", "antecedent")).alias("rules"))
    return by_token.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules")))).scalar()


def judge(tokens: Column, index: Column) -> Column:
    """The verdict of the surest rule whose tokens are all among ``tokens``, or null.

    Equally sure rules are told apart by support, then by the order of verdict and tokens."""
    near = F.flatten(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(index, t))))
    fitting = F.filter(near, lambda r: F.size(F.array_except(r["antecedent"], tokens)) == 0)
    return F.array_max(fitting)["verdict"]


def filter_urls(df: DataFrame, url: str = "url", listed: dict[str, str] = LISTED, default: str = DEFAULT,
                support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the listed rule that decides, or null) and
    ``verdict``.

    URLs that no listed rule fits are judged by rules mined from the others, and those that
    no mined rule fits get ``default``.  A null URL or one without ``://`` has an empty host
    and path.  Repeated rows are judged alike; columns of the same names are replaced."""
    host, path = url_parts(F.col(url))
    def add(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"host": host, "path": path})
        return rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), listed))
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(listed[r])).otherwise(rest), listed,
                     F.lit(None).cast("string"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    judged = add(df.select(url)).where("rule is not null").select(tokens.alias("tokens"), verdict.alias("verdict"))
    rules = stored(mine_rules(judged, support, confidence), "kept_url_rules")
    known = {"_tokens": tokens, "_index": rule_index(rules)}
    found = F.coalesce(verdict, judge(F.col("_tokens"), F.col("_index")), F.lit(default))
    return add(df).withColumns(known).withColumn("verdict", found).drop(*known)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
