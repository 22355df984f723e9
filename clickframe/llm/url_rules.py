"""URL filter: a list of host and path rules, and association rules for the urls that no list rule fits.

All urls serve as examples; those that no list rule fits count as not blocked, so that a rule's confidence covers the
whole table. FP-growth mines combinations of url tokens that go with blocked urls; combinations with enough support and
confidence become rules, each filed under its rarest token.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKED, _ALLOWED = "=block", "=allow"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def list_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits; a rule like ``example.com/en/`` fits its host, all subdomains and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a url: labels of its host, parts of its path and names of its query fields."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda field: F.concat(F.lit("?"), F.substring_index(field, "=", 1)))
    parts = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("/"), part))
    return F.filter(F.array_distinct(F.concat(F.split(host, r"\."), parts, names)),
                    lambda token: ~token.isin("", "/", "?"))


def distinct_tokens(examples: DataFrame, support: float) -> list[str]:
    """The frequent tokens, without those that always stand beside another one, as the fields of a tracking link do.

    With T tokens in an average url, at most T / ``support`` tokens are frequent. Tokens are in the same urls if they are
    as frequent and their urls' hashes have the same sum.
    """
    least = support * examples.count()
    url = F.xxhash64("tokens", F.col("blocked")).cast("decimal(20,0)")
    counts = examples.select(F.explode("tokens").alias("token"), url.alias("url")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls")).where(F.col("n") >= least)
    return sorted(row[0] for row in counts.groupBy("n", "urls").agg(F.min("token")).select("min(token)").collect())


def mine_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules (``rule``: tokens, ``token``: the rarest of them) that tell blocked urls, from ``tokens`` and ``blocked``.

    No rule is longer than a rule that it contains and that is as sure.
    """
    verdict = F.when(F.col("blocked"), F.lit(_BLOCKED)).otherwise(F.lit(_ALLOWED))
    own = F.array(*map(F.lit, distinct_tokens(examples, support))).cast("array<string>")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        examples.select(F.concat(F.array_intersect("tokens", own), F.array(verdict)).alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(
        F.array_sort("antecedent").alias("rule"), "confidence")
    rules = rules.where(~F.exists("rule", lambda token: token == _ALLOWED))
    shorter = rules.select(F.col("rule").alias("less"), F.col("confidence").alias("sure"))
    parts = rules.withColumn("less", F.explode(F.transform("rule", lambda x: F.array_remove("rule", x))))
    longer = parts.join(shorter, "less").where("sure >= confidence").select("rule").distinct()
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.join(longer, "rule", "left_anti").withColumn("token", F.explode("rule")).join(single, "token")
            .groupBy("rule").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict, allow or block, for every row.

    Urls that neither a list rule nor a mined rule fits are allowed, null and malformed urls among them.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", list_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    examples = urls.select(tokens, F.coalesce(blocked, F.lit(False)).alias("blocked"))
    if examples.where("blocked").isEmpty():
        return urls.select("page_id", "host", "path", "rule", F.lit("allow").alias("verdict"))
    mined = mine_rules(examples, support, confidence)
    open_ = urls.where("rule is null").select("url", tokens).distinct()
    caught = (open_.withColumn("token", F.explode("tokens")).join(mined.withColumnRenamed("rule", "wanted"), "token")
              .where(F.size(F.array_except("wanted", "tokens")) == 0).select("url", F.lit(True).alias("caught")).distinct())
    verdict = F.when(F.coalesce(blocked, F.col("rule").isNull() & F.col("caught"), F.lit(False)), "block")
    return urls.join(caught, "url", "left").select("page_id", "host", "path", "rule", verdict.otherwise("allow").alias("verdict"))
