"""URL filters: many pattern rules, few regular expressions run.

Every rule is indexed by one literal token that any fitting URL must contain: the one that is rarest
among all URLs. A URL's own tokens fetch its candidate rules, and only their regular expressions run.
All of it is DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rules that are sent to every task; longer lists meet the URLs in a shuffle.
SENT_RULES = 100_000
# Between the tokens of a URL's host and path, and of the rules alike.
BREAKS = r"[./:-]"
# Words that mark unwanted hosts, as a whole host label or a part of one between hyphens.
HOST_WORDS = """ads adserver adservice adverts advertising banners popads popunder tracker trackers tracking
    casino casinos gambling bet bets betting poker jackpot roulette slots
    adult porn porno xxx sex sexcam erotic escorts hentai nude nudes
    spam spammer phishing malware warez
    pharmacy pharma pill pills viagra cialis""".split()
# Unwanted pages by pattern, for URLs that no listed rule fits: (regular expression, tokens it needs).
PATTERNS = (
    (r"^(?:[^/]*\.)?doubleclick\.net(?:/|$)", ("doubleclick", "net")),
    (r"/wp-login\.php$", ("wp-login", "php")),
    (r"/cgi-bin/", ("cgi-bin",)),
    *((f"/{word}/", (word,)) for word in ("ads", "casino", "porn")),
    *((rf"^(?:[^/]*[.-])?{word}(?:[.:/-]|$)", (word,)) for word in HOST_WORDS),
)


def host(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z in lower case; empty without '://' or URL."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rules(rules: list[tuple[str, str]]) -> list[tuple]:
    """Rules like ('block', 'example.com/en/'): a host with its subdomains, and the beginning of a path."""
    rows = []
    for action, rule in rules:
        # The last part of a path may go on in the URL, so only closed parts are sure tokens. A host alone is closed.
        end = "" if "/" in rule else "(?:[:/]|$)"
        tokens = re.split(BREAKS, rule + "/" if end else rule)[:-1]
        rows.append((rule, action, r"^(?:[^/]*\.)?" + re.escape(rule) + end, [t for t in tokens if t], 1, len(rule)))
    return rows


def rule_table(spark: SparkSession, rules: list[tuple[str, str]], patterns=PATTERNS) -> DataFrame:
    """The rules as a table: rule (NULL for patterns), action, pattern, tokens, tier, weight.

    Every URL that fits a pattern must hold all of its tokens; alternatives are patterns of their own.
    """
    rows = listed_rules(rules)
    for pattern, tokens in patterns:
        rows.append((None, "block", pattern, [t for token in tokens for t in re.split(BREAKS, token) if t], 0, 0))
    return spark.createDataFrame(rows, "rule string, action string, pattern string, tokens array<string>, tier int, weight int")


def judge(urls: DataFrame, rules: DataFrame, key: str, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every URL: key, url, host, path, rule, verdict; one row per distinct (key, url).

    A listed rule beats a pattern, the longest rule wins, then 'block', then the alphabet. Without any
    fitting rule the verdict is `otherwise`. NULL URLs have an empty host and path and fit no rule. A
    rule without tokens never applies.
    """
    seen = urls.select(F.col(key).alias("_key"), F.col(url).alias("_url")).withColumns({"_host": host(F.col("_url")), "_path": path(F.col("_url"))})
    seen = seen.withColumn("_place", F.concat("_host", "_path"))
    tokens = F.array_distinct(F.split(F.col("_place"), BREAKS))
    # A short rule list goes to every task, so no task gets all URLs of a common token.
    ready = F.broadcast if rules.count() <= SENT_RULES else lambda df: df
    wanted = ready(rules.select(F.explode("tokens").alias("_token")).distinct())
    counts = seen.select(F.explode(tokens).alias("_token")).join(wanted, "_token", "left_semi").groupBy("_token").count()
    rare = (rules.withColumn("_token", F.explode("tokens")).join(counts, "_token", "left")
            .groupBy("rule", "action", "pattern", "tier", "weight")
            .agg(F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token")))
    fits = F.expr("_place rlike pattern")
    found = F.when(fits, F.struct("tier", "weight", (F.col("action") == "block").alias("block"), "rule", "action"))
    best = (seen.withColumn("_token", F.explode(tokens)).join(ready(rare), "_token", "left")
            .groupBy("_key", "_url").agg(F.first("_host").alias("host"), F.first("_path").alias("path"), F.max(found).alias("_best")))
    return best.select(F.col("_key").alias(key), F.col("_url").alias(url), "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.action", F.lit(otherwise)).alias("verdict"))
