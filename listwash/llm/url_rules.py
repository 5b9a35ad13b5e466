"""Allow or block URLs by many pattern rules without trying every rule on every URL.

A rule is a regular expression with the literal tokens that any match must hold. Each rule is
indexed by the one of its tokens that fewest URLs have. The tokens of a URL fetch the rules
listed under them, and only those expressions are run. Host rules, which fit a host with all
its subdomains and the paths below a prefix, are written as such expressions.

A URL without ``://`` and a NULL one have an empty host and path. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path written together; the larger ``rank`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def host_rule(verdict: str, rule: str) -> UrlRule:
    """A rule such as ``example.com/en/``: longer ones overrule shorter ones."""
    host, _, path = rule.partition("/")
    path = "/" + path
    # The last token of a path may go on in the URL, so it is no whole token there.
    tokens = re.split(TOKEN, host) + re.split(TOKEN, path)[:-1]
    return UrlRule(rule, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(t.lower() for t in tokens if t), 1000 + len(rule))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """Judge hosts with this word, or these words joined by hyphens, in their name; longer ones overrule shorter ones."""
    return UrlRule(word, verdict, rf"^([^/]*[.-])?{re.escape(word)}([.:/-]|$)", tuple(word.split("-")), len(word))


#: Whole words in the names of hosts that hold no text worth keeping.
BLOCKED_WORDS = {
    "adult": "adult adults porn porno xxx sex sexy nude nudes erotic erotica escorts hentai milf camgirls sexcams hookup hookups adult-cams",
    "gambling": "casino casinos bet bets betting gambling gamble poker slots jackpot jackpots roulette blackjack baccarat bingo sportsbook bookmaker bookmakers",
    "pharmacy": "pharmacy pharmacies pills meds viagra cialis levitra kamagra tramadol xanax cheap-pills",
    "loans": "loan loans payday payday-loans cash-advance bad-credit",
    "advertising": "ads adserver adservers adservice advert adverts advertising adtrack adclick popunder popup popups banners affiliates doubleclick",
    "spam": "spam spam-farm link-farm replica replicas replica-watches",
}
#: Names that hold such a word and are kept.
ALLOWED_WORDS = (
    "adult-education adult-learning adult-literacy adult-school adult-care adult-services young-adult sex-education "
    "student-loan student-loans library-loan library-loans interlibrary-loan inter-library-loan "
    "school-of-pharmacy college-of-pharmacy faculty-of-pharmacy pharmacy-school anti-spam stop-spam"
)
#: Parts of names that are written without hyphens or with a number; only what no ordinary word holds.
BLOCKED_PARTS = {
    "adult names": "porn(?!ic)|xxx|hentai|camgirl|sexcam|sexchat|sexvideo|adultvideo|adultchat",
    "gambling names": "casino|jackpot|sportsbet|freebet|onlinebet|betonline|onlinepoker|pokeronline|onlineslot|slotonline",
    "pharmacy names": "viagra|levitra|kamagra|tramadol|cheap(pill|med)s|online-?pharmac|pharmacyonline",
    "loan names": "payday|(quick|fast|cash|instant|easy)-?loan|cashadvance|badcredit",
    "advertising names": r"adserver|adtrack|adclick|popunder|clicktrack|doubleclick|(?<![a-z0-9])ads?[0-9]+[.-]",
}


def unwanted_hosts() -> list[UrlRule]:
    """Rules against adult, gambling, pharmacy, loan, advertising and spam hosts."""
    words = [word_rule(w) for listed in BLOCKED_WORDS.values() for w in listed.split()]
    kept = [word_rule(w, "allow") for w in ALLOWED_WORDS.split()]
    return words + kept + [UrlRule(name, "block", f"^[^/]*?({parts})", (), 0) for name, parts in BLOCKED_PARTS.items()]


def host_and_path(url: Column) -> tuple[Column, Column]:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(found[0], F.lit("")), upper, lower), F.coalesce(found[1], F.lit(""))


def rule_index(spark: SparkSession, rules: list[UrlRule], tokens: DataFrame) -> DataFrame:
    """Each rule under its rarest token, counted over the URLs' ``tokens`` (column token)."""
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens) or [""], r.rank) for r in rules], "rule string, verdict string, pattern string, tokens array<string>, rank int")
    listed = table.select("rule", F.explode("tokens").alias("token"))
    count = tokens.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = listed.join(count, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).alias("_t"))
    return table.join(rarest, "rule").select(F.col("_t.token").alias("token"), "rule", "verdict", "pattern", "rank")


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row; ``rule`` is NULL where none fits.

    Of the rules that fit, the one of the highest rank decides, then the first by name.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    # Every URL has the empty token, for rules without a literal.
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(F.concat("host", "path")), TOKEN)))
    places = urls.groupBy("host", "path").agg(F.count("*").alias("_n")).select("host", "path", F.explode(tokens).alias("token"))
    index = rule_index(pages.sparkSession, rules, places.select("token"))
    # The rules come from a list in memory. Sent to every task, they spare sorting all URLs by token.
    fits = places.join(F.broadcast(index), "token").filter(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.min(F.struct((-F.col("rank")).alias("r"), "rule", "verdict")).alias("_best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
