"""URL filters: host rules, then a weighted vocabulary searched with Aho-Corasick.

A URL that no rule decides is searched for strict and soft terms. A term counts
where no letter or digit touches it. One strict term or several
distinct soft terms block the URL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct soft terms that block a URL.
SOFT_LIMIT = 2

# Terms that block a URL on their own.
STRICT_TERMS = (
    "adult", "bestiality", "blackjack", "camgirls", "casino", "cialis", "erotic", "escort", "escorts",
    "gambling", "hentai", "malware", "milf", "nude", "nudes", "phishing", "porn", "porno", "pornstar",
    "sex", "sexcam", "slots", "spam", "torrent", "viagra", "warez", "xanax", "xxx",
)

# Terms that block a URL together with others.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "clickbait", "clicks", "coupon", "crack", "cracked", "dating",
    "deal", "deals", "discount", "farm", "free", "hacked", "hot", "jackpot", "keygen", "loan", "loans",
    "lottery", "miracle", "payday", "pharmacy", "pill", "pills", "poker", "prize", "replica", "serial",
    "singles", "streaming", "track", "tracker", "weightloss", "win", "winner",
)

# (verdict, host and path it covers); subdomains are covered too.
Rule = tuple[str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that covers the URL, as ``struct(verdict, rule)``; else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found.append(F.when(covers, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,rule:string>")


def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    terms = ahocorasick.Automaton()
    for weight, words in ((1, soft), (SOFT_LIMIT, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def url_weight(url: str | None, terms) -> int:
    """Summed weight of the distinct terms in a URL that stand on their own."""
    text, found = (url or "").lower(), {}
    if not text:
        return 0
    for last, (word, weight) in terms.iter(text):
        before, after = last - len(word), last + 1
        if (before < 0 or not text[before].isalnum()) and (
            after == len(text) or not text[after].isalnum()
        ):
            found[word] = weight
    return sum(found.values())


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, term_weight`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``. ``verdict`` is ``allow`` or
    ``block``: the longest covering rule's, else by the vocabulary. A null URL
    has an empty host and path, holds no term and is allowed.
    """

    @F.pandas_udf("int")
    def weigh(urls: pd.Series) -> pd.Series:
        terms = _automaton(strict, soft)
        return pd.Series([url_weight(url, terms) for url in urls], dtype="int32")

    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).select(
        "*",
        matching_rule(rules, F.col("host"), F.col("path")).alias("match"),
        weigh("url").alias("term_weight"),
    )
    by_terms = F.when(F.col("term_weight") >= SOFT_LIMIT, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_terms).alias("verdict"),
        "term_weight",
    )
