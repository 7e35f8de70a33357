"""URL filter: site rules first, then a weighted vocabulary.

Rules name a host and the start of a path; a rule fits its host and all
subdomains, and the longest fitting rule decides.  Other URLs are searched for
terms with an Aho-Corasick automaton.  A term counts only as a whole word:
no letter or digit may touch it.  One strict term, or several distinct soft
ones, blocks the URL.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of hosts and paths that stand for unwanted pages by themselves.
STRICT_TERMS = ("adult", "casino", "escort", "phishing", "porn", "spam", "viagra", "warez", "xxx")
#: Words that do so only together.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "crack", "deal", "discount", "farm", "free", "loan", "pills", "poker",
    "prize", "sexy", "torrent", "track", "win",
)
SOFT_LIMIT = 2


def url_parts(url) -> tuple:
    """Host and path columns of a URL column; both are empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def fitting_rule(host, path, rules: Iterable[tuple[str, str]]):
    """The (rule, verdict) struct of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def term_hits(text: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """How many distinct strict and soft terms stand in ``text`` as whole words."""
    found = set()
    for end, (term, strict) in terms.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
            found.add((term, strict))
    strict = sum(s for _, s in found)
    return strict, len(found) - strict


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """page_id, host, path, rule, verdict, n_strict and n_soft of every page.

    ``rules`` are (``allow`` or ``block``, ``host/path``) pairs.  A null URL or
    one without ``://`` has an empty host and path; its text is still searched.
    """
    terms = ahocorasick.Automaton()
    for words, is_strict in ((soft, False), (strict, True)):
        for word in words:
            terms.add_word(word, (word, is_strict))
    terms.make_automaton()

    @F.pandas_udf("n_strict int, n_soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits((u or "").lower(), terms) for u in urls], columns=["n_strict", "n_soft"])

    host, path = url_parts(F.col("url"))
    judged = (
        pages.select("page_id", "url")
        .withColumns({"host": host, "path": path, "hits": hits("url")})
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    )
    bad = (F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= soft_limit)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "hits.n_strict",
        "hits.n_soft",
    )
