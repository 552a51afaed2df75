"""URL filter: fixed rules first, then a classifier on the words of host and path.

Host names often run words together.  They are split at the most likely word
borders by a unigram model counted from all words of texts, and a multinomial
naive Bayes classifier scores the words found.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.frames import saved

LONGEST = 30    # letters of the longest word that is known
UNCOUNTED = 1e-5  # least share of the words in the names below, whatever the texts hold; an unknown word has a tenth of it for every letter

# Made-up names of sites to block and to allow that the classifier learns from.
BLOCKED_NAMES = (
    "free casino bets online", "best poker slots bonus", "live betting jackpot casino", "win cash lottery bets",
    "cheap pills pharmacy online", "buy viagra pills cheap", "discount meds no prescription", "weight loss pills deal",
    "hot adult cams", "free porn videos xxx", "sexy singles dating tonight", "nude girls live cams",
    "cracked software keygen download", "warez torrent free movies", "replica watches cheap outlet",
    "payday loans fast cash", "crypto doubling bonus win", "earn money fast home", "free gift cards win", "seo backlinks cheap",
    "spam link farm", "malware phishing login",
)
ALLOWED_NAMES = (
    "daily news journal", "city library archive", "open science research", "university physics department",
    "public health guide", "history museum blog", "weather report today", "local school district",
    "software documentation guide", "travel photo blog", "garden cooking recipes", "music review magazine",
    "book club forum", "state government records", "sports news report", "art gallery events",
    "language learning course", "nature wildlife journal", "family history archive", "computer science notes",
    "farm produce market", "railway link timetable",
)


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking for the words of names, and without any words."""

    odds: dict[str, float]
    prior: float

    def split(self, name: str, shares: Mapping[str, float]) -> list[str]:
        """The most likely words of a name without separators (Viterbi over all borders).

        ``shares`` has the share that each known word in it has among all words of texts.
        """
        best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
        for end in range(1, len(name) + 1):
            for start in range(max(0, end - LONGEST), end):
                word = name[start:end]
                share = max(shares.get(word, 0.0), UNCOUNTED if word in self.odds else 0.0)
                score = best[start][0] + (math.log(share) if share else math.log(UNCOUNTED) - len(word) * math.log(10))
                if score > best[end][0]:
                    best[end] = (score, start)
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of 2 to LONGEST letters a to z occurs in the column ``text``."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    size = F.octet_length("word")  # lower-case letters of one byte each are a to z
    words = words.where(size.between(2, LONGEST) & (size == F.char_length("word")))
    return saved(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")


def train(blocked: Iterable[str] = BLOCKED_NAMES, allowed: Iterable[str] = ALLOWED_NAMES) -> UrlModel:
    """Learn to judge names from some whose words are separated by blanks."""
    blocked, allowed = list(blocked), list(allowed)
    bad, good = (Counter(w for name in names for w in name.split()) for names in (blocked, allowed))
    both = bad + good

    def log_share(counts: Counter, word: str) -> float:
        return math.log((counts[word] + 1) / (counts.total() + len(both)))

    return UrlModel({w: log_share(bad, w) - log_share(good, w) for w in both}, math.log(len(blocked) / len(allowed)))


def split_names(names: DataFrame, counts: DataFrame, model: UrlModel) -> DataFrame:
    """name, words and score, the summed log odds of the words, for every distinct ``name``.

    Each name meets those words of the texts that it contains, so the
    vocabulary may have any size and no task holds all of it.
    """
    names = names.select("name").distinct().select("name", F.md5("name").alias("id"))
    starts = names.select("id", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")).select(
        "id", F.substring("name", F.col("at"), F.lit(LONGEST)).alias("rest"))
    inside = starts.select("id", F.explode(F.sequence(F.lit(1), F.length("rest"))).alias("letters"), "rest").select(
        "id", F.substring("rest", F.lit(1), F.col("letters")).alias("word")).where(F.length("word") > 1).distinct()
    known = inside.join(counts, "word").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))
    total = counts.agg(F.sum("n")).first()[0] or 1

    @F.udf(returnType="words array<string>, score double", useArrow=True)
    def split(name: str, known: dict[str, int] | None) -> tuple[list[str], float]:
        words = model.split(name, {w: n / total for w, n in (known or {}).items()})
        return words, sum(model.odds.get(w, 0.0) for w in words)

    return names.join(known, "id", "left").select("name", split("name", "known").alias("found")).select("name", "found.*")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains
    where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):  # the longest is tried first
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], counts: DataFrame, model: UrlModel) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every URL.

    Where no rule fits the classifier decides, on the words of the host without
    its top-level domain and of the path; ``counts`` comes from
    :func:`word_counts`.  A URL without words, such as a null one, is allowed.
    Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("said"), F.md5(F.concat_ws("/", "host", "path")).alias("id"))

    labels = F.regexp_replace(F.regexp_replace("host", ":.*$", ""), r"(^|\.)[^.]*$", "")  # the top-level domain says nothing
    names = F.regexp_extract_all(F.concat_ws("/", labels, F.lower("path")), F.lit("[a-z]+"), F.lit(0))
    named = parts.where("said is null").select("id", "host", "path").distinct().select("id", F.explode(names).alias("name"))
    telling = saved(split_names(named, counts, model).where("score <> 0").select("name", "score"), "names")
    odds = named.join(telling, "name").groupBy("id").agg(F.sum("score").alias("odds"))
    blocked = F.round(F.lit(model.prior) + F.coalesce("odds", F.lit(0.0)), 9) > 0
    return parts.join(odds, "id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
