"""Allowing and blocking pages by URL: rules first, then words found in the address."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest word looked for in a host name.
LONGEST_WORD = 20
_LETTERS = r"a-zA-Z\u00C0-\u024F"
#: Comments, scripts and styles with their content (to the end if unclosed), other tags and character references.
_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|</?[a-z!?][^>]*>|&#?\w+;"


def parse_url(pages: DataFrame) -> DataFrame:
    """page_id, host and path of every row; both are empty for a null url or one without ``://``."""
    after = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) END")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = pages.select("page_id", F.coalesce(after, F.lit("")).alias("rest"))
    return rest.select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds the longest fitting rule and its verdict to rows of host and path, null where none fits.

    ``rules``: host, path, verdict.  A rule fits its host and all subdomains if
    the path starts with the rule's.  Each place is looked up under its own host
    and all parent domains, with the path cut to each length that rules have, so
    a list of any length is joined by equality.
    """
    lengths = [row.n for row in rules.select(F.length("path").alias("n")).distinct().collect()]
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    looked_up = places.select("host", "path", F.explode(domains).alias("domain")).select(
        "*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n")
    ).select("host", "path", "domain", F.expr("left(path, n)").alias("start"))
    named = rules.select(
        F.col("host").alias("domain"), F.col("path").alias("start"), "verdict",
        F.concat("host", "path").alias("rule"),
    )
    best = (
        looked_up.join(named, ["domain", "start"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return places.join(best, ["host", "path"], "left")


def page_text(html: Column) -> Column:
    """The whole text of a page, title included, with a blank for all markup."""
    return F.regexp_replace(html, _MARKUP, " ")


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """word and n: how often each lower-case word of letters occurs in all rows of a text column."""
    words = F.filter(F.split(F.lower(F.col(column)), f"[^{_LETTERS}]+"), lambda w: w != "")
    return texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def segment(labels: DataFrame, words: DataFrame) -> DataFrame:
    """Split every ``label`` into its most probable words; adds the array ``words``.

    A unigram model scores the words, and Viterbi's algorithm finds the best
    split.  Only the words that are part of a label are looked up, by join, so
    the vocabulary may be of any size.  Unknown words get a probability that falls
    tenfold with every letter.  ``labels`` holds no label twice.
    """
    # Part of the same plan, so that the words are counted once.
    total = F.broadcast(words.agg(F.coalesce(F.sum("n"), F.lit(1)).alias("total")))
    starts = F.sequence(F.lit(1), F.length("label"))
    spans = (
        labels.where(F.length("label") > 0)
        .select("label", F.explode(starts).alias("start"))
        .select("label", "start", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("start") + 1)
        )).alias("length"))
        .select("label", "start", "length", F.expr("substring(label, start, length)").alias("word"))
    )
    known = (
        spans.join(words, "word").crossJoin(total)
        .groupBy("label")
        .agg(F.collect_list(F.struct("start", "length", F.log(F.col("n") / F.col("total")).alias("score"))).alias("known"))
    )

    @F.pandas_udf("array<string>")
    def best_split(label: pd.Series, known: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([
            viterbi(text, [] if spans is None else spans, n) for text, spans, n in zip(label, known, total)
        ])

    found = labels.join(known, "label", "left").crossJoin(total)
    return found.select("label", best_split("label", "known", "total").alias("words"))


def viterbi(text: str, known: Iterable[dict], total: int) -> list[str]:
    """The split of ``text`` with the highest sum of log probabilities; ties go to the longer last word."""
    scores = {(span["start"] - 1, span["length"]): span["score"] for span in known}
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(max(
            (best[start][0] + scores.get((start, end - start), math.log(10 / total) - (end - start) * math.log(10)), -start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ))
    words, end = [], len(text)
    while end:
        start = -best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def judge_urls(pages: DataFrame, rules: DataFrame, texts: DataFrame, text_column: str) -> DataFrame:
    """Allow or block every page by its url.

    The longest rule that fits decides.  The pages that rules decide also teach a
    multinomial naive Bayes model of the words in host names and paths, which
    decides the rest.  Host names are segmented with the word frequencies of
    ``texts``; "example" and other words of the host count alike.  Every host and
    path is judged once, however many pages share it.

    Returns page_id, host, path, rule (null if none fits) and verdict for every
    row.  A url that is null or has no ``://`` has an empty host and path and no
    words; the model's prior decides.  Where rules decide no page, all pages
    without a rule are allowed.
    """
    parsed = parse_url(pages)
    places = match_rules(parsed.groupBy("host", "path").agg(F.count("*").alias("pages")), rules).checkpoint()

    hosts = places.groupBy("host").agg(*_class_counts())
    paths = places.groupBy("path").agg(*_class_counts())
    labelled = hosts.select("host", "allow", "block", F.explode(F.split("host", r"[^a-z\u00DF-\u024F]+")).alias("label"))
    split = segment(labelled.select("label").distinct(), word_counts(texts, text_column))
    host_words = labelled.join(split, "label").select("host", "allow", "block", F.explode("words").alias("word"))
    path_words = paths.select(
        "path", "allow", "block", F.explode(F.split(F.lower("path"), f"[^{_LETTERS}]+")).alias("word")
    ).where(F.col("word") != "")
    # Both are read for the model and again to score.
    host_words, path_words = host_words.checkpoint(), path_words.checkpoint()

    seen = (
        host_words.select("word", "allow", "block").unionByName(path_words.select("word", "allow", "block"))
        .groupBy("word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    )
    sums = seen.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"), F.count("*").alias("words")).first()
    classes = hosts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    n_allow, n_block = classes.allow or 0, classes.block or 0
    prior = math.log((n_block + 1) / (n_allow + 1)) if n_allow + n_block else -1.0
    size = math.log(((sums.allow or 0) + sums.words + 1) / ((sums.block or 0) + sums.words + 1))
    weights = seen.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + size).alias("weight"))

    def scores(words: DataFrame, key: str) -> DataFrame:
        return words.select(key, "word").join(weights, "word").groupBy(key).agg(F.sum("weight").alias(f"{key}_score"))

    score = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0)) + prior
    judged = (
        places.join(scores(host_words, "host"), "host", "left")
        .join(scores(path_words, "path"), "path", "left")
        .select("host", "path", "rule", F.coalesce(
            "verdict", F.when(score > 0, F.lit("block")).otherwise(F.lit("allow"))
        ).alias("verdict"))
    )
    return parsed.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def _class_counts() -> list:
    return [F.sum(F.when(F.col("verdict") == v, F.col("pages")).otherwise(0)).alias(v) for v in ("allow", "block")]
