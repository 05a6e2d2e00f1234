"""Mixing, shards, fingerprints, languages, quality, tokens, urls and neighbours."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from contrail.llm import fingerprints, language_id, mixing, neighbours, queries, sharding, tokenize, urls

ODD = [None, "", " \t\n", "one", "one", "Ünï 你好 𝒳  double  blanks \n\n x", "I'll don't 12 ½ <|endoftext|>", "a" * 5000]


def test_mix_reaches_targets_and_caps(spark, documents, prose):
    small = documents([prose(i, 40) for i in range(5)], source="a")
    large = documents([prose(i, 900) for i in range(40)] + ODD, source="b")
    docs = small.unionByName(large.withColumn("doc_id", F.col("doc_id") + 100))
    docs = docs.unionByName(documents([prose(9, 300)], source=None).withColumn("doc_id", F.lit(999)))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    # Source a has 200 words and weight 5, the unnamed one 300 and weight 1: both stop at three times their size.
    assert sorted(by_target) == pytest.approx([600, 900, total - 1500])
    assert all(abs(taken - target) <= 48 for target, taken in by_target.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_mix_uses_every_document_of_a_small_source_of_short_texts(documents, prose):
    small = documents([prose(i, 7) for i in range(60)], source="a")
    large = documents([prose(i, 500) for i in range(60)], source="b").withColumn("doc_id", F.col("doc_id") + 100)
    rows = mixing.mix_sources(small.unionByName(large), shard_words=500).where("doc_id < 100").collect()
    assert sum(r.taken for r in rows) == pytest.approx(3 * 7 * 60, abs=32)
    assert sum(r.taken == 0 for r in rows) == 0


def test_apportionment_matches_highest_quotients(spark):
    votes = {1: 530, 2: 241, 3: 240, 4: 90, 5: 3, 6: 0}
    table = spark.createDataFrame([(0, k, float(v), 47) for k, v in votes.items()], "g int, k int, w double, seats int")
    quotients = sorted(((-v / (2 * n + 1), k) for k, v in votes.items() for n in range(47)))[:47]
    quotas = {r.k: r.quota for r in mixing.apportion(table, ["g"], "seats", "k", "w").collect()}
    assert quotas == {k: sum(winner == k for _, winner in quotients) for k in votes}


def test_shards_are_balanced_and_gapless(documents, prose):
    texts = [prose(i, 5 + i % 90) for i in range(400)] + ODD
    rows = sharding.shard_by_bytes(documents(texts), 6).collect()
    sizes = [0] * 6
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r["size"]
    assert max(sizes) - min(sizes) <= 2 * 5008
    for shard in range(6):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_sketches_estimate_containment(spark, documents, prose):
    long = prose(1, 4000)
    part = " ".join(long.split()[:1000])
    docs = documents([long, part, prose(2, 1000), *ODD]).withColumn("s", fingerprints.sketch(F.col("text")))
    found = {r.doc_id: r.s for r in docs.collect()}
    assert len(set(found[1]) & set(found[0])) >= len(found[1]) - 1
    assert not set(found[0]) & set(found[2])
    assert [len(found[i]) for i in (3, 4, 5)] == [0, 0, 0] and found[6] == found[7] and len(found[6]) == 1


def test_short_texts_are_found_in_long_ones(documents, prose):
    words = prose(5, 3000).split()
    parts = [" ".join(words[i * 20 : i * 20 + 5 + i % 20]) for i in range(100)]
    docs = documents([" ".join(words), *parts]).withColumn("s", fingerprints.sketch(F.col("text")))
    long = docs.where("doc_id = 0").select(F.col("s").alias("whole"))
    rows = docs.crossJoin(long).select(fingerprints.containment(F.col("s"), F.col("whole")).alias("share")).collect()
    assert [r.share for r in rows] == [1.0] * 101


def test_next_document_in_descending_order(documents):
    docs = documents([f"t{i}" for i in range(200)]).where("doc_id % 7 <> 3")
    ids = sorted((r.doc_id for r in docs.collect()), reverse=True)
    rows = fingerprints.with_next_document(docs, ["text"], buckets=8).collect()
    assert {r.doc_id: r.next_text for r in rows} == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert len(rows) == len(ids)


def test_languages_of_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(documents, prose):
    profiles = language_id.learn_profiles(documents([prose(1, 100)], lang="xx"))
    rows = language_id.identify_language(documents([None, "", "12 %", "ka lo"]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "xx"]
    assert language_id.learn_profiles(documents([])) == {}


def test_tokens_equal_the_reference_library_and_decode(spark, documents, prose):
    ranks = tokenize.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY}")
    known = tiktoken.Encoding("t", pat_str=tokenize.SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})
    texts = [*ODD, prose(3, 500), " a  b\n \nc 　d", "x \n y"]
    encoded = tokenize.encode(documents(texts), ranks, offsets=True)
    for r in tokenize.decode(encoded, ranks).join(encoded.select("doc_id", "starts"), "doc_id").collect():
        text = texts[r.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and bytes(r.decoded) == text.encode()
        assert np.frombuffer(r.starts, "<u4").tolist() == (known.decode_with_offsets(ids)[1] if ids else [])


def test_url_rules_and_segmentation(spark):
    pages = [(1, "http://WWW.Example.com/en/1?x"), (2, "http://example.com/en/2"), (3, "https://a.net/es/#t"),
             (4, "http://b.com"), (5, None), (6, "no scheme"), (7, "http://b.com/en/"), (7, "http://b.com/en/")]
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    texts = spark.createDataFrame([("free bets and free pills",)] * 50, "t string")
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules, texts, "t").collect()
    assert len(rows) == len(pages)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2][2:] == ("example.com/en/", "block") and found[3][2:] == ("net/es/", "block")
    assert found[4][:3] == ("b.com", "", None) and found[5][:3] == found[6][:3] == ("", "", None)
    words = urls.segment(spark.createDataFrame([("freepills",), ("zzfree",)], "label string"), urls.word_counts(texts, "t"))
    assert {r.label: r.words for r in words.collect()} == {"freepills": ["free", "pills"], "zzfree": ["zz", "free"]}


def test_host_words_come_from_the_whole_page(spark):
    html = """<html><head><title>News</title><style>p{colour:red}</style><SCRIPT>var track;</SCRIPT ></head>
        <body class="wide"><!-- hidden <p>note</p> --><p>purple &amp; <b>lantern</b>, 3 < 4</p><script>open ended"""
    pages = spark.createDataFrame([(html,), (None,)], "html string").select(urls.page_text(F.col("html")).alias("t"))
    words = urls.word_counts(pages, "t")
    assert {r.word: r.n for r in words.collect()} == {"news": 1, "purple": 1, "lantern": 1}


def test_url_job_segments_hosts_by_words_of_the_body(spark, tmp_path, monkeypatch):
    table = [(1, "http://purplelantern.org/", "<title>News</title><p>purple lantern</p>")]
    spark.createDataFrame(table, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    learned = []
    monkeypatch.setattr(urls, "judge_urls", lambda pages, rules, texts, column: learned.append(urls.word_counts(texts, column)))
    queries.url_verdicts(spark, str(tmp_path))
    assert {r.word for r in learned[0].collect()} == {"news", "purple", "lantern"}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(20, 8)), 30, axis=0) + 0.3 * rng.normal(size=(600, 8))
    vectors[100:200] = vectors[100]  # one vector that many rows share
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (700, [0.0] * 8), (800, [float("nan")] * 8), (900, [1.0, None] + [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, query_every=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [0, 100, 200, 300, 400, 500] and found[100] == list(range(101, 111))
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({*np.lexsort((np.arange(600), distance))[:10].tolist()} & {*near})
    assert hits >= 0.9 * 60


def test_languages_of_one_script_are_told_apart_by_their_letters(documents):
    # Invented words: both languages use the same places for letters, but different letters.
    rng = random.Random(2)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))

    first, second = "абвгдежз", "їєґўџљњћ"
    learned = documents([text(first) for _ in range(20)], lang="x1").union(documents([text(second) for _ in range(20)], lang="x2"))
    profiles = language_id.learn_profiles(learned)
    asked = documents([text(first), text(second), "漢字かな" * 3000])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(asked, profiles).collect()}
    assert (found[0], found[1]) == ("x1", "x2") and found[2] in profiles
