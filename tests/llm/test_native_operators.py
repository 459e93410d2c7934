"""Quality rules, shards, mixtures and syncmers against plain Python on odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from changemart.llm.host_rules import host_verdicts, kept_documents, quality_verdicts
from changemart.llm.mixing import mixed, mixture, shard_quotas, source_targets
from changemart.llm.sharding import interleaved_shards
from changemart.llm.syncmers import edited_fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rule_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_direct_count(odd_docs, no_docs):
    texts = Counter((r.doc_id, *rule_measures(r.text)) for r in odd_docs.collect())
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = quality_verdicts(odd_docs)
    assert Counter(map(tuple, got.select(*columns).collect())) == texts
    failed = {r.doc_id for r in got.filter("base_failed").collect()}
    assert {0, 1, 2, 3, 5} <= failed and not got.filter("base_failed and kept").count()
    assert quality_verdicts(no_docs).count() == 0


def test_kept_documents_agree_with_the_verdicts(odd_docs, no_docs):
    want = sorted(r.doc_id for r in quality_verdicts(odd_docs).filter("kept").collect())
    got = kept_documents(odd_docs)
    assert got.columns == odd_docs.columns and sorted(r.doc_id for r in got.collect()) == want
    assert kept_documents(no_docs).count() == 0


def test_noisy_documents_go_and_clean_ones_of_their_host_stay(spark):
    """Made-up texts: of one host, every tenth is full of symbols and another tenth repeats its lines."""
    clean = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    lines = lambda i: "\n".join([*(f"line {i} {k} of the list" for k in range(11)), *["menu"] * 14])
    noisy = lambda i: " ".join(f"#|{k}%" for k in range(40))
    rows = [(i, {0: noisy, 1: lines}.get(i % 10, clean)(i), "web") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {i for i in range(100) if i % 10 > 1}
    got = quality_verdicts(docs).toPandas()
    assert not got.host_failed.any() and not got.base_failed.any()
    assert set(got[got.kept].doc_id) == want == {r.doc_id for r in kept_documents(docs).collect()}


def test_a_host_decides_on_documents_near_a_limit(spark):
    """Made-up texts: the same slightly noisy document on a clean host, and on one where much is noise."""
    clean = lambda i: " ".join(f"word{i}x{k}" for k in range(50))
    noisy = lambda i: " ".join(f"#|{i}{k}%" for k in range(50))
    near = " ".join(f"word{k}" + "#" * (k < 45) for k in range(100))
    rows = [(i, clean(i), ("clean", "good", "fine")[i % 3]) for i in range(400)] + [(1000 + i, (noisy if i % 3 == 0 else clean)(i), "poor") for i in range(300)]
    docs = spark.createDataFrame([*rows, (5000, near, "clean"), (5001, near, "poor"), (5002, near, None)], "doc_id long, text string, source string")
    got = quality_verdicts(docs).toPandas().set_index("doc_id")
    assert not got.host_failed.any() and not got.symbol_noise[[5000, 5001, 5002]].any()
    assert got.kept[5000] and not got.kept[5001] and got.kept[5002]
    assert got.kept[1001] and not got.kept[1000]
    assert {r.doc_id for r in kept_documents(docs).collect()} == set(got.index[got.kept])


def test_hosts_with_few_documents_are_judged_by_what_is_usual(spark):
    rows = [("bad", True)] * 200 + [("good", False)] * 200 + [("good2", False)] * 200 + [("tiny", True)]
    judged = spark.createDataFrame(rows, "host string, too_short boolean").selectExpr(
        "*", "false repeats_itself", "false symbol_noise", "false repeats_lines"
    )
    failed = {r.host for r in host_verdicts(judged, "host", 0.8).filter("host_failed").collect()}
    assert failed == {"bad"}


def test_shards_hold_equal_counts_and_every_source_in_proportion(spark, odd_docs, no_docs):
    rows = [(i, f"text {i}", "big" if i % 3 else "small") for i in range(1200)]
    got = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (got.groupby("shard").size() == 75).all()
    assert got.groupby(["source", "shard"]).size().groupby("source").agg(lambda x: x.max() - x.min()).max() <= 1
    odd = interleaved_shards(odd_docs).toPandas()
    assert len(odd) == odd_docs.count() and odd.groupby("shard").size().agg(["min", "max"]).diff().iloc[1] <= 1
    for _, slots in odd.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    crcs = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in odd_docs.collect())
    assert Counter(odd[["doc_id", "size", "text_crc32"]].itertuples(index=False, name=None)) == crcs
    assert interleaved_shards(no_docs).count() == 0


def test_sources_of_one_document_are_spread_over_all_shards(spark):
    rows = [(i, f"text {i}", "large" if i < 800 else f"only{i}") for i in range(1600)]
    got = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    large = got[got.source == "large"].groupby("shard").size()
    assert len(large) == 16 and large.between(30, 70).all()


def test_quotas_follow_the_highest_quotients(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 200.0, "d": 30.0}
    table = spark.createDataFrame(list(targets.items()), "_source string, target double")
    got = defaultdict(dict)
    for r in shard_quotas(table, block_words=10, shards=4).collect():
        got[r["shard"]][r["_source"]] = r["blocks"]
    seats, want = Counter(), []
    for turn in range(100):
        seats[max(targets, key=lambda s: (targets[s] / (2 * seats[s] + 1), s == "a"))] += 1
        if turn % 25 == 24:
            want.append(Counter(seats))
    so_far = Counter()
    for shard in range(4):
        so_far.update(got[shard])
        assert so_far == want[shard]


def test_sources_come_near_their_targets(spark, odd_docs, no_docs):
    rows = [(i, "word " * (1 + i * 7 % 40), "abcd"[min(3, i % 9)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(docs).toPandas()
    sums = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert ((sums.target - sums.taken).abs() <= 32).all() and (sums.target <= 2 * sums["size"]).all()
    assert abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-6 and (got.taken <= 2 * got["size"]).all()
    again = mixed(docs.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixed(odd_docs).count() == odd_docs.count() and mixed(no_docs).count() == 0


def test_every_shard_gets_its_quota_of_blocks(spark):
    rows = [(i, "word " * (1 + i * 7 % 40), "abcd"[min(3, i % 9)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.selectExpr("source", "size(split(trim(text), ' ')) n").groupBy("source").sum("n").collect()
    table = spark.createDataFrame([(f"={source}", n) for source, n in sizes], "_source string, source_size long")
    quotas = {(r._source[1:], r.shard): r.blocks * 16 for r in shard_quotas(source_targets(table), 16, 16).collect()}
    got = Counter()
    for r in mixed(docs).collect():
        assert sum(part.words for part in r.shards) == r.taken
        for part in r.shards:
            got[r.source, part.shard] += part.words
    # A source that is used up may lack the end of its last block.
    assert all(quotas[key] - got[key] in range(0, 16 * (key[1] == 15) + 1) for key in quotas)


def test_a_mixture_holds_whole_documents_with_all_columns(odd_docs, no_docs):
    got = mixture(odd_docs)
    assert got.columns == odd_docs.columns and mixture(no_docs).count() == 0
    given, used = Counter(odd_docs.collect()), Counter(got.collect())
    assert set(used) <= set(given) and not any(not (r.text or "").strip() for r in used)
    assert max(used[r] / given[r] for r in used) == 2
    taken = mixed(odd_docs).toPandas().groupby("source", dropna=False).taken.sum()
    words, largest = Counter(), defaultdict(int)
    for r in given:
        size = len((r.text or "").split())
        words[r.source] += used[r] * size
        largest[r.source] = max(largest[r.source], size)
    # At most one document of a source is cut, and rounded to a whole use.
    assert all(abs(words[source] - taken[source]) <= largest[source] / 2 for source in taken.index.dropna())


def test_edited_texts_and_fingerprints(odd_docs, no_docs):
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), reverse=True)
    want = Counter()
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        want[doc_id, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    got = edited_fingerprints(odd_docs).toPandas()
    assert Counter(got[["doc_id", "n_chars", "edited_sha256"]].itertuples(index=False, name=None)) == want
    assert got[got.doc_id == 5].fingerprint.nunique() == 1 and set(got[got.doc_id.isin([5, 6])].fingerprint) == set(got[got.doc_id == 5].fingerprint)
    assert got.near_edited.between(0, 1).all() and got.near_next.between(0, 1).all()
    assert got[got.doc_id == 7].near_edited.item() > 0.2
    assert edited_fingerprints(no_docs).count() == 0


def test_long_texts_are_compared_by_all_anchors_in_order(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared, a, b = words("s", 300), words("a", 3000), words("b", 3000)
    texts = [a + shared, shared + b, a + b, b + a, a + b[:-1] + ["end"]]
    docs = spark.createDataFrame([(9 - i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {9 - r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert 0.03 < got[0].near_next < 0.07  # 300 of 6,300 words
    assert 0.4 < got[1].near_next < 0.55  # b is shared, at another place
    assert 0.3 < got[2].near_next < 0.37  # both halves are shared, but only one can be matched in order
    assert len({r.fingerprint for r in got.values()}) == 5
