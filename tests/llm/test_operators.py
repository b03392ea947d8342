"""Each operator on small tables built here, against a plain version of the same rule.

All texts, ids and credentials are made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oblivio.llm import bpe, line_dedup, mixing, near_duplicates, order_minhash, personal_data, quality_model
from oblivio.llm import quality_rules, sharding, url_filters
from oblivio.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, target string, score string"
WORDS = [a + b for a, b in itertools.product("bcdfglmnprst", ("a", "eno", "ilo", "ota", "ura"))]


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, "x", "y", "z") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base = words(300, 1)
    rows = [(i, words(20 + 7 * i, i), "ab"[i % 2]) for i in range(30)]
    rows += [(40, base, "a"), (41, base, "a"), (42, base + " end", "b"), (43, None, "b"), (44, "", None),
             (45, " \n\t", "c"), (46, "one", "c"), (47, words(30_000, 3), "a"), (47, words(30_000, 3), "a")]
    return table(spark, rows).cache()


def test_empty_tables(spark, docs):
    empty, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert quality_rules.apply_rules(empty, labels).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert quality_model.score_quality(empty, quality_model.train(empty, labels)).count() == 0
    assert sharding.reshard(empty.withColumn("shard", F.lit(0)), 3)[0].count() == 0


def test_mix_takes_each_sources_target(docs):
    cuts = mixing.mixing_cuts(docs)
    taken = mixing.taken_words(docs, cuts).select("doc.*", F.col("size").alias("n"), F.col("target").alias("t"), "taken")
    rows = taken.select("source", "n", "t", "taken").collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.n for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.n for r in rows)) < 5
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].t) <= 2
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in rows)


def test_mix_takes_a_last_pass_that_rounds_up(spark):
    docs = table(spark, [(1, "one two", "a"), (2, "three", "a")])
    mixed = mixing.mix_sources(docs, share=5.6 / 3)
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == 6


def test_flow_moves_as_little_as_possible():
    rng = np.random.default_rng(1)
    for _ in range(50):
        old = rng.integers(0, 50, 5).tolist()
        new = [sum(old) // 5 + 1] * 5
        flow = sharding.minimum_cost_flow(old, new, 1 - np.eye(5))
        assert flow.sum(axis=1).tolist() == old and (flow.sum(axis=0) <= new).all()
        assert flow.sum() - np.trace(flow) == sum(max(0, a - b) for a, b in zip(old, new))


def test_reshard_balances_and_numbers_slots(docs):
    placed, changed = sharding.reshard(docs.where("doc_id != 47").withColumn("shard", F.lit(0)), 4)
    rows = sharding.with_slots(placed).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert changed == [0, 1, 2, 3] and max(sizes) - min(sizes) < 2 * max(r.size for r in rows)
    for s in range(4):
        own = sorted(r.slot for r in rows if r.shard == s)
        assert own == list(range(len(own)))


def test_unmoved_shards_are_not_written(docs):
    some = docs.where("doc_id BETWEEN 0 AND 0")
    assert sharding.reshard(some.withColumn("shard", F.lit(0)), 1)[1] == []


def test_url_entries_hold_on_their_days(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('spam', 'b.example', DATE'2024-02-01', true),
        ('spam', 'b.example', DATE'2024-03-01', false), ('ads', 'x.b.example', DATE'2024-01-01', true),
        ('ads', NULL, DATE'2024-01-01', true) AS t(list, domain, on, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES ('http://u@X.b.example.:80/p', DATE'2024-02-01'),
        ('http://b.example', DATE'2024-01-31'), ('https://b.example/?q', DATE'2024-02-29'),
        ('https://b.example', DATE'2024-03-01'), ('no url', DATE'2024-02-02'), (NULL, NULL),
        ('http://ab.example', DATE'2024-02-02') AS t(url, fetched_on)""")
    got = {(r.url, str(r.fetched_on)): (r.blocked, r.lists, r.blocked_by)
           for r in url_filters.filter_captures(captures, entries).collect()}
    assert len(got) == 7
    assert got.pop(("http://u@X.b.example.:80/p", "2024-02-01")) == (True, ["ads", "spam"], "x.b.example")
    assert got.pop(("https://b.example/?q", "2024-02-29")) == (True, ["spam"], "b.example")
    assert set(map(str, got.values())) == {"(False, [], None)"}


def test_hosts(spark):
    urls = ["http://[2001:DB8::1]:80/x", "https://a.B.:443", "ftp://u:p@c.example?q", "//x", "http://", None]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filters.url_host("url"))
    assert [r[0] for r in got.collect()] == ["[2001:db8::1]", "a.b", "c.example", None, None, None]


def test_captures_keep_their_columns_and_repeats(spark):
    entries = spark.sql("SELECT 'spam' AS list, 'b.com' AS domain, DATE'2024-02-01' AS on, true AS listed")
    captures = spark.sql("""SELECT * FROM VALUES ('http://x.b.com', DATE'2024-02-01', 1, 'y'), ('http://x.b.com', DATE'2024-02-01', 1, 'y'),
        ('http://a.com', DATE'2024-02-01', 2, 'y') AS t(url, fetched_on, domain, host)""")
    got = url_filters.filter_captures(captures, entries)
    assert set(got.columns) == {
        "url", "fetched_on", "domain", "host", "blocked", "lists", "blocked_by"}
    assert sorted((r.domain, r.blocked, r.blocked_by) for r in got.collect()) == [(1, True, "b.com")] * 2 + [(2, False, None)]
    assert url_filters.filter_captures(captures.limit(0), entries).count() == 0
    assert url_filters.filter_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_equal_texts_are_spread_over_files(spark, workdir):
    docs = table(spark, [(i, "same text", "a") for i in range(200)]).withColumn("shard", F.lit(0))
    sharding.write_shards(docs, [0], workdir + "/shards", 4 * sharding.FILE_BYTES, 1)
    assert sum(n.startswith("part-") for n in os.listdir(workdir + "/shards/shard=0")) > 1
    assert spark.read.parquet(workdir + "/shards").count() == 200


def test_binomial_bound_and_statistics(spark):
    from math import comb
    for k, n, rate in ((0, 80, .05), (3, 500, .02), (20, 2000, .02), (0, 1, .02)):
        exact = sum(comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(float(k)), F.lit(float(n)), rate)).first()[0]
        assert got == pytest.approx(exact, rel=1e-6)
    text = "a b c a b c\n# d\n\n# d\na b c"
    s = spark.createDataFrame([(text,)], "text string").select(quality_rules.text_statistics("text").alias("s")).first().s
    assert (s.w.n_words, s.w.word_chars, s.n_symbols, s.n_dup_lines, s.w.n_repeat_words) == (13, 13, 2, 1, 9)


def test_rules_reject_only_what_labels_prove(spark):
    rows = [(i, words(80, i) + (" #$%" * 60 if i % 4 == 0 else ""), "a") for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, *_ in rows], "doc_id bigint, quality int")
    docs = table(spark, rows)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, labels).collect()}
    assert not any(kept[i] for i in kept if i % 4 == 0)
    assert sum(not kept[i] for i in kept if i % 4) <= quality_rules.FALSE_REJECTIONS * 3000
    few = quality_rules.apply_rules(docs, labels.where("doc_id < 100"))
    assert few.where("NOT kept AND NOT base_failed").count() == 0


def test_cutoffs_need_few_labels_and_keep_the_limit(spark):
    rng = random.Random(5)
    # In each stratum, ten times this share of the good documents falls evenly on the first 100 steps.
    rate = {f"s{i}": i / 1000 for i in range(1, 40)}
    rows = [(s, True, rng.randrange(100) if rng.random() < 10 * r else None) for s, r in rate.items() for _ in range(600)]
    rows += [(s, False, rng.randrange(100)) for s in rate for _ in range(30)]
    rows += [("few", True, None)] * 100 + [("few", False, 3)] * 9 + [("no bad", True, None)] * 900 + [(None, False, 3)]
    got = dict(quality_rules.choose_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, step int")).collect())
    assert got and not {"few", "no bad", None} & set(got)
    assert all(10 * rate[s] * (cutoff + 1) / 100 <= quality_rules.FALSE_REJECTIONS for s, cutoff in got.items())
    enough = [(s, True, None) for s in "abcd" for _ in range(220)] + [(s, False, 40 + k) for s in "abcd" for k in range(5)]
    assert dict(quality_rules.choose_cutoffs(spark.createDataFrame(enough, "stratum string, good boolean, step int")).collect()
                ) == dict.fromkeys("abcd", 44)


def test_text_statistics_against_a_plain_count(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\t", "\x0b", "&", "\u00a0"], k=rng.randint(0, 80))) for _ in range(400)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.text_statistics("text").alias("s"))
    for r in got.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        lines = [x for x in r.text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (r.s.w.n_words, r.s.w.word_chars, r.s.w.n_repeat_words, r.s.n_symbols, r.s.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)))


def test_quality_model_on_held_out_documents(spark):
    rows = [(i, "\n".join(words(12, 9 * i + k) for k in range(5)) if i % 2 else
             "\n".join(words(8, 9 * i + k).upper() + " !!" for k in range(5)), "a") for i in range(400)]
    docs = table(spark, [*rows, (900, None, "a"), (901, "", "a")]).withColumns({"good": F.lit("x"), "_good": F.lit("y")})
    labels = spark.createDataFrame([(i, i % 2) for i, *_ in rows], "doc_id bigint, quality int")
    scored = quality_model.score_quality(docs, quality_model.train(docs, labels)).where(quality_model.held_out("doc_id"))
    got = [(r.doc_id, r.score) for r in scored.collect() if r.doc_id < 900]
    assert len(got) > 50 and all((s >= 0.7) == bool(i % 2) for i, s in got)


def test_spans_against_plain_patterns():
    automaton = personal_data.anchors()
    text = 'é a.b@c.de, 10.0.0.256 10.0.0.1 4111-1111 1111-1111 +49 (30) 123456 token = "1eb9c654e7"'
    assert [(k, text[a:b]) for k, a, b in personal_data.spans(text, automaton)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("phone", "+49 (30) 123456"), ("account", "1eb9c654e7")]
    assert [k for k, *_ in personal_data.spans("x 4111 1111-1111 1111.", automaton)] == ["card"]
    assert personal_data.spans("9" * 50_000 + "@" * 50_000, automaton) == []


@pytest.mark.parametrize("text, kind, want", [
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "account", "DE89 3704 0044 0532 0130 00"),
    ("İ iban GB82 WEST 1234 5698 7654 32.", "account", "GB82 WEST 1234 5698 7654 32"),
    ("Account number 12345678, please", "account", "12345678"),
    ("account: 1234 5678 9012 in 2024", "account", "1234 5678 9012"),
    ("User ID: ab12345", "account", "ab12345"),
    ("Customer ID: 99-1234567", "account", "99-1234567"),
    ("API key: 1eb9c654e7", "account", "1eb9c654e7"),
    ("SSN: 078-05-1120", "account", "078-05-1120"),
    ("see https://x.example/people/~ada/cv now", "address", "https://x.example/people/~ada/cv"),
    ("on account of 12345678 people", "account", None),
    ("accounts 12345678", "account", None),
    ("see https://x.example/people/ada", "address", None),
])
def test_announced_identifiers_and_home_pages(text, kind, want):
    # All numbers and keys are made up or published samples.
    found = [text[a:b] for k, a, b in personal_data.spans(text, personal_data.anchors()) if k == kind]
    assert found == ([want] if want else [])


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, letters = Tokenizer.from_file(path), list("aaabc  !!'#sdtrelvm019éΣß\n\t한\x1f") + ["<|endoftext|>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(500)] + ["a" * 20_001, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    vocabulary = bpe.load_vocabulary(docs, path)
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)


def test_repeated_passages_go_where_they_come_later(spark):
    p = "one\ntwo\nthree\nfour"
    docs = table(spark, [(2, f"new\n{p}\nlast", "a"), (1, p, "a"), (3, "x\n" * 6, "a"), (4, None, "a"), (None, p, "a"),
                         (5, "one\n\ntwo\n three \nother", "a"), (6, "one\ntwo", "a")])
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: (p, 0), 2: ("new\nlast", 4), 3: ("x\nx\nx\n", 3), 4: (None, 0), None: ("", 4), 5: ("\nother", 3),
                   6: ("one\ntwo", 0)}


def test_repeated_passages_inside_lines(spark):
    passage = words(70, 50).split()
    broken = "\n".join(" ".join(passage[i:i + 35]) for i in (0, 35))
    own = {i: (words(9 + i, 60 + i), words(30 + i, 80 + i)) for i in range(1, 12)}
    rows = [(i, f"é{a} {' '.join(passage) if i % 2 else broken} {b}", "a") for i, (a, b) in own.items()]
    rows += [(20, " ".join(passage), "a"), (21, " ".join(passage), "a"), (22, " ".join(passage[:30]), "a")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got[1].text == rows[0][1] and got[1].removed_lines == 0
    for i in range(2, 12):
        a, b = own[i]
        assert got[i].text.startswith("é" + a) and got[i].text.endswith(b) and got[i].removed_lines > 0
        assert len(got[i].text.split()) <= len(f"{a} {b}".split()) + 36
    assert got[21].text == "" and got[22].text == rows[-1][1]


def test_every_shared_passage_has_a_shared_window():
    for start in range(60):
        passage = words(50, start)
        texts = [f"{words(start, 1)} {passage} {words(40, 2)}", f"{words(90, 3)} {passage}", "ß " * 3]
        owner, window, *_ = line_dedup.windows(texts)
        hashes = [set(window[owner == k]) for k in (0, 1)]
        assert hashes[0] & hashes[1]
        alone = line_dedup.windows(texts[1:2])
        assert set(alone[1]) == hashes[1]


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (500, 500)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert {got[i] for i in range(61)} == {0} and {got[200 + i] for i in range(50)} == {100} and got[500] == 500


def test_links_and_groups_against_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    long = words(200, 77).split()
    near = [(100 + i, " ".join([*long[:5 * i], "changed", *long[5 * i + 1:]]), "a") for i in range(30)]
    rows = docs.select("doc_id", "text", "source").collect() + near
    texts = {i: (t or "").split() for i, t, _ in rows}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in texts.items()}
    links = {i: sum(1 for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= .8 * len(sets[i] | sets[j]))
             for i in sets}
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.n_links for r in got} == links and len(got) == len(sets)
    assert {r.class_id for r in got if r.doc_id >= 100} == {100}
    assert {r.class_id for r in got if 40 <= r.doc_id <= 42} == {40}


def test_fingerprints_follow_order(spark):
    w = words(400, 5).split()
    texts = [" ".join(w), " ".join(w[:360] + words(40, 6).split()), " ".join(w[200:] + w[:200]), words(400, 8), "", None]
    rows = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string").select(
        order_minhash.sketch("a").alias("a"), order_minhash.sketch("b").alias("b"))
    same, edited, moved, other, empty, none = (r[0] for r in rows.select(order_minhash.likeness("a", "b")).collect())
    assert same == 1 and same > edited > moved > other and empty == none == 0


def test_fingerprints_of_short_texts_follow_order(spark):
    rows = []
    for n in (20, 50, 80, 150):
        for seed in range(100):
            w = [f"{seed}w{i}" for i in range(n)]
            rows.append((n, " ".join(w), " ".join(w[n // 2:] + w[:n // 2])))
    likeness = order_minhash.likeness(order_minhash.sketch("a"), order_minhash.sketch("b"))
    for r in spark.createDataFrame(rows, "n int, a string, b string").groupBy("n").agg(F.avg(likeness).alias("mean")).collect():
        assert 0.6 < r["mean"] < 0.75, r
    short = spark.createDataFrame([("one",), ("one two",), ("one two three",), ("a b c d",)], "a string")
    same = order_minhash.likeness(order_minhash.sketch("a"), order_minhash.sketch("a"))
    assert {r[0] for r in short.select(same).collect()} == {1.0}
