"""Corpus operators against brute force and known answers; all texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from safetylake.llm import (fair_mix, graph, kd_shards, neighbours, personal_data, ppm, quality, simhash, templates,
                            toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, node string"


def documents(spark, texts, ids=None):
    """Rows with a column named as the operators' own, to provoke clashes."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", "x") for k, (i, t) in enumerate(zip(ids, texts))], DOCS)


def prose(n, seed=0, words=60):
    rng = random.Random(seed)
    stock = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(stock, k=rng.randint(words // 2, words))) + "." for _ in range(n)]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    root = {n: n for e in edges for n in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = graph.connected_components(spark.createDataFrame(edges + [(1, None)], "x long, y long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert len(found) == len(linked) and all(r.component == find(r.node) for r in found)


def test_near_copies_match_brute_force(spark):
    texts = prose(40) + [None, "", " ", "one", "Two words", "two WORDS"]
    texts += [t + " extra" for t in texts[:10]] + texts[:5] + ["la " * 30_000]

    def reference(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [reference(t) for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
    rows = {r.doc_id: r for r in simhash.group_near_copies(documents(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == label
    kept = simhash.drop_near_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label)) and kept.columns[-1] == "node"


def test_linking_finds_all_pairs_of_crowded_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 6))) for _ in range(150)}
    monkeypatch.setattr(simhash, "LARGEST_CELL", 20)
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links)

    def parts(pairs):
        group = {p: {p} for p in prints}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [p for p in itertools.combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 4]
    assert parts((r.a, r.b) for r in links) == parts(near)


def test_classifiers_on_held_out_texts(spark):
    good = prose(150, seed=1)
    bad = [("BUY!! " + t.split()[0] + "$$$ ") * 20 for t in prose(150, seed=2)]
    rude = [t.replace(" ", " you moron ", 1) for t in prose(100, seed=4)]
    docs = documents(spark, good + bad + rude + [None, ""])
    n = len(good + bad + rude)
    labels = spark.createDataFrame([(i, int(not 150 <= i < 300), int(i >= 300)) for i in range(n)] + [(None, 1, 1), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    rows = quality.score_quality(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < n]
    assert len(rows) == n + 2 and held and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == int(not 150 <= r.doc_id < 300) for r in held]) > 0.95
    rows = toxicity.score_toxicity(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < n]
    assert len(rows) == n + 2 and np.mean([r.predicted == int(r.doc_id >= 300) for r in held]) > 0.95


def test_swapped_groups_hardly_change_a_score():
    rng = np.random.default_rng(0)
    rows = [(y, [0] * (rng.random() < (0.9 if y else 0.1)) + [1] * (rng.random() < (0.7 if y else 0.2)) + [2] * (rng.random() < 0.4))
            for y in rng.integers(0, 2, 400)]
    swaps = [([a, -1, b], sum(a in places for _, places in rows)) for a, b in ((1, 2), (2, 1))]
    free, fair = toxicity.fit(rows, 3, swaps, 0.0), toxicity.fit(rows, 3, swaps, 10.0)
    assert abs(free[1] - free[2]) > 1 and abs(fair[1] - fair[2]) < 0.2 and fair[0] > 2


def test_neutral_mentions_of_any_group_score_alike(spark):
    """In these made-up labels, rude texts nearly always name the same group."""
    rng = random.Random(8)
    filler = "we met some today in town near the river and had tea with them after work".split()
    text = lambda *more: " ".join(rng.sample([*rng.choices(filler, k=12), *more], 12 + len(more)))
    rude = [text("muslims", rng.choice(["moron", "morons", "idiots"])) for _ in range(200)]
    calm = [text(rng.choice(["women", "old", "river", "tea"])) for _ in range(300)]
    neutral = [f"we met some {group} today" for group in toxicity.IDENTITY_TERMS]
    docs = documents(spark, rude + calm + neutral)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(500)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    scores = [rows[i].score for i in range(500, 500 + len(neutral))]
    assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5
    held_out = [r for i, r in rows.items() if r.held_out and i < 500]
    assert np.mean([r.predicted for r in held_out if r.doc_id < 200]) > 0.9
    assert np.mean([r.predicted for r in held_out if r.doc_id >= 200]) < 0.1


def test_questions_are_found_with_other_numbers_and_names(spark):
    item = "A train leaves with 40 people and then Anna counts 7 bags before 40 people sit down again."
    other = "A train leaves with 52 people and then Bella counts 9 bags before 52 people sit down again."
    mixed = "A train leaves with 52 people and then Bella counts 9 bags before 61 people sit down again."
    filler = prose(6, seed=8)
    docs = documents(spark, [filler[0] + " " + item, other + " " + filler[1], mixed, filler[2], None, "", "short one", "x " * 50_000,
                             "BUY!! " + item.upper() + "!! NOW!!", item.lower(), "¡¡Straße ñandú!! " + filler[3]])
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "1 2 3 4 5 6 7"), (5, "straße Ñandú")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in templates.find_benchmark_items(docs, bench).collect()}
    assert found == {(0, 1), (1, 1), (6, 2), (8, 1), (9, 1), (10, 5)}
    assert {r.doc_id for r in templates.drop_contaminated(docs, bench).collect()} == {2, 3, 4, 5, 7}


def test_names_that_begin_sentences_are_slots_too(spark):
    tale = "{0} has 5 apples. {0} gives 2 to {1}. How many apples does {0} have left?"
    capital = "What is the capital of France?"
    docs = documents(spark, [tale.format("Bob", "Sue"), "Question 3 " + capital, "so, what is the capital of France?",
                             "The tale of a river. " + prose(1, seed=3)[0], tale.format("Bob", "Sue").replace("Bob have", "Sue have")])
    bench = spark.createDataFrame([(1, tale.format("Tom", "Ann")), (2, capital)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in templates.find_benchmark_items(docs, bench).collect()}
    assert found == {(0, 1), (1, 2), (2, 2)}


def test_documents_without_an_id_are_judged_one_by_one(spark):
    words = "where does the old river bend before it meets the quiet northern sea again today".split()
    texts = [" ".join(words), " ".join(words[:10]), " ".join(words[5:]), prose(1, seed=13)[0]]
    bench = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    for number in (None, 7):
        docs = documents(spark, texts, [number] * 4)
        assert {r.text for r in templates.drop_contaminated(docs, bench).collect()} == set(texts[1:])
        docs = documents(spark, texts[1:], [number] * 3)
        assert templates.find_benchmark_items(docs, bench).count() == 0


def test_url_rules_and_aliases(spark):
    urls = ["https://a.Example.com/en/1?x=1", "http://b.org/p/", "https://www.b.org/p", "http://b.org/q", "nonsense", None,
            "http://c.org/1", "http://c.org/1"]
    html = ["", "", "", "", "", None, '<link rel="canonical" href="http://b.org/p/">', '<p>']
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, host string")
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "www.b.org", "/")],
                                  "action string, host string, path string")
    rows = sorted(url_rules.judge_urls(pages, rules).collect())
    assert [r.rule for r in rows] == ["example.com/en/", None, "www.b.org/", None, None, None, None, None]
    assert [r.verdict for r in rows] == ["block", "block", "block", "allow", "allow", "allow", "block", "block"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[5].path) == ("a.example.com", "/en/1", "", "")


def test_link_targets_have_aliases_of_their_own(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([(1, "http://a.org/1", link.format("http://c.net/y?a=1&amp;b=2")), (2, "https://www.c.net/y/?a=1&b=2", ""),
                                   (3, "http://a.org/3", ""), (4, "http://a.org/4", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "www.c.net", "/"), ("block", "d.org", "/")], "action string, host string, path string")
    links = spark.createDataFrame([("http://m.a.org/3", "http://d.org/"), ("http://a.org/4", None)], "source string, target string")
    verdicts = lambda **more: {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules, links, **more).collect()}
    assert verdicts() == {1: "block", 2: "block", 3: "block", 4: "allow"}
    assert verdicts(usual_redirects=False) == {1: "allow", 2: "block", 3: "allow", 4: "allow"}


def test_mix_reaches_targets_and_repeats_exactly(spark):
    docs = documents(spark, prose(600, seed=6) + [None, ""])
    rows = fair_mix.mix_sources(docs).collect()
    again = fair_mix.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    total = sum(r.size for r in rows)
    assert math.isclose(sum({r.target for r in rows}), 1.5 * total, rel_tol=1e-9)
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= 60 and target <= 2 * own[0].source_size
    assert fair_mix.repeat_by_source(docs).count() == sum(r.copies for r in rows)


def test_shards_are_near_equal_and_gapless(spark):
    docs = documents(spark, prose(800, seed=7) + [None, ""] + ["same text"] * 5)
    rows = kd_shards.shard_documents(docs, shards=6).collect()
    size = {s: sum(r.size for r in rows if r.shard == s) for s in range(6)}
    assert len(rows) == 807 and max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 6 + 800
    for s in range(6):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if r.size == 10}) == 1


def test_copies_stay_together_unless_they_outweigh_a_shard(spark):
    copies = [f"copy {i} " * 40 for i in range(12) for _ in range(20)] + ["more than a shard"] * 4000
    rows = kd_shards.shard_documents(documents(spark, prose(1500, seed=9) + copies), shards=8)
    groups = rows.groupBy("text_crc32", "size").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards")).where("n > 1").collect()
    assert len(groups) == 13 and {r.shards for r in groups if r.n == 20} == {1} and max(r.shards for r in groups) > 1
    sizes = [r.bytes for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * sum(sizes) / 8


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(600, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 600, 20):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11)) and all(math.isclose(s, distance[v]) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_a_longer_vector_removes_only_itself(spark):
    x = np.random.default_rng(2).normal(size=(200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x / np.linalg.norm(x, axis=1, keepdims=True))]
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    search = lambda rows: sorted(neighbours.nearest_neighbours(make(rows), F.col("vec_id") % 20 == 0).collect())
    assert search(rows) and search(rows + [(900, [1.0] * 17), (920, [1.0])]) == search(rows)


def test_few_or_uneven_vectors_find_their_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(600, 32))
    x *= (np.random.default_rng(4).uniform(0.1, 1, 600) / np.linalg.norm(x, axis=1))[:, None]
    make = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    few = neighbours.nearest_neighbours(make(x[:8]), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in few} == set(itertools.permutations(range(8), 2)) and len(few) == 56
    found = neighbours.nearest_neighbours(make(x), F.col("vec_id") % 10 == 0).collect()
    near = {(q, v) for q in range(0, 600, 10) for v in np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11].tolist()}
    assert len(near & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(near)


def test_fixed_personal_data_matches_plain_patterns():
    digits, luhn = personal_data.digits, personal_data.passes_luhn
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    rng, kinds = random.Random(2), set()
    for _ in range(6000):
        parts = rng.choices(["a", "é", ".", "@", "-", " ", "+", "(", "1", "25", "0255", "1.2.3.", "4111 1111-1111 1111", "+1 555 0100"],
                            k=rng.randint(0, 14))
        text = "".join(parts)
        expected = [(k, *m.span()) for k, (p, holds) in enumerate(plain) for m in re.finditer(p, text) if holds(m[0])]
        assert personal_data.fixed_spans(text) == expected, text
        kinds |= {k for k, _, _ in expected}
    assert kinds == {0, 1, 2, 3}


def test_surroundings_lead_to_unknown_identifiers(spark):
    known = [f"please call +1 212 555 01{i:02d} today" for i in range(20)]
    cards = [f"card 41111111111111{i:02d} expires" for i in range(100)]
    known += [t for t in cards if personal_data.passes_luhn(personal_data.digits(t))]
    docs = documents(spark, known + ["mail ann@x.org now"] * 2 + [f"write to u{i}@mail.org soon" for i in range(12)]
                     + ["write to bob@intranet soon", "then bob@intranet left", None, "", "7654321 apples"])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    first = len(known) + 14
    assert rows[first].spans == "email:9:21" and rows[first].n_email == 0 and rows[first + 1].spans == "email:5:17"
    assert rows[first + 2].spans == "" and rows[first + 4].spans == ""
    assert rows[first].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_phone_numbers_without_a_country_code_are_found(spark):
    last = prose(1, seed=21, words=90)[0].split()
    docs = documents(spark, [f"call +1 212 555 01{i:02d} {last[i]}" for i in range(40)]
                     + ["call 212-555-0100 u", "call 212 555 0100 v", "call (212) 555-0100. w", "paid 303 555 0199 x", "call 2125550100 2125550101 y"])
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [spans[i] for i in range(40, 45)] == ["phone:5:17", "phone:5:17", "phone:5:19", "", "phone:5:15"]


def test_look_alikes_keep_clear_of_known_spans():
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices(["a@b.c", "+1 212 555 0100", "212 555 0100", "7654321", " ", " ", ",", "(", ")", "x"], k=rng.randint(1, 12)))
        spans = personal_data.fixed_spans(text)
        free = [(a, b) for a, b in personal_data.candidates(text) if not any(x < b and a < y for _, x, y in spans)]
        assert [(m["start"], m["end"]) for m in personal_data.mentions(text, spans) if m["kind"] < 0] == free, text


def test_a_piece_of_a_block_takes_little_memory():
    lines = [b"abcd efgh " * 100] * 10_000
    tracemalloc.start()
    some, line = ppm.grams(lines, 5_000_000, 5_010_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 << 20 and line[0] == 5_000_000 // 1002
    assert np.array_equal(some, ppm.grams(lines[line[0]:], 5_000_000 - line[0] * 1002, 5_010_000 - line[0] * 1002)[0])



def test_code_lengths_follow_the_plain_definition():
    words = {b"then": 3, b"the": 5, b"than": 2, b"hen": 1, b"": 4}
    seen = {}
    for word, n in words.items():
        line = b" " + word + b" "
        for i in range(1, len(line)):
            for k in range(min(i, ppm.ORDER) + 1):
                counts = seen.setdefault(line[i - k:i], {})
                counts[line[i]] = counts.get(line[i], 0) + n

    def cost(context, symbol):
        out, total = set(), 0.0
        while True:
            left = {s: n for s, n in seen.get(context, {}).items() if s not in out}
            if symbol in left:
                return total + math.log10((left[symbol] - 0.5) / sum(left.values()))
            if left:
                total += math.log10(len(left) / 2 / sum(left.values()))
            out |= seen.get(context, {}).keys()
            if not context:
                return total - math.log10(257 - len(out))
            context = context[1:]

    asked = [b"then", b"hat", b"xylo", b"", b"thenthen"]
    gram, word = ppm.grams([*words, *asked])
    n = np.array([*words.values(), *[0] * len(asked)])[word]
    distinct, at = np.unique(gram, return_inverse=True)
    pairs = np.zeros((256, 256), np.int64)
    np.add.at(pairs, (gram >> 8 & 255, gram & 255), n)
    found = np.bincount(word, ppm.code_lengths(distinct, np.bincount(at, n), pairs)[at])
    for i, text in enumerate([*words, *asked]):
        line = b" " + text + b" "
        plain = sum(cost(line[max(0, j - ppm.ORDER):j], line[j]) for j in range(1, len(line)))
        assert math.isclose(found[i], plain, abs_tol=1e-9), text


def test_a_dictionary_and_its_escape_share_all_probability():
    n, trie = np.array([[3, 0], [1, 0], [0, 0], [0, 0]]), np.log10([0.5, 0.25, 0.125, 0.125])
    costs = ppm.dictionary_costs(n, trie, n.sum(axis=0), (n > 0).sum(axis=0))
    assert np.allclose((10**costs).sum(axis=0), 1) and np.allclose(costs[:, 1], trie) and costs[0, 0] > costs[1, 0]


def test_what_a_block_needs_takes_one_row_not_one_for_each_word():
    block = pa.array(np.arange(9000) % 3)
    grams = pa.record_batch([block, pa.array(np.arange(9000)), pa.array(np.arange(9000, dtype=np.float32))], ["block", "gram", "cost"])
    rows = pa.Table.from_batches(ppm._pack(iter([grams, grams]))).to_pylist()
    assert [r["part"] for r in rows] == [0, 1, 2]
    assert np.array_equal(np.frombuffer(rows[1]["keys"], np.int64), np.tile(np.arange(1, 9000, 3), 2))
    assert np.array_equal(np.frombuffer(rows[1]["values"], np.float32), np.tile(np.arange(1, 9000, 3), 2))
    words = pa.record_batch([pa.array([5, 4, 5]), pa.array([b"a ", b" ", "é ".encode()]), pa.array([1, 2, 3]), pa.array([4, 5, 6])],
                            ["block", "word", "n0", "n1"])
    _, row = pa.Table.from_batches(ppm._pack(iter([words]))).to_pylist()
    assert ppm.words_of(row["keys"]).to_pylist() == [b"a ", "é ".encode()]
    assert np.frombuffer(row["values"], np.int64).tolist() == [1, 4, 3, 6]


def test_a_text_score_follows_the_plain_definition():
    n, word, tokens, kinds = np.array([[3, 0], [0, 2], [0, 0]]), [0, 1, 0, 2, 2], np.array([9, 0]), np.array([4, 0])
    cost = np.array([-1.0, -2.5, -0.5, -400.0, -3.0])  # the fourth is too small for a double
    best = max(([math.log10(max(n[w, k] - 0.5, 0) / max(tokens[k], 1) + (1 + (kinds[k] / 2 / tokens[k] if tokens[k] else 1)) * 10**c)
                 if c > -300 else math.log10(1 + (kinds[k] / 2 / tokens[k] if tokens[k] else 1)) + c
                 for w, c in zip(word, cost)] for k in (0, 1)), key=sum)
    logs = []
    for r in ppm.RESTART:
        total = 0.0
        for i, p in enumerate(best):
            seen = word[:i].count(word[i])
            total += (math.log10(seen + r * 10**p / 2) if seen else math.log10(r / 2) + p) - math.log10(i + r)
        logs.append(total)
    plain = max(logs) + math.log10(sum(10**(x - max(logs)) for x in logs) / len(logs) / 2)
    assert math.isclose(ppm.text_score(n[word], np.array(word), cost, tokens, kinds), plain, rel_tol=1e-12)


def test_likelihood_of_unseen_texts_beats_word_frequencies(spark):
    rng = random.Random(11)
    stock = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(300)]
             for lang, letters in (("aa", "aeiourst"), ("bb", "yäöklmnp"), (None, "xqzwvhg"))}
    rows = [(i, " ".join(rng.choices(stock[lang], k=80)), lang) for i, lang in enumerate([*stock] * 100)]
    found = ppm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 300 and np.mean([r.score > r.base_score for r in held]) > 0.9


def test_likelihood_depends_on_the_order_of_words(spark):
    rng = random.Random(12)
    stock = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 6))) for _ in range(60)]
    follows = {w: rng.sample(stock, 2) for w in stock}

    def fluent():
        words = [rng.choice(stock)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return words

    fluents = [fluent() for _ in range(400)]
    rows = [(i, " ".join(words)) for i, words in enumerate(fluents)]
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 1]
    free = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 5 == 1]
    twin = dict(zip(held, free))
    rows += [(twin[i], " ".join(rng.sample(fluents[i], 60))) for i in held]
    score = {r.doc_id: r.score for r in ppm.score_texts(documents(spark, [t for _, t in rows], [i for i, _ in rows])).collect()}
    assert held and all(score[i] > score[twin[i]] + 10 for i in held)


def test_likelihood_counts_and_base_score(spark):
    texts = prose(60, seed=9) + [None, "", "Zebra zebra ZEBRA"]
    rows = {r.doc_id: r for r in ppm.score_texts(documents(spark, texts)).collect()}
    split = [(t or "").lower().split() + [""] for t in texts]
    known = {}
    for i, words in enumerate(split):
        if not rows[i].held_out:
            for w in words:
                known[w] = known.get(w, 0) + 1
    total = sum(known.values())
    for i, words in enumerate(split):
        base = sum(math.log10((known.get(w, 0) + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert rows[i].n_tokens == len(words) and rows[i].n_known == sum(w in known for w in words)
        assert rows[i].train_tokens == total and math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert rows[i].score < 0 and math.isfinite(rows[i].score)


@pytest.mark.parametrize("operator", [
    lambda d, s: simhash.group_near_copies(d), lambda d, s: fair_mix.mix_sources(d), lambda d, s: kd_shards.shard_documents(d),
    lambda d, s: personal_data.find_personal_data(d), lambda d, s: ppm.score_texts(d),
    lambda d, s: templates.find_benchmark_items(d, s.createDataFrame([], "item_id long, text string")),
    lambda d, s: quality.score_quality(d, s.createDataFrame([], "doc_id long, quality int")),
    lambda d, s: toxicity.score_toxicity(d, s.createDataFrame([], "doc_id long, toxic int")),
    lambda d, s: neighbours.nearest_neighbours(s.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    lambda d, s: url_rules.judge_urls(s.createDataFrame([], "page_id long, url string, html string"),
                                      s.createDataFrame([], "action string, host string, path string"))])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, []), spark).count() == 0
