"""Token ids, ranked search and hard negatives against brute force; all texts and vectors are made up."""

import itertools
import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from safetylake.llm import byte_bpe, hard_negatives, jobs, ranked_search


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_divided_texts_keep_their_ids(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STEP", 5)
    monkeypatch.setattr(byte_bpe, "LONG_BLANK", re.compile(f"[{byte_bpe.BLANK}]{{5,}}"))
    plain, _ = byte_bpe.encodings(ranks)
    rng = random.Random(1)
    pieces = ["it's", " ", "  ", "\n", "\t\t \n", " " * 9, "\xa0 ", "　", "ab12", "'", "ll", "…", "né", "数字", "🙂", "\x1c", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert byte_bpe.encode(text, ranks).tolist() == plain.encode_ordinary(text), repr(text)


def test_ids_of_very_long_texts_decode_to_them(spark, ranks):
    made = [None, "", "It's 12 o'clock", "x" + " " * 1_500_000 + "y", "\n" * 1_200_000, "ab " * 400_000, "z" * 300_000,
            "It's 12 o'clock"]
    docs = spark.createDataFrame(list(enumerate(made)), "token_ids int, text string").withColumn("decoded", F.lit(1))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, ids="ids"), ranks, ids="ids", decoded="raw").collect()
    assert [bytes(r.raw).decode() for r in rows] == [t or "" for t in made] and rows[0].ids == [] and rows[0].decoded == 1
    assert byte_bpe.encode_texts(docs.limit(0), ranks).columns == ["text", "decoded", "token_ids"]
    null = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in byte_bpe.decode_ids(null, ranks).collect()] == [None, b""]


def ranked(docs, items, k):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    bags = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for item in {i for i, _ in items}:
        wanted = set().union(*(terms(t) for i, t in items if i == item))
        scores = [(sum(int(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 20 * (50 + 50 * b.total() * n // total)))
                       for t in wanted if b[t]), i) for i, b in bags]
        best = sorted((-s, i is None, i) for s, i in scores if s > 0)[:k]
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    return sorted(found)


def test_ranking_matches_brute_force(spark):
    rng = random.Random(2)
    stock = ["".join(rng.choices("aeionrst", k=rng.randint(1, 4))) for _ in range(60)] + ["Ärger", "日本", "X1"]
    made = [" ".join(rng.choices(stock, k=rng.choice([1, 5, 5, 5, 40, 200]))) for _ in range(300)]
    made += [None, "", "...", "the the the", "THE; the", made[0], made[0], "word " * 60_000]
    docs = [(i if i != 7 else None, t) for i, t in enumerate(made)] + [(3, made[3])]
    items = [(1, made[5]), (2, "the word"), (2, made[8]), (3, ""), (4, None), (5, "unheardof"), (6, " ".join(stock))]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("term", F.lit("clash")).repartition(5)
    index = ranked_search.build_index(table)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 7, 1000):
        assert sorted(map(tuple, ranked_search.search(index, asked, k=k).collect())) == ranked(docs, items, k)
    assert ranked_search.search(ranked_search.build_index(table.limit(0)), asked).count() == 0
    assert ranked_search.search(index, asked.limit(0)).count() == 0


def test_blocks_and_passes_do_not_change_a_ranking(spark, monkeypatch):
    docs = [(i, " ".join(f"w{(i * j) % 17}" for j in range(1, i % 9 + 2))) for i in range(200)]
    items = [(i, f"w{i} w{i + 1} w3") for i in range(12)]
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(20))
    monkeypatch.setattr(ranked_search, "MOST_TERMS", 10)
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k=6)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 6)


def test_lengths_that_share_a_normaliser_keep_their_best_documents(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(["rare"] * rng.choice([0, 1, 2, 9]) + ["odd"] * rng.choice([0, 1, 6]) + ["so"] * rng.randint(280, 340)))
            for i in range(200)]
    items = [(1, "rare"), (2, "odd"), (3, "rare odd"), (4, "so rare")]
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 5, 20):
        assert sorted(map(tuple, ranked_search.search(index, asked, k=k).collect())) == ranked(docs, items, k)


def test_ranking_matches_its_statement(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    base = duckdb.connect()
    for name in ("documents", "benchmark"):
        base.execute(f"create view {name} as select * from '{folder}/{name}.parquet'")
    stated = base.execute(ranked_search.RANKED_SEARCH_SQL).fetchall()
    assert sorted(map(tuple, jobs.search_benchmark_questions(spark, folder).collect())) == sorted(stated)


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(4), repeat=3)))
    keys = hard_negatives.hilbert_keys(cells, 0, 4)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def hard(rows, anchors, positives, negatives):
    """rows: (id, label, scaled vector)."""
    found = []
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    for a in anchors:
        at = next(i for i, r in enumerate(rows) if r[0] == a)
        score = x @ x[at]
        order = np.lexsort((ids, -score))
        near = [i for i in order if labels[i] == labels[at] and ids[i] != a][:positives]
        for p in near:
            fits = [i for i in order if labels[i] != labels[at] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    x = centres[rng.integers(0, 6, 20_000)] + rng.normal(size=(20_000, 8)) / 3
    x[100:140] = x[100]
    labels = rng.integers(0, 5, 20_000)
    made = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, x, strict=True))]
    odd = [(30_000, 1, None), (30_003, None, [1.0] * 8), (30_006, 1, [1.0] * 7 + [None]), (None, 1, [1.0] * 8),
           (30_009, 1, [float("nan")] * 8), (30_012, 1, [float("-inf")] * 8), (30_500, 1, [1.0, 2.0]), made[0], made[100]]
    table = spark.createDataFrame(made + odd, "vec_id long, label int, embedding array<double>").withColumn("hand", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 500 == 0, positives=3, negatives=4)
    scaled = [(i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in made]
    assert sorted(map(tuple, found.collect())) == hard(scaled, range(0, 20_000, 500), 3, 4)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0


def test_zone_maps_spare_blocks_of_distant_rows():
    near, far = np.full((1, 4), 100), np.full((1, 4), -100)
    zones = [{"size": 4, "block": i, "low": (v - 5).tobytes(), "high": (v + 5).tobytes(), "labels": np.array([1]).tobytes()}
             for i, v in enumerate((near, far))]
    group = {"hand": 0, "size": 4, "anchors": np.array([9]).tobytes(), "own": np.array([1]).tobytes(), "vectors": near.tobytes(),
             "least": np.array([1000]).tobytes(), "most": np.array([10**9]).tobytes()}
    batch = pa.RecordBatch.from_pylist([group], hard_negatives.GROUP_SCHEMA)
    assert [r["block"] for b in hard_negatives._needed([batch], zones, False) for r in b.to_pylist()] == [0]
