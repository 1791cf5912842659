"""Fingerprints, whitening and fill-in-middle against plain Python and numpy."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import fill_in_middle as fim
from fundlens.llm import fingerprints, whitening


def test_fingerprints_follow_the_share_of_common_terms(spark, docs, odd_rows):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base = words(400)
    rows = [(1, " ".join(base)), (2, " ".join(base[:380] + words(20))), (3, " ".join(base[:200] + words(200))),
            (4, " ".join(words(400))), (5, "  ".join(base)), (6, None), (7, " \n")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    marked = fingerprints.add_fingerprints(made, {"text": "print"})
    first = marked.where("doc_id = 1").select(F.col("print").alias("one"))
    near = {r["doc_id"]: r["near"] for r in marked.join(F.broadcast(first)).select(
        "doc_id", fingerprints.likeness(F.col("one"), F.col("print")).alias("near")).collect()}
    assert near[1] == near[5] == 1 and 1 > near[2] > 0.8 > near[3] > 0.57 > near[4] > 0.4
    empty = {r["doc_id"]: r["t"] for r in marked.select(
        "doc_id", fingerprints.as_text(F.col("print")).alias("t")).collect()}
    assert empty[6] == empty[7] == "0" * 64 and all(len(t) == 64 for t in empty.values())
    # Odd rows, an own column of the same name and an empty table.
    odd = fingerprints.add_fingerprints(docs.withColumn("print", F.lit("x")), {"text": "print"}).collect()
    assert len(odd) == len(odd_rows)
    assert len({str(r["print"]) for r in odd if r["doc_id"] in (103, 104)}) == 1
    assert fingerprints.add_fingerprints(docs.limit(0), {"text": "print"}).count() == 0


def test_fingerprint_votes_match_a_plain_count():
    import pyarrow as pa

    from fundlens.llm.arrays import mix, shingles, word_hashes
    rng = random.Random(7)
    text = " ".join(rng.choice("abcdefgh") for _ in range(60))
    column = pa.array(["x y", text, ""])
    terms, rows = shingles(*word_hashes(column), 2)
    counts = {}
    for term in terms[rows == 1].tolist():
        counts[term] = counts.get(term, 0) + 1
    votes = np.zeros(64)
    for term, times in counts.items():
        bits = np.unpackbits(mix(np.array([term], np.uint64) + fingerprints._STEP).view(np.uint8))
        votes += (1 + np.log(times)) * (2.0 * bits - 1)
    want = np.packbits(votes > 1e-3).view(np.int64)[0]
    got = fingerprints.sim_hashes(column, bits=64)
    assert got[1, 0] == want and got[2, 0] == 0


def test_search_finds_every_fingerprint_in_the_radius(spark):
    rng = random.Random(4)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [rng.getrandbits(128) for _ in range(40)]
    for v in values[:30]:
        for _ in range(6):
            flipped = v
            for bit in rng.sample(range(128), rng.randrange(0, 7)):
                flipped ^= 1 << bit
            values.append(flipped)
    as_list = lambda v: [signed(v & (1 << 64) - 1), signed(v >> 64)]
    rows = [(i, as_list(v)) for i, v in enumerate(values)] + [(900, None)]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint array<long>")
    queries = prints.where("doc_id % 3 = 0")
    for radius, n_blocks in ((4, 5), (3, 5), (0, 2)):
        want = {(str(as_list(a)), str(as_list(b))): bin(a ^ b).count("1")
                for a in values[::3] for b in values if bin(a ^ b).count("1") <= radius}
        got = fingerprints.find_within(queries, prints, radius, n_blocks, bits=128).collect()
        assert len(got) == len(want)
        assert {(str(r["query"]), str(r["fingerprint"])): r["bits_apart"] for r in got} == want
    with pytest.raises(ValueError):
        fingerprints.find_within(queries, prints, 5, 5)
    assert fingerprints.find_within(queries.limit(0), prints, 3, 4, bits=128).count() == 0


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    made = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(made)]
    rows += [(400, rows[0][1]), (400, rows[0][1]), (None, rows[1][1]), (401, None), (402, []),
             (403, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (404, [float("nan")] * 6),
             (405, [float("inf")] + [0.0] * 5), (406, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "n long, values array<double>").repartition(5)
    got = whitening.whiten(
        frame.withColumnRenamed("n", "vec_id"), "vec_id", "values").collect()
    x = np.floor(256 * made).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * 303 and {r["n"] for r in got} == {300}
    for r in got:
        at = {400: 0, None: 1}.get(r["vec_id"], r["vec_id"])
        k = -r["component"]
        want = (x[at] - sums / n) @ directions[:, k] / np.sqrt(values[k])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum())
        assert int(r["deviation"]) == int(((n * x[at] - sums) ** 2).sum())
        assert r["identity_error"] < 1e-9


def test_whitening_of_little_or_nothing(spark):
    schema = "id string, v array<float>"
    same = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], schema)
    assert whitening.whiten(same, "id", "v").count() == 0
    assert whitening.whiten(same.limit(0), "id", "v").count() == 0
    two = whitening.whiten(same.union(spark.createDataFrame([("c", [3.0, 2.0])], schema)), "id", "v").collect()
    assert [r["component"] for r in two] == [1, 1, 1] and {round(abs(r["whitened"]), 9) for r in two} == {1.0}


def test_squares_are_exact_however_large():
    rng = np.random.default_rng(3)
    for top in (10, 1 << 47, 1 << 70):
        x = [[int(v * top) for v in row] for row in rng.uniform(-1, 1, size=(50, 3))]
        values = np.array(x, np.int64 if top < 1 << 60 else object)
        assert whitening.sum_of_squares(values) == [sum(r[k] ** 2 for r in x) for k in range(3)]


TEXTS = ["", None, "a", "1", "Hello, big world! " * 300, "é ß\n\nz 💡x", "has <P> in it", "<S", "<" * 40 + ">S>M>",
         "abc" * 2000, "x y\r\n" * 5000]


def test_fill_in_middle_matches_brute_force(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(440)] + [(None, "odd id", "x"), (3, "twice", "x"), (3, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows[:440]}
    forms = {"plain": 0, "psm": 0, "spm": 0}
    for r in got:
        if r["doc_id"] is None or r["output"].find("twice") >= 0 or r["doc_id"] == 3:
            continue
        text = texts[r["doc_id"]]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h = [int(h[k:k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(d % (len(units) + 1) for d in h[:2])
        p, m, s = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        forms[form] += 1
        assert (r["n"], r["form"], r["output"], r["back"]) == (len(units), form, want, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (len(p), len(m)))
    assert min(forms.values()) > 20
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_unit_list_finds_every_rank():
    widths = np.array([random.Random(1).randrange(1, 9) for _ in range(5000)])
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        units = fim.UnitList(widths[:n])
        assert [units.characters_before(k) for k in range(n + 1)] == [0, *np.cumsum(widths[:n]).tolist()]
