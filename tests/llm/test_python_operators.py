"""Near-dedup, decontamination, repeat removal, language ID and LM scores against plain
Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlens.llm import (arrays, decontamination, language_id, lm_scoring, near_dedup,
                          repeated_text)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_follow_words_across_texts():
    texts = ["a bb a", None, "", "bb", "bba", " \n x y ", "a", "a"]
    hashes, rows = arrays.word_hashes(pa.array(["skipped", *texts]).slice(1))
    want = [(w, i) for i, t in enumerate(texts) for w in split_words(t)]
    assert list(rows) == [i for _, i in want]
    same = {w: h for (w, _), h in zip(want, hashes)}
    assert [same[w] for w, _ in want] == list(hashes) and len(set(same.values())) == len(same)


def test_prob_min_hash_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2**63, 60, dtype=np.uint64)
    x, y = rng.integers(1, 9, 40).astype(float), rng.integers(1, 9, 40).astype(float)
    a, b = dict(zip(items[:40], x)), dict(zip(items[20:], y))
    want = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in {*a, *b})
               for d in a if d in b)
    both = near_dedup.prob_min_hash(np.r_[items[:40], items[20:]], np.repeat([0, 1], 40),
                                    np.r_[x, y], 3, 4000)
    assert abs((both[0] == both[1]).mean() - want) < 0.03
    assert not both[2].any()


def shingle_set(text):
    w = split_words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_classes_match_brute_force(spark, docs, odd_rows):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    near = []
    for i in range(60):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(150)] = f"edit{i}"
        near.append((1000 + i, " ".join(copy)))
    short = [(2000, "one two"), (2001, "one  two"), (2002, "one"), (2003, None)]
    rows = [(r[0], r[1]) for r in odd_rows] + near + short
    frame = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(near + short, "doc_id long, text string"))
    got = near_dedup.near_duplicate_classes(frame).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    texts = dict(rows)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {i: shingle_set(t) for i, t in texts.items()}
    for i in texts:
        for j in texts:
            if i < j and texts[i] is not None and texts[j] is not None and (
                    texts[i] == texts[j] or sets[i] and sets[j]
                    and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: root(i) for i in texts}
    assert near_dedup.near_duplicate_classes(frame.limit(0)).count() == 0


def test_near_duplicates_of_an_original_with_many_edited_copies(spark):
    rng = random.Random(12)
    original = [f"o{i}" for i in range(300)]
    texts = {5000: " ".join(original)}
    for i in range(400):
        copy = list(original)
        for k in rng.sample(range(300), 7):
            copy[k] = f"edit{i}x{k}"
        texts[i] = " ".join(copy)
    whole = shingle_set(texts[5000])
    sets = {i: shingle_set(t) for i, t in texts.items()}
    alike = {i for i, s in sets.items() if len(s & whole) >= 0.8 * len(s | whole)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(frame).collect()}
    assert len(alike) > 100 and {found[i] for i in alike} == {min(alike)}


def test_blocks_of_comparisons_find_every_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    rng = np.random.default_rng(2)
    sets = {i: set(rng.choice(np.arange(i % 7 * 40, i % 7 * 40 + 60), 52, False).tolist()) for i in range(80)}
    frame = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "doc_id long, shingles array<long>")
    members = spark.range(80).selectExpr("1L AS bucket", "id", "id AS root", "0L AS main")
    found = {tuple(sorted(r)) for r in near_dedup._compare_all(members, frame, 0.8).collect()}
    want = {(i, j) for i in sets for j in sets if i < j
            and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert found == want and len(want) > 20


def test_components_follow_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b").union(
        spark.createDataFrame([(100, 200)], "a long, b long"))
    roots = {r["node"]: r["root"] for r in near_dedup.components(edges).collect()}
    assert roots == {**{i: 1 for i in range(1, 61)}, 100: 100, 200: 100}


def distance_by_table(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)


def test_edit_distance_matches_the_table():
    rng = random.Random(7)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 30)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 40)))
        want = distance_by_table(item, text)
        assert decontamination.edit_distance(item, text, 5) == (want if want <= 5 else None)


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(2)
    letters = "abcdefgh    "
    items = [(i, "".join(rng.choice(letters) for _ in range(200)).strip() + "x") for i in range(8)]
    items += [(8, None), (9, " \n"), (10, items[0][1])]
    docs = [(100, None), (101, ""), (102, "clean text " * 400)]
    for i in range(60):
        text = list(items[i % 8][1])
        for _ in range(i // 4):
            k = rng.randrange(len(text))
            text[k:k + 1] = rng.choice([[], ["z"], [text[k], "y"]])
        docs.append((i, "before " + "".join(text).upper().replace(" ", "\n") + " after"))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for d, text in docs:
        for k, item in items:
            item = decontamination.plain(item or "")
            if item and text:
                n = distance_by_table(item, decontamination.plain(text)) if d < 100 else 999
                if n <= int(0.05 * len(item)):
                    want[d, k] = n
    for at_once in (4000, 3):
        rows = decontamination.find_items(frame, benchmark, items_at_once=at_once).collect()
        assert {(r["doc_id"], f["item_id"]): f["distance"] for r in rows for f in r["found"]} == want
        assert len(rows) == len(docs)
    assert len(want) > 30
    kept = decontamination.drop_contaminated(frame, benchmark).collect()
    assert {r["doc_id"] for r in kept} == {d for d, _ in docs} - {d for d, _ in want}
    assert decontamination.find_items(frame, benchmark.limit(0)).count() == len(docs)


def without_repeats(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = b"x" * length
            seen.add(data[k:k + length])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[doc_id] = len(data), sum(map(bool, gone)), spans, kept
    return out


def test_repeat_removal_matches_brute_force(spark, odd_rows):
    rng = random.Random(4)
    parts = ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(20, 260))) for _ in range(12)]
    rows = {r[0]: r[1] for r in odd_rows if r[0] != 104}
    rows |= {300 + i: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 8))) for i in range(60)}
    rows |= {400: "a" * 700, 401: "ab" * 300, 402: "a" * 100, 403: "a" * 99, 404: "\x00" * 250}
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeated_text.remove_repeats(frame).collect()}
    assert got == without_repeats(rows.items(), 100)
    odd = spark.createDataFrame([(None, "x" * 300), (None, "x" * 300)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_text.remove_repeats(odd).collect()] == [0, 0]
    assert repeated_text.remove_repeats(frame.limit(0)).count() == 0


def test_a_common_phrase_does_not_gather_its_surroundings():
    rng = random.Random(5)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=120))
    texts = [noise() + "a phrase that many texts share" + noise() for _ in range(300)]
    found = repeated_text.passages(*arrays.utf8(pa.array(texts)), 100, 24)
    assert max(Counter(found["anchor"].tolist()).values()) == 1


SOUNDS = {"aa": ["lo", "ma", "ri", "é"], "bb": ["sch", "tz", "ung", "ö"], "cc": ["xi", "qua", "zhe"]}


def speech(rng, lang, words):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(3)) for _ in range(words))


def test_language_id_is_right_on_held_out_texts(spark):
    rng = random.Random(6)
    langs = list(SOUNDS)
    make = lambda n, at: [(at + i, speech(rng, langs[i % 3], rng.randrange(3, 60)), langs[i % 3])
                          for i in range(n)]
    schema = "doc_id long, text string, lang string"
    train = spark.createDataFrame(make(300, 0) + [(900, None, "aa"), (901, "xx", None), (902, "", "aa")],
                                  schema)
    model = language_id.fit_languages(train, sample_docs=150)
    assert model.languages == langs and (model.weights == 0).mean() > 0.5
    held = make(120, 1000) + [(2000, None, None), (2001, "12 !?", None), (2002, "", None)]
    test = spark.createDataFrame(held, schema).withColumn("score", F.lit("clash"))
    rows = {r["doc_id"]: r for r in language_id.predict_languages(test, model).collect()}
    assert sum(rows[i]["lang_pred"] == lang for i, _, lang in held[:120]) >= 118
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (2000, 2001, 2002))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    none = language_id.fit_languages(train.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_languages(test, none).collect()} == {"und"}


@pytest.mark.parametrize("common", [5, 1000])
def test_lm_scores(spark, common):
    rng = random.Random(8)
    # Each word mostly follows from the one before it, which only the class model can see.
    def chain(n):
        k, out = 0, []
        for _ in range(n):
            k = (k * 3 + 1) % 7 if rng.random() < 0.9 else rng.randrange(7)
            out.append(f"T{k}")
        return " ".join(out)
    train = [(i, chain(60)) for i in range(150)] + [(900, None), (901, "É rare")]
    held = [(1000 + i, chain(60)) for i in range(30)] + [(2000, None), (2001, "é t1 unseen É")]
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    rows = lm_scoring.score_texts(make(held + held[:1]), make(train), rounds=3,
                                  common_tokens=common).collect()
    assert len(rows) == len(held) + 1
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for _, t in train for w in tokens(t))
    total = sum(counts.values())
    for r in rows:
        own = tokens(dict(held)[r["doc_id"]])
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(want, abs=1e-9)
    if common == 1000:
        chains = [r for r in rows if r["doc_id"] < 2000]
        assert sum(r["score"] for r in chains) > sum(r["base_score"] for r in chains)
    assert lm_scoring.score_texts(make(held).limit(0), make(train)).count() == 0
    assert lm_scoring.score_texts(make(held), make(train).limit(0)).first()["train_tokens"] == 0


def test_digest_of_kept_bytes_is_that_of_the_text_without_repeats(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=500))
    frame = spark.createDataFrame([(1, text), (2, "new " + text)], "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(frame).collect()}
    assert hashlib.sha256(kept[1]).digest() == hashlib.sha256(text.encode()).digest()
    assert kept[2] == b"new "


def test_word_probabilities_after_any_context_sum_to_one(spark):
    rng = np.random.default_rng(4)
    counts = Counter({w: int(n) for w, n in zip(
        [b"\n", "é".encode(), *(f"w{k}{'xyz'[k % 3]}".encode() for k in range(900))], rng.integers(1, 99, 902))})
    frame = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "token binary, count long")
    top = lm_scoring.frequent_tokens(frame, 400)
    names = [bytes(r["token"]) for r in top]
    assert 300 < len(names) <= 400 and min(r["count"] for r in top) > max(
        n for w, n in counts.items() if w not in names)
    cells = lm_scoring.common_cells(names)
    mass = lm_scoring.cell_masses(frame, top, cells)
    of = dict(zip(names, cells)) | {w: lm_scoring.token_cell(w) for w in counts if w not in names}
    sums, words = np.zeros(len(mass)), np.zeros(len(mass))
    for w, n in counts.items():
        sums[of[w]] += n + 0.5
        words[of[w]] += 1
    # What a cell has beyond its words is half a token for unseen ones, where it takes any.
    assert set(mass - sums) == {0.0, 0.5}
    assert set(words[(mass == sums) & (sums > 0)]) == {1.0}

    places, classes = lm_scoring.PLACES, lm_scoring.CLASSES
    shape = (lm_scoring.PLACE_FEATURES, lm_scoring.PLACE_BINS * lm_scoring.ENDING_CLASSES, places)
    prior = np.log(np.maximum(mass, 1e-9)).reshape(classes, places)[lm_scoring.OWN_CLASSES:]
    model = lm_scoring.TokenModel({}, cells, cells, prior, [
        rng.normal(size=(lm_scoring.FEATURES, lm_scoring.FEATURE_BINS, classes)), rng.normal(size=classes),
        rng.normal(size=shape)])
    occupied = np.flatnonzero(mass)
    for context in rng.integers(0, lm_scoring.FEATURE_BINS, (5, lm_scoring.FEATURES)).astype(np.uint16):
        features = np.repeat(context[:, None], len(occupied), axis=1)
        assert lm_scoring.probabilities(features, occupied, model).sum() == pytest.approx(1, abs=1e-6)
