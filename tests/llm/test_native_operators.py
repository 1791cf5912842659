"""URL filter, quality rules, mixing, line dedup and the archive against plain Python."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundlens.llm import line_dedup, mixing, quality, url_filter, warc

SPACE = " \t\n\x0b\x0c\r"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


RULES = url_filter.PAGE_RULES + [("b.net", "/es/dee", "allow"), ("b.net", "", "block"),
                                 (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://COM", "http://com/", "https://a.Com/x?y=http://q/",
        "http://example.com/en/a", "http://m.example.com/en/", "http://www.example.com/en/1#t",
        "http://xexample.com/en/1", "http://a.b.net/es/deep/x", "http://b.net/es/de", "http://b.net",
        "http://c.net/es/1", "http://c.net/es", "x://y://com/", "http://c.net/fr/?/es/",
        "http://" + "a." * 300 + "net/fr/" + "z/" * 3000, "http://É.com/é", "http://a.com\n/x"]


def judged(url):
    """Brute force: every rule against the URL."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v, h + p) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_url_filter_matches_brute_force(spark):
    urls = spark.createDataFrame([(u, 1) for u in URLS + URLS[:9]], "url string, host int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_filter.filter_urls(urls, rules).collect()
    assert {r["url"]: tuple(r)[1:] for r in rows} == {u: judged(u) for u in URLS}
    assert len(rows) == len(URLS)
    assert url_filter.filter_urls(urls.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.filter_urls(urls, rules.limit(0)).collect()} == {"allow"}


def measures(text):
    w = split_words(text)
    seen = defaultdict(list)
    for i in range(len(w) - 7):
        seen[tuple(w[i:i + 8])].append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_brute_force(spark, docs, odd_rows):
    extra = spark.createDataFrame([
        (200, "x y z 1 2 3 4 5 x y z 1 2 3 4 5 6\nq #|<\n\nq #|<\n q #|<"),
        (201, "a " * 30), (202, "a b c d a b c d e a b c d f " + "k l m n o p q r " * 2)],
        "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(extra).withColumn("score", F.lit("clash"))
    rows = quality.judge_quality(quality.measure_quality(both, [0.0] * 100), -0.1).collect()
    assert len(rows) == len(odd_rows) + 3
    for r in rows:
        want = measures(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == want
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r["base_failed"] == failed and r["kept"] == (not failed)


def test_quality_score_tells_trusted_text_from_junk(spark):
    good = [(i, " ".join(f"g{(i * 7 + k) % 50}" for k in range(40))) for i in range(60)]
    junk = [(100 + i, " ".join(f"j{(i * 5 + k) % 50}" for k in range(40))) for i in range(60)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,)], "doc_id long")
    ratios = quality.fit_log_ratios(docs, trusted, bins=1000)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(
        quality.measure_quality(docs, ratios), -0.1).collect()}
    assert all(kept[i] == (i < 100) for i in kept)
    assert quality.fit_log_ratios(docs, trusted.limit(0), bins=10) == [0.0] * 10
    assert quality.fit_log_ratios(docs.limit(0), trusted, bins=10) == [0.0] * 10


def test_quality_threshold_parts_labelled_documents(spark):
    rows = [(0.05 + i / 100, True, i % 2 == 0, False) for i in range(9)]
    rows += [(-0.05 - i / 100, False, True, False) for i in range(9)]
    judged = spark.createDataFrame(
        rows + [(0.5, False, True, True)],
        "score double, trusted boolean, held_out boolean, base_failed boolean")
    assert -0.05 < quality.least_error_threshold(judged) <= 0.05
    # Without documents of both kinds, no trusted document may fail.
    assert 0.04 <= quality.least_error_threshold(judged.where("trusted")) <= 0.05
    assert quality.least_error_threshold(judged.where("NOT trusted")) < -1e9
    assert quality.least_error_threshold(judged.limit(0)) < -1e9


def test_quality_keeps_trusted_documents_without_bad_examples(spark):
    texts = [" ".join(f"w{(i * 37 + k * k) % 200}" for k in range(40)) for i in range(50)]
    docs = spark.createDataFrame([(i, t, i % 3, "x") for i, t in enumerate(texts)] + [(None, None, 0, "x")],
                                 "doc_id long, text string, score int, kept string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(50))
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_mixing_hits_the_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_rounds_a_large_source_fairly(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'s' AS source", "1 + id % 50 AS size",
                                          "1.25D AS ratio", "20000 AS in_source")
    rows = mixing.round_copies(docs, fan_in=16).toPandas()
    assert sorted(rows.doc_id) == list(range(20_000)) and set(rows["copies"]) == {1, 2}
    words = rows["size"].sum()
    assert abs((rows["size"] * rows["copies"]).sum() - 1.25 * words) <= 25
    # Documents of every size are taken equally often.
    by_size = rows.groupby("size")["copies"].mean()
    assert by_size.between(1.1, 1.4).all()


def test_source_targets_reshare_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 100, 1.0), ("d", 0, 3.0)],
                                    "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == {"a": 20.0, "b": 147.5, "c": 147.5, "d": 0.0}


def test_line_dedup_removes_shifted_passages_once(spark):
    passage = "\n".join(f"shared line {i} with some words" for i in range(30))
    long_line = " ".join(f"long{i}" for i in range(60))
    rows = [(1, f"own one\n{passage}\nown end"), (2, f"x\ny\nz\n{passage}\nq"),
            (3, f"first\n{long_line}\nlast"), (4, f"other\n{long_line}\nend"), (5, None), (6, ""),
            (7, "alone\nand clean"), (None, f"own one\n{passage}\nown end"), (8, "\n\n\n"), (9, "\n\n\n")]
    docs = spark.createDataFrame([r + (7,) for r in rows],
                                 "doc_id long, text string, n_removed_lines int")
    got = line_dedup.remove_repeated_chunks(docs).collect()
    text = {r["doc_id"]: r["text"] for r in got}
    for key in (1, 3, 5, 6, 7, 8, 9, None):
        assert text[key] == dict(rows)[key]
    assert text[4] == "other\nend"
    assert text[2].startswith("x\ny\nz\n") and text[2].endswith("\nq")
    assert len(text[2].split("\n")) < 4 + 15
    for r in got:
        whole = (dict(rows)[r["doc_id"]] or "").split("\n")
        if r["n_removed_lines"]:
            assert len(whole) - r["n_removed_lines"] == len(r["text"].split("\n"))


def test_line_dedup_removes_short_passages_whole(spark):
    rows = []
    for i in range(20):
        passage = "\n".join(f"passage {i} line {k} " + "of some more words " * 3 for k in range(4))
        rows += [(i, f"own {i}\n{passage}\nend {i}"), (100 + i, f"other {i}\n{passage}\nlast {i}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"])
           for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert all(got[i] == (dict(rows)[i], 0) for i in range(20))
    assert all(got[100 + i] == (f"other {i}\nlast {i}", 4) for i in range(20))


def test_line_dedup_keeps_a_place_for_every_passage(spark):
    """Random documents of shared lines: what is removed was repeated and still stands."""
    rng = random.Random(3)
    lines = [" ".join(f"l{i}w{k}" for k in range(rng.choice([1, 3, 17, 30, 55]))) for i in range(40)]
    rows = []
    for i in range(150):
        at = rng.randrange(36)
        rows.append((i, "\n".join([f"own {i}"] + lines[at:at + rng.randrange(1, 9)] + ["", f"end {i}"])))
    rows += [(200, "x\ny"), (201, "x\ny\nz"), (202, "y\nz"), (203, "a a\na a\na a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(docs).collect()}
    pairs = lambda text: {p for x in [[y for y in text.split("\n") if y]] for p in zip(x, x[1:])}
    before, after = Counter(), Counter()
    for i, text in rows:
        before.update(text.split("\n"))
        after.update(left[i].split("\n"))
        if left[i] != text:  # own lines stay, in order
            kept = iter(text.split("\n"))
            assert all(line in kept for line in left[i].split("\n"))
            assert f"own {i}" in left[i] and f"end {i}" in left[i]
    assert all(after[line] > 0 for line in before if line)
    assert all(after[line] < before[line] for line in lines if before[line] > 1 and line.count(" ") >= 50)
    assert "y\nz" in left.values() and left[203] == "a a\na a\na a"
    # Nearly all that a comparison of neighbouring lines finds is gone.
    firsts, repeats, caught = set(), 0, 0
    for i, text in rows[:150]:
        for p in pairs(text):
            if p in firsts and min(len(x.split()) for x in p) >= 17:
                repeats, caught = repeats + 1, caught + (p not in pairs(left[i]))
        firsts |= pairs(text)
    assert repeats > 50 and caught == repeats


def test_line_dedup_compares_bytes(spark):
    pieces = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "")], "hash long, piece string")
    assert line_dedup.differing_hashes(pieces) == [2]


def test_line_dedup_empties_copies_and_keeps_odd_rows(spark, docs, odd_rows):
    rows = line_dedup.remove_repeated_chunks(docs).collect()
    assert len(rows) == len(odd_rows)
    text = {r["doc_id"]: r["text"] for r in rows}
    assert text[103] == dict((r[0], r[1]) for r in odd_rows)[103] and text[104] == ""
    assert text[108].startswith("a b c")
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    made = [(3, "http://a/\r\nx", b"same"), (1, None, b"same"), (2, "http://b", None), (9, "", b""),
            (5, "http://c", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"), (6, "u", b"same"),
            (7, "v", b"x"), (7, "v", b"x")]
    captures = spark.createDataFrame(made, "record_id long, url string, payload binary")
    warc.write_archive(captures, f"{tmp_path}/a")
    rows = warc.read_archive(spark, f"{tmp_path}/a").collect()
    payloads = {i: p or b"" for i, _, p in made}
    first = {p: min(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    assert sorted(r["record_id"] for r in rows) == sorted(i for i, *_ in made)
    for r in rows:
        p = payloads[r["record_id"]]
        assert bytes(r["payload"]) == p and r["payload_bytes"] == len(p)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(p).digest()).decode()
        revisit = r["record_id"] != first[p]
        assert r["record_type"] == ("revisit" if revisit else "response")
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4 and block.endswith(b"\r\n\r\n")
        assert block[:-4] == (b"" if revisit else p)
        assert fields.get("WARC-Refers-To") == (f"<urn:capture:{first[p]}>" if revisit else None)
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len(set(payloads.values()))


def test_archive_of_nothing_and_small_payloads(spark, tmp_path):
    captures = spark.createDataFrame([(1, "a", b"xy"), (2, "b", b"xy")],
                                     "record_id long, url string, payload binary")
    warc.write_archive(captures.limit(0), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
    warc.write_archive(captures, f"{tmp_path}/small", min_revisit_bytes=3)
    kinds = {r["record_type"] for r in warc.read_archive(spark, f"{tmp_path}/small").collect()}
    assert kinds == {"response"}
