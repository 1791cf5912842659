"""Quality rules: reject documents that look unlike trusted text.

Word and word-pair features are hashed into a fixed number of bins. Two multinomial
models over the bins, one of trusted documents and one of the whole corpus, give every
feature a log-likelihood ratio; a document's score is the mean over its features. The
threshold is where held-out trusted documents and low-quality ones are told apart with the
least error; without low-quality ones, no trusted document fails by its score. Short texts
and texts that repeat themselves fail before the score is asked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import WORD_CHARACTER, let, stored, table, words

BINS = 10_000        # hash bins of the two multinomials; also bounds what is broadcast
TRUSTED_DOCS = 20_000  # most trusted documents the target model is fitted on
HELD_OUT = 5         # one in so many trusted documents sets the threshold, not the model
SCORE_STEPS = 1000   # thresholds tried in each unit of the score
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _with_next(hashes: Column, step: int) -> Column:
    """Hash every element with the one ``step`` places on; the last ones stand alone."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)),
                      lambda a, b: F.xxhash64(a, b))


def covered_words(runs: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least twice.

    ``runs`` has the hash of the run that starts at each word. Sorting runs with their
    positions keeps long texts at n log n.
    """
    def twice(pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(pairs, i)["run"] == p["run"], F.lit(False))
        return F.filter(pairs, lambda p, i: same(p, i - 1) | same(p, i + 1))

    pairs = F.sort_array(F.transform(
        runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    starts = F.sort_array(F.transform(let(pairs, twice), lambda p: p["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["words"] + at + window - F.greatest(at, acc["end"])).alias("words"),
            (at + window).alias("end")),
        lambda acc: acc["words"])


def word_features(docs: DataFrame) -> DataFrame:
    """Add ``_words``, their hashes ``_ones`` and the hashes ``_twos`` of each word with
    the next. The steps stand in columns of their own so that each is computed once."""
    return docs.withColumn("_words", words(F.col("text"))).withColumn(
        "_ones", F.transform("_words", lambda w: F.xxhash64(w))).withColumn(
        "_twos", _with_next(F.col("_ones"), 1))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, bins: int = BINS,
                   max_trusted: int = TRUSTED_DOCS) -> list[float]:
    """Per bin, log P(bin | trusted) - log P(bin | corpus), both with add-one smoothing.

    ``trusted`` holds ``doc_id``s; at most ``max_trusted`` of them, chosen by hash, shape
    the target model. The corpus model counts every document. The result has ``bins``
    numbers, so it stays small however large the corpus is.
    """
    ids = trusted.select("doc_id").dropna().distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1))
    hashes = word_features(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left"))
    counts = hashes.select("trusted", F.explode(F.concat("_ones", "_twos")).alias("hash")) \
        .groupBy(F.pmod("hash", F.lit(bins)).alias("bin")) \
        .agg(F.count("*").alias("all"), F.count("trusted").alias("target"))
    rows = counts.collect()
    total, target = sum(r["all"] for r in rows), sum(r["target"] for r in rows)
    ratios = [0.0] * bins
    for r in rows:
        ratios[r["bin"]] = (math.log((r["target"] + 1) / (target + bins))
                            - math.log((r["all"] + 1) / (total + bins)))
    return ratios if target else [0.0] * bins


def measure_quality(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the measures ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, with ``base_failed`` and ``score``.

    Columns of those names that ``docs`` already has are replaced. A null text counts as
    empty, and an empty text fails. Repeated rows are measured alike.
    """
    bins = len(ratios)
    # One literal array, folded when the query is planned.
    model = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    ratio = lambda h: F.get(model, F.pmod(h, F.lit(bins)).cast("int"))
    n_words = F.size("_words")
    text = F.coalesce(F.col("text"), F.lit(""))
    # Runs of four and then eight words, hashed by doubling; the last seven aren't whole.
    # Eight words only repeat where four do, which few texts have.
    fours = word_features(docs).withColumn("_fours", _with_next(F.col("_twos"), 2))
    eights = F.slice(_with_next(F.col("_fours"), 4), F.lit(1),
                     F.greatest(n_words - (REPEAT_WINDOW - 1), F.lit(0)))
    out = fours.withColumns({
        "n_words": n_words.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": duplicate_lines(text).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_fours")) == F.size("_fours"), 0)
        .otherwise(covered_words(eights)).cast("long"),
        "score": F.when(n_words > 0, F.aggregate(
            F.zip_with("_ones", "_twos", lambda a, b: ratio(a) + ratio(b)), F.lit(0.0),
            lambda acc, x: acc + x) / (2 * n_words)).otherwise(0.0),
    }).drop("_words", "_ones", "_twos", "_fours")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def judge_quality(measured: DataFrame, threshold: float) -> DataFrame:
    """Rows of ``measure_quality`` with the verdict ``kept``; one threshold for all."""
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that reviewers marked good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def least_error_threshold(judged: DataFrame) -> float:
    """The score that best parts the trusted rows of ``judged`` from the others.

    ``judged`` has ``trusted``, ``held_out``, ``score`` and ``base_failed``; rows that fail
    anyway don't count. Trusted rows that the target model was fitted on don't count either
    where there are others to part from. The sum of the share of trusted rows below the
    threshold and of others from it on is least. If there are no others, it is the least
    score of any trusted row, and without trusted rows every score passes.
    """
    counts = sorted(judged.where("NOT base_failed").groupBy(
        F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.count_if(F.col("trusted") & F.col("held_out")).alias("good"),
        F.count_if(~F.col("trusted")).alias("bad"), F.count_if("trusted").alias("any")).collect())
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return min((r["step"] / SCORE_STEPS for r in counts if r["any"]), default=-math.inf)
    lost, let_in = 0, bad
    best, last = (math.inf, 0), None
    for r in counts:
        # Any threshold between two steps that occur does the same; the middle is taken.
        at = r["step"] if last is None else (last + 1 + r["step"]) / 2
        best = min(best, (lost / good + let_in / bad, at))
        lost, let_in, last = lost + r["good"], let_in - r["bad"], r["step"]
    return best[1] / SCORE_STEPS


def fit_and_judge(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and of its quality measures, and the verdict ``kept``.

    Every document is measured once and the result is stored; the threshold is read off
    the stored scores of the labelled ones. ``columns`` must hold ``doc_id``, ``score`` and
    ``base_failed``.
    """
    trusted = trusted_documents(labels)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    ratios = fit_log_ratios(docs, trusted.where(~held_out))
    measured = stored(measure_quality(docs, ratios).select(columns))
    marked = trusted.withColumn("trusted", F.lit(True)).union(
        labels.where("quality = 0").select("doc_id", F.lit(False))).distinct()
    scores = measured.select("doc_id", "score", "base_failed").join(marked, "doc_id")
    return judge_quality(measured, least_error_threshold(scores.withColumn("held_out", held_out)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_and_judge(docs, table(spark, data_dir, "labels"), [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "score"])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, all columns as they are.

    The models are fitted on ``docs`` itself and the trusted ones among them.
    """
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return fit_and_judge(whole, labels, ["row", "doc_id", "score", "base_failed"]) \
        .where("kept").select("row.*")
