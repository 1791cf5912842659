"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. Document frequencies are counted
over all training documents; the classifier is fitted on a bounded sample of them by
follow-the-regularised-leader with an elastic-net penalty, which leaves most weights at
zero. A temperature fitted on held-back documents turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks
from fundlens.llm.common import fraction, table

BINS = 1 << 14       # hash bins of the n-grams
LONGEST_GRAM = 3
SAMPLE_DOCS = 6000   # most documents the classifier is fitted on, shared among languages
UNKNOWN = "und"
ROWS_AT_ONCE = 64    # dense rows of BINS numbers held at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed n-grams of 1 to ``LONGEST_GRAM`` characters, one row per text.

    Letters are lower-cased and any run of other characters is one space. A text without
    letters has a row of zeros.
    """
    # A null character ends each text, so that lower-casing can't blur where texts meet.
    codes = np.frombuffer("".join(f" {(t or '').replace(chr(0), ' ')} \0" for t in texts).lower()
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.cumsum(codes == 0) - (codes == 0)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first other character after a letter is the space
    codes, row = np.where(letter, codes, 32)[kept].astype(np.uint64), row[kept]
    out = np.zeros(len(texts) * BINS, np.int64)
    grams = np.zeros(len(codes), np.uint64)
    for n in range(LONGEST_GRAM):
        grams = grams[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(n)
        inside = row[:len(row) - n] == row[n:]
        bins = ((grams * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(50)).astype(np.int64)
        out += np.bincount((row[n:] * BINS + bins)[inside], minlength=len(out))
    return out.reshape(len(texts), BINS)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for block in blocks(batches):
        for at in range(0, len(block), ROWS_AT_ONCE):
            run = block.slice(at, ROWS_AT_ONCE)
            yield run, gram_counts(run.column("text").to_pylist())


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (np.sqrt(counts) * idf).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Learned languages, n-gram weights by language, and the scoring temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bin over all ``docs``. Each task adds up its own
    documents and hands on one number per bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS + 1, np.int64)
        for _, counts in _runs(batches):
            total[:BINS] += (counts > 0).sum(axis=0)
            total[BINS] += len(counts)
        yield pa.record_batch([pa.array(np.arange(BINS + 1)), pa.array(total)], ["bin", "n"])

    rows = docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(
        F.sum("n").alias("n")).collect()
    total = np.zeros(BINS + 1)
    for r in rows:
        total[r["bin"]] = r["n"]
    return np.log((1 + total[BINS]) / (1 + total[:BINS])) + 1


def sample_documents(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` documents, chosen by the hash of ``doc_id``, with an equal share
    for every language that has as many."""
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = max(1, most // max(1, len(sizes)))
    # A little over the share is drawn by hash; the surplus is cut per language.
    chance = F.lit(0.0)
    for lang, n in sizes.items():
        chance = F.when(F.col("lang") == lang, min(1.0, (share + 4 * share ** 0.5) / n)).otherwise(chance)
    draw = fraction(F.col("doc_id"), F.lit("sample"))
    picked = docs.where(draw < chance).withColumn("draw", draw)
    ranked = picked.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY draw, doc_id) AS place")
    return ranked.where(F.col("place") <= share).select("text", "lang", "draw")


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, classes: int,
                epochs: int = 6, batch: int = 32, rate: float = 1.0, l1: float = 2e-4,
                l2: float = 1e-4) -> np.ndarray:
    """Follow-the-regularised-leader (proximal) over sparse vectors ``(bins, values)``."""
    z, n = np.zeros((BINS, classes)), np.zeros((BINS, classes))
    weights, rng = np.zeros((BINS, classes)), np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            x = np.zeros((len(part), BINS), np.float32)
            for row, k in enumerate(part):
                x[row, vectors[k][0]] = vectors[k][1]
            p = np.exp(x @ weights)
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(part)), answers[part]] -= 1
            gradient = x.T @ p / len(part)
            grown = n + gradient ** 2
            z += gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            n = grown
            weights = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1)
                               / ((0.1 + np.sqrt(n)) / rate + l2))
    return weights


def fit_temperature(model: LanguageModel, x: np.ndarray, answers: np.ndarray) -> float:
    """The temperature with the least log loss on held-back vectors."""
    def loss(t: float) -> float:
        model.temperature = t
        p = model.probabilities(x)[np.arange(len(x)), answers]
        return float(-np.log(np.maximum(p, 1e-12)).mean())
    return min((float(t) for t in np.geomspace(0.05, 20, 61)), key=loss) if len(x) else 1.0


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``docs`` (``doc_id, text, lang``); rows with a null text or language
    teach nothing. Without any, the model knows no language."""
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    idf = document_frequencies(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, counts in _runs(batches):
            rows, bins = np.nonzero(counts)
            values = _vectors(counts, idf)[rows, bins]
            ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(run)))].astype(np.int32)
            yield pa.record_batch([
                run.column("lang"), run.column("draw"),
                pa.ListArray.from_arrays(ends, bins.astype(np.int32)),
                pa.ListArray.from_arrays(ends, values)], ["lang", "draw", "bins", "values"])

    sample = sample_documents(docs, sample_docs).mapInArrow(
        encode, "lang string, draw double, bins array<int>, values array<float>").toArrow()
    sample = sample.sort_by("draw")
    labels = sample.column("lang").to_pylist()
    languages = sorted(set(labels))
    answers = np.array([languages.index(x) for x in labels], int)
    vectors = [(b.values.to_numpy(), v.values.to_numpy())
               for b, v in zip(sample.column("bins"), sample.column("values"))]
    model = LanguageModel(languages, idf, np.zeros((BINS, len(languages)), np.float32))
    if languages:
        held = np.arange(len(vectors)) % 5 == 4
        used = np.flatnonzero(~held)
        model.weights = fit_weights([vectors[k] for k in used], answers[used],
                                    len(languages)).astype(np.float32)
        logits = np.array([v @ model.weights[b] for (b, v), h in zip(vectors, held) if h])
        scored = LanguageModel(languages, idf, np.eye(len(languages)))
        model.temperature = fit_temperature(scored, logits, answers[held])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Only ``text`` is looked at. A text that is null or has no letters is ``und`` with
    score 0, as is every text if the model knows no language. Columns of those names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.withColumn("lang_pred", F.lit(None).cast("string")).withColumn(
        "score", F.lit(None).cast("double"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for run, counts in _runs(batches):
            names, scores = [UNKNOWN] * len(run), np.zeros(len(run))
            if model.languages:
                p = model.probabilities(_vectors(counts, model.idf))
                known = counts.any(axis=1)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1), known)]
                scores = np.where(known, p.max(axis=1), 0.0).astype(float)
            for name, values in (("lang_pred", pa.array(names)), ("score", pa.array(scores))):
                at = run.schema.get_field_index(name)
                run = run.set_column(at, run.schema.field(at), values.cast(run.schema.field(at).type))
            yield run

    return out.mapInArrow(predict, out.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, by checksum of
    their id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", held_out)
    model = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
