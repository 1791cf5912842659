"""Language-model scores by a hashed maximum-entropy model.

Words fall into classes, and those of a class into places. A softmax over the classes looks
at hashed features of the words before: the last word, the last but one (a skip feature) and
both together. A second softmax, over the places of the word's class, looks at the first two.
The most frequent words have a place of their own; others share one, where each has its
smoothed relative frequency, from counts over the whole training text. Both are trained in
rounds: every task makes gradient steps over its own documents, and the changes are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks
from fundlens.llm.common import stored, table

OWN_CLASSES = 16       # the most frequent tokens have a class each
ENDING_CLASSES = 16    # other tokens share classes by their last two bytes
CLASSES = OWN_CLASSES + ENDING_CLASSES
FEATURE_BINS = 1 << 12  # hash bins of each kind of feature
FEATURES = 3
PLACES = 32            # places in each of the shared classes
OWN_PLACES = 16        # of them for the most frequent words of the class
PLACE_BINS = 1 << 10   # hash bins of each kind of feature, for the places of one class
PLACE_FEATURES = 2
COMMON_TOKENS = 100_000  # tokens whose counts every task holds; others are joined
COUNT_STEPS = 32        # steps in which a count doubles, for the choice of those tokens
ROUNDS = 2
STEP_TOKENS = 8192
END = b"\n"             # closes every text; no word contains it
SUM_TASKS = 8           # tasks that add up the changes of all others, each a part of the parameters
LEAST_LOGIT = -30.0     # below the best class; keeps numbers in the fast range


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end token."""
    return (text or b"").lower().split() + [END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, count`` over all texts. Tasks add up what they see before the shuffle, in
    portions that bound their memory."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        flush = lambda: pa.record_batch([pa.array(list(seen), pa.binary()),
                                         pa.array(list(seen.values()), pa.int64())], ["token", "count"])
        for batch in blocks(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                seen.update(tokens(text))
            if len(seen) > 500_000:
                yield flush()
                seen.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "token binary, count long").groupBy("token").agg(
        F.sum("count").alias("count"))


def frequent_tokens(counts: DataFrame, most: int) -> list:
    """The rows of the most frequent tokens, at most ``most``, in falling order.

    A histogram of the logarithmic counts gives the count from which that many tokens are
    left, so only those reach the driver, and no partition sends a selection of its own.
    """
    step = F.floor(F.log2("count") * COUNT_STEPS).cast("int")
    cut, left = 0, most
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            cut = r["step"] + 1
            break
    return sorted(counts.where(step >= cut).collect(), key=lambda r: (-r["count"], bytes(r["token"])))


def token_cell(token: bytes) -> int:
    """``class * PLACES + place`` of a token that shares its place, from its last bytes."""
    last = (0, 0, 0, *token)[-3:]
    return (OWN_CLASSES + (last[2] * 31 + last[1]) % ENDING_CLASSES) * PLACES + OWN_PLACES + (
        last[0] * 7 + len(token)) % (PLACES - OWN_PLACES)


def common_cells(names: list[bytes]) -> np.ndarray:
    """The cells of tokens in falling order of frequency: the first have a class each, the
    next of every other class a place each."""
    cells, taken = np.array([token_cell(w) for w in names], np.int64), Counter()
    for k, cell in enumerate(cells):
        group = int(cell) // PLACES
        if k < OWN_CLASSES:
            cells[k] = k * PLACES
        elif taken[group] < OWN_PLACES:
            cells[k] = group * PLACES + taken[group]
            taken[group] += 1
    return cells


@dataclass
class TokenModel:
    """What tasks need of the vocabulary: the common tokens with their cells and logarithmic
    counts, how frequent each place is in its class, and the trained parameters."""

    common: dict[bytes, int]
    cells: np.ndarray
    log_counts: np.ndarray
    prior: np.ndarray       # logits, a row per shared class
    parameters: list[np.ndarray]  # weights and bias of the classes, weights of the places


def encode(texts: list[bytes | None], model: TokenModel):
    """Per token of the texts: its text's row, its number among the common ones or -1, its
    cell and the feature bins of its context; and the uncommon tokens themselves."""
    lists = [tokens(t) for t in texts]
    flat = [w for words in lists for w in words]
    ids = np.fromiter(map(model.common.get, flat, repeat(-1)), np.int64, len(flat))
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    rare = np.flatnonzero(ids < 0)
    rare_tokens = [flat[i] for i in rare]
    cells = model.cells[ids]
    cells[rare] = [token_cell(w) for w in rare_tokens]
    # A rare word is known to its successors by its class only.
    word = np.where(ids >= 0, ids + CLASSES, cells // PLACES) + 1
    last, skip = np.zeros(len(flat), np.int64), np.zeros(len(flat), np.int64)
    same = rows[1:] == rows[:-1]
    last[1:] = np.where(same, word[:-1], 0)
    skip[2:] = np.where(rows[2:] == rows[:-2], word[:-2], 0)
    bins = lambda x: ((x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.uint16)
    features = np.stack([bins(last), bins(skip), bins(last * 1_000_003 + skip + 7)])
    return rows, ids, cells, features, rare, rare_tokens


def softmax(features: Sequence[np.ndarray], weights: Sequence[np.ndarray], bias: np.ndarray | float) -> np.ndarray:
    """One row per outcome and one column per token, which keeps every step on long rows."""
    z = weights[0].take(features[0], axis=0)
    other = np.empty_like(z)  # written over, since fresh memory costs more than the sums
    for k in range(1, len(weights)):
        z += weights[k].take(features[k], axis=0, out=other, mode="clip")
    z = np.add(z.T, bias, order="C")
    z -= z.max(axis=0)
    np.exp(np.maximum(z, np.float32(LEAST_LOGIT), out=z), out=z)
    z /= z.sum(axis=0)
    return z


def place_context(features: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens are of a shared class, the number of that class, and the feature bins for
    its places, which every class has to itself."""
    shared = np.flatnonzero(cells >= OWN_CLASSES * PLACES)
    group = cells[shared] // PLACES - OWN_CLASSES
    narrow = features[:PLACE_FEATURES, shared] // np.uint16(FEATURE_BINS // PLACE_BINS)
    return shared, group, narrow * np.uint16(ENDING_CLASSES) + group.astype(np.uint16)


def probabilities(features: np.ndarray, cells: np.ndarray, model: TokenModel) -> np.ndarray:
    """The probability of each token's cell: that of its class times that of its place."""
    weights, bias, places = model.parameters
    p = softmax(features, weights, bias[:, None])[cells // PLACES, np.arange(len(cells))]
    shared, group, bins = place_context(features, cells)
    p[shared] *= softmax([*bins, group], [*places, model.prior], 0.0)[cells[shared] % PLACES, np.arange(len(shared))]
    return p


def descend(weights: np.ndarray, bins: np.ndarray, error: np.ndarray, rate: float) -> None:
    """Move the weights of the bins that occur against the mean error of their tokens, damped
    for bins with few of them."""
    count = np.bincount(bins, minlength=len(weights))
    there = np.flatnonzero(count)
    number = np.empty(len(weights), np.intp)
    number[there] = np.arange(len(there))
    # One sum over all outcomes, each with a range of numbers of its own.
    numbers = number[bins] + len(there) * np.arange(len(error))[:, None]
    total = np.bincount(numbers.ravel(), error.ravel(), len(there) * len(error)).reshape(len(error), -1)
    weights[there] -= (total * (rate / (count[there] + 4))).T


def train_step(features: np.ndarray, cells: np.ndarray, prior: np.ndarray, parameters: list[np.ndarray],
               rate: float) -> None:
    """One gradient step on a batch of tokens, in place."""
    weights, bias, places = parameters
    error = softmax(features, weights, bias[:, None])
    error[cells // PLACES, np.arange(len(cells))] -= 1
    bias -= rate * error.mean(axis=1)
    for k in range(FEATURES):
        descend(weights[k], features[k], error, rate)
    shared, group, bins = place_context(features, cells)
    if len(shared):
        error = softmax([*bins, group], [*places, prior], 0.0)
        error[cells[shared] % PLACES, np.arange(len(shared))] -= 1
        for k in range(PLACE_FEATURES):
            descend(places[k], bins[k], error, rate)


def train_round(docs: DataFrame, model: TokenModel, rate: float) -> list[np.ndarray]:
    """One pass over all texts: each task starts from the model's weights, makes its own
    gradient steps, and the changes are averaged by the tokens behind them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        parameters, seen = [x.copy() for x in model.parameters], 0
        for batch in blocks(batches):
            _, _, cells, features, _, _ = encode(batch.column("text").cast(pa.binary()).to_pylist(), model)
            for at in range(0, len(cells), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                train_step(features[:, part], cells[part], model.prior, parameters, rate)
            seen += len(cells)
        change = np.concatenate([(x - old).ravel() for x, old in zip(parameters, model.parameters)])
        for part, values in enumerate(np.array_split(change * np.float32(seen), SUM_TASKS)):
            yield pa.record_batch([pa.array([part]), pa.array([seen]), pa.array(
                [values.tobytes()], pa.binary())], ["part", "seen", "change"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), {}
        for batch in batches:
            for part, n, change in zip(batch.column("part").to_pylist(), batch.column("seen").to_pylist(),
                                       batch.column("change")):
                seen[part] += n
                total[part] = total.get(part, 0.0) + np.frombuffer(change.as_buffer(), np.float32).astype(float)
        means = [(total[part] / max(seen[part], 1)).astype(np.float32).tobytes() for part in total]
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(means, pa.binary())], ["part", "change"])

    changes = docs.select("text").mapInArrow(learn, "part long, seen long, change binary")
    means = changes.repartition(SUM_TASKS, "part").mapInArrow(add, "part long, change binary").collect()
    if not means:
        return model.parameters
    total = np.concatenate([np.frombuffer(r["change"], np.float32) for r in sorted(means)])
    ends = np.cumsum([x.size for x in model.parameters])
    return [old + change.reshape(old.shape)
            for old, change in zip(model.parameters, np.split(total, ends[:-1]))]


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = ROUNDS,
                common_tokens: int = COMMON_TOKENS) -> DataFrame:
    """``docs`` scored by a model of ``training`` (``text``): ``n_tokens, n_known,
    train_tokens, base_score, score`` replace ``text``.

    ``base_score`` is the text's log10 probability under smoothed token frequencies,
    ``score`` that under the model of classes and places. A null text counts as empty and has the end
    token alone. Repeated rows are scored alike.
    """
    counts = stored(count_tokens(training))
    whole = counts.agg(F.sum("count"), F.count("*")).first()
    total, distinct = whole[0] or 0, whole[1]
    top = frequent_tokens(counts, common_tokens)
    names = [bytes(r["token"]) for r in top]
    cells = common_cells(names)
    mass = cell_masses(counts, top, cells)
    prior = np.log(np.maximum(mass, 1e-9)).reshape(CLASSES, PLACES)[OWN_CLASSES:]
    model = TokenModel(
        {w: k for k, w in enumerate(names)}, np.append(cells, 0),
        np.log10(np.array([r["count"] for r in top] + [0]) + 0.5), prior.astype(np.float32),
        [np.zeros((FEATURES, FEATURE_BINS, CLASSES), np.float32), np.zeros(CLASSES, np.float32),
         np.zeros((PLACE_FEATURES, PLACE_BINS * ENDING_CLASSES, PLACES), np.float32)])
    for turn in range(rounds):
        model.parameters = train_round(training, model, 0.5 / (turn + 1))
    within = np.log10(np.maximum(mass, 1e-9))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            rows, ids, cells, features, rare, rare_tokens = encode(
                batch.column("text").cast(pa.binary()).to_pylist(), model)
            add = lambda x, of=rows: np.bincount(of, x, len(batch))
            chosen = np.empty(len(rows))
            for at in range(0, len(rows), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                chosen[part] = probabilities(features[:, part], cells[part], model)
            common = ids >= 0
            ends = np.r_[0, np.cumsum(np.bincount(rows[rare], minlength=len(batch)))].astype(np.int32)
            made = {"tokens": np.bincount(rows, minlength=len(batch)),
                    "common": np.bincount(rows[common], minlength=len(batch)),
                    "common_logs": add(np.where(common, model.log_counts[ids], 0.0)),
                    "class_logs": add(np.log10(chosen) - within[cells]),
                    "rare": pa.ListArray.from_arrays(ends, pa.array(rare_tokens, pa.binary()))}
            yield pa.record_batch([*[batch.column(c) for c in kept], *made.values()], [*kept, *made])

    kept = [c for c in docs.columns if c not in (
        "text", "tokens", "common", "common_logs", "class_logs", "rare")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    scored = stored(docs.select(*kept, "text").mapInArrow(
        score, f"{fields}, tokens long, common long, common_logs double, class_logs double, "
               "rare array<binary>").withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("rare").alias("token")).join(counts, "token", "left")
    looked_up = rare.groupBy("_row").agg(
        F.count("count").alias("rare_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_logs"))
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(looked_up, "_row", "left").select(
        *[c for c in kept if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")],
        F.col("tokens").alias("n_tokens"),
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (logs + F.col("class_logs")).alias("score"))


def cell_masses(counts: DataFrame, top: list, cells: np.ndarray) -> np.ndarray:
    """The smoothed count of every cell: half a token more for each word in it and, where
    words share the cell, for one not seen in training."""
    last, second, third = _byte(-1), _byte(-2), _byte(-3)
    cell = (OWN_CLASSES + (last * 31 + second) % ENDING_CLASSES) * PLACES + OWN_PLACES + (
        third * 7 + F.octet_length("token")) % (PLACES - OWN_PLACES)
    sizes = np.zeros((CLASSES * PLACES, 2))
    for r in counts.groupBy(cell.cast("int").alias("cell")).agg(
            F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["cell"]] = r["n"], r["v"]
    # The most frequent tokens have moved from there to a cell of their own.
    for r, own in zip(top, cells):
        by_rule = token_cell(bytes(r["token"]))
        if own != by_rule:
            sizes[by_rule] -= r["count"], 1
            sizes[own] += r["count"], 1
    open_to_others = np.arange(CLASSES * PLACES) % PLACES >= OWN_PLACES
    open_to_others[:OWN_CLASSES * PLACES] = False
    return sizes[:, 0] + 0.5 * (sizes[:, 1] + open_to_others)


def _byte(at: int):
    """A byte of ``token`` counted from its end, 0 if the token is shorter."""
    digits = F.hex("token")
    return F.when(F.octet_length("token") >= -at, F.conv(
        F.substring(digits, 2 * at, 2), 16, 10).cast("int")).otherwise(0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document. A fifth of the documents, by checksum of
    their id, is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    return score_texts(docs, docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
