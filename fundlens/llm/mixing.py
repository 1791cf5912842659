"""Mix document sources to target weights by pivotal dependent rounding.

Every document of a source should be taken equally often, ``target / size of the source``
times. The whole part of that ratio is taken as it is; the rest is a fractional copy of
each document. Fractional copies are rounded in pairs: words move from one document to
the other, in a random direction that keeps both expectations, until one of the two is
taken fully or not at all. A pair's words stay the same, so the source stays on target
however its documents vary in size. Small buckets are rounded first; the one document
that each leaves open moves up a tree of buckets until one is left per source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import fraction, let, stored, table, words

FAN_IN = 64          # documents or open remainders that one bucket rounds, on average
SHARE = 1.5          # size of the mix as a share of all words
MOST_COPIES = 2.0    # most times that a source is repeated
WEIGHT_CYCLE = (3, 1, 2)


def source_targets(sources: DataFrame, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sources`` has ``source_size`` and ``weight``. The targets sum to ``share`` of all
    words in proportion to the weights, but none exceeds ``most`` times its source's
    size; what is cut off goes to the other sources by weight. Each pass sees which more
    sources are full, so only two sums reach the driver at a time.
    """
    cap = F.col("source_size") * F.lit(float(most))
    level, found = 0.0, None
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("size"), F.count(F.when(full, 1)).alias("full"),
            F.sum(F.when(full, cap)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["full"] == found or not row["open"]:
            break
        found = row["full"]
        level = (share * row["size"] - (row["taken"] or 0.0)) / row["open"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def _pair(open_: Column, new: Column) -> Column:
    """Move words between the open document and a new one until one of them is settled."""
    room, rest = open_["size"] - open_["mass"], new["size"] - new["mass"]

    def settle(step: Column) -> Column:
        keep_open = lambda mass, up: F.struct(
            open_["at"].alias("at"), open_["size"].alias("size"), mass.alias("mass"),
            up.alias("up"))
        keep_new = lambda mass, up: F.struct(
            new["at"].alias("at"), new["size"].alias("size"), mass.alias("mass"),
            up.alias("up"))
        up = open_["up"]
        gain, lose = step["gain"], step["lose"]
        return F.when(
            new["draw"] * (gain + lose) < lose,
            F.when(gain == room, keep_new(new["mass"] - gain, F.array_append(up, open_["at"])))
            .otherwise(keep_open(open_["mass"] + gain, up))).otherwise(
            F.when(lose == open_["mass"], keep_new(new["mass"] + lose, up))
            .otherwise(keep_open(open_["mass"] - lose, F.array_append(up, new["at"]))))

    first = F.struct(new["at"].alias("at"), new["size"].alias("size"),
                     new["mass"].alias("mass"), open_["up"].alias("up"))
    return F.when(open_["at"] < 0, first).otherwise(let(
        F.struct(F.least(room, new["mass"]).alias("gain"),
                 F.least(open_["mass"], rest).alias("lose")), settle))


def _round_bucket(items: Column) -> Column:
    """Round a bucket: ``up`` lists the items taken, ``at`` is the one left open."""
    numbered = F.transform(items, lambda x, i: F.struct(
        i.alias("at"), x["size"].alias("size"), x["mass"].alias("mass"),
        x["draw"].alias("draw")))
    start = F.struct(F.lit(-1).alias("at"), F.lit(0.0).alias("size"), F.lit(0.0).alias("mass"),
                     F.array().cast("array<int>").alias("up"))
    return F.aggregate(numbered, start, _pair)


def round_copies(docs: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Settle every document's fractional copy: ``source, doc_id, size, copies``.

    ``docs`` has ``source, doc_id, size, ratio, in_source``: the words of a document, how
    often its source is to be taken, and the source's number of documents. A source's
    last open document, which has no partner, is rounded to the nearer side. Draws come
    from hashes of the ids, so reruns agree. Documents that share an id are rounded each
    on its own; documents of no words get the whole part of the ratio.
    """
    leaves = F.ceil(F.col("in_source") / fan_in)
    items = F.sort_array(F.collect_list(F.struct(
        fraction(F.col("doc_id"), F.lit(seed)).alias("draw"), "doc_id",
        F.col("size").cast("double").alias("size"),
        (F.col("size") * (F.col("ratio") - F.floor("ratio"))).alias("mass"))))
    rounded = stored(docs.groupBy(
        "source", F.floor("ratio").alias("whole"), leaves.alias("leaves"),
        F.pmod(F.xxhash64("doc_id", F.lit("leaf")), leaves).alias("leaf"))
        .agg(items.alias("items")).withColumn("rounded", _round_bucket(F.col("items"))))

    # Up the tree: each leaf's open document meets those of neighbouring leaves.
    remainders = rounded.select("source", "leaf", F.col("leaf").alias("node"),
                                F.col("rounded.size").alias("size"),
                                F.col("rounded.mass").alias("mass"))
    nodes = rounded.agg(F.max("leaves")).first()[0] or 0
    settled, level = [], 0
    while nodes > 1:
        level += 1
        merged = stored(remainders.groupBy(
            "source", F.floor(F.col("node") / fan_in).alias("node")).agg(
            F.sort_array(F.collect_list(F.struct(
                fraction(F.col("source"), F.col("leaf"), F.lit(seed), F.lit(level)).alias("draw"),
                "leaf", "size", "mass"))).alias("items"))
            .withColumn("rounded", _round_bucket(F.col("items"))))
        settled.append(merged.select(
            "source", F.col("rounded.at").alias("open"), F.col("rounded.up").alias("up"),
            F.posexplode("items").alias("at", "item")).where("at != open").select(
            "source", "item.leaf", F.array_contains("up", F.col("at")).alias("taken")))
        last = F.get("items", F.col("rounded.at"))
        remainders = merged.select("source", last["leaf"].alias("leaf"), "node",
                                   F.col("rounded.size").alias("size"),
                                   F.col("rounded.mass").alias("mass"))
        nodes = -(-nodes // fan_in)
    settled.append(remainders.select(
        "source", "leaf", ((F.col("mass") * 2 >= F.col("size")) & (F.col("mass") > 0))
        .alias("taken")))
    fates = reduce(DataFrame.unionByName, settled).withColumnsRenamed(
        {"source": "fate_source", "leaf": "fate_leaf"})

    joined = rounded.join(fates, rounded.source.eqNullSafe(fates.fate_source)
                          & (rounded.leaf == fates.fate_leaf), "left")
    extra = F.array_contains("rounded.up", F.col("at")) | (
        (F.col("at") == F.col("rounded.at")) & F.coalesce("taken", F.lit(False)))
    return joined.select("source", "whole", "rounded", "taken",
                         F.posexplode("items").alias("at", "item")).select(
        "source", "item.doc_id", F.col("item.size").cast("long").alias("size"),
        (F.col("whole") + extra.cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes:
    ``doc_id, source, size, source_size, target, copies, taken``.

    ``docs`` has ``doc_id, text, source``. ``weights`` has ``source, weight``, sources it
    lacks weigh 0; by default sources in code-point order, null last, weigh 3, 1, 2 and
    again. A null text has no words. A document's ``taken`` is its size times ``copies``.
    """
    sizes = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long")
                               .alias("size")))
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                 F.count("*").alias("in_source")))
    if weights is None:
        # One row per source.
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        cycle = F.array(*[F.lit(float(w)) for w in WEIGHT_CYCLE])
        sources = sources.withColumn("weight", F.get(cycle, place % len(WEIGHT_CYCLE)))
    else:
        weights = weights.select(F.col("source").alias("weight_source"), "weight")
        sources = sources.join(
            weights, sources.source.eqNullSafe(weights.weight_source), "left").drop(
            "weight_source").fillna({"weight": 0.0})
    targets = stored(source_targets(stored(sources), share, most)).select(
        F.col("source").alias("target_source"), "source_size", "in_source", "target")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = lambda df: df.source.eqNullSafe(targets.target_source)
    copies = round_copies(sizes.join(targets, same(sizes)).withColumn("ratio", ratio), seed)
    return copies.join(targets, same(copies)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, beside its source's target."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken",
                                    "copies")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often each is to be read."""
    taken = mix_sources(docs, **settings).where("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("copies").alias("taken_copies")) \
        .dropDuplicates(["taken_id"])
    return docs.join(taken, docs.doc_id == taken.taken_id).withColumn(
        "copies", F.col("taken_copies")).drop("taken_id", "taken_copies")
