"""The pipeline's stages one after another on made-up rows."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: "\n".join(" ".join(f"w{rng.randrange(300)}" for _ in range(12)) for _ in range(n))
    item, copied, passage = prose(3), prose(12), prose(14)
    texts = {i: prose(8) for i in range(30)}
    near = " ".join(f"n{i}" for i in range(45))  # one line, too short to be cut by itself
    texts |= {50: "too short", 51: None, 52: copied, 53: copied, 58: near, 59: near + " end",
              55: prose(6) + "\n" + passage, 56: prose(6) + "\n" + passage, 57: prose(4) + "\n" + item}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
        if name != "source_weights":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good, cut, single, clean, mixed = kept
    assert set(texts) - set(good) == {50, 51}
    assert len(cut.get(53, "")) < len(copied) and len(cut[56]) < len(texts[56])
    assert cut[52] == copied and cut[55] == texts[55]
    assert 59 not in single and {52, 58} <= set(single)
    assert set(single) - set(clean) == {57}
    assert set(mixed) <= set(clean) and docs.where("copies < 1 OR copies > 2").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(mixed)
