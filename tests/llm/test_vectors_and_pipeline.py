"""Vector near-duplicates against brute force, connected components, and the corpus pipeline on planted rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from synclog.llm import vectors
from synclog.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(139, 5), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {k: 10 for k in range(10, 61)} | {k: 5 for k in [5, *range(100, 140)]}


@pytest.mark.parametrize("block", [2000, 9])
def test_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    x = (centres[random.integers(0, 12, 150)] + random.normal(size=(150, 16)) * 0.13).astype(np.float32)
    x[:5] = x[5]
    labels = random.integers(0, 2, 150).tolist()
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 1), (906, [], 1)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(150, dtype=bool)
    label = np.arange(150)
    for _ in range(150):
        label = np.array([min([label[i], *label[near[i]]]) for i in range(150)])
    assert near.any()
    assert [got[i]["n_links"] for i in range(150)] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(150)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, *_ in odd)


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_decisions_take_effect(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    copy = docs.filter(F.length("text") > 500).orderBy("doc_id").limit(1).withColumn("doc_id", F.lit(99_999).cast("long"))
    # A made-up credential, for this test only.
    leak = copy.withColumn("doc_id", F.lit(88_888).cast("long")).withColumn("text", F.lit("the ing and of token = 0123456789abcdef0123456789abcdef the"))
    silent = copy.withColumn("doc_id", F.lit(77_777).cast("long")).withColumn("text", F.lit("123 456"))
    docs = docs.unionByName(copy).unionByName(leak).unionByName(silent)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 77_777 not in kept["language"] and 99_999 in kept["language"]
    assert 99_999 not in kept["near_duplicates"]
    assert "0123456789abcdef" not in kept["secrets"][88_888]
