"""The pipeline's stages over a small folder of tables.  All texts are made up for the test."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a null and an empty text, a near copy, a shared passage, a leak and toxic ones, and odd extra columns."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, leak = text(30), text(20)
    special = [None, "", text(80), None, f"{passage} {text(40)}", f"{text(40)}\n{passage}", f"{text(40)} ( {leak} ) {text(10)}", leak]
    special[3] = special[2] + " end"
    # "zorgl..." stands for an abusive word with many endings.
    toxic = [text(30) + "".join(f" zorgl{draw.choice('abcdefgh')}" for _ in range(3)) for _ in range(150)]
    texts = special + toxic + [text(40) for _ in range(300)]
    rows = [(i, t, "xx", None, None if t is None else len(t), i, f"row {i}") for i, t in enumerate(texts)]
    out = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words int, row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, int("zorgl" in (t or ""))) for i, t in enumerate(texts) if i >= len(special)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, {i: t for i, t in enumerate(texts)}, passage, leak


def test_stages(spark, folder):
    path, texts, passage, leak = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, path)
        assert out.columns == docs.columns
        docs = corpus_pipeline.checkpoint(out)
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.n_words, r.row) == (i, f"row {i}") for i, r in left[name].items())

    clean = {i for i, t in texts.items() if "zorgl" not in (t or "")}
    assert left["toxicity"].keys() == clean
    assert clean - left["near duplicates"].keys() == {3}
    after = left["repeated passages"]
    # Document 7 is nothing but a passage of document 6.
    assert after.keys() == clean - {3, 7}
    assert after[4].text == texts[4] and passage not in after[5].text and after[5].n_chars == len(after[5].text)
    assert after[0].text is None and after[1].text == ""
    last = left["benchmark passages"]
    assert last.keys() == after.keys() and leak not in last[6].text and last[2].text == texts[2]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, path).toPandas()
    assert set(pieces.doc_id) == set(last)


def test_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat('some words ', 1000) AS text", "11000L AS n_chars")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = corpus_pipeline._packed(docs).mapInArrow(sizes, "size long").collect()
    assert max(r.size for r in found) < 2 * corpus_pipeline.BATCH_BYTES
