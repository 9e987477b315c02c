"""Every job and every pipeline stage on small tables with odd rows, made up for these tests."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from padron.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, item int, kept boolean"
LABELS = "doc_id long, quality int, toxic int, text string"
PER_DOCUMENT = [jobs.token_digests, jobs.language_predictions, jobs.quality_scores, jobs.toxicity_scores,
                jobs.duplicate_documents, jobs.repeated_passage_removal, jobs.language_model_scores]


def _rows():
    rng = random.Random(8)
    passage = " ".join(f"shared{i}" for i in range(70)) + "."
    texts = [None, "", " \n\t", "one", "word " * 30_000, "Straße 日本 é\n" * 3]
    for i in range(150):
        lines = [" ".join(f"plain{rng.randrange(90)}" for _ in range(14)) + "." for _ in range(4)]
        if i % 5 == 1:
            lines[2] = "dimwit " + lines[2]
        if i % 5 == 2:
            lines = [x.upper() + " !!! $$$" for x in lines]
        if i % 25 == 3:
            lines.insert(1, passage)
        texts.append("\n".join(lines))
    texts += texts[6:16]
    labels = [(i, int((i - 6) % 5 != 2), int((i - 6) % 5 == 1), "old") for i in range(6, 156)] + [(0, 1, 0, None), (1, None, None, None)]
    return [(i, t, "en" if i % 3 else None, "web", len(t or ""), "x", 1, True) for i, t in enumerate(texts)], labels


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rows, labels = _rows()
    out = []
    for name, docs, marks in (("full", rows, labels), ("empty", [], [])):
        folder = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(marks, LABELS).write.parquet(f"{folder}/labels.parquet")
        out.append(folder)
    return out


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_jobs_return_a_row_per_document(spark, folders, job):
    full, empty = folders
    found = job(spark, full).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in _rows()[0]]
    if "held_out" in found[0] and job is not jobs.language_model_scores:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    if "predicted" in found[0]:
        limit = jobs.TOXIC_FROM if job is jobs.toxicity_scores else jobs.GOOD_FROM
        assert all(r.predicted == (r.score >= limit) for r in found)
    assert job(spark, empty).count() == 0


def test_stages_keep_columns_and_act(spark, folders):
    full, empty = folders
    docs = jobs.read(spark, full, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, full)
        assert result.columns == docs.columns
        kept[name] = {r.doc_id: r for r in result.collect()}
        assert stage(spark, jobs.read(spark, empty, "documents"), empty).count() == 0
    toxic = {i for i, *_, t, _ in _rows()[1] if t == 1}
    assert len(toxic - set(kept["toxicity"])) > 0.9 * len(toxic) and {0, 1, 2, 3} <= set(kept["toxicity"])
    assert not set(range(156, 166)) & set(kept["near_duplicates"])
    holders = [i for i in range(9, 156, 25)]
    assert [i for i in holders if "shared5 " in kept["repeated_passages"][i].text] == holders[:1]
    assert kept["repeated_passages"][0].text is None and len(kept["repeated_passages"]) == docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, full)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert corpus_pipeline.pack_sequences(spark, jobs.read(spark, empty, "documents"), empty).count() == 0
