"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then those of bad quality. One document of each group of near
copies stays, passages that an earlier document holds are cut out, and what is left is packed.
Each stage's result is written, so a lost executor or a stopped run repeats one stage at most.

Null and empty texts are scored like any other, have no copies or passages, and are packed as their end
mark alone. An empty table gives an empty result. All but the last stage return the columns
that they were given, whatever their names; ``doc_id`` must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import jobs, near_duplicates, packing, quality, repeated_passages, toxicity
from padron.session import scratch_path

#: Similarity in hundredths from which documents are near copies.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic stays below the limit."""
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, name="_toxicity").where(
        F.col("_toxicity") < jobs.TOXIC_FROM).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of good quality reaches the limit."""
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, name="_quality").where(
        F.col("_quality") >= jobs.GOOD_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=NEAR_COPY_PERCENT)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds.

    Texts that lose nothing stay as they are.
    """
    cut = repeated_passages.remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_text")
    text = F.coalesce("kept_text", "text")
    return docs.join(cut, "doc_id", "left").withColumns(
        {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary(jobs.BYTE_VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
