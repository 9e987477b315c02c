"""The text and vector jobs: operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import (
    bpe, language, language_model, lexical_search, near_duplicates, packing, quality, repeated_passages, toxicity,
    url_filter, vector_duplicates, vector_search,
)
from padron.llm.training import held_out, labelled_sample

#: Rows that a classifier learns from at most, and their longest text in characters.
SAMPLE = {"toxic": 8000, "quality": 3000, "lang": 2000}
LONGEST = 20_000
#: Scores from which a text counts as toxic, and as good.
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
#: Vocabulary files in the tokenizer folder.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Which web pages to take, by host and path.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of BPE tokens and digests of their ids and of the decoded string."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, vocabulary(WORD_VOCABULARY))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its likeliest language and the mean chance of it over all bytes."""
    docs = read(spark, data_dir, "documents")
    network = language.fit(labelled_sample(docs, docs, "doc_id", "text", "lang", SAMPLE["lang"], LONGEST))
    return language.predict_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links at a cosine of 0.93 or more within its label, and its component."""
    return vector_duplicates.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.LineField:
    return quality.fit(labelled_sample(docs, labels, "doc_id", "text", "quality", SAMPLE["quality"], LONGEST))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability of good quality from the labels of its lines."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, read(spark, data_dir, "labels")), name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return vector_search.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a tokenised document, its place in a training sequence of 2048 tokens."""
    docs = read(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, vocabulary(BYTE_VOCABULARY)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log-probability under a PPM model of nine tenths of the documents."""
    docs = read(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 10)
    scored = language_model.score_texts(docs, ~apart)
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left after removing passages that earlier documents hold."""
    docs = read(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    return toxicity.fit(labelled_sample(docs, labels, "doc_id", "text", "toxic", SAMPLE["toxic"], LONGEST))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability of being toxic from its terms and their pairs."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, data_dir, "labels")), name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group it is linked to by near-equal sets of five-word shingles."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the terms of each benchmark item."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, the host and path of its URL, the rule that fits and whether to take the page."""
    return url_filter.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")
