"""Named jobs over a data folder, each one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, divergence, languages, minhash, neighbours, packing, simhash, token_files, toxicity, warc
from tickloom.llm.tokens import tokenizer_path
from tickloom.session import run_dir
from tickloom.sources.tables import read_table

TOXIC_SCORE = 0.7


def _fold(count: int) -> Column:
    """The part of `count` that a document falls into by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and describe what reading them back gives."""
    path = run_dir(spark, "warc")
    warc.write(read_table(spark, data_dir, "pages"), path)
    return warc.page_digests(warc.read(spark, path))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def toxicity_lexicon(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Lexicon:
    """Learn a lexicon from the labelled documents outside the held-out third."""
    return toxicity.fit(docs.where(_fold(3) != 1), read_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(F.col("text"), toxicity_lexicon(spark, data_dir, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed block files and describe what reading them back gives."""
    path = run_dir(spark, "tokens")
    token_files.write(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.checksums(token_files.read(spark, path))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a word-level byte-pair vocabulary."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def language_model(docs: DataFrame) -> languages.LanguageModel:
    """Learn from the documents outside the held-out quarter."""
    return languages.fit(docs.where(_fold(4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), languages.language(F.col("text"), language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of which four fifths of the four-word shingles agree."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from those of its language and of the language's other sources."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
