"""From raw documents to training sequences: drop toxic texts, texts in no language and near copies, then pack.

Each stage takes the documents that the one before kept; its result is written
as Parquet and read again.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import languages, packing, queries, simhash, toxicity
from tickloom.llm.tokens import tokenizer_path
from tickloom.session import run_dir
from tickloom.sources.tables import read_table

#: Languages that the corpus is to hold.
LANGUAGES = ("de", "en", "es", "fr")


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, made longer until no column has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.7; null texts count as texts without words."""
    lexicon = queries.toxicity_lexicon(spark, data_dir, docs)
    return docs.where(toxicity.score(F.col("text"), lexicon) < queries.TOXIC_SCORE)


def drop_unwanted_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of `LANGUAGES`, or in any language where no label teaches which; null texts and texts without a letter go."""
    found = languages.language(F.col("text"), queries.language_model(docs))
    return docs.where(found["lang_pred"].isin(*LANGUAGES) | ((found["lang_pred"] == languages.UNKNOWN) & found["has_letter"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, null after all others.

    Rows with the same id, or none, are documents of their own; of equal ids in a group, one row stays.
    """
    path = run_dir(spark, "numbered")  # written, as numbers could differ when rows are read again
    row = unused_name(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(numbered.select(row, "doc_id"), row)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return numbered.join(first.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unwanted_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    path = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
