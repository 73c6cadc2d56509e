"""From raw documents to token ids in four stages.

Toxic documents go, one document of each group of similar ones stays, sources
are mixed to their target weights, and the mix is encoded.  Each stage's result
is written to shared storage and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalscope.llm.byte_bpe import encode_documents
from goalscope.llm.jaccard import keep_first_of_group
from goalscope.llm.mixing import mixed_documents
from goalscope.llm.tables import DOCUMENT_COLUMNS, read_table, tokenizer_file
from goalscope.llm.toxicity import remove_toxic
from goalscope.session import shared_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_toxic(docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first_of_group(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [("toxicity", drop_toxic), ("similar documents", drop_similar), ("source mix", mix), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
