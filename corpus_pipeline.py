"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet in the shared checkpoint folder and read again, so a later stage never
repeats an earlier one, also when executors are lost.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.credentials import redact_secrets
from encore.llm.decontaminate import find_leaks
from encore.llm.jaccard import drop_near_duplicates
from encore.llm.language import UNKNOWN, language, learn_languages
from encore.llm.packing import pack_documents
from encore.session import checkpoint_root

#: The likeliest language of a text has this probability at least, or the text is noise. Held-out
#: texts all scored higher; of random letters only the oddest score lower, so most noise is left to other filters.
LEAST_SCORE = 0.4


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are in no language that the labels name."""
    found = language(learn_languages(docs), F.col("text"))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= LEAST_SCORE))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(find_leaks(benchmark, F.col("text"))) == 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
