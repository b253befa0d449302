"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left. All but the last
return the columns they were given; the last returns where every piece of text
lies in the sequences.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_copies, jobs, near_copies, surrogates, toxicity
from quarry.llm.tables import stored
from quarry.session import scratch_path
from quarry.sources.tables import load

# Near copies share runs of five words: shorter runs also link texts that only have common phrases in common.
NEAR_COPY_WORDS = 5
# The Python workers of all stages share an executor's memory, so packing keeps fewer words there than it does alone.
KNOWN_WORDS = 100_000
# Name of the column that an operator adds and a stage drops again, so that no column of the documents is touched.
ADDED = "__added"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    network = jobs.toxicity_network(docs, load(spark, tables_dir, "labels"))
    scored = toxicity.score(docs, network, toxicity=ADDED)
    return scored.where(F.col(ADDED) < jobs.TOXIC_SCORE).drop(ADDED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str, digests: str | None = None) -> DataFrame:
    """With the folder ``digests`` of an index, texts that earlier runs with other documents kept are copies too."""
    index = exact_copies.DigestIndex(spark, digests or scratch_path(spark, "digests"), expected=docs.count())
    return exact_copies.without_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_copies.without_near_copies(docs, words=NEAR_COPY_WORDS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return surrogates.replace_personal_data(docs, secrets.token_bytes(32), replaced=ADDED).drop(ADDED)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jobs.pack_documents(docs, known_words=KNOWN_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each reading what the one before wrote."""
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
