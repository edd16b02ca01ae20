"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. ``run`` writes
what a stage returns to the shared folder and hands the written table to the
next, so a failure costs one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import mixing, packing, personal_data, quality, simhash
from countwise.llm.queries import MAX_REPEATS, SEQUENCE_TOKENS, token_pieces
from countwise.llm.tables import stored
from countwise.tables import load_table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(quality.passes_rules("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and credentials by their kind; ``n_chars`` follows the text."""
    masked = personal_data.masked_text("text", personal_data.train_tagger())
    columns = docs.columns
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources until every source has its target weight."""
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as sequences of at most 2048 token ids, with the pieces in each."""
    placed = packing.assign_slots(token_pieces(docs, by_byte=True), SEQUENCE_TOKENS)
    return packing.sequences(placed, by_byte=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the ``documents`` table under ``root``."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
