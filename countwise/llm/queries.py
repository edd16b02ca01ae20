"""The operators applied to whole tables: one function per query, ``(spark, root) -> DataFrame``.

``root`` holds the tables as ``<root>/<table>.parquet``: ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import (
    language_model,
    mixing,
    neighbors,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    whitening,
)
from countwise.llm.tables import stored
from countwise.llm.tokens import tokenizer_file
from countwise.llm.vectors import usable_vectors
from countwise.session import work_path
from countwise.tables import load_table

SEQUENCE_TOKENS = 2048
# How often the smallest source is read while the largest is read once.
MAX_REPEATS = 1.5
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    pieces = token_pieces(load_table(spark, root, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.assign_slots(digests, SEQUENCE_TOKENS)


def token_pieces(docs: DataFrame, by_byte: bool = False) -> DataFrame:
    """``docs`` as written token pieces, with id 0 after each document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return stored(packing.token_pieces(docs, tokenizer, SEQUENCE_TOKENS, end_id=0, by_byte=by_byte), "pieces")


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mixture in which no source repeats more than MAX_REPEATS times."""
    docs = load_table(spark, root, "documents")
    mixed = mixing.mix_sources(docs, max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "mix_epoch", "mix_position")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(load_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _count(kind: str) -> Column:
    return F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth vector."""
    return neighbors.nearest_vectors(load_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    return quality.quality_rules(load_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labels is held out from training."""
    docs = load_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = load_table(spark, root, "labels").where(~held_out)
    model = toxicity.train(*toxicity.training_windows(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict for each page's URL."""
    return url_filter.judge_urls(load_table(spark, root, "pages"), URL_RULES)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum from them."""
    path = work_path(spark, "token-files")
    docs = load_table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.tokens_crc32("tokens").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the first eight whitened principal components."""
    whitened = whitening.whiten(load_table(spark, root, "embeddings"), components=8)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code of four bytes, with its error and that of its label."""
    vectors = usable_vectors(load_table(spark, root, "embeddings")).select("vec_id", "label", "embedding")
    vectors = stored(vectors, "code-vectors")
    books = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability; a seventh of the documents is held out from training."""
    docs = load_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), ~held_out)
