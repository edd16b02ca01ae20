"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (shares as they are), then normalised. The exponent
is found by bisection, so that the mixture just meets a target entropy or a
limit on how often a source may repeat. The weights are then realised as
passes over each source in an order permuted by blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.tables import stored

# Documents of a source are dealt into this many blocks, which each pass over
# the source takes in another order. A power of two: see ``_position``.
BLOCKS = 4096

# One job evaluates this many exponents and so bisects the interval five times.
_PROBES = 31
_ROUNDS = 4


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_tokens(docs: DataFrame, tokens: Column) -> DataFrame:
    """``source, tokens, share`` per source; a null source is one of its own."""
    totals = stored(
        docs.groupBy("source").agg(F.sum(tokens).cast("double").alias("tokens")), "source-tokens"
    )
    return totals.withColumn(
        "share", F.col("tokens") / totals.agg(F.sum("tokens").alias("total")).scalar()
    )


def find_exponent(
    sources: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None
) -> float:
    """The largest exponent of at least ``target_entropy`` nats, or the smallest within ``max_repeats``.

    ``max_repeats`` bounds how often the smallest source is read while the
    largest is read once. An entropy beyond that of equal weights gives 0, one
    below that of the plain shares gives 1.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats is at least 1")
    low, high = 0.0, 1.0
    share = F.col("share")
    used = sources.where(share > 0)
    for _ in range(_ROUNDS):
        step = (high - low) / (_PROBES + 1)
        probes = [low + step * (i + 1) for i in range(_PROBES)]
        if target_entropy is not None:
            sums = [
                F.struct(
                    F.sum(F.pow(share, F.lit(a))).alias("z"),
                    F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias("l"),
                )
                for a in probes
            ]
            found = used.agg(F.array(*sums).alias("sums")).first().sums
            # Entropy falls as the exponent grows.
            enough = [
                s.z is not None and math.log(s.z) - a * s.l / s.z >= target_entropy
                for a, s in zip(probes, found)
            ]
            met = sum(enough)
            low, high = low + step * met, low + step * (met + 1)
        else:
            ends = used.agg(F.min(share).alias("least"), F.max(share).alias("most")).first()
            spread = ends.most / ends.least if ends.least else 1.0
            # The smallest source repeats less as the exponent grows.
            beyond = sum(spread ** (1 - a) > max_repeats for a in probes)
            low, high = low + step * beyond, low + step * (beyond + 1)
    exponent = low if target_entropy is not None else high
    if exponent < 1e-5:
        return 0.0
    return 1.0 if exponent > 1 - 1e-5 else exponent


def source_weights(sources: DataFrame, exponent: float, budget: float | None = None) -> DataFrame:
    """Add ``weight`` and ``passes``, how often a source is read, to ``sources``.

    ``budget`` is the number of tokens in the mixture. Without it, the mixture
    is the smallest that reads every source at least once.
    """
    raised = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0)
    total = sources.agg(F.sum(raised).alias("total")).scalar()
    weighted = sources.withColumn("weight", F.coalesce(raised / total, F.lit(0.0)))
    if budget is None:
        read = weighted.agg(F.max(F.col("tokens") / F.nullif("weight", F.lit(0.0))).alias("all")).scalar()
    else:
        read = F.lit(float(budget))
    # Sources without a token are read once: they take nothing of the budget.
    passes = F.when(F.col("tokens") > 0, read * F.col("weight") / F.col("tokens")).otherwise(1.0)
    return weighted.withColumn("passes", F.round(passes, 9))


def _position(block: Column, epoch: Column, seed: int) -> Column:
    """Place of a block in one pass: an odd multiplier permutes 0 to BLOCKS - 1."""
    odd = F.pmod(F.xxhash64(F.lit(seed), epoch), F.lit(BLOCKS // 2)) * 2 + 1
    shift = F.pmod(F.xxhash64(epoch, F.lit(seed)), F.lit(BLOCKS))
    return F.pmod(block * odd + shift, F.lit(BLOCKS))


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``tokens`` is what a
    document counts for (words by default). Every whole pass takes all
    documents of a source. The last, partial pass takes blocks in permuted
    order, and of its last block documents in permuted order, up to the quota;
    the document that crosses it is still taken.

    Returns the columns of ``docs``, then ``mix_epoch`` (the pass, from 0) and
    ``mix_position`` (order within a pass), which replace earlier columns of
    these names. Rows equal in ``doc_id`` and text
    count as documents of their own but are taken together in a partial pass.
    Empty texts come with whole passes. An empty table gives an empty result.
    """
    spark_tokens = word_count() if tokens is None else tokens
    narrow = stored(
        docs.select(
            "source",
            spark_tokens.cast("double").alias("tokens"),
            F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")).alias("key"),
        ),
        "mix-documents",
    )
    sources = source_tokens(narrow, F.col("tokens"))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    weights = stored(source_weights(sources, exponent, budget), "mix-weights")
    cuts = _last_pass_cuts(narrow, weights, seed)

    # Columns travel as one, so their names can't clash with others.
    kept = [c for c in docs.columns if c not in ("mix_epoch", "mix_position")]
    mixed = docs.select(
        F.struct(*kept).alias("row"),
        F.col("source").alias("of_source"),
        F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")).alias("key"),
    ).join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")))
    epochs = F.sequence(F.lit(0), F.ceil("cut_passes").cast("int") - 1)
    position = _position(_block(F.col("key")), F.col("mix_epoch"), seed)
    whole = F.col("mix_epoch") < F.floor("cut_passes")
    partial = (F.col("mix_position") < F.col("cut_position")) | (
        (F.col("mix_position") == F.col("cut_position")) & (F.col("key") <= F.col("cut_key"))
    )
    return (
        mixed.where(F.col("cut_passes") > 0)
        .withColumn("mix_epoch", F.explode(epochs))
        .withColumn("mix_position", position)
        .where(whole | F.coalesce(partial, F.lit(False)))
        .select("row.*", "mix_epoch", "mix_position")
    )


def _block(key: Column) -> Column:
    return F.pmod(F.shiftright(key, 20), F.lit(BLOCKS))


def _last_pass_cuts(narrow: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Where each source's partial pass ends: a block's position and a key within it.

    Tokens are summed by block first, so only one block of a source is ever
    sorted by document.
    """
    last = F.floor(F.col("passes")).cast("int")
    quota = weights.select(
        F.col("source").alias("cut_source"),
        F.col("passes").alias("cut_passes"),
        last.alias("epoch"),
        ((F.col("passes") - last) * F.col("tokens")).alias("quota"),
    )
    blocks = stored(
        narrow.groupBy("source", _block(F.col("key")).alias("block")).agg(
            F.sum("tokens").alias("tokens")
        ),
        "mix-blocks",
    )
    placed = blocks.join(quota, blocks["source"].eqNullSafe(quota["cut_source"])).withColumn(
        "position", _position(F.col("block"), F.col("epoch"), seed)
    )
    so_far = Window.partitionBy("source").orderBy("position")
    crossing = (
        placed.withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens"))
        .where((F.col("before") < F.col("quota")) & (F.col("before") + F.col("tokens") >= F.col("quota")))
        .groupBy("source")
        .agg(F.min_by(F.struct("block", "position", "before", "quota"), "position").alias("cut"))
        .select(F.col("source").alias("in_source"), "cut.*")
    )
    inside = Window.partitionBy("in_source").orderBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ends = (
        narrow.join(
            crossing,
            narrow["source"].eqNullSafe(crossing["in_source"])
            & (_block(narrow["key"]) == crossing["block"]),
        )
        .withColumn("reached", F.col("before") + F.sum("tokens").over(inside))
        .where(F.col("reached") >= F.col("quota"))
        .groupBy("in_source", "position")
        .agg(F.min("key").alias("cut_key"))
    )
    return stored(
        quota.join(ends, quota["cut_source"].eqNullSafe(ends["in_source"]), "left").select(
            "cut_source", "cut_passes", F.col("position").alias("cut_position"), "cut_key"
        ),
        "mix-cuts",
    )
