"""Mix documents of many sources, languages and topics to target shares of tokens.

Iterative proportional fitting: the tokens of every (source, language, topic)
cell are scaled to meet the target share of each source, then of each language,
then of each topic, and again until all three hold at once. A stated share of all
tokens is kept, and no cell can give more than it has: one that is too small for
its part stays whole, and the others make up for it. What a cell gives, relative
to what it has, is the probability with which its documents stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.session import read_table

#: A document's topic is the first whose pattern its text holds, else "general".
TOPICS = {
    "law": r"(?i)licen[cs]e|copyright|rights reserved",
    "people": r"[\w.]@\w",
    "listing": r" \| ",
}
#: Targets are the present shares to this power, which lifts small sources, languages and topics.
TEMPER = 0.9
#: The mix holds this share of all tokens.
KEPT_SHARE = 0.6
TOLERANCE = 1e-4
PASSES_PER_JOB = 4
MOST_JOBS = 25


def text_topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic of a text by the patterns of ``topics``, in their order."""
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()]
    return F.coalesce(*found, F.lit("general"))


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """``(dimension, share)``: present token shares raised to ``power``, scaled to a sum of 1."""
    present = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    total = present.agg(F.sum("part")).first()[0] or 1.0
    return present.select(dimension, (F.col("part") / total).alias("share"))


def reachable_targets(cells: DataFrame, dimension: str, shares: DataFrame) -> DataFrame:
    """``(dimension, share)`` with no share above the sum of ``most`` over the value's cells.

    What a value cannot give is shared out among the others, in proportion to their targets.
    """
    values = stored(cells.groupBy(dimension).agg(F.sum("most").alias("most")).join(shares, dimension), "targets")
    factor = 0.0
    while True:  # the factor only grows, and every turn but the last finds more values that stay whole
        whole = F.col("share") * factor >= F.col("most")
        given, open_shares = values.agg(F.sum(F.when(whole, F.col("most"))), F.sum(F.when(~whole, F.col("share")))).first()
        grown = (1 - (given or 0.0)) / open_shares if open_shares else 0.0
        if grown <= factor * (1 + 1e-12):
            return values.select(dimension, F.least("most", F.col("share") * factor).alias("share"))
        factor = grown


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], kept_share: float | None = None) -> DataFrame:
    """``cells`` with a column ``weight``: ``tokens`` scaled until every dimension has its target shares.

    ``targets`` maps each dimension to ``(value, share)``. A value without a
    target gets weight 0. With ``kept_share``, weights are shares of so large a
    part of the tokens that have targets, and a column ``most`` has the weight
    of the whole cell, which ``weight`` never exceeds; targets beyond that are
    lowered to it. Targets that contradict each other end after ``MOST_JOBS``
    jobs with the weights that the last dimension agrees with.
    """
    def with_shares(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
        for dimension, shares in targets.items():
            cells = cells.join(shares.select(dimension, F.col("share").alias(f"{dimension} share")), dimension, "left").fillna(0.0, [f"{dimension} share"])
        return cells

    most = F.lit(float("inf"))
    if kept_share is not None:
        wanted = F.least(F.lit(1.0), *(F.col(f"{dimension} share") for dimension in targets)) > 0
        limited = with_shares(cells, targets).select(*cells.columns, F.when(wanted, F.col("tokens")).otherwise(0).alias("usable"))
        usable = limited.agg(F.sum("usable")).first()[0] or 1
        cells = stored(limited.withColumn("most", F.col("usable") / (kept_share * usable)).drop("usable"), "limited-cells")
        targets = {dimension: reachable_targets(cells, dimension, shares) for dimension, shares in targets.items()}
        most = F.col("most")
    cells = with_shares(cells, targets)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.least(most, F.col("tokens") / total))
    off = F.lit(0.0)
    for dimension in targets:
        present = F.sum("weight").over(Window.partitionBy(dimension))
        off = F.greatest(off, F.when(present > 0, F.abs(F.col(f"{dimension} share") / present - 1)).otherwise(0.0))
    for _ in range(MOST_JOBS):
        for _ in range(PASSES_PER_JOB):
            for dimension in targets:
                present = F.sum("weight").over(Window.partitionBy(dimension))
                cells = cells.withColumn("weight", F.when(present > 0, F.least(most, F.col("weight") * F.col(f"{dimension} share") / present)).otherwise(0.0))
        cells = stored(cells, "raked-cells")
        if (cells.select(off.alias("off")).agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
    return cells


def sampling_rates(docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column, targets: Mapping[str, DataFrame] | None = None,
                   kept_share: float = KEPT_SHARE) -> DataFrame:
    """``(*dimensions, probability)`` for every cell of ``docs``."""
    cells = stored(docs.select(*(c.alias(name) for name, c in dimensions.items()), tokens.alias("tokens"))
                   .groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = rake(cells, targets or {name: tempered_targets(cells, name) for name in dimensions}, kept_share)
    given = F.when(F.col("most") > 0, F.col("weight") / F.col("most")).otherwise(F.when(F.col("tokens") > 0, 0.0).otherwise(1.0))
    return raked.select(*dimensions, given.alias("probability"))


def sample_to_mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, seed: int = 23) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``kept``.

    ``docs`` has the columns ``doc_id``, ``text``, ``source`` and ``lang``.
    Without ``targets``, present shares are tempered. ``KEPT_SHARE`` of the
    tokens stay; a source, language or topic with too few for its target stays
    whole. Tokens are words between white space. Whether a document stays depends only on its id, its cell's
    probability and ``seed``, so repeated rows stay or go together.

    Odd input: a null source or language is the value ``unknown``; a null or
    empty text has no tokens; a cell without tokens cannot change the mix and
    stays whole. A column called ``mix`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = {"source": F.coalesce(F.col("source").cast("string"), F.lit("unknown")),
                  "lang": F.coalesce(F.col("lang").cast("string"), F.lit("unknown")), "topic": text_topic(text)}
    tokens = F.regexp_count(text, F.lit(r"\S+")).cast("bigint")
    rates = stored(sampling_rates(docs, dimensions, tokens, targets), "sampling-rates")
    rates = rates.select(F.struct(*dimensions).alias("cell of the mix"), "probability")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    cell = F.struct(*(c.alias(name) for name, c in dimensions.items()))
    columns = [c for c in docs.columns if c != "mix"]
    return (docs.withColumn("cell of the mix", cell).join(rates, "cell of the mix")
            .select(*(F.col(f"`{c}`") for c in columns), F.struct(
                "cell of the mix.*", tokens.alias("tokens"), "probability", (chance < F.col("probability")).alias("kept")).alias("mix")))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell, tokens, probability and fate of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    return sample_to_mix(docs).select("doc_id", "mix.*")


def keep_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents sampled to the target mix, columns unchanged."""
    return sample_to_mix(docs).where("mix.kept").drop("mix")
