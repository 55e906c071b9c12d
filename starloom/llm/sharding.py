"""Uniform shuffle of documents into shards of exact sizes.

How many rows of each input partition go to each shard is drawn first, as a
matrix with hypergeometric entries: the counts that a uniform shuffle of all
rows would give. Each partition permutes its own rows and deals them out by
those counts, and each shard permutes what it receives. The result is a uniform
shuffle in which shard sizes differ by one row at most.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.session import read_table

SHARDS = 40
#: Rows of a shard that are put in order by one task.
BLOCK_ROWS = 100_000
#: Bytes a document takes besides its text.
HEADER_BYTES = 16


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without return from ``good`` and ``bad`` ones, are good.

    Inverts the distribution outwards from its mode, which takes about as many
    steps as its standard deviation, for counts of any size.
    """
    least, most = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), least), most)
    up = down = mode
    above = below = math.exp(_log_choose(good, up) + _log_choose(bad, draws - up) - _log_choose(good + bad, draws))
    rest = rng.random() - above
    while rest > 0 and (up < most or down > least):
        if up < most:
            above *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            rest -= above
            if rest <= 0:
                return up
        if down > least:
            below *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            rest -= below
            if rest <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; the columns add up to equal sizes, one apart at most."""
    rng, total = random.Random(seed), sum(rows)
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for to_deal in rows:
        places, counts = sum(free), []
        for shard, room in enumerate(free):
            n = draw_hypergeometric(rng, room, places - room, to_deal)
            places, to_deal, free[shard] = places - room, to_deal - n, room - n
            counts.append(n)
        matrix.append(counts)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``place`` of ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Every row takes part, repeated rows and rows of nulls too, and no value
    decides where a row goes. An empty table stays empty. A column called
    ``place`` is replaced.
    """
    row = "row of the shuffle"
    spark = docs.sparkSession
    docs = stored(docs.drop("place").withColumn(row, F.monotonically_increasing_id()), "rows-to-shard")
    rows = docs.select(F.col(row).alias("row"), F.shiftright(row, 33).alias("partition"))
    sizes = sorted(rows.groupBy("partition").count().collect())  # a row for each input partition
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    bounds = []
    for (partition, _), counts in zip(sizes, matrix, strict=True):
        bounds.append([partition, *(sum(counts[:shard + 1]) for shard in range(shards))])
    dealt = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(bounds)), "array<array<bigint>>")).alias("b"))
    dealt = dealt.select(F.col("b")[0].alias("partition"), F.slice("b", 2, shards).alias("bounds"))

    blocks = sum(n for _, n in sizes) // shards // BLOCK_ROWS + 1
    position = F.row_number().over(Window.partitionBy("partition").orderBy(F.xxhash64(F.lit(seed), "row"))) - 1
    sent = stored(
        rows.withColumn("position", position).join(dealt, "partition")
        .select("row", F.size(F.filter("bounds", lambda b: b <= F.col("position"))).alias("shard"), F.xxhash64(F.lit(~seed), "row").alias("order"))
        .withColumn("block", F.pmod("order", F.lit(blocks))), "sent-rows")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
    starts = sent.groupBy("shard", "block").count().select("shard", "block", before.alias("before"))
    slot = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order")) - 1
    places = (sent.withColumn("within", slot).join(starts, ["shard", "block"])
              .select("row", F.struct("shard", (F.col("before") + F.col("within")).alias("slot")).alias("place")))
    return docs.join(places.withColumnRenamed("row", row), row).drop(row)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + HEADER_BYTES).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("place.shard").cast("int").alias("shard"), F.col("place.slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
