"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring. A row belongs to the next point
clockwise of its own place; if that point's shard is full, it goes on clockwise
to the next shard with room. The shards' rooms add up to the number of rows and
differ by one at most, so the shards come out equal, while most rows stay with
the shard that the ring alone would give them.

Only counts per ring cell are walked on the driver (at most ``CELLS`` numbers,
whatever the number of rows); rows are ranked and placed by Spark SQL functions.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS


def _ring(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every shard's points, clockwise."""
    place = lambda shard, i: int.from_bytes(blake2b(f"{shard}/{i}".encode(), digest_size=8).digest()) % CELLS
    return sorted((place(shard, i), shard) for shard in range(shards) for i in range(points))


def _walk(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, last rank, shard, slot of the first): where the rows of each cell go."""
    ring, total = _ring(shards, points), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces, at = [0] * shards, [], 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        rank, ahead = 1, at
        while rank <= counts[cell]:
            shard = ring[ahead % len(ring)][1]
            take = min(counts[cell] - rank + 1, room[shard] - used[shard])
            if take:
                pieces.append((cell, rank, rank + take - 1, shard, used[shard]))
                used[shard] += take
                rank += take
            ahead += 1
    return pieces


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", points: int = 256) -> DataFrame:
    """For each row its ``key``, size, text_crc32, law, shard, slot and grown_shard.

    Shards hold equally many rows, or one more (law ``rows``). ``size`` is the
    UTF-8 length of the text plus one, ``text_crc32`` its checksum (null for a
    null text), ``slot`` numbers the rows of a shard from 0 without gaps.
    ``grown_shard`` is null: under this law a further shard takes rows from all
    others. A row's place on the ring comes from its key and checksum, so a key
    repeated with many texts spreads out; repeated rows are placed one by one.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.col(text), "UTF-8")).alias("text_crc32"),
    ).withColumn("place", F.xxhash64("key", "text_crc32"))
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    pieces = docs.sparkSession.createDataFrame(
        _walk(counts, shards, points), "cell int, first long, last long, shard int, start long"
    )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy("place", "key", "text_crc32", "size"))
    )
    inside = [ranked["cell"] == pieces["cell"], ranked["rank"].between(pieces["first"], pieces["last"])]
    return ranked.join(F.broadcast(pieces), inside).select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("start") + F.col("rank") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
