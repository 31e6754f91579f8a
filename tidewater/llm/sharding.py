"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard owns several virtual nodes on a ring of positions.  A document goes
to the next node clockwise from the position of its key; if that shard is full,
it goes on to the next one with room.  Shards have room for equal numbers of
documents, at most one apart, so the balance is exact, and most documents stay
where they are when the number of shards changes.

The key is the text, so equal texts go to one shard as long as it has room.  Only
the counts by ring position, whose number is fixed, are needed to see which
positions overflow and where to; documents are then placed by their number
within the position.
"""

from __future__ import annotations

import json
from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import numbered, small_table, stored

POSITIONS = 4096
NODES = 64


def ring(shards: int) -> list[tuple[int, int]]:
    """The virtual nodes in clockwise order: their positions and shards."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") % POSITIONS, shard)
                  for shard in range(shards) for node in range(NODES))


def placements(counts: dict[int, int], shards: int) -> list[dict[str, int]]:
    """Where the documents of each ring position go: runs of their numbers by shard.

    Every position first fills its own node's shard; what finds no room moves on
    clockwise, one node at a time for all positions.
    """
    nodes, total = ring(shards), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, runs = [0] * shards, []
    waiting = [(bisect_left(nodes, (position, -1)), position, 0) for position in sorted(counts)]
    while waiting:
        still = []
        for node, position, placed in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(room[shard] - filled[shard], counts[position] - placed)
            if taken:
                runs.append({"position": position, "first": placed, "past": placed + taken, "shard": shard,
                             "base": filled[shard]})
                filled[shard] += taken
            if placed + taken < counts[position]:
                still.append((node + 1, position, placed + taken))
        waiting = still
    return runs


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to a shard and a slot in it (numbered from 0 without gaps).

    Returns ``doc_id, size, text_crc32, shard, slot``: the text's UTF-8 bytes plus
    one and its checksum (null: as an empty text).  Rows that repeat a doc_id get
    slots of their own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = stored(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                               F.crc32(content.cast("binary")).alias("text_crc32"),
                               F.pmod(F.xxhash64(content), F.lit(POSITIONS)).cast("int").alias("position")), "ring")
    counts = {row["position"]: row["count"] for row in keyed.groupBy("position").count().collect()}
    runs = small_table(docs.sparkSession, json.dumps(placements(counts, shards)),
                       "position int, first long, past long, shard int, base long")
    # At most one row for each ring position and each shard that ran full.
    placed = numbered(keyed, ["position"], ["doc_id", "text_crc32"]).join(
        F.broadcast(runs.withColumnRenamed("position", "p")), F.expr("position = p and nth >= first and nth < past"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("nth") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents to ``folder`` with one subfolder for each shard; returns their places.

    Every row is written once, also if it shares its doc_id or has none.  A column
    ``shard`` of the documents gives way to the new one.
    """
    rows = stored(docs.drop("shard").withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    places = stored(shard_documents(rows, shards, "_row", text), "shards").withColumnRenamed("doc_id", "_row")
    (rows.join(places.select("_row", "shard"), "_row").drop("_row")
     .hint("rebalance", "shard").write.partitionBy("shard").parquet(folder))
    return rows.select("_row", F.col(doc_id).alias("doc_id")).join(places, "_row").drop("_row")
