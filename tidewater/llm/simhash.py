"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Distinct fingerprints are then searched for pairs within
``max_bits`` differing bits with a hierarchical index in Gray order: codes are
sorted by Gray rank, codes that share a pattern of leading bits form one node,
and pairs of nodes are dropped as soon as the differences gathered on the way
down exceed the bound, which prunes whole groups of codes at once.

To spread the search over the cluster, the 64 bits are divided into
``max_bits + 2`` bands.  Two codes within the bound agree on at least two whole
bands, so each code is filed once under every pair of bands, and one index is
built over the codes of each file.  No link is lost, and what a file holds is
distinct codes, never copies of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import stored
from tidewater.llm.links import connected, join_labels

SEED = 42
#: Bits by which the index grows from one level to the next.
STEP = 8
#: Node pairs that are expanded at once.
BLOCK = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles (lower-case A-Z); zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())),
                         dtype="<u8", count=len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 18):
        bits = np.unpackbits(hashes[at: at + (1 << 18)].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # 255 rows of single-byte counters can be added as whole words without a carry.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, code`` (the fingerprint as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("code", T.LongType())]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def linked_labels(group: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Components of codes of equal ``group`` that differ in at most ``max_bits`` bits.

    ``group`` is sorted and ``codes`` are in Gray order within each group.
    Returns for each code the smallest position connected to it.
    """
    labels = np.arange(len(codes))
    new_group = np.concatenate(([True], group[1:] != group[:-1]))
    starts = [np.flatnonzero(new_group)]
    for bits in range(STEP, 65, STEP):
        prefix = codes >> np.uint64(64 - bits)
        starts.append(np.flatnonzero(new_group | np.concatenate(([True], prefix[1:] != prefix[:-1]))))
    first = [np.searchsorted(lower, upper) for upper, lower in zip(starts, starts[1:])]
    children = [np.diff(np.append(f, len(lower))) for f, lower in zip(first, starts[1:])]
    roots = np.arange(len(starts[0]))
    todo = [(0, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if level == len(first):
            labels = join_labels(labels, a, b)
            continue
        sizes = children[level][a] * children[level][b]
        if len(a) > 1 and sizes.sum() > BLOCK:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wide = children[level][b][pair]
        below_a, below_b = first[level][a][pair] + place // wide, first[level][b][pair] + place % wide
        differ = codes[starts[level + 1][below_a]] ^ codes[starts[level + 1][below_b]]
        near = (below_a <= below_b) & (np.bitwise_count(differ >> np.uint64(64 - STEP * (level + 1))) <= max_bits)
        todo.append((level + 1, below_a[near], below_b[near]))
    return labels


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``code`` values within ``max_bits`` bits.

    Within each index only a spanning star of every connected group is returned,
    so the links are at most as many as the codes filed.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    signed = [m1 | m2 if (m1 | m2) < 1 << 63 else (m1 | m2) - (1 << 64) for m1, m2 in combinations(masks, 2)]
    filed = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in signed]))
                         .alias("bands", "pattern"))

    def search(frame: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bands, pattern, code = (frame.column(c).to_numpy() for c in ("bands", "pattern", "code"))
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), pattern, bands))
        bands, pattern, code = bands[order], pattern[order], code[order]
        group = np.cumsum(np.concatenate(([0], (bands[1:] != bands[:-1]) | (pattern[1:] != pattern[:-1]))))
        labels = linked_labels(group, code, max_bits)
        linked = labels != np.arange(len(labels))
        return code[linked].view(np.int64), code[labels[linked]].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def found(table: pa.Table) -> pa.RecordBatch:
            a, b = search(table)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < BLOCK // 4:
                continue
            table = pa.Table.from_batches(held)
            bands, pattern = table.column("bands").to_numpy(), table.column("pattern").to_numpy()
            # The last file may go on in the next batch.
            last = int(np.flatnonzero((bands != bands[-1]) | (pattern != pattern[-1])).max(initial=-1)) + 1
            if last:
                yield found(table.slice(0, last))
            held, rows = table.slice(last).to_batches(), table.num_rows - last
        if rows:
            yield found(pa.Table.from_batches(held))

    return (filed.repartition("bands", "pattern").sortWithinPartitions("bands", "pattern")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id, fingerprint, component_id`` with one row per input row:
    the fingerprint as 16 hexadecimal digits and the smallest doc_id that links
    reach.  Null and empty texts have fingerprint zero and link like any other.
    Fewer words than a shingle form one shingle.  Rows that repeat a doc_id are
    kept; a row without doc_id still belongs to a group, which is named after
    the others (null if there are none).
    """
    coded = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    roots = connected(near_links(coded.select("code").distinct(), max_bits))
    grouped = coded.join(roots, coded["code"] == roots["node"], "left").select(
        "doc_id", "code", F.coalesce("root", "code").alias("root"))
    # A written table: the join then deals the documents anew, and Spark can split those of a large group among tasks.
    smallest = stored(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")), "document-groups")
    return grouped.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
