"""Pack documents into training sequences of a fixed length, without cutting any that fit.

Only how many pieces there are of each length matters for a plan, so the plan is
made from that histogram, whose size does not depend on the data.  Patterns of
up to three lengths that fill a sequence exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together they
use up the histogram.  No more patterns than there are lengths are needed for that, so
the least used ones are dropped and the others fitted again until few are left, whose
counts survive being rounded down.  Pieces that are left over go best-fit into the
fullest sequence that still takes them.  Where those are mostly long, a plan that leaves
most pieces to this step can be shorter, and is used then.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.encoding import ID, encoder, tokenizer_json
from tidewater.llm.frames import numbered, stored

#: Texts encoded at once.
TEXTS = 64
ITERATIONS = 400
#: Parts of the fitted repeats that are tried.
USED = (1.0, 0.25)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit ids).  Of
    a cut document all pieces but the first are full.  Null texts are empty.
    """
    definition = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, end_id).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                rows, pieces, starts, lengths, data = [], [], [], [], []
                for row, ids in enumerate(encode(part.column(1).to_pylist())):
                    total = len(ids) // ID.itemsize
                    cuts = [0, *range(total % max_tokens or max_tokens, total, max_tokens), total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        data.append(ids[a * ID.itemsize: b * ID.itemsize])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of up to three of the lengths that add up to ``size`` (rows padded with 0)."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(np.flatnonzero(present), np.flatnonzero(present), indexing="ij")
    a, b = a[(a >= b) & (a + b <= size)], b[(a >= b) & (a + b <= size)]
    c = size - a - b
    fits = (c <= b) & present[c]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to the histogram (least squares).

    Multiplicative steps keep the repeats non-negative; each pattern has three
    entries, so no matrix is built.
    """
    size = len(histogram)
    weight = np.bincount(patterns.ravel(), minlength=size)
    repeats = np.min(np.where(patterns > 0, (histogram / np.maximum(weight, 1))[patterns], np.inf), axis=1)
    aim = np.where(patterns > 0, histogram[patterns], 0).sum(axis=1)
    for _ in range(ITERATIONS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), minlength=size)
        used[0] = 0
        repeats *= aim / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return repeats


def fitted_patterns(histogram: np.ndarray, used: float = 1.0) -> dict[tuple[int, ...], int]:
    """Sets of lengths that fill a sequence, with how often to repeat each: the part ``used`` of what fits best.

    No length is used more often than it occurs.
    """
    left = histogram.copy()
    patterns = exact_patterns(np.flatnonzero(left), len(left) - 1)
    fitted: dict[tuple[int, ...], int] = {}
    if not len(patterns):
        return fitted
    repeats = repeat_counts(patterns, left.astype(float))
    while len(patterns) > np.count_nonzero(left):
        most = np.argsort(-repeats, kind="stable")[:max(np.count_nonzero(left), len(patterns) // 2)]
        patterns = patterns[most]
        repeats = repeat_counts(patterns, left.astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in patterns[k] if n]
        times = min(int(used * repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            fitted[tuple(lengths)] = times
            np.subtract.at(left, lengths, times)
    return fitted


def packing_plan(histogram: np.ndarray) -> dict[tuple[int, ...], int]:
    """Sequences to build: sets of lengths with the number of times each is used.

    ``histogram[n]`` counts the pieces of length ``n``; the last entry is the
    sequence length.  Every piece is used exactly once.
    """
    return min((filled_plan(histogram, used) for used in USED), key=lambda plan: sum(plan.values()))


def filled_plan(histogram: np.ndarray, used: float) -> dict[tuple[int, ...], int]:
    """The plan that begins with the part ``used`` of the fitted patterns."""
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    if left[size]:
        plan[(size,)] = int(left[size])
        left[size] = 0
    for lengths, times in fitted_patterns(left, used).items():
        plan[lengths] += times
        np.subtract.at(left, list(lengths), times)
    # The rest goes best-fit, longest first; open sequences of equal content are handled together.
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = min((r for r, content in room.items() if r >= length and content), default=None)
            if space is None:
                fresh = -(-count // (size // length))
                content, times = (), fresh
                space = size
            else:
                content, times = room[space].popitem()
            each = min(space // length, -(-count // times))
            filled = min(times, count // each)
            if filled < times:
                room[space][content] = room[space].get(content, 0) + times - filled
                if space == size:
                    del room[space]
            key = content + (length,) * each
            room[space - each * length][key] = room[space - each * length].get(key, 0) + filled
            count -= filled * each
    for content in room.values():
        for lengths, times in content.items():
            plan[lengths] += times
    return dict(plan)


def pack(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Give every piece its place in a sequence of at most ``max_tokens`` tokens.

    ``pieces`` is a written table with ``doc_id, piece, length`` and any other
    columns; ``sequence_id`` and ``offset`` are added.  Sequences have no gaps.
    """
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # one row per length, at most max_tokens
        counts[length] = count
    ranges: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used, sequence = defaultdict(int), 0
    for lengths, times in packing_plan(counts).items():
        offset = 0
        for length in lengths:
            ranges[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = {length: np.array(rows).T for length, rows in ranges.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            sequence, offset = np.empty_like(nth), np.empty_like(nth)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                first, base, place = table[n]
                k = np.searchsorted(first, nth[at], side="right") - 1
                sequence[at], offset[at] = base[k] + nth[at] - first[k], place[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    order = numbered(pieces, ["length"], ["doc_id", "piece"]).select(*pieces.columns, "nth")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return order.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 2,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut and pack all documents; returns every piece with its checksum, its place and its ``ids``.

    The plan and the places move only narrow rows; the ids (see ``token_pieces``) join
    them at the end, and are not read where a query drops them.  Rows that repeat a
    doc_id are packed like any others.
    """
    pieces = token_pieces(docs, tokenizer_path, max_tokens, end_id, doc_id, text)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids",
                                  F.monotonically_increasing_id().alias("row")), "pieces")
    return pack(pieces.drop("ids"), max_tokens).join(pieces.select("row", "ids"), "row").drop("row")
