"""Near duplicates, repeated lines, licences, mixing and sharding against plain computations."""

from __future__ import annotations

import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import licenses, line_dedup, mixing, sharding, simhash
from tidewater.llm.links import connected, join_labels
from tidewater.session import work_root


def plain_fingerprint(text: str | None, n: int) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ")
             .replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i: i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes: list[int], bits: int) -> list[int]:
    labels = np.arange(len(codes))
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= bits]
    return join_labels(labels, *(np.array(x, dtype=int) for x in zip(*pairs))).tolist() if pairs else labels.tolist()


def test_simhash_groups_match_brute_force(odd_docs, odd_rows):
    found = simhash.near_duplicates(odd_docs, 3, 2).collect()
    codes = {row[0]: plain_fingerprint(row[1], 3) for row in odd_rows}
    ids = sorted(codes)
    group = {i: ids[k] for i, k in zip(ids, components([codes[i] for i in ids], 2))}
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (row[0], f"{codes[row[0]]:016x}", group[row[0]]) for row in odd_rows)


@pytest.mark.parametrize("bits", [0, 1, 2, 4])
def test_index_finds_every_link(spark, bits):
    random = np.random.default_rng(bits)
    codes = set(random.integers(0, 1 << 63, 40).tolist())
    for code in list(codes):  # chains and stars of codes that differ in few bits, the sign bit included
        for _ in range(12):
            code ^= 1 << int(random.integers(0, 64))
            code ^= 1 << int(random.integers(0, 64))
            codes.add(code)
    codes = sorted(codes)
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    links = simhash.near_links(spark.createDataFrame([(signed[c],) for c in codes], "code long"), bits)
    roots = {r.node: r.root for r in connected(links).collect()}
    want = components(codes, bits)
    got = [roots.get(signed[c], signed[c]) for c in codes]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_connected_joins_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {1000 + i: 1000 for i in range(1, 200)}


def one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return len(a) - len(b) <= 1 and a[k + 1:] == (b[k + 1:] if len(a) == len(b) else b[k:])


def test_repeated_lines_match_brute_force(spark):
    base = "the first words of this made up line are kept for a test".split()
    variants = [base, base[:4] + ["other"] + base[5:], base[1:], base[:-1], base + ["end"], base[:2] + base[4:], base[::-1],
                base[:6] + ["new"] + base[6:], ["short", "line"], ["short", "lines"]]
    docs = [(k, "\n".join([" ".join(v), "", "  " + " ".join(variants[(k * 3) % 10]) + " "])) for k, v in enumerate(variants * 2)]
    lines = [((d, i), line.strip(" ")) for d, text in docs for i, line in enumerate(text.split("\n")) if line.strip(" ")]
    want, first = {}, {}
    for at, line in lines:
        first.setdefault(line, at)
    for at, line in lines:
        near = [first[x] for x in first if x != line and first[x] < first[line] and min(len(x.split()), len(line.split())) >= 8
                and one_edit(x.split(), line.split())]
        if near:
            want[at] = (*min(near), 1)
        elif first[line] != at:
            want[at] = (*first[line], 0)
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.edits) for r in found} == want


def test_documents_lose_repeated_lines_only(odd_docs, odd_rows, no_docs):
    kept = line_dedup.without_repeated_lines(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    seen = set()
    for row in sorted(set(odd_rows), key=lambda r: r[0]):
        lines = (row[1] or "").split("\n")
        fresh = [x for x in lines if not x.strip(" ") or x.strip(" ") not in seen]
        seen |= {x.strip(" ") for x in lines}
        if row[1] is None or fresh == lines:
            assert texts[row[0]] == row[1]
        elif any(x.strip(" ") for x in fresh):
            assert texts[row[0]] == "\n".join(fresh)
        else:
            assert row[0] not in texts
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_that_share_an_id_keep_their_own_lines(spark, doc_id):
    near = "these are nine made up words for one line"
    rows = [(-1 if doc_id else None, "seen before"), (doc_id, f"a\nb\nseen before\n{near} here"), (doc_id, "c\nd\nnew text"),
            (doc_id, f"{near} there"), (doc_id, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in line_dedup.without_repeated_lines(docs).collect()]
    lines = Counter(line for text in kept for line in text.split("\n"))
    assert {"c\nd\nnew text", "e"} <= set(kept)
    assert lines["seen before"] == lines["a"] == lines["b"] == 1 and lines[f"{near} here"] + lines[f"{near} there"] == 1


def test_licenses_are_found_whatever_their_typography(spark):
    mit = next(t for t in [licenses.resources.files("tidewater.llm").joinpath("license_texts/MIT.txt").read_text()])
    docs = [(1, mit.upper().replace("<YEAR>", "1999")), (2, "made up prose\n  released under the m.i.t. licence\nRELEASED under the MIT Licence!"),
            (3, None), (4, ""), (5, "Copyright (c) 2020 Nobody\nAll rights reserved."), (6, mit + " But no."),
            (7, "Licensed under CC BY-NC 4.0."), (8, "House rules:\nbe kind")]
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string"), {"House": ["house rules be kind"]}).collect()
    rows = {(r.doc_id, r.line_no, r.license) for r in found}
    assert rows == {(1, None, "MIT"), (1, 0, "MIT"), (2, 2, "MIT"), (6, 0, "MIT"), (7, 0, "CC-BY-NC-4.0"), (8, None, "House")}


def test_long_licenses_are_known_by_their_full_texts(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    texts = licenses.resources.files("tidewater.llm").joinpath("license_texts")
    docs = spark.createDataFrame([(n, texts.joinpath(f"{n}.txt").read_text()) for n in names], "doc_id string, text string")
    assert {(r.doc_id, r.license) for r in licenses.scan(docs).where("line_no is null").collect()} == {(n, n) for n in names}


def test_full_license_texts_are_found_in_any_wrapping_and_without_title(spark):
    docs, want = [], set()
    for path in licenses.resources.files("tidewater.llm").joinpath("license_texts").iterdir():
        parts = path.read_text().strip().split("\n\n")
        for width in (50, 72, 79):
            wrapped = [p if "copyright (c)" in p.lower() else textwrap.fill(p, width, break_on_hyphens=False) for p in parts]
            for text in ("\n\n".join(wrapped), "\n\n".join(wrapped[1:])):
                want.add((len(docs), path.name.removesuffix(".txt")))
                docs.append((len(docs), text.replace("<year> <copyright holders>", "2020 Nobody")))
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string")).where("line_no is null").collect()
    assert {(r.doc_id, r.license) for r in found} == want
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "ISC"} <= {n for _, n in want}


def test_mix_meets_targets(spark, odd_docs, odd_rows, no_docs):
    docs = [(i, f"s{i % 5}" if i % 11 else None, "w " * (i % 40)) for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.size == r.doc_id % 40 and (r.taken % r.size == 0 and r.taken <= 3 * r.size if r.size else r.taken == 0)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(target[s] <= 3 * sizes[s] and abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert target["s0"] == pytest.approx(5 * target["s2"]) and target[None] == 3 * sizes[None] or target[None] <= 3 * sizes[None]
    assert sorted(map(tuple, mixing.mix(odd_docs).collect()), key=str) == sorted(map(tuple, mixing.mix(odd_docs).collect()), key=str)
    assert mixing.mix(odd_docs).count() == len(odd_rows) and mixing.mix(no_docs).count() == 0


def test_shards_are_equal_and_slots_gapless(spark, odd_docs, odd_rows, no_docs):
    assert sharding.shard_documents(odd_docs, 4).count() == len(odd_rows)
    assert sharding.shard_documents(no_docs, 4).count() == 0
    docs = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(3000)], "doc_id long, text string")
    slots, homes = defaultdict(list), {}
    for r in sharding.shard_documents(docs, 7).collect():
        slots[r.shard].append(r.slot)
        homes[r.doc_id] = r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [428, 428, 428, 429, 429, 429, 429]
    more = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8).collect()}
    assert sum(homes[i] != more[i] for i in homes) < 0.5 * len(homes)


def test_written_shards_hold_every_row_once(spark, odd_docs):
    folder = f"{work_root(spark, 'written-shards')}/shards"
    docs = odd_docs.unionAll(odd_docs).unionAll(odd_docs.withColumn("doc_id", F.lit(None).cast("long")))
    places = sharding.write_shards(docs, folder, shards=4)
    written = spark.read.schema(f"{docs._jdf.schema().toDDL()}, shard int").parquet(folder)
    assert Counter(map(tuple, written.drop("shard").collect())) == Counter(map(tuple, docs.collect()))
    counts = [{r.shard: r["count"] for r in table.groupBy("shard").count().collect()} for table in (places, written)]
    assert counts[0] == counts[1] and max(counts[0].values()) - min(counts[0].values()) <= 1
