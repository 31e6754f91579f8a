"""Lines that repeat an earlier line, exactly or with one word changed.

Near copies are found through deletion neighbourhoods.  Two lines are one edit
apart (a word replaced, added or left out) exactly if deleting one word from one
or both gives the same line.  Every variant of a line becomes a hashed key;
lines meet at equal keys and are compared word by word, and the earliest line of
a neighbourhood stays.

Two such lines also share their first or their last half, whichever the edit is
not in.  So only lines that share a half with another line are looked at further.
Each of these is then divided into ``PARTS`` parts, and it gets variants only for
the words of a part outside which it equals another line.  That loses no pair and
saves the variants of lines that are like no other.

A line's hash is the exclusive or of its words' hashes with their places, so the
variants of a line of any length come from running totals over its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

#: Words from which on one changed word leaves a line the same in substance.
MIN_WORDS = 8
#: Parts of a line that are searched for the edit one by one.
PARTS = 8


def text_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, version, line_no, line`` of all lines that are not blank, without outer spaces.

    ``version`` is a hash of the text, which tells apart documents that share a doc_id or have none.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.trim("line")).where("line <> ''")


def half_keys(line: Column, words: Column) -> Column:
    """Keys of a line's halves, for partners with as many words, one more and one less.

    Halves are rounded down to an odd number of words, so that most lines have the
    same halves for partners of either length.
    """
    keys = []
    for longer in (words, words + 1):
        half = F.floor((longer - 1) / 2).cast("int")
        odd = F.greatest(half - 1 + half % 2, F.lit(0))
        keys += [F.xxhash64(F.lit("first"), odd, F.call_function("substring_index", line, F.lit(" "), odd)),
                 F.xxhash64(F.lit("last"), odd, F.call_function("substring_index", line, F.lit(" "), -odd))]
    return F.array_distinct(F.array(*keys))


def with_open_parts(lines: DataFrame) -> DataFrame:
    """The lines ``at, line`` that equal another line outside one part, with ``parts``.

    Bit ``k`` of ``parts`` says that the edit may be in part ``k``, compared with
    lines of as many words or one less; bit ``PARTS`` that a line of one word more
    may hold the line.
    """
    words = F.size(F.split("line", " "))
    around = lambda longer, k: F.xxhash64(
        longer, F.lit(k), F.call_function("substring_index", "line", F.lit(" "), F.floor(longer * k / PARTS).cast("int")),
        F.call_function("substring_index", "line", F.lit(" "), (F.floor(longer * (k + 1) / PARTS) - longer).cast("int")))
    keys = stored(lines.select("at", F.xxhash64("line").alias("h"), F.explode(F.array(*[
        F.struct(around(words + more, k).alias("around"), F.lit(1 << (PARTS if more else k)).alias("part"))
        for more in (0, 1) for k in range(PARTS)])).alias("k")).select("at", "h", "k.*"), "line-surroundings")
    shared = keys.groupBy("around").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a <> b").select("around")
    parts = keys.join(shared, "around", "left_semi").groupBy("at").agg(F.bit_or("part").alias("parts"))
    return lines.join(parts, "at")


def one_edit_apart(lines: DataFrame) -> DataFrame:
    """For lines ``at, line`` the earliest line one edit apart, if it is earlier: ``at, earlier``."""
    lines = stored(with_open_parts(lines), "edited-lines")
    words = lines.select("at", "parts", F.posexplode(F.split("line", " ")).alias("i", "word"))
    line = Window.partitionBy("at")
    so_far = line.orderBy("i")
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    totals = words.select("at", "parts", "i", F.count("*").over(line).alias("n"), here.alias("here"),
                          F.bit_xor(here).over(so_far).alias("upto"), F.bit_xor(moved).over(so_far).alias("moved_upto"),
                          F.bit_xor(moved).over(line).alias("moved_all"))
    variant = F.expr("(upto ^ here) ^ (moved_all ^ moved_upto)")
    is_open = F.expr(f"getbit(parts, int(((i + 1L) * {PARTS} - 1) div n))") == 1
    holds = (F.col("i") == F.col("n") - 1) & (F.col("parts") >= 1 << PARTS)
    none = F.lit(None).cast("struct<role:string,key:bigint,i:int>")
    key = lambda role, value, *more, i="i": F.struct(
        F.lit(role).alias("role"), F.xxhash64(value, *more).alias("key"), F.expr(i).cast("int").alias("i"))
    keys = stored(totals.select("at", F.explode(F.array_compact(F.array(
        F.when(is_open, key("replaced", variant, F.col("n"), F.col("i"))).otherwise(none),
        F.when(is_open, key("longer", variant, F.col("n") - 1)).otherwise(none),
        F.when(holds, key("whole", F.col("upto"), F.col("n"), i="-1")).otherwise(none)))).alias("k")).select("at", "k.*"), "line-variants")
    earliest = keys.groupBy("key").agg(*[F.min(F.when(F.col("role") == role, F.struct("at", "i"))).alias(role)
                                         for role in ("replaced", "longer", "whole")])
    partner = F.when(F.col("role") == "replaced", F.col("replaced")).when(F.col("role") == "longer", F.col("whole")).otherwise(
        F.col("longer"))
    met = keys.join(earliest, "key").withColumn("partner", partner).where("partner.at < at")
    best = met.groupBy("at").agg(F.min(F.struct("partner", "i")).alias("b")).select(
        "at", F.col("b.partner.at").alias("earlier"), F.col("b.i").alias("i"), F.col("b.partner.i").alias("j"))
    texts = best.join(lines, "at").join(lines.select(F.col("at").alias("earlier"), F.col("line").alias("other")), "earlier")
    rest = lambda column, place: F.filter(F.split(column, " "), lambda _, k: k != F.col(place))
    return texts.where(rest("line", "i") == rest("other", "j")).select("at", "earlier")


def lines_at(docs: DataFrame, places: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``at, line`` of the lines at the given ``places`` (``doc_id, version, line_no``).

    The places are marked in a table of 2048 bitmaps of 4 KB, whatever their number, so that
    almost only the wanted lines are moved to be compared with the exact places.
    """
    place = F.struct("doc_id", "version", "line_no")
    hashed = F.xxhash64("doc_id", "version", "line_no")
    bitmap, bit = F.pmod(hashed, F.lit(2048)), F.pmod(F.shiftright(hashed, 11), F.lit(32_768))
    marks = places.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    lines = text_lines(docs, doc_id, text).withColumns({"bitmap": bitmap, "bit": bit})
    marked = F.expr("getbit(int(conv(hex(substring(marks, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1")
    likely = lines.join(F.broadcast(marks), "bitmap").where(marked).select(hashed.alias("hashed"), place.alias("at"), "line")
    wanted = places.select(hashed.alias("hashed"), place.alias("place"))
    return likely.join(wanted, "hashed").where("at = place").select("at", "line").distinct()


def repeats_by_version(docs: DataFrame, min_words: int, doc_id: str, text: str) -> DataFrame:
    """What ``repeated_lines`` returns, with the ``version`` of the document that has the repeat."""
    line = F.col("line")
    count = (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).cast("int")
    lines = stored(text_lines(docs, doc_id, text).withColumn("words", count).select(
        F.struct("doc_id", "version", "line_no").alias("at"), F.xxhash64(line).alias("h1"), F.xxhash64(F.lit("line"), line).alias("h2"),
        F.when(F.col("words") >= min_words, half_keys(line, F.col("words"))).alias("halves")), "lines")
    distinct = stored(lines.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.count("*").alias("copies"),
                                                    F.any_value("halves").alias("halves")), "distinct-lines")
    halves = distinct.select("first", "h1", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b").select("half")
    alike = stored(halves.join(shared, "half", "left_semi").select("first").distinct(), "alike-lines")
    texts = stored(lines_at(docs, alike.select("first.*"), doc_id, text), "alike-texts")
    near = one_edit_apart(texts).toDF("first", "earlier")
    known = distinct.join(near, "first", "left").where("copies > 1 or earlier is not null").drop("copies", "halves")
    repeats = lines.join(known, ["h1", "h2"]).where("at <> first or earlier is not null")
    source = F.coalesce("earlier", "first")
    return repeats.select("at.doc_id", "at.version", "at.line_no", source["doc_id"].alias("first_doc_id"),
                          source["line_no"].alias("first_line_no"), F.col("earlier").isNotNull().cast("int").alias("edits")).distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All lines for which an earlier line is equal or, if both have ``min_words`` words or more, one edit apart.

    Returns ``doc_id, line_no, first_doc_id, first_line_no, edits`` (0 or 1), with
    lines numbered from 0.  Earlier means a smaller doc_id (null first), then a
    smaller line number.  A line counts even if the earlier one is a repeat itself.
    Outer spaces do not matter and blank lines never repeat.  Rows with equal
    doc_id and text are one document; different texts that share a doc_id, or have
    none, are documents of their own, in a fixed order, and each has its own rows.
    """
    return repeats_by_version(docs, min_words, doc_id, text).drop("version")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` lists, columns as they were.

    A document that keeps no line but blank ones is left out, since all it held is
    in earlier documents; one that was blank or null before stays.
    """
    repeats = repeats_by_version(docs, min_words, doc_id, text).groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_set("line_no").alias("_lines"))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    joined = docs.join(repeats, docs[doc_id].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_version")), "left")
    return (joined.withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(kept))
            .where(F.col("_lines").isNull() | (F.trim(F.translate(F.col(text), "\n", " ")) != "")).select(*docs.columns))
