"""Find texts that are known licences, whatever their typography.

A text is brought to a canonical form: copyright lines go, case, punctuation and
white space are levelled, and spellings that mean the same become one.  The digest
of the entire canonical text is then looked up among the digests of known licence
texts.  Both whole documents and their single lines are looked up, so a notice
such as "Released under the MIT License." is found within a longer document.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import small_table

#: Spellings that count as the second one (after lower-casing and without punctuation).
EQUIVALENT = {"licence": "license", "acknowledgement": "acknowledgment", "favour": "favor", "judgement": "judgment",
              "organisation": "organization", "merchantibility": "merchantability", "sub license": "sublicense",
              "non infringement": "noninfringement", "https": "http"}
#: Words that follow "copyright" where a line break in a licence's own sentences puts it first.
PROSE = ("also|and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licen[cs]es?|like|line|notices?|on|owners?|ownership|patent|"
         "permission|statements?|the (?:library|program|software)|those|treaty")
#: Lines that name the holder of the rights.
COPYRIGHT = rf"^\W*(copyright\b(?!\W+(?:{PROSE})\b)|\(c\)(?!\W+(?:you must|under patent)\b)|©|all rights reserved\W*$).*"
#: Last line of a licence's terms; an appendix on their use may follow.
END = "END OF TERMS AND CONDITIONS"

#: One-line notices by SPDX identifier; {} stands for each of the forms in NOTICES.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
           "Distributed under the {}", "This work is licensed under {}", "This work is licensed under the {}",
           "This work is licensed under a {}", "This project is licensed under the {}"]


def levelled(words: Column, spellings: Iterable[str]) -> Column:
    """The words with these spellings replaced by what they mean."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for spelling in spellings:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {EQUIVALENT[spelling]} "))
    return F.trim(words)


def canonical_line(line: Column) -> Column:
    """Canonical form of one line: words between single spaces; empty for a copyright line."""
    lower = F.regexp_replace(F.lower(line), COPYRIGHT, "")
    return levelled(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "), EQUIVALENT)


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), canonical_line)


def whole(lines: Column) -> Column:
    """Canonical form of the entire text with these canonical lines."""
    # A line may have ended within a spelling of two words.
    return levelled(F.array_join(F.filter(lines, lambda line: line != ""), " "), [s for s in EQUIVALENT if " " in s])


def forms(text: str) -> list[str]:
    """A licence text with and without its title (all above the first blank line) and its appendix."""
    text = text.strip()
    titled = [text, text[: text.index(END) + len(END)]] if END in text else [text]
    return titled + [form.split("\n\n", 1)[1] for form in titled]


def known_digests(spark: SparkSession, texts: Mapping[str, list[str]] | None = None) -> DataFrame:
    """``digest, license`` of the known texts: those given, the notices and the licences in this package."""
    known = [(name, notice.format(title)) for name, titles in NAMES.items() for title in titles for notice in NOTICES]
    known += [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]
    folder = resources.files("tidewater.llm") / "license_texts"
    known += [(path.name.removesuffix(".txt"), form) for path in folder.iterdir() for form in forms(path.read_text(encoding="utf-8"))]
    known += [(name, text) for name, versions in (texts or {}).items() for text in versions]
    rows = small_table(spark, json.dumps([{"license": name, "text": text} for name, text in known]), "license string, text string")
    return rows.select(F.md5(whole(canonical_lines(F.col("text")))).alias("digest"), "license").groupBy("digest").agg(
        F.min("license").alias("license"))


def scan(docs: DataFrame, texts: Mapping[str, list[str]] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document and every line that is a known licence text or notice as a whole.

    Returns ``doc_id, line_no, license``; ``line_no`` counts from 0 and is null for
    a whole document of several lines.  ``texts`` adds known texts by licence name.
    Null, blank and copyright-only texts match nothing; rows that repeat a doc_id
    are each looked up.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), canonical_lines(F.col(text)).alias("lines"))
    several = F.size(F.filter("lines", lambda line: line != "")) > 1
    units = lines.select("doc_id", F.posexplode(F.concat("lines", F.array(F.when(several, whole(F.col("lines")))))).alias("line_no", "unit"),
                         F.size("lines").alias("n")).where("unit <> ''")
    # The known texts are a fixed list of some hundred digests and what the caller adds.
    found = units.withColumn("digest", F.md5("unit")).join(F.broadcast(known_digests(docs.sparkSession, texts)), "digest")
    return found.select("doc_id", F.when(F.col("line_no") < F.col("n"), F.col("line_no")).alias("line_no"), "license")
