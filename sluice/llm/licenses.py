"""Finding texts that are known licences, word for word but for their spelling.

A text is brought to a canonical form -- lower case, no punctuation, no
copyright lines, one spelling for equivalent words -- and the digest of that
form is looked up among those of the known texts.  The lines of a text are
looked up like texts of their own, which finds licence notices in documents, and
so are runs of lines that begin like a known text and are as long.
"""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole licence texts; a file is named by its SPDX identifier, and a word after that tells wordings apart.
TEXTS = Path(__file__).with_name("license_texts")
#: Where the terms of some licences end and advice on their use begins.
END = "END OF TERMS AND CONDITIONS"
#: Words by which the beginning of a known text is recognised.
OPENING = 4

#: Spellings that mean the same in a licence, applied to lower-case text.
EQUIVALENT = {
    r"\blicence": "license",
    r"\bversion (?=\d)|\bv\.? ?(?=\d)": "v",
    r"\bgpl(?=\b|v)": "gnu general public license",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\borganisation": "organization",
    r"\bmerchantibility\b": "merchantability",
    r"\bsub ?license": "sublicense",
    r"&": " and ",
}

#: Lines that name a holder of rights, but not wrapped lines like "copyright notice" or clauses numbered (c).
COPYRIGHT_LINE = (
    r"(?m)^\W*(?:copyright\b(?!\W+(?:notices?|holders?|owners?|licen[cs]es?|laws?|and|or|in|on|to|is|as|for|of|interests?|treaty|statements?|ownership)\b)"
    r"|©|\(c\)(?=[^\n]*\b(?:19|20)\d\d\b))[^\n]*$|^\W*all rights reserved\W*$"
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

#: SPDX identifiers with whole licence texts and the notices by which documents refer to them.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical(text: Column) -> Column:
    """Canonical form of a text, line by line: its words with single spaces."""
    text = F.lower(text)
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    text = reduce(lambda t, rule: F.regexp_replace(t, *rule), EQUIVALENT.items(), text)
    # Possessive, since a run of thousands of such characters would else overflow the matcher's stack.
    text = F.regexp_replace(text, r"(?:[^\w\n.]|\.(?!\d))++", " ")
    return F.regexp_replace(text, r"(?m)^ | $", "")


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, "\n+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The texts of :data:`KNOWN` and :data:`TEXTS` as a table (license, text), with and without advice after the terms."""
    rows = list(KNOWN)
    for file in sorted(TEXTS.glob("*.txt")):
        name, text = re.sub(r"(\.[a-z]+)?\.txt$", "", file.name), file.read_text(encoding="utf-8")
        rows.append((name, text))
        if END in text:
            terms = text[: text.index(END)]
            rows += [(name, terms), (name, terms + END)]
    return spark.createDataFrame(rows, "license string, text string")


def _lookup(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names by the digest of a canonical text, and texts of several lines by their first words."""
    text = F.col("text")
    sized = known.select(
        F.md5(text.cast("binary")).alias("digest"),
        F.substring_index(text, " ", OPENING).alias("opening"),
        F.char_length(text).alias("length"),
        F.size(F.split(text, " ")).alias("words"),
        "license",
    )
    named = sized.groupBy("digest", "opening", "length", "words").agg(F.min("license").alias("license"))
    runs = named.groupBy("opening").agg(F.collect_list(F.struct("length", "words", "digest", "license")).alias("runs"))
    return named.select("digest", "license"), runs


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, line, license) for every text, line or run of lines of a text that is a known licence.

    ``line`` counts from 1, is the first of a run, and is 0 where the text as a
    whole is the licence.  Known texts within others are found as well.
    ``known`` has columns license and text; equal canonical texts with several
    names go by the first name.  It is a list of licences, not of documents, and
    every task gets all of it.  Null and empty texts are no licence, repeated
    rows are found each, other columns are ignored."""
    known = known.select(one_line(canonical(F.col("text"))).alias("text"), "license").filter("text != ''")
    digests, runs = map(F.broadcast, _lookup(known))
    # Few lines can be a licence or begin one; only these get a row, which holds the whole text.
    names, openings = [r.digest for r in digests.collect()], [r.opening for r in runs.collect()]
    # Exploded from an array of one, the costly canonical form is made once for all that reads it.
    read = docs.select(F.col(key).alias("key"), F.explode(F.array(canonical(F.col(text)))).alias("canonical"))
    numbered = F.transform(F.split("canonical", "\n"), lambda part, i: F.struct((i + 1).alias("line"), part.alias("part")))
    read = read.select("key", F.filter(numbered, lambda x: x.part != "").alias("lines"))
    read = read.select("key", F.col("lines.line").alias("numbers"), F.col("lines.part").alias("parts"))

    def line(part: Column, i: Column) -> Column:
        # Every line has a word at least, so as many lines hold the opening.
        opening = F.substring_index(F.concat_ws(" ", F.slice("parts", i + 1, OPENING)), " ", OPENING)
        return F.struct(i.alias("i"), F.md5(part.cast("binary")).alias("digest"), opening.alias("opening"))

    whole = F.struct(F.lit(-1).alias("i"), F.md5(F.concat_ws(" ", "parts").cast("binary")).alias("digest"), F.lit(None).cast("string").alias("opening"))
    begun = F.filter(F.concat(F.array(whole), F.transform("parts", line)), lambda at: at.digest.isin(names) | at.opening.isin(openings))
    each = read.select("key", "numbers", "parts", F.explode(begun).alias("at"))
    met = each.select("key", "numbers", "parts", "at.*").join(digests, "digest", "left").join(runs, "opening", "left")

    def matches(run: Column) -> Column:
        rest = F.concat_ws("\n", F.slice("parts", F.col("i") + 1, run.words + 1))
        said, after = F.substring(rest, F.lit(1), run.length), F.substring(rest, run.length + 1, F.lit(1))
        same = F.md5(F.translate(said, "\n", " ").cast("binary")) == run.digest
        return same & after.isin("", "\n") & said.contains("\n") & ((F.col("i") > 0) | (after != ""))

    number = F.when(F.col("i") < 0, 0).otherwise(F.get("numbers", F.col("i")))
    alone = F.filter(F.array("license"), lambda name: name.isNotNull())
    longer = F.transform(F.filter(F.coalesce("runs", F.array()), matches), lambda run: run.license)
    found = met.filter("license is not null or runs is not null").select("key", number.alias("line"), F.explode(F.concat(alone, longer)).alias("license"))
    return found.select(F.col("key").alias(key), "line", "license")
