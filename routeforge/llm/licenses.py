"""Licence scan by canonical digests.

A licence text is known by the digest of its canonical form, in which case,
punctuation, copyright lines and spellings that mean the same no longer
differ. Whole documents, and each line of them as a text of its own, are
looked up among the digests of known texts by a hash join. All of it runs in
Spark's built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts: from, to. Applied to whole words in lower case, in this order.
SAME_SPELLING = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "organisations": "organizations",
    "v": "version",
    "https": "http",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: The publisher of the GNU licences has moved, and copies hold the address of their time.
ADDRESS = re.compile(r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)


def is_title(paragraph: str) -> bool:
    """Whether a paragraph is a heading: a few words that don't end as a sentence does."""
    return len(paragraph.split()) < 20 and not paragraph.rstrip().endswith((".", ":", ","))


def copies(text: str) -> Iterator[str]:
    """The forms in which a licence text is handed on.

    With and without its titles, the advice on how to apply it, and the
    template line that users replace by their own copyright; short texts also
    with "All rights reserved" ahead and with unnumbered conditions.
    """
    paragraphs = re.split(r"\n\s*\n", text.strip())
    titles = next((i for i, x in enumerate(paragraphs) if not is_title(x)), 0)
    body = "\n\n".join(paragraphs[titles:])
    bodies = {body, re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", body)}
    for mark in (r"(?m)^\s*END OF TERMS AND CONDITIONS", r"(?m)^\s*(?:APPENDIX|ADDENDUM|Appendix)?:?\s*How to [Aa]pply", r"(?m)^ADDENDUM: How to use"):
        bodies |= {re.split(mark, body)[0]}
    bodies |= {ADDRESS.sub(address, x) for x in bodies for address in ADDRESSES}
    if len(text) < 5000:
        bodies |= {re.sub(r"(?m)^\s*\d\.", "", x) for x in bodies}
        bodies |= {"All rights reserved.\n\n" + x for x in bodies}
    for x in sorted(bodies):
        for first in range(titles + 1):
            yield "\n\n".join([*paragraphs[first:titles], x])


def whole_texts() -> list[tuple[str, str]]:
    """All copies of the licences in the folder ``license_texts``, whose files are named by SPDX identifier."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]
    texts += [("MIT", "MIT License\n\n" + MIT), ("MIT", "The MIT License (MIT)\n\n" + MIT), ("ISC", "ISC License\n\n" + ISC)]
    return [(name, copy) for name, text in texts for copy in copies(text)]


#: Notices of one line: (SPDX identifier or a plain name, text).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]


#: Words that follow "copyright" where a sentence of a licence speaks of it, and no name does.
NOT_HOLDERS = (
    "and are by disclaimer disclaimers doctrines for holder holders if in infringement interest interests is law laws license licence licenses "
    "licences management notice notices of on or owner owners ownership permission protection right rights statement statements status the to treaty"
).split()
#: A line that states who holds the copyright: by the word with a sign, a year or a name, or by the sign with a year.
STATES_COPYRIGHT = (
    r"^\W*(?:(?:portions|parts)\s+)?(?:(?:copyright|\(c\)|©)\s*(?:copyright|\(c\)|©|[\[<(]?\d{4})|"
    rf"copyright:?\s+(?!(?:{'|'.join(NOT_HOLDERS)})\b)[\[<\p{{L}}\d])"
)


def plain_form(line: Column) -> Column:
    """Words of a line in lower case, each with a blank of its own on either side.

    A line that only states a copyright ("Copyright (c) 2020 A. Name",
    "Portions Copyright Acme Inc.") has none; "All rights reserved" stays,
    since it is a notice of its own.
    """
    low = F.lower(line)
    words = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", "  "))
    return F.when(low.rlike(STATES_COPYRIGHT), F.lit("")).when(words != "", F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def same_spelling(form: Column) -> Column:
    """Bring spellings that mean the same to one."""
    for old, new in SAME_SPELLING.items():
        form = F.replace(form, F.lit(f" {old} ".replace(" ", "  ")[1:-1]), F.lit(f" {new} ".replace(" ", "  ")[1:-1]))
    return form


def with_digests(texts: DataFrame) -> DataFrame:
    """Add ``digest`` of the canonical form of ``text`` and ``line_digests``, those of its distinct lines.

    The digest is null for a text without a letter or digit.
    """
    forms = F.filter(F.transform(F.split("text", "\n"), plain_form), lambda x: x != "")
    return (
        texts.withColumn("__forms", forms)
        .withColumn("digest", F.when(F.size("__forms") > 0, F.sha2(same_spelling(F.concat_ws("", "__forms")), 256)))
        .withColumn("line_digests", F.transform(F.array_distinct("__forms"), lambda x: F.sha2(same_spelling(x), 256)))
        .drop("__forms")
    )


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digests of known texts, by default whole licences and notices: digest, license.

    Texts of equal form are listed once, under the first name.
    """
    names, known = zip(*(texts or [*NOTICES, *whole_texts()]))
    rows = with_digests(spark.createDataFrame(pa.table({"n": range(len(names)), "license": names, "text": known})))
    return rows.where("digest is not null").groupBy("digest").agg(F.min_by("license", "n").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every document, and every line of it, among known licence texts.

    Returns one row per row of ``docs``: doc_id, digest, license (what the
    whole text is, else null) and notices (sorted licences that single lines
    state, else empty). Null texts and texts without a letter or digit have a
    null digest and match nothing. Repeated rows stay repeated; other columns
    aren't read.
    """
    # the number tells repeated doc_ids apart; it only joins a row's own lines, which are in one task
    rows = with_digests(docs.select(F.col("doc_id"), docs["text"].alias("text"), F.monotonically_increasing_id().alias("row")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("digest").alias("found")))
    lines = F.transform(F.coalesce("line_digests", F.array().cast("array<string>")), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("found")))
    looked_up = (
        rows.select("row", "doc_id", F.inline(F.concat(whole, lines)))
        .join(F.broadcast(known.withColumnRenamed("digest", "found")), "found", "left")
        .where("whole or license is not null")
    )
    return looked_up.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("found"))).alias("digest"),
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    ).drop("row")
