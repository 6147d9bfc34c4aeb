"""Licence texts and notices, found by the digest of their canonical form.

Texts that say the same often differ in case, punctuation, line breaks, the
year and holder of the copyright, or in spellings such as licence and license.
The canonical form drops those differences; its digest is then looked up among
the digests of known licences.  A document is looked up as a whole and by each
of its lines, so that a one-line notice under other text is found too.
The full texts of common licences lie in ``licence_texts``, in a folder named
after each licence.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents

#: Spellings that licence texts use for each other.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "copyright owner": "copyright holder",
    "organisation": "organization", "favour": "favor", "merchantibility": "merchantability", "per cent": "percent",
    "noncommercial": "non commercial", "programme": "program", "v": "version", "gnu gpl": "gnu general public license",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©)[^\n]*$|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"

#: Notices by which a text names its licence, and short licences in full.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]

#: Titles that may stand above the text of a licence that has none of its own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "ISC": ["ISC License", "The ISC License"],
}
#: Ends the terms; advice on how to apply them may follow or be left out.
LAST_LINE = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """The licence and text of every file in ``licence_texts``."""
    folders = sorted(resources.files("credrisk.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(folder.name, file.read_text("utf-8")) for folder in folders
            for file in sorted(folder.iterdir(), key=lambda f: f.name)]


def variants(licence: str, text: str) -> list[str]:
    """``text`` as it is, under each usual title, and without what follows its terms."""
    terms, end, _ = text.partition(LAST_LINE)
    return [text, *(f"{title}\n\n{text}" for title in TITLES.get(licence, [])), *([terms, terms + end] if end else [])]


def canonical(text: Column) -> Column:
    """Lower-case words and numbers with one space between them, in one
    spelling, without copyright lines."""
    words = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}]+", " ")
    same = F.concat(F.lit(" "), F.trim(F.lower(words)), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        same = F.replace(same, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(same)


def digest(text: Column) -> Column:
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of all notices and full texts."""
    known = [(licence, text) for licence, whole in [*NOTICES, *full_texts()]
             for text in (variants(licence, whole) if "\n" in whole else [whole])]
    rows = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in known])
    return spark.range(1).select(F.inline(rows))


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``(doc_id, licence, whole_text, matches)``: the licences that each
    document of ``docs (doc_id, text)`` states.

    ``whole_text`` tells whether the entire document is the licence or notice,
    ``matches`` counts the lines (or the text) that are.  ``licences`` has
    ``(licence, text)``; texts of the same canonical form under two names give
    a row for each.  Documents that state none, null and empty texts give no
    row; repeated documents add up.
    """
    named = F.when(canonical(F.col("text")) == "", "nothing").otherwise(digest(F.col("text")))
    known = licences.select("licence", named.alias("digest")).distinct()
    part = lambda whole, text: F.struct(F.lit(whole).alias("whole"), text.alias("part"))
    lines = F.filter(F.split("text", r"\R"), lambda line: F.trim(line) != "")
    parts = F.concat(F.array(part(True, F.col("text"))),
                     F.when(F.size(lines) > 1, F.transform(lines, lambda line: part(False, line))).otherwise(F.array()))
    digests = (docs.where("text is not null").select("doc_id", F.explode(parts).alias("_at")).select("doc_id", "_at.*")
               .select("doc_id", "whole", digest(F.col("part")).alias("digest")))
    return digests.join(known, "digest").groupBy("doc_id", "licence").agg(
        F.max("whole").alias("whole_text"), F.count("*").alias("matches"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in the documents."""
    return find_licences(documents(spark, folder).select("doc_id", "text"), known_licences(spark))
