"""Finding licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, names and
years, and in spellings that mean the same. The canonical form leaves all of
that out, so equal licences have equal digests and whole texts are looked up
by a hash join. A document may be a licence as a whole, or hold a licence
notice as one of its lines.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.sources.tables import read_table

# Letters and words in which equivalent spellings differ; without them
# "licence" equals "license", and "organisation" equals "organization".
VARYING = "|".join([
    r"(?<=[iy])[sz](?=(?:e|es|ed|er|ers|ing|ation|ations)\b)",
    r"(?<=en)[cs](?=e(?:s|d|e|ees)?\b)",
    r"(?<=o)u(?=r(?:s|ed|able|ite|ites)?\b)",
    r"(?<=[a-z])l(?=l(?:ed|ing|er)\b)",
    r"(?<=g)e(?=ments?\b)",
    r"(?<=og)ue\b",
    r"(?<=copyright )(?:holder|owner)s?\b",
    r"(?<=http)s\b",
])
# Letters and digits that no equivalent spelling adds or leaves out. The
# frequent ones (a, i and t) are left out too: they tell little and take time.
STEADY = "bfgjkmpqvxy0-9"
COPYRIGHT_LINE = r"(?im)^[\s*#/;-]*(?:copyright\b[^\n]*(?:\d{4}|\(c\)|©)|\(c\)|©|all rights reserved)[^\n]*$"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Short licences with the headings they usually stand under.
HEADED = [
    ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"]),
    ("ISC", ISC, ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"]),
    ("BSD-2-Clause", BSD_2 + BSD_DISCLAIMER, ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License", "BSD License"]),
    ("BSD-3-Clause", BSD_3 + BSD_DISCLAIMER, ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License", "BSD License"]),
]
# What licences are called in notices.
TITLES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    **{f"{short}-{n}": [f"{title}{x}" for title in (f"GNU {long}", f"GNU {short}", short) for x in (f", version {n}", f", version {n.removesuffix('.0')}", f" v{n}", f" v{n.removesuffix('.0')}")]
       for short, long, numbers in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0"))) for n in numbers},
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = [
    f"{start}{verb} under {article}"
    for start in ("", "This work is ", "This project is ", "This software is ", "This program is ")
    for verb in ("licensed", "released", "distributed", "available")
    for article in ("", "the ", "a ")
]
TEXTS = Path(__file__).parent / "licence_texts"
# Where the terms end and advice on their use begins, which copies often leave out.
ADVICE = re.compile(r"\n[ \t]*(?:APPENDIX: How to apply|How to Apply These Terms)")
TERMS_END = re.compile(r"\n[ \t]*END OF TERMS AND CONDITIONS\s*$")


def whole_licences() -> list[tuple[str, str]]:
    """The long licences' texts: as published, with the copyright line of the
    advice filled in, without the advice, and without the line that ends the terms;
    each also with a line for every paragraph and as a single line, since only
    whole lines count as copyright lines."""
    found = []
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms = ADVICE.split(text)[0]
        forms = [text, text.replace("Copyright [yyyy]", "Copyright 2000"), terms, TERMS_END.sub("", terms)]
        forms += [re.sub(r"(?<!\n)\n(?!\n)", " ", form) for form in forms] + [" ".join(form.split()) for form in forms]
        found += [(file.stem, form) for form in dict.fromkeys(forms)]
    return found


#: Licence texts and notices by their usual short name.
KNOWN_LICENCES = [
    *((name, heading + text) for name, text, headings in HEADED for heading in ["", *(h + "\n" for h in headings)]),
    *whole_licences(),
    *((name, f"{notice}{title}.") for name, titles in TITLES.items() for title in titles for notice in NOTICES),
    *((name, f"SPDX-License-Identifier: {name}") for name in TITLES),
]


def canonical(text: Column) -> Column:
    """A text's canonical form: its letters and digits in lower case, without
    copyright lines and without what differs between spellings."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), VARYING, ""), r"[^\p{L}\p{N}]+", "")


def outline(text: Column) -> Column:
    """The steady letters of a text's canonical form, without making the form:
    texts with equal forms have equal outlines, which take far less time. Empty for null."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), f"[^{STEADY}]+", ""), F.lit(""))


def digest(text: Column) -> Column:
    """The digest of a text's canonical form; empty for null."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def scan_licences(spark: SparkSession, documents: DataFrame, known: list[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """Look up every text, and every line of it, among known licence texts.

    ``known`` is a list of names and texts small enough for every worker.
    Returns one row for each row given: doc_id, licence (of the text as a
    whole, or null) and notices (licences that single lines stand for,
    sorted, each once). Null and empty texts have neither, nor do rows
    without an id. Rows that repeat an id are one document.
    """
    given = spark.createDataFrame(known, "name string, text string")
    listed = given.filter(canonical(F.col("text")) != "").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("name").alias("name"))
    outlines = given.select(outline(F.col("text")).alias("outline")).distinct()
    # Neither outlines nor digests are ever null, and no filter asks for the form:
    # such a filter would move ahead of the first join and make every text's form.
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = texts.select("doc_id", F.lit(False).alias("whole"), F.explode(F.split("text", "\n")).alias("text"))
    likely = texts.withColumn("whole", F.lit(True)).unionByName(lines).withColumn("outline", outline(F.col("text"))).join(F.broadcast(outlines), "outline", "left_semi")
    found = likely.withColumn("digest", digest(F.col("text"))).join(F.broadcast(listed), "digest")
    licences = found.groupBy(F.col("doc_id").alias("id")).agg(
        F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"),
    )
    none = F.array().cast("array<string>")
    return texts.select("doc_id").join(licences, F.col("doc_id") == F.col("id"), "left").select("doc_id", "licence", F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents and the notices in them."""
    return scan_licences(spark, read_table(spark, tables_dir, "documents"))
