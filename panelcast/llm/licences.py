"""Licence texts and notices found by digest, with DataFrame functions only.

Texts are brought to a canonical form: lower case, one spelling, no
punctuation, no copyright lines. The digest of a whole text, and of each of its
lines, is then looked up among the digests of known licences by a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licences whose digests are broadcast; longer lists are joined by a shuffle.
BROADCAST_LICENCES = 100_000
#: Spellings that mean the same, each with the one that is kept.
SPELLINGS = {"licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial", "acknowledgement": "acknowledgment",
             "merchantibility": "merchantability", "organisation": "organization", "https": "http"}

#: Names by which notices refer to a licence.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: How a one-line notice names its licence.
NOTICES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
           "This project is licensed under {}.", "SPDX-License-Identifier: {}"]
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Lines of the usual file headers that name a licence by themselves.
HEADER_LINES = {"Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");'}
#: Whole licences, each with its title.
TEXTS = {
    "MIT": ("MIT License", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

""" + _AS_IS),
    "BSD-3-Clause": ("BSD 3-Clause License", _BSD),
    "ISC": ("ISC License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

""" + _ISC_DISCLAIMER),
    "0BSD": ("BSD Zero Clause License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.

""" + _ISC_DISCLAIMER),
}


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts and notices: ``licence_id`` and ``text``."""
    rows = [(key, notice.format(name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    rows += list(HEADER_LINES.items())
    rows += [(key, text) for key, (title, body) in TEXTS.items() for text in (body, f"{title}\n{body}")]
    return spark.createDataFrame(rows, "licence_id string, text string")


def _lines(text: Column) -> Column:
    """The canonical form of every line that has a word and doesn't state whose copyright it is.

    A licence's own text can have a line break before "copyright notice" or "copyright holder".
    """
    stated = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?!\s+(?:notice|holder|owner|law|license|licence))|\(c\)|©)[^\n]*"
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), stated, "")
    for spelling, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Known licences that a document consists of or names in a line of its own.

    ``known`` has ``licence_id`` and ``text``; the built-in list is used without
    it. Returns a row per document and licence: ``doc_id``, ``licence_id``,
    ``whole_text`` (the document is that licence and nothing else) and
    ``n_lines`` (lines that are its text or notice). Null and blank texts match
    nothing, repeated rows count once each, other columns are ignored.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (known.select("licence_id", _lines(F.col("text")).alias("lines")).where("size(lines) > 0")
               .select("licence_id", F.sha2(F.array_join("lines", " "), 256).alias("digest")).distinct())
    if digests.limit(BROADCAST_LICENCES + 1).count() <= BROADCAST_LICENCES:
        digests = F.broadcast(digests)
    units = docs.select("doc_id", _lines(F.col("text")).alias("lines")).select("doc_id", F.concat(
        F.array(F.sha2(F.array_join("lines", " "), 256)), F.transform("lines", lambda line: F.sha2(line, 256))).alias("digests"))
    # The outer form keeps Spark from testing the array's size below, where it would build it a second time.
    return (units.select("doc_id", F.posexplode_outer("digests").alias("line", "digest")).join(digests, "digest")
            .groupBy("doc_id", "licence_id").agg(F.max(F.col("line") == 0).alias("whole_text"),
                                                 F.count_if(F.col("line") > 0).alias("n_lines")))
