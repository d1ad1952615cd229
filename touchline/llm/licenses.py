"""Licence scans: look up the digest of a text's canonical form among those of known licences.

The canonical form has neither case, punctuation, copyright lines nor variant
spellings, so a licence is found whatever its holder, year and layout. The whole
text is looked up, and so is each of its lines, for notices within other text.

Defined results: null, empty and unknown texts have no licence; a text of
copyright lines only is empty; result columns replace columns of the same name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import fresh
from touchline.llm.license_digests import DIGESTS, LONGEST

#: Equivalent spellings: each first form is written as the second, also within a word.
SPELLINGS = {"licence": "license", "organisation": "organization"}

#: A lower-cased line that names a holder or year, after any comment signs.
_COPYRIGHT = r"^[^a-z0-9(©]*(copyright\s*(\(c\)|©|[0-9])|\(c\)|©|all rights reserved).*$"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ADVERTISING = """{2} All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University of California, Berkeley and its contributors.
"""

_BSD_NAMES = """{last} Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE {by} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Who gives no warranty, and who isn't liable.
_BSD_PARTIES = (
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"),
    ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER"),
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"),
    ("REGENTS", "REGENTS"),
    ("AUTHOR", "AUTHOR"),
)


def _bsd() -> Iterator[tuple[str, str]]:
    """The BSD licences with their usual headings, numbers or bullets, holders and parties."""
    kinds = (("BSD-2-Clause", _BSD_TERMS), ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES), ("BSD-4-Clause-UC", _BSD_TERMS + _BSD_ADVERTISING + _BSD_NAMES))
    holders = ("the copyright holder", "the copyright holders", "the University", "the author")
    for (name, terms), (by, liable), holder, signs in product(kinds, _BSD_PARTIES, holders, ("***", "123", "1234")):
        text = terms.format(*signs, last=signs[-1], holder=holder) + _BSD_WARRANTY.format(by=by, liable=liable)
        count = name[4]
        for heading in ("", f"BSD {count}-Clause License", f"The BSD {count}-Clause License", "BSD License", "The BSD License"):
            yield f"{heading}\n{text}", name


#: Known texts and the licence that each stands for: full licences, then usual one-line notices.
KNOWN = (
    (_MIT, "MIT"),
    *((f"{heading}\n{_MIT}", "MIT") for heading in ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")),
    (_ISC, "ISC"),
    *((f"{heading}\n{_ISC}", "ISC") for heading in ("ISC License", "The ISC License", "ISC License (ISC)")),
    *_bsd(),
    ("Released under the MIT License.", "MIT"),
    ("Licensed under the MIT License.", "MIT"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
)


def canonical(text: str) -> str:
    """The canonical form of one known text; :func:`canonical_lines` gives a column's."""
    lines = (re.sub(_COPYRIGHT, "", line.lower(), flags=re.A) for line in text.split("\n"))
    form = " ".join(re.sub(r"[^a-z0-9]+", " ", " ".join(lines)).split())
    for spelling, usual in SPELLINGS.items():
        form = form.replace(spelling, usual)
    return form


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that has one; joined by blanks they are that of the text."""

    def line(value: Column) -> Column:
        value = F.regexp_replace(F.lower(value), _COPYRIGHT, "")
        value = F.trim(F.regexp_replace(value, "[^a-z0-9]+", " "))
        for spelling, usual in SPELLINGS.items():
            value = F.replace(value, F.lit(spelling), F.lit(usual))
        return value

    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), line), lambda x: x != "")


def scan(docs: DataFrame, text: str = "text", known: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """``docs`` with ``digest`` of the whole canonical text, ``license`` it is, and ``notices`` found as lines.

    Besides the ``known`` texts, long ones are known by their digests.
    """
    spark = docs.sparkSession
    forms = {canonical(t): name for t, name in known}
    digests = DIGESTS | {hashlib.sha256(form.encode()).hexdigest(): name for form, name in forms.items()}
    lines, digest, own = fresh(docs.columns, "canonical_lines", "text_digest", "known_license")
    # The table has one row for each known text.
    table = F.broadcast(spark.createDataFrame(list(digests.items()), f"{digest} string, {own} string"))
    longest = max(LONGEST, *map(len, forms))
    names = F.create_map(*(F.lit(x) for item in digests.items() for x in item))
    hashed = F.transform(F.filter(lines, lambda x: F.length(x) <= longest), lambda x: F.sha2(x, 256))
    found = F.filter(hashed, lambda x: x.isin(list(digests)))
    whole = F.array_join(lines, " ")
    return (
        docs.withColumn(lines, canonical_lines(F.col(text)))
        .withColumn(digest, F.when(whole != "", F.sha2(whole, 256)))
        .join(table, digest, "left")
        .withColumn("notices", F.array_sort(F.array_distinct(F.transform(found, lambda x: names[x]))))
        .withColumns({"digest": F.col(digest), "license": F.col(own)})
        .drop(lines, digest, own)
    )
