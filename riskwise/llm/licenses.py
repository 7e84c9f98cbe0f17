"""Licence detection by TF-IDF similarity and inheritance along directories.

Whole licence files, header comments, paragraphs and single lines that hold a licence
word are compared with licence texts, their titles and customary notices by the cosine
of sparse TF-IDF vectors.  A file without a statement of its own inherits the licence of
the nearest directory above it that has a licence file.  Everything is a DataFrame
expression or join.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.tables import inner_join_hot, join_by_key
from riskwise.session import cut_lineage

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

#: Licence ids with texts, titles and customary notices of them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _MIT),
    ("MIT", _MIT + """ The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU.format(work="program", kind="General Public License", version="3")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", _GNU.format(work="program", kind="General Public License", version="2")),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU.format(work="library", kind="Lesser General Public License", version="3")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", _GNU.format(work="library", kind="Lesser General Public License", version="2.1")),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU.format(work="program", kind="Affero General Public License", version="3")),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("Artistic-1.0", 'The "Artistic License"'),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Proprietary", "Copyright. All rights reserved."),
]
#: Counts only where a file states nothing else, since most licence texts also reserve all rights.
RESERVED = "Proprietary"
#: A piece of text is a statement, and is compared, if it holds one of these in any case.
STATEMENT = (r"(?i)licen[sc]e|copyright|rights reserved|public domain|permission is hereby granted|CC0"
             r"|redistributions? (and use )?in (source|binary)|the names of its contributors")
#: Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"
#: A line of code: its first character is neither a space nor a comment mark.
CODE_LINE = r"^\s*[^\s/*#;%!<\"-]"
TERMS = r"[a-z]+[a-z0-9-]*|[0-9]+(?:\.[0-9]+)*"


def statements(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``path`` and the distinct ``terms`` of each piece of a file that holds a licence word.

    Pieces are the lines, the paragraphs, the comment lines that a file begins with, and
    the whole text if the file's name is that of a licence file.  Lines without a letter or
    digit end a paragraph, so comment marks don't join two."""
    pieces = F.expr(rf"""array_distinct(filter(concat(
        _lines,
        split(_text, r'\n[^\p{{L}}\p{{N}}\n]*(?=\n)'),
        array(array_join(slice(_lines, 1, _code - 1), '\n')),
        if(element_at(split(_path, '/'), -1) rlike r'{LICENCE_FILE}', array(_text), array())),
        piece -> piece rlike r'{STATEMENT}'))""")
    named = files.where(F.col(text).rlike(STATEMENT)).select(F.col(path).alias("_path"), F.col(text).alias("_text"))
    lines = named.select("*", F.split("_text", "\n").alias("_lines"))
    headed = lines.select("*", F.expr(f"""greatest(1, array_position(
        transform(_lines, line -> line rlike r'{CODE_LINE}'), true))""").cast("int").alias("_code"))
    found = headed.select(F.col("_path").alias("path"), F.explode(pieces).alias("piece"))
    return found.select("path", F.expr(
        f"array_sort(array_distinct(regexp_extract_all(lower(piece), r'{TERMS}', 0)))").alias("terms")).distinct()


def match_templates(found: DataFrame, threshold: float = 0.7,
                    templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``terms``, ``license`` and ``similarity`` of the most similar template, for each distinct
    array of terms that reaches the threshold, and ``files``, the number of rows that have it; ties
    go to the smaller licence id.

    A term weighs more the fewer templates hold it, and most if none does.  The table of
    template terms is as long as the list of templates makes it, so it is broadcast."""
    known = [(name, set(re.findall(TERMS, text.lower()))) for name, text in templates or TEMPLATES]
    every = sorted(set().union(*[terms for _, terms in known]))

    def square(held: int) -> float:
        return (math.log((len(known) + 1) / (held + 1)) + 1) ** 2

    weights = {term: square(sum(term in terms for _, terms in known)) for term in every}
    norms = [sum(weights[term] for term in terms) for _, terms in known]
    table = found.sparkSession.createDataFrame(
        [(term, weights[term], [i for i, (_, terms) in enumerate(known) if term in terms]) for term in every],
        "term string, square double, held array<int>")
    # a piece of more terms than this is too long to be similar to any template
    longest = int(max(norms) / threshold ** 2 / min(weights.values())) + 1
    terms = (found.select("terms").where(F.size("terms") <= longest)
             .groupBy("terms").agg(F.count("*").alias("files"))
             .select("terms", "files", F.explode("terms").alias("term")).join(F.broadcast(table), "term"))
    sums = terms.groupBy("terms", "files").agg(
        F.count("*").alias("n"), F.sum("square").alias("square"),
        *[F.sum(F.when(F.array_contains("held", i), F.col("square")).otherwise(0.0)).alias(f"dot{i}")
          for i in range(len(known))])
    length = sums.withColumn("norm", F.expr(f"square + (size(terms) - n) * {square(0)!r}D"))
    scores = F.array(*[F.struct((-F.round(F.col(f"dot{i}") / F.sqrt(F.col("norm") * norms[i]), 9)).alias("minus"),
                                F.lit(name).alias("license")) for i, (name, _) in enumerate(known)])
    best = length.select("terms", "files", F.array_min(scores).alias("b"))
    return (best.where(-F.col("b.minus") >= threshold)
            .select("terms", "files", "b.license", (-F.col("b.minus")).alias("similarity")))


def scan_licenses(files: DataFrame, threshold: float = 0.7, path: str = "path", text: str = "text",
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``files`` without the text, with ``license``, ``similarity``, ``license_from`` and ``origin``.

    ``origin`` is ``own`` for a statement in the file, ``inherited`` for that of a licence
    file in the nearest directory on the way up, whose path ``license_from`` holds, or
    ``none``.  Of several statements the most similar one counts, and reserved rights only
    where nothing else is stated.  A null or empty text has no statement; a file with a null path inherits nothing.  Columns of the four
    names in the input are replaced."""
    new = ("license", "similarity", "license_from", "origin")
    plain = files.drop(*new)
    found = cut_lineage(statements(plain.where(F.col(path).isNotNull()), path, text), "found")
    known = cut_lineage(match_templates(found, threshold, templates), "matched")
    matched = inner_join_hot(found, known, "terms", "files")
    own = cut_lineage(matched.groupBy("path").agg(F.min(F.struct(
        (F.col("license") == RESERVED).alias("last"), (-F.col("similarity")).alias("minus"), "license")).alias("b"))
        .select("path", F.col("b.license").alias("_license"), (-F.col("b.minus")).alias("_similarity")), "own")
    folder = "regexp_replace({0}, '/?[^/]*$', '')"
    speaking = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
                .select(F.expr(folder.format("path")).alias("folder"), "_license", "_similarity", "path")
                .groupBy("folder").agg(F.min(F.struct((F.col("_license") == RESERVED).alias("last"), (-F.col("_similarity")).alias("minus"),
                                                        "_license", "path")).alias("b")))
    located = plain.withColumn("_folder", F.expr(folder.format(path))).drop(text)
    # each directory once, with all directories above it
    above = located.select("_folder").where("_folder is not null").distinct().select("_folder", F.explode(F.expr("""
        transform(sequence(0, size(split(_folder, '/'))), n -> named_struct(
            'depth', n, 'folder', array_join(slice(split(_folder, '/'), 1, n), '/')))""")).alias("up"))
    nearest = (above.select("_folder", "up.depth", "up.folder").join(speaking, "folder")
               .groupBy("_folder").agg(F.max(F.struct("depth", "b")).alias("top"))
               .select("_folder", F.col("top.b._license").alias("_passed"), F.col("top.b.path").alias("_from"),
                       (-F.col("top.b.minus")).alias("_passed_similarity")))
    with_own = located.join(own.withColumnRenamed("path", "_path"), F.col(path) == F.col("_path"), "left").drop("_path")
    full = join_by_key(with_own, cut_lineage(nearest, "inherited"), "_folder", path)
    return full.select(
        *[c for c in plain.columns if c != text],
        F.coalesce("_license", "_passed").alias("license"),
        F.coalesce("_similarity", "_passed_similarity").alias("similarity"),
        F.when(F.col("_license").isNotNull(), F.col(path)).otherwise(F.col("_from")).alias("license_from"),
        F.expr("case when _license is not null then 'own' when _passed is not null then 'inherited' else 'none' end")
        .alias("origin"))
