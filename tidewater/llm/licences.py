"""Finds licence notices and licence texts by the bigrams that they share with templates."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
     this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
     copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
     provided with the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
     IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
     PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
     INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
     SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
     THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
     ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Names by which notices refer to a licence.
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    **{f"{short}-{version}": tuple(f"{name} {v}" for name in (f"GNU {long} Public License", f"GNU {short}", short)
                                   for v in (f"v{version}", f"version {version}", version, *(
                                       (f"v{version[0]}", f"version {version[0]}") if version[-1] == "0" else ())))
       for short, long, versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                     ("AGPL", "Affero General", ("3.0",))) for version in versions},
    "GPL": ("GNU General Public License",),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL": ("GNU Affero General Public License",),
}
#: Reported only where a text names no version.
_UNVERSIONED = ("GPL", "LGPL", "AGPL")

#: Licence notices and texts that a passage is compared to.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
     distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
     either express or implied. See the License for the specific language governing permissions and limitations
     under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
     WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
     General Public License for more details."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
     NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
     EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
     ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
     OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
     SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
     IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
     INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
     IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
     PERFORMANCE OF THIS SOFTWARE."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
     WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
     General Public License for more details."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
     (at your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT
     ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
     GNU Lesser General Public License for more details."""),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
     ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
     GNU Lesser General Public License for more details."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
     ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
     GNU Affero General Public License for more details."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be
     used to endorse or promote products derived from this software without specific prior written permission.
     {_BSD_DISCLAIMER}"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
     binary, for any purpose, commercial or non-commercial, and by any means."""),
    *((licence, f"{start} {name}") for licence, names in _NAMES.items() for name in names
      for start in (("Licensed under the", "Released under the", "Distributed under the", "Available under the")
                    if len(name.split()) < 3 else ("under the",))),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _NAMES if licence not in _UNVERSIONED),
    *((f"CC-{kind}-{version}", f"{start} CC {kind} {version}") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in ("3.0", "4.0") for start in ("Licensed under", "SPDX-License-Identifier:")),
)

#: Words so common that texts are searched for them only where no other word will do.
_EVERYDAY = frozenset("""any are available by clause commercial compile conditions connection contract details distribute
    distributed distribution documentation domain following foundation general identifier included including indirect
    language library limitation limitations mit obtain obtaining otherwise particular performance permission permissions
    portions possibility provided public published required restriction resulting software source specific subject
    substantial substitute the this under version advised anyone applicable arising associated authors binary business code
    compiled copy damages either endorse express https into limited materials persons products profits program publish
    purpose services special terms whether without writing at fee for free from hope no not of other above all and as be
    by if in is it list may must names or org out own prior sell that to use used useful using with you your a
    action agreed appear author can caused charge claim direct even except file form however later means modify neither
    non notice option permit person promote rights written""".split())


def normalised_words(text: Column) -> Column:
    """Lower-cased words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def neighbours(words: Column) -> Column:
    """Neighbouring words in order, joined by a space; a single word has none."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def word_bigrams(words: Column) -> Column:
    """Distinct neighbouring words."""
    return F.array_distinct(neighbours(words))


def anchor_words(templates: list[list[str]], share: float) -> list[str]:
    """Words of which a passage has at least one if it has ``share`` of a template's bigrams.

    For each template, its longest words, everyday words last, are taken until
    too few bigrams are left without any of them.
    """
    anchors = set()
    for bigrams in templates:
        left, allowed = set(bigrams), math.ceil(share * len(bigrams)) - 1
        for word in sorted({w for b in bigrams for w in b.split(" ")},
                           key=lambda w: (w in _EVERYDAY, -len(w), w)):
            if len(left) <= allowed:
                break
            anchors.add(word)
            left = {b for b in left if word not in b.split(" ")}
    return sorted(anchors)


def fit(shared: Column) -> Column:
    """Shared bigrams less twice those that only the passage or only the template has."""
    return 5 * shared - 2 * (F.col("size") + F.col("template_size"))


def best_runs(pairs: DataFrame, known: DataFrame, least: float, longest: int) -> DataFrame:
    """Runs of words, each as long as a template, that are alike to it.

    ``pairs`` has the neighbouring words of each text as ``(doc_id, row, at,
    bigram, last)``.  Runs go on across lines and paragraphs and start at a
    shared bigram.  Of the runs of one template that lie over each other only
    the closest is kept, and none whose middle lies in a run that fits another
    template better.
    """
    hits = (pairs.join(F.broadcast(known), "bigram")
            .withColumn("place", F.col("at") / (F.col("template_pairs") - 0.5)))
    of_template = Window.partitionBy("row", "template").orderBy("place")
    run = of_template.rangeBetween(0, 1)
    length = F.least("template_pairs", F.col("last") - F.col("at") + 1)
    runs = (hits.withColumn("shared", F.size(F.collect_set("bigram").over(run)))
            .withColumn("size", F.col("shared") + length - F.count("*").over(run))
            .withColumn("end", F.max("at").over(run))
            .withColumn("similarity", 2 * F.col("shared") / (F.col("size") + F.col("template_size")))
            .where(F.col("similarity") >= least)
            # runs of one notice start within a fifth of its length; half of it is one unit here
            .withColumn("place", 2 * F.col("place")))
    near = Window.partitionBy("row").orderBy("at").rangeBetween(-longest, longest)
    middle = (F.col("at") + F.col("end")) / 2
    return (runs.withColumn("closest", F.max("similarity").over(of_template.rangeBetween(-1, 1)))
            .where("similarity = closest").withColumn("fit", fit(F.col("shared")))
            .withColumn("others", F.collect_set(F.struct("at", "end", "fit")).over(near))
            .where(~F.exists("others", lambda o: (o.fit > F.col("fit")) & middle.between(o.at, o.end))))


def find_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """Licences in ``docs(doc_id, text)``: ``(doc_id, licence, similarity)``, one row each.

    The whole text, each paragraph, each line and each run of words as long as
    a template are compared to the templates by the Dice coefficient of their
    word bigrams; a licence gets the largest value, from ``least`` on.
    Where several templates match the same words, the closest decides, so a
    version is not taken for another one.  A passage
    needs no comparison where the numbers of bigrams alone keep the coefficient
    below ``least``.  Texts without any of the words that a match needs are not
    taken apart, and only bigrams of templates are ever shuffled.  Null and empty texts hold no
    licence; repeated rows repeat their result.
    """
    session = docs.sparkSession
    entries = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"), F.lit(k).alias("template"))
                        for k, (name, text) in enumerate(templates)))
    known = (session.range(1).select(F.inline(entries))
             .select("licence", "template", normalised_words(F.col("text")).alias("words"))
             .select("licence", "template", (F.size("words") - 1).alias("template_pairs"),
                     word_bigrams(F.col("words")).alias("bigrams"))
             .select("licence", "template", "template_pairs", F.size("bigrams").alias("template_size"),
                     F.explode("bigrams").alias("bigram")))
    low, high = least / (2 - least), (2 - least) / least
    bigrams = defaultdict(list)
    for row in known.select("template", "bigram").collect():
        bigrams[row.template].append(row.bigram)
    sizes = min(map(len, bigrams.values())), max(map(len, bigrams.values()))
    anchors = anchor_words(list(bigrams.values()), low)

    texts = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
             .where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(anchors)})(?![\p{{L}}\p{{N}}])")))
    # neither a line nor a paragraph is longer than the text, so each is taken once
    passages = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")))
    found = (texts.select("doc_id", "row", F.posexplode(passages).alias("passage", "text"))
             .select("doc_id", "row", "passage", normalised_words(F.col("text")).alias("words"))
             .where(F.size("words") > low * sizes[0])
             .select("doc_id", "row", "passage", word_bigrams(F.col("words")).alias("bigrams"))
             .withColumn("size", F.size("bigrams"))
             .where(F.col("size").between(low * sizes[0], high * sizes[1]))
             .select("doc_id", "row", "passage", "size", F.explode("bigrams").alias("bigram")))
    shared = (found.join(F.broadcast(known), "bigram")
              .where(F.col("size").between(low * F.col("template_size"), high * F.col("template_size")))
              .groupBy("doc_id", "row", "passage", "size", "licence", "template", "template_size").count())
    dice = 2 * F.col("count") / (F.col("size") + F.col("template_size"))
    whole = (shared.withColumn("similarity", dice).where(F.col("similarity") >= least).withColumn("fit", fit(F.col("count")))
             .withColumn("best", F.max("fit").over(Window.partitionBy("row", "passage"))).where("fit = best"))

    pairs = (texts.select("doc_id", "row", normalised_words(F.col("text")).alias("words"))
             .select("doc_id", "row", (F.size("words") - 2).alias("last"),
                     F.posexplode(neighbours(F.col("words"))).alias("at", "bigram")))
    columns = ["row", "doc_id", "licence", "similarity"]
    longest = max(len(text.split()) for _, text in templates) * 2
    licences = F.collect_set("licence").over(Window.partitionBy("row"))
    versioned = F.exists("licences", lambda x: x.startswith(F.concat("licence", F.lit("-"))))
    return (whole.select(columns).union(best_runs(pairs, known, least, longest).select(columns))
            .groupBy("row", "doc_id", "licence").agg(F.max("similarity").alias("similarity"))
            .withColumn("licences", licences).where(~(F.col("licence").isin(*_UNVERSIONED) & versioned))
            .select("doc_id", "licence", "similarity"))
