"""Licence notices against a plain comparison with all templates."""

import re

from tidewater.llm.licences import TEMPLATES, find_licences


def pairs(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(pairs(text))


OWN = [(name, pairs(template), bigrams(template)) for name, template in TEMPLATES]


def brute_force(text, least=0.8):
    matches = []
    for part in {text, *re.split(r"\n\s*\n", text), *text.split("\n")} if text else ():
        a = bigrams(part)
        fits = [(5 * len(a & b) - 2 * (len(a) + len(b)), 2 * len(a & b) / (len(a) + len(b)), name) for name, _, b in OWN]
        fits = [f for f in fits if f[1] >= least]
        matches += [(name, dice) for fit, dice, name in fits if fit == max(fits)[0]]
    # runs as long as a template, from each shared pair on
    words, runs = pairs(text or ""), []
    for name, own, known in OWN:
        of_template = []
        for at in (i for i, pair in enumerate(words) if pair in known):
            run = words[at:at + len(own)]
            shared = len(known & set(run))
            size = shared + sum(p not in known for p in run)
            if (dice := 2 * shared / (size + len(known))) >= least:
                end = at + max(i for i, p in enumerate(run) if p in known)
                of_template.append((at, end, 5 * shared - 2 * (size + len(known)), dice, name))
        runs += [r for r in of_template
                 if r[3] == max(o[3] for o in of_template if 2 * abs(o[0] - r[0]) <= len(own) - 0.5)]
    matches += [(r[4], r[3]) for r in runs if not any(o[2] > r[2] and o[0] <= (r[0] + r[1]) / 2 <= o[1] for o in runs)]
    found = {}
    for name, dice in matches:
        found[name] = max(dice, found.get(name, 0))
    return {(k, round(v, 9)) for k, v in found.items() if not any(x.startswith(k + "-") for x in found)}


def test_matches_comparison_with_all_templates(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    full = TEMPLATES[5][1]
    # texts made up for the test: whole licences with changes, notices inside other text, odd rows
    texts = [r.text for r in documents] + [
        None, "", "word", "\n\n \n", full, full.replace("free of charge", "at no cost").upper(), "Intro.\n\n" + full + "\n\nEnd.",
        "x " * 200_000, "released under the mit license", "Text\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
        "Released under the MIT License. " * 3, full.replace(".", ".\n")]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    got = {}
    for r in find_licences(rows).collect():
        got.setdefault(r.doc_id, set()).add((r.licence, round(r.similarity, 9)))
    assert got == {i: found for i, t in enumerate(texts) if (found := brute_force(t))}
    assert sum("Licensed under" in (t or "") for t in texts) <= len(got)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, TEMPLATES[0][1])] * 2 + [(None, TEMPLATES[0][1])], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.licence) for r in find_licences(rows).collect()) == [
        ("1", "Apache-2.0"), ("1", "Apache-2.0"), ("None", "Apache-2.0")]
    assert find_licences(rows.where("false")).count() == 0


def test_notice_across_paragraphs_and_inside_a_line(spark):
    # source files made up for the test
    notice = next(t for name, t in TEMPLATES if name == "MIT" and "granted" in t)
    broken = notice.replace("conditions:", "conditions:\n\n").replace("of\n     the Software. THE", "of\n the Software.\n\nTHE")
    assert broken.count("\n\n") == 2
    source = "/*\nCopyright (c) 2020 Jane Doe\n\n" + broken + "\n*/\n\n" + "".join(f"int add{i}(int a{i}) {{ return a{i} + {i}; }}\n" for i in range(40))
    texts = [source, " ".join(source.split()), "Copyright (c) 2020 Jane Doe. Released under the MIT License. All of it."]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.similarity) for r in got) == [(i, "MIT", 1.0) for i in range(3)]


def test_usual_wordings_and_versions(spark):
    # notices made up for the test, each inside other text
    notices = {
        "Licensed under the MIT License.": "MIT", "This project is licensed under the MIT License.": "MIT",
        "Licensed under the GNU General Public License v3.0.": "GPL-3.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Use it under the GNU Lesser General Public License v2.1.": "LGPL-2.1", "SPDX-License-Identifier: Zlib": None,
        "Licensed under the GNU General Public License.": "GPL", "Available under the BSD 3-Clause License.": "BSD-3-Clause",
        **{text.replace(". ", ".\n\n"): name for name, text in TEMPLATES if len(text) > 150}}
    texts = [f"Some words before it.\n{n}\nAnd others after it, {i} of them." for i, n in enumerate(notices)]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, n) for i, n in enumerate(notices.values()) if n]
