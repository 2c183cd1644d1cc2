"""Licence notices, whole and altered. All texts are made up for the tests but for the notices themselves."""

from __future__ import annotations

import random

from funnelcast.llm.licenses import PASSAGES, license_notices

rng = random.Random(2)


def prose(n: int) -> str:
    return " ".join("".join(rng.choices("bcdfgaeiou", k=rng.randint(2, 8))) for _ in range(n))


def found(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    out: list[set] = [set() for _ in texts]
    for r in license_notices(df).collect():
        out[r["doc_id"]].add(r["license"])
    return out


def test_one_line_notices(spark):
    lines = {"Licensed under the MIT License": "MIT", "Released under an MIT License.": "MIT", "Licensed under CC BY 4.0.": "CC-BY-4.0",
             "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
             "Distributed under the GNU Lesser General Public License, version 3.": "LGPL-3.0", "Available under the ISC licence": "ISC",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
             "licensed under cc by-nc 4.0": "CC-BY-NC-4.0", "Code: BSD 3-Clause.": "BSD-3-Clause"}
    assert found(spark, [f"{prose(40)}\n{line}\n{prose(9)}" for line in lines]) == [{name} for name in lines.values()]


def test_passages_are_found_with_any_one_word_changed(spark):
    names, texts = [], []
    for name, text in PASSAGES.items():
        words = text.split()
        for i in range(len(words)):
            names.append(name)
            texts.append(" ".join([prose(15), *words[:i], "changed", *words[i + 1:], prose(15)]))
    missed = [(name, text) for name, text, got in zip(names, texts, found(spark, texts)) if not got]
    assert not missed
    whole = found(spark, [prose(30) + " " + text for text in PASSAGES.values()])
    assert whole == [{name} for name in PASSAGES]


def test_bsd_texts_are_told_apart_and_other_texts_have_none(spark):
    two, three = PASSAGES["BSD-2-Clause"], PASSAGES["BSD-2-Clause"] + "\n" + PASSAGES["BSD-3-Clause"]
    assert found(spark, [two, three, None, "", prose(500), "She studied at the MIT and got her driving license."]) == [
        {"BSD-2-Clause"}, {"BSD-3-Clause"}, set(), set(), set(), set()]
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
