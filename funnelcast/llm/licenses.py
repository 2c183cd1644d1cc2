"""Finds licence notices in documents, also slightly altered ones.

Templates and overlapping windows of the text are compared by MinHash over word
shingles. Windows come in sizes that fit the templates: a notice of n shingles lies
whole in a window of at most 2.5 n, so their similarity is at least 0.4, or 0.3 when a
fifth of the notice has changed. With 24 bands of one row such a window meets its
template with a probability above 0.9998. Every meeting is then verified by the exact
share of the template's shingles in that place.

Passages of licence texts have at least 29 words and five-word shingles, so they are found
with any one word changed. One-line notices are known by the licence's name in its usual
surroundings; these few words are compared by pairs and must all be there, while the
rest of the line is free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelcast.llm.dart_minhash import SHINGLE, mix, ordered_shingles, text_batches

BANDS = 24
CONTAINMENT = 0.8
PUNCTUATION = b"!\"#$%&'()*+,/:;<=>?@[\\]^_`{|}~"

# Passages of the licences' own texts and of the headers that they recommend.
PASSAGES = {
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                "(at your option) any later version.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met: Redistributions of source code must retain the above copyright "
                    "notice, this list of conditions and the following disclaimer.",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
               "option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
               "option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                "(at your option) any later version.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
}

# What one-line notices call the licences. Names that are ordinary words count only next to words of licensing.
FULL_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "AGPL 3.0", "AGPL v3"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3", "GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "LGPL version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPL version 3", "LGPL v3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License version 2.0", "MPL 2.0"],
} | {f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"Creative Commons {name} 4.0"] for kind, name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
SHORT_NAMES = {"ISC": "ISC", "MIT": "MIT", "Unlicense": "Unlicense", "GPL-2.0": "GPLv2", "GPL-3.0": "GPLv3",
               "AGPL-3.0": "AGPLv3", "LGPL-3.0": "LGPLv3", "CC0-1.0": "CC0"}
SURROUNDINGS = ["{} License", "{} Licence", "under {}", "under the {}", "under an {}", "under a {}"]


def _notices() -> Iterator[tuple[str, str, int, float]]:
    """License, words, shingle length and least containment of every template."""
    yield from ((name, text, SHINGLE, CONTAINMENT) for name, text in PASSAGES.items())
    for name, texts in FULL_NAMES.items():
        yield from ((name, text, 2, 1.0) for text in texts)
    for name, short in SHORT_NAMES.items():
        yield from ((name, form.format(short), 2, 1.0) for form in SURROUNDINGS)
    for name in PASSAGES | FULL_NAMES | SHORT_NAMES:
        for identifier in (name, f"{name}-only", f"{name}-or-later") if "GPL" in name else (name,):
            yield name, f"SPDX-License-Identifier: {identifier}", 2, 1.0
        if name not in SHORT_NAMES.values():
            yield from ((name, form.format(name), 2, 1.0) for form in SURROUNDINGS)


# A text under the second licence holds the passage of the first one too.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}


def _words(text: str) -> list[bytes]:
    """Lower-case words without punctuation; a final full stop goes, one inside a version number stays."""
    plain = text.encode().lower().translate(None, PUNCTUATION).replace(b". ", b" ").replace(b".\n", b"\n")
    return plain.rstrip(b". \n").split()


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values from a place on; windows at the end are shorter."""
    out, size = np.r_[values, np.full(width, np.iinfo(np.uint64).max, np.uint64)], 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:len(values)], out[width - size:][:len(values)])


def _matches(hashes: np.ndarray, text_of: np.ndarray, templates: list[tuple[str, np.ndarray, float]]
             ) -> Iterator[tuple[int, str, float, int, int]]:
    """Text, license, containment, first and last shingle of each template's best place in each text."""
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
    begins = np.searchsorted(text_of, text_of)
    by_width: dict[tuple[int, bool], list[int]] = {}
    for i, (_, own, least) in enumerate(templates):
        whole = least == 1
        by_width.setdefault((len(own) if whole else 1 << (len(own) - 1).bit_length(), whole), []).append(i)
    met: list[set[int]] = [set() for _ in templates]
    for (width, whole), members in by_width.items():
        step = 1 if whole else max(1, width // 4)
        # A notice that must be there whole fills one of the windows of its size, so one band always meets it.
        for seed in seeds[:1] if whole else seeds:
            minima = _window_minima(mix(hashes ^ seed), width + step - 1)[::step]
            wanted = np.array([mix(templates[i][1] ^ seed).min() for i in members])
            order = np.argsort(wanted)
            at = np.minimum(np.searchsorted(wanted[order], minima), len(wanted) - 1)
            for place in np.flatnonzero(wanted[order][at] == minima).tolist():
                for k in np.flatnonzero(wanted == minima[place]).tolist():
                    met[members[k]].add(place * step)
    for (name, own, least), places in zip(templates, met):
        width, best = len(own), {}
        for place in sorted(places):
            # The notice may begin before the window or end after it.
            low, high = max(0, place - width), place + 3 * width
            for text in np.unique(text_of[place:place + 2 * width]).tolist():
                here = np.arange(low, min(high, len(hashes)))
                here = here[text_of[here] == text]
                hit = here[np.isin(hashes[here], own)]
                share = len(np.unique(hashes[hit])) / width
                if share >= least and share > best.get(text, (0,))[0]:
                    best[text] = share, int(hit[0] - begins[hit[0]]), int(hit[-1] - begins[hit[0]])
        yield from ((text, name, *found) for text, found in best.items())


def _best(matches: list[tuple[int, str, float, int, int]]) -> list[tuple[int, str, float, int]]:
    """One match per text and license; of matches that overlap, the closest one, or the longest of equal ones."""
    kept: dict[int, dict[str, tuple[float, int, int]]] = {}
    for text, name, share, first, last in sorted(matches, key=lambda m: (m[0], -m[2], m[3] - m[4], m[1])):
        own = kept.setdefault(text, {})
        if name not in own and all(last < a or first > b for _, a, b in own.values()):
            own[name] = share, first, last
    return [(text, name, share, first) for text, own in kept.items() for name, (share, first, _) in own.items()
            if PART_OF.get(name) not in own]


def license_notices(docs: DataFrame) -> DataFrame:
    """doc_id, license, containment and place (first word) of the best match of each licence in each document.

    Case and punctuation don't matter. NULL and empty texts have no matches. Repeated
    rows give repeated matches; columns but doc_id and text are ignored.
    """
    templates: dict[int, list[tuple[str, np.ndarray, float]]] = {}
    for name, text, length, least in dict.fromkeys(_notices()):
        templates.setdefault(length, []).append((name, np.unique(ordered_shingles([_words(text)], length)[0]), least))

    def find(split: list[list[bytes]]) -> list[tuple[int, str, float, int]]:
        return _best([m for length, own in templates.items() for m in _matches(*ordered_shingles(split, length), own)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for whole in batches:
                for batch, texts in text_batches(whole):
                    found = find([_words(t) for t in texts])
                    rows, names, shares, places = zip(*found) if found else [()] * 4
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                         pa.array(shares, pa.float64()), pa.array(places, pa.int64())],
                        ["doc_id", "license", "containment", "place"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, containment double, place long")
