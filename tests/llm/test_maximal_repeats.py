"""Maximal repeats against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from funnelcast.llm.repeats import maximal_repeats

rng = random.Random(9)


def test_groups_equal_brute_force():
    for letters, least in ((b"ab", 3), (b"a", 2), (b"abcd", 2)):
        texts = [bytes(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(30)]
        bucket = np.sort([rng.randrange(6) for _ in texts])
        where = defaultdict(set)
        for i, text in enumerate(texts):
            for a in range(len(text)):
                for b in range(a + least, len(text) + 1):
                    where[bucket[i], text[a:b]].add((i, a))
        side = lambda i, at: texts[i][at] if 0 <= at < len(texts[i]) else (i, at)
        want = {(frozenset(places), len(word)) for (_, word), places in where.items() if len(places) > 1
                and len({side(i, a - 1) for i, a in places}) > 1 and len({side(i, a + len(word)) for i, a in places}) > 1}
        found = defaultdict(set)
        for group, text, place, length in zip(*(x.tolist() for x in maximal_repeats(texts, bucket, least))):
            found[group, length].add((text, place))
        assert {(frozenset(places), length) for (_, length), places in found.items()} == want and want
