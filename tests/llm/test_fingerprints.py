"""Fingerprints and their groups, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from roamsettle.llm import fingerprints, golay


def test_golay_code_is_perfect():
    homes = golay.home(np.arange(1 << golay.BITS, dtype=np.uint32))
    assert (np.bincount(homes, minlength=4096) == 2048).all()


def test_close_fingerprints_share_a_key():
    chance = np.random.default_rng(2)
    one = chance.integers(0, 1 << 63, 20_000, dtype=np.uint64) << np.uint64(1)
    other = one.copy()
    for _ in range(fingerprints.MOST_DIFFERENT):
        other ^= np.uint64(1) << chance.integers(0, 64, len(one), dtype=np.uint64)
    keys, rows = fingerprints.fuzzy_keys(one)
    known = set(zip(keys.tolist(), rows.tolist()))
    keys, rows = fingerprints.fuzzy_keys(other)
    assert len({row for key, row in zip(keys.tolist(), rows.tolist()) if (key, row) in known}) == len(one)


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("abcdéF") for _ in range(4))
    texts = [None, "", " \n", "short", "Short", "two words", "same " * 50]
    for size in (5, 60, 400, 400):
        text = [word() for _ in range(size)]
        for _ in range(60):     # a drifting chain of near copies
            text[chance.randrange(size)] = word()
            texts.append(" ".join(text))
    texts += [" ".join(word() for _ in range(80)) for _ in range(100)]
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if least[i] != least[j] and (a ^ b).bit_count() <= 4:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    assert got == {i + 5: (f"{p:016x}", c + 5) for i, (p, c) in enumerate(zip(prints, least))}
    assert len({c for _, c in got.values()}) < len(texts) - 100
    assert fingerprints.fingerprint_groups(docs.limit(0)).collect() == []


def test_frequent_keys_in_blocks(spark):
    chance = random.Random(3)
    near = {sum(1 << bit for bit in chance.sample(range(64), 3)) for _ in range(300)}
    prints = spark.createDataFrame([(p - (p >> 63 << 64),) for p in near], "fingerprint long")

    def groups(links):
        names = {p: p for p, in prints.collect()}
        find = lambda x: x if names[x] == x else find(names[x])
        for a, b in links.collect():
            names[find(a)] = find(b)
        return sorted(sorted(x for x in names if find(x) == root) for root in {find(x) for x in names})

    assert groups(fingerprints.fingerprint_links(prints, block=20)) == groups(fingerprints.fingerprint_links(prints))
