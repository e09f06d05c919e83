"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from roamsettle.llm import similar_sets


def all_pairs(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_texts():
    """Copies of copies with a few words changed each time, short texts,
    repeated texts and rows without any."""
    chance = random.Random(7)
    texts = [None, "", " \n", "One", "one", "one two", "One TWO", "one two three", "one two three four"]
    first = [f"w{chance.randrange(500)}" for _ in range(60)]
    family = [first]
    for _ in range(70):
        words = list(chance.choice(family))
        for _ in range(chance.randrange(1, 4)):
            words[chance.randrange(len(words))] = f"x{chance.randrange(900)}"
        family.append(words)
    texts += [" ".join(w) for w in family] + [" ".join(first)] * 5
    texts += [" ".join(f"w{chance.randrange(500)}" for _ in range(chance.randrange(2, 80))) for _ in range(30)]
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = similar_sets.similar_documents(docs, size, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, size, percent)
    groups = similar_sets.similar_texts(docs, size, percent)
    kept = similar_sets.keep_one_of_each(docs, groups)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in got})


def edited_copies(n):
    """Copies of one made-up text with up to a tenth of the words replaced:
    slightly edited ones are similar, heavily edited ones only share gaps."""
    chance = random.Random(3)
    first = [f"w{i}" for i in range(120)]
    return [(i, " ".join(f"x{chance.randrange(10**9)}" if chance.random() < i % 10 / 90 else w for w in first)) for i in range(n)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_large_groups_equal_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(similar_sets, "OUTRIGHT_SETS", 0)      # so that groups of some dozen sets count as large
    monkeypatch.setattr(similar_sets, "COLUMNS", 16)
    rows = made_up_texts() + [(i + 1000, t) for i, t in edited_copies(120)]
    got = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, size, percent)


def test_sets_of_a_large_group_meet_again_only_where_they_can_be_similar(spark, monkeypatch):
    met, stored = [], similar_sets.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "members":
            met.append(table.count())
        return table

    monkeypatch.setattr(similar_sets, "stored", counted)
    docs = spark.createDataFrame(edited_copies(1200), "doc_id long, text string")
    assert similar_sets.similar_documents(docs).count() == 1200
    assert met[0] > similar_sets.OUTRIGHT_SETS and sum(met[1:]) < 3 * met[0]


def test_one_row_is_kept_of_repeated_and_shared_identifiers(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two), (3, three), (3, three), (4, None), (4, None), (5, ""), (None, three),
            (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, extra_id string")
    kept = similar_sets.keep_one_of_each(docs, similar_sets.similar_texts(docs))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, one), (2, two), (3, three), (4, None), (5, ""), (None, "alone")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_documents(docs).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    chance = np.random.RandomState(1)
    for n in [4, 5, 9, 10, 11, 19, 40, 150, 700]:
        for _ in range(30):
            one = np.unique(chance.randint(1, 1 << 60, n).astype(np.uint64))
            most = (100 - percent) * len(one) // 100
            other = np.unique(one[chance.permutation(len(one))[most:]])
            found, owner = similar_sets.signatures(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]), percent)
            if most:
                assert set(found[owner == 0]) & set(found[owner == 1])


def test_sketches_differ_in_no_more_than_the_sets():
    chance = np.random.RandomState(2)
    for n in [1, 3, 7, 8, 60, 300, 1000]:
        one = np.unique(chance.randint(1, 1 << 60, n).astype(np.uint64))
        other = np.union1d(one[chance.rand(len(one)) < 0.8], chance.randint(1, 1 << 60, n // 3 + 1).astype(np.uint64))
        sketches = similar_sets._parities(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]))
        raw = [np.frombuffer(x, np.uint8) for x in sketches.to_pylist()]
        width = min(map(len, raw))
        a, b = [np.bitwise_xor.reduce(x.reshape(-1, width)) for x in raw]
        assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(one, other))
