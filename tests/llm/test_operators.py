"""The corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roamsettle.llm import (decontamination, language, licences, line_quality, ngrams, packing, page_text, quality_rules,
                            token_files, url_filter)
from roamsettle.llm.tokens import Encoder

ODD = [None, "", " ", "a", "\n\n", "two  spaces", " lead", "tab\tand\nline", "Ünï cödé!", "don't <|endoftext|> stop",
       "same words same words same words", "x" * 5000]


def prose(chance, n, letters="abcdefg"):
    return " ".join("".join(chance.choice(letters) for _ in range(chance.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    chance = random.Random(3)
    texts = ODD + [prose(chance, chance.choice([3, 40, 900, 3000])) for _ in range(25)]
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in ODD] + [prose(random.Random(1), 50),
        "Çà ÉTÉ straße ÿÀ don't we'LL naïve, e\u0301te\u0301 ªº µm ×÷ İx Ωσς I’m a_b x9y " + prose(random.Random(2), 300, "aéÉßTHEñ")]
    ids, ends = Encoder(path).encode(pa.array(texts), 2)
    plain = Tokenizer.from_file(path)
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_on_random_white_space(name):
    chance = random.Random(5)
    parts = ["a", "Word", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "e\u0301", "'s", "...", "w.", ",", "<",
             "<|endoftext|>", "<|startoftext|>", "|endoftext", "\u65e5\u672c", "12", "\x1c", "\x85", "\u2028", "\0"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(14))) for _ in range(5000)]
    ids, ends = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(pa.array(texts), 2)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [e.ids + [2] for e in plain]


def test_token_files_round_trip(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, str(tmp_path / "ids"), path, 2)
    rows = token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    plain, before = Tokenizer.from_file(path), 0
    for row, (_, text, _) in zip(rows, documents.orderBy("doc_id").collect(), strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids))
        before += len(ids)


def test_packing_places_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents, path, 1).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, text, _ in documents.collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.concatenate(own.token_ids.tolist()).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
        total = own.length.sum()
        assert total <= 2048 and total & (total - 1) == 0


def test_packing_brings_related_documents_together(spark):
    """Made-up documents on 30 subjects, stored far from each other."""
    chance = random.Random(8)
    subjects = [[prose(chance, 1, "bcdfghjklmnpqrstvwxz") for _ in range(40)] for _ in range(30)]
    common = prose(chance, 200).split()
    rows = [(i, " ".join(chance.choice(subjects[i % 30] if chance.random() < 0.4 else common) for _ in range(60)))
            for i in range(1500)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(6)
    pieces = packing.pack_documents(docs, path, 1, keep_ids=False).toPandas()
    assert pieces.groupby("doc_id").length.sum().eq(pieces.groupby("doc_id").doc_tokens.first()).all()
    subject = pieces.doc_id % 30
    most = pieces.groupby(["sequence_id", subject]).length.sum().groupby("sequence_id").max().sum()
    assert most / pieces.length.sum() > 0.7     # by chance it would be below 0.2


def test_packing_an_empty_table_and_many_tiny_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    nothing = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack_documents(nothing, path, 1).count() == 0
    tiny = spark.range(6000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', null) as text")
    pieces = packing.pack_documents(tiny, path, 1, keep_ids=False).toPandas()
    assert pieces.length.sum() == 9000 and pieces.groupby("sequence_id").length.sum().max() == 2048


def test_mean_weights_over_several_blocks(monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK", 7)
    chance = np.random.RandomState(5)
    for lengths in [0, 3, 7, 0, 0, 30, 4, 1, 0], [7, 7], [0], []:
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        index, weights = chance.randint(0, 50, ends[-1]), chance.rand(50, 3)
        plain = [weights[index[a:b]].mean(axis=0) if b > a else np.zeros(3) for a, b in zip(ends, ends[1:])]
        assert np.allclose(ngrams.mean_weights(weights, index, ends), np.reshape(plain, (len(lengths), 3)))


def test_languages_of_odd_texts(spark, documents):
    """Made-up languages that differ in their letters."""
    chance = random.Random(4)
    rows = [(i, prose(chance, 30, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(80)]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    new = [(i, prose(chance, 12, "abcde" if i % 2 else "vwxyz"), None) for i in range(40)] + [(40, None, 1), (41, " 12", 1)]
    found = language.predict_languages(spark.createDataFrame(new, "doc_id int, text string, score int"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: "one" if i % 2 else "two" for i in range(40)} | {40: "und", 41: "und"}
    kept = language.keep_languages(documents, model, 0.0)
    assert kept.columns == documents.columns
    assert kept.count() == documents.where("text rlike '[a-zA-Z]'").count()
    assert language.predict_languages(documents.limit(0), model).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[window] > 1 else set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_text_counts_equal_plain_python():
    texts = [t or "" for t in ODD] + ["a b\na b\n\n \na b # <é>", "x y z x y z x y"]
    counts = quality_rules.text_counts(pa.array(texts))
    assert list(zip(*[c.tolist() for c in counts.values()])) == [plain_counts(t) for t in texts]


def test_classifiers_on_held_out_texts():
    chance = random.Random(5)
    good = [prose(chance, 60) + "\n" + prose(chance, 30) for _ in range(80)]
    bad = [prose(chance, 10) + "\n" + prose(chance, 60).replace(" ", "### ") for _ in range(80)]  # made-up junk
    labels = [1] * 60 + [0] * 60
    for fit in (line_quality.fit_lines, quality_rules.fit_ngrams):
        scores = fit(good[:60] + bad[:60], labels).scores(pa.array(good[60:] + bad[60:] + ["", "a"]))
        assert (scores[:20] > 0.5).all() and (scores[20:40] < 0.5).all() and ((scores >= 0) & (scores <= 1)).all()
        assert fit([], []).scores(pa.array(["", "text"])).min() > 0.5
    other = [prose(chance, 40, "uvwxyz") for _ in range(60)]
    model = language.fit_languages(good[:60] + other[:50], ["one"] * 60 + ["two"] * 50)
    names, sure = language._predicted(model, pa.array([*good[60:], *other[50:], "", "12 !"]))
    assert names.tolist() == ["one"] * 20 + ["two"] * 10 + ["und"] * 2 and (sure[-2:] == 0).all()


def test_marginals_equal_enumeration():
    emission, links = np.array([0.3, -1.0, 0.8, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]])
    got, pairs = line_quality.marginals(emission, np.array([0, 3, 4]), links, np.ones(4))
    total, good = 0.0, np.zeros(3)
    for code in range(8):
        y = [code >> i & 1 for i in range(3)]
        weight = np.exp(sum(e * v for e, v in zip(emission, y)) + links[y[0], y[1]] + links[y[1], y[2]])
        total, good = total + weight, good + weight * np.array(y)
    assert np.allclose(got, [*(good / total), 1 / (1 + np.exp(-2.0))]) and np.isclose(pairs.sum(), 2)


def test_leaks_with_replaced_words(spark):
    chance = random.Random(9)
    items = [prose(chance, 30) for _ in range(4)]
    words = items[1].split()
    words[5], words[14], words[23] = "new", "other", "words"
    docs = [(1, prose(chance, 50) + " " + items[0].upper() + " " + prose(chance, 20)), (2, " ".join(words)),
            (3, prose(chance, 100)), (4, None), (5, " ".join(items[2].split()[:6])), (None, items[0]), (1, items[0])]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        list(enumerate([*items, None, "short"])), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1)}


@pytest.mark.parametrize("length", range(1, 14))
def test_masks_fit_between_all_allowed_replacements(length):
    for replaced in itertools.combinations(range(length), length // 4):
        assert any(not {k + start for k in mask} & set(replaced)
                   for mask in decontamination.masks(length) for start in range(length - mask[-1]))


def test_short_items_and_scattered_replacements_are_found(spark):
    chance = random.Random(4)
    items = [[f"w{i}x{k}" for k in range(n)] for i, n in enumerate([1, 2, 3, 4, 6, 7, 8, 11, 12, 13])]
    docs, expected = [], set()
    for i, item in enumerate(items):
        patterns = list(itertools.combinations(range(len(item)), len(item) // 4))
        for replaced in [(), *chance.sample(patterns, min(len(patterns), 12))]:
            words = ["other" if k in replaced else w for k, w in enumerate(item)]
            expected.add((len(docs), i, len(item) - len(replaced)))
            docs.append((len(docs), " ".join(["before", *words, "after"])))
    found = decontamination.find_leaks(
        spark.createDataFrame([*docs, (-1, "w3x0 w3x1 other other")], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.equal_words) for r in found.collect()} == expected


def test_passages_across_stretches_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", 20)
    item = [f"w{k}" for k in range(50)]
    docs = [(start * 100 + before, " ".join(["before"] * before + item[start:start + 13] + ["after"] * 30))
            for start in (0, 13, 19, 37) for before in range(0, 41, 4)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.equal_words) for r in found.collect()) == [(i, 7, 13) for i, _ in docs]


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = {"http://a.net/x": "net/", "http://A.Example.NET/en/1?q=/": "example.net/en/", "http://badnet/": None, None: None,
            "http://example.net/enter": "net/", "https://x.org/fr/#a": "org/fr/", "http://a.net": None, "a.net/": None, "x://": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "entry string, verdict string")).collect()
    assert {r.page_id: r.rule for r in got} == dict(enumerate(urls.values()))
    assert all(r.verdict == dict(rules).get(r.rule, "allow") for r in got)


def test_page_text_keeps_the_article():
    chance = random.Random(2)
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a>{}</a></li></ul></nav><article><h1>{}</h1><p>{}<br>b &amp; c"
            "<p>{}</p></article><footer>{}</footer></body>")
    made = [page.format(*(prose(chance, n) for n in (1, 5, 40, 60, 8))) for _ in range(60)]
    model = page_text.fit_blocks(made[:50])
    for html in made[50:]:
        blocks = page_text.text_blocks(html)
        keep = model.keep([b[0] for b in blocks], page_text.word_vectors([b[1] for b in blocks]), np.array([0, len(blocks)]))
        assert keep.tolist() == [False, True, True, True, False] and blocks[2][1].endswith(" b & c")
    assert page_text.text_blocks("") == []


def test_licences_are_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "code\nLicensed under CC BY-NC 4.0."),
             ("c/z.py", "code"), (None, None), ("a/w.py", None)]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/y.py": "CC-BY-NC-4.0", "c/z.py": None, None: None, "a/w.py": "MIT"}
