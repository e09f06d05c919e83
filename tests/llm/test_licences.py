"""Licences of made-up files, against a plain cosine of all their texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from roamsettle.llm import licences
from roamsettle.llm.licence_texts import NOTICES, TEXTS, read_templates

TEXT = dict(TEXTS)
INSTALLED = "/usr/share/common-licenses"
HOLDER = "Copyright (c) 2019, 2021 Nova Example\nAll rights reserved.\n"


def commented(mark: str, text: str) -> str:
    return "".join(f"{mark} {line}\n" for line in text.split("\n"))


FILES = [
    ("a/LICENSE", "The MIT License (MIT)\n\n" + HOLDER + "\n" + TEXT["MIT"]),
    ("a/code.py", "import os\nprint(os.name)"),
    ("a/gnu.py", "#!/usr/bin/python\n" + commented("#", HOLDER + TEXT["GPL-3.0"]) + "\nimport os\n" * 500),
    ("a/gnu2.c", "/*\n" + HOLDER + TEXT["LGPL-2.1"] + "\n*/\nint main() { return 0; }"),
    ("b/COPYING.txt", HOLDER + TEXT["BSD-3-Clause"]),
    ("b/deep/er/notes", "nothing here"),
    ("b/deep/isc.js", commented("//", HOLDER + TEXT["ISC"]) + "run()"),
    ("b/deep/LICENCE", HOLDER + TEXT["BSD-2-Clause"]),
    ("c/apache.sql", commented("--", TEXT["Apache-2.0"]) + "select 1"),
    ("c/page.html", "<!-- " + TEXT["MPL-2.0"]),
    ("c/text", "Some text.\nLicensed under CC BY-SA 4.0.\nMore text."),
    ("c/gnu", "This work is licensed under the GNU General Public License, version 2."),
    ("c/comment.py", "# Adds the numbers of a list.\nsum([1])"),
    ("c/none", None), ("c/empty", ""), (None, "Some text."), ("c/text", "plain"),
]


def test_standard_headers_and_files_are_recognised(spark):
    rows = licences.scan_licences(spark.createDataFrame([(*f, 1.0) for f in FILES], "path string, text string, cosine double")).collect()
    assert len(rows) == len(FILES)
    got = {(r.path, r.licensed_by): r.licence for r in rows}
    assert got == {
        ("a/LICENSE", "a/LICENSE"): "MIT", ("a/code.py", "a/LICENSE"): "MIT", ("a/gnu.py", "a/gnu.py"): "GPL-3.0",
        ("a/gnu2.c", "a/gnu2.c"): "LGPL-2.1", ("b/COPYING.txt", "b/COPYING.txt"): "BSD-3-Clause",
        ("b/deep/er/notes", "b/deep/LICENCE"): "BSD-2-Clause", ("b/deep/isc.js", "b/deep/isc.js"): "ISC",
        ("b/deep/LICENCE", "b/deep/LICENCE"): "BSD-2-Clause", ("c/apache.sql", "c/apache.sql"): "Apache-2.0",
        ("c/page.html", "c/page.html"): "MPL-2.0", ("c/text", "c/text"): "CC-BY-SA-4.0", ("c/gnu", "c/gnu"): "GPL-2.0",
        ("c/comment.py", None): None, ("c/none", None): None, ("c/empty", None): None, (None, None): None, ("c/text", None): None}


def words(text: str) -> list[str]:
    return re.sub(r"[^\w.\-]+|_|\.(?=\s|$)", " ", text.lower()).split()


def test_lines_equal_a_plain_cosine(spark):
    """The filter by marking words loses no line near a notice."""
    lines = [text for _, text in NOTICES] + [
        "licensed under the apache license", "mit license", "Released under the MIT License by Nova", "cc by 4.0", "the the the of",
        "Licensed under the GNU General Public License version 3", "Released under the Apache License, Version 2.0", "x y z"]
    weights = Counter(w for line in lines for w in set(words(line)))
    known = {w for _, text in [*NOTICES, *TEXTS] for w in words(text)}
    weigh = lambda w: math.log((1 + len(lines)) / (1 + (weights[w] if w in known else 0))) + 1

    def vector(text):
        full = {w: n * weigh(w) for w, n in Counter(words(text)).items()}
        return full, math.sqrt(sum(v * v for v in full.values()))

    templates = [vector(text) for _, text in NOTICES]
    rows = [(str(i), line) for i, line in enumerate(lines)]
    got = {int(r.path): r for r in licences.match_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    for i, line in enumerate(lines):
        own, size = vector(line)
        best = max(sum(v * other.get(w, 0) for w, v in own.items()) / size / length for other, length in templates)
        assert (got[i].licence is not None) == (best >= licences.LEAST_COSINE), line
        if got[i].licence:
            assert got[i].cosine == pytest.approx(best), line


@pytest.mark.skipif(not os.path.isdir(INSTALLED), reason="no licence texts installed")
def test_full_texts_are_recognised(spark):
    """Licence files as projects ship them, with templates read from a folder."""
    full = read_templates(INSTALLED, {"GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "Apache-2.0": "Apache-2.0",
                                      "MPL-2.0": "MPL-2.0"})
    rows = [(f"{name}/LICENSE", "Nova Example's library\n\n" + text.replace("\n\n", "\r\n\r\n")) for name, text in full]
    got = licences.scan_licences(spark.createDataFrame(rows, "path string, text string"), texts=[*TEXTS, *full]).collect()
    assert {r.path: r.licence for r in got} == {f"{name}/LICENSE": name for name, _ in full}


def test_no_files(spark):
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []
