"""What page training learns from."""

from __future__ import annotations

import random

from roamsettle.llm import page_text


def test_long_pages_are_trained_on_whole():
    blocks = [(("html", "body", "article", "p"), f"text {i}") for i in range(300)] + [(("html", "body", "footer"), "the end")]
    made, truth = page_text._example(blocks, random.Random(1))
    assert {text for _, text in blocks} <= {text for _, text in made}
    assert len(made) == len(truth) and truth[-1] == 0
