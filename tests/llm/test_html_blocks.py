"""Elements whose content is no text, and those that only look like them."""

from __future__ import annotations

import pytest

from roamsettle.llm.html_blocks import text_blocks


@pytest.mark.parametrize("html, texts", [
    ("<p>one</p><svg class='i' data-x=\"a>b\"/><p>two</p>", ["one", "two"]),
    ("<p>one <svg/>two</p><svg><title>no</title></svg><p>three</p>", ["one two", "three"]),
    ("<svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg><p>one</p>", ["one"]),
    ("<title-bar>one</title-bar><select-box x=1>two</select-box><p>three</p>", ["one", "two", "three"]),
    ("<title>no</title><script src='x'/>no</script><p>one</p>", ["one"]),
])
def test_texts_of_blocks(html, texts):
    assert [text for _, text in text_blocks(html)] == texts


def test_custom_elements_have_names_of_their_own():
    assert text_blocks("<p-card>one<p>two</p>three</p-card>four") == [
        (("p-card",), "one"), (("p-card", "p"), "two"), (("p-card",), "three"), ((), "four")]
