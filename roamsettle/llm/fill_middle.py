"""Fill-in-the-middle training texts, cut at whole lines or characters.

A text is cut into prefix, middle and suffix at two of its unit ends, and the
parts are put together in an order that has the middle last, each behind its
mark. The cuts are found on eight bytes at a time: the UTF-8 bytes of a batch
are read as 64-bit words, bytes that end a unit are marked by arithmetic on
whole words, the marks of each word are counted, the word that holds the wanted
mark is searched in the running total, and the mark is then picked inside it.
Only the two cut places leave the Python worker; Spark cuts and joins the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import string_bytes

UNITS = ("line", "character")

_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_LINE_FEEDS = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE, _SEVEN = np.uint64(1), np.uint64(7)


@dataclass(frozen=True)
class Marks:
    """Texts put before the three parts. The first character of a mark must not
    occur again in any of them, so that outputs can be read back."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class UnitEnds:
    """Places after the bytes that end a unit, in a run of UTF-8 bytes. With
    lines these are the line feeds, with characters their last bytes."""

    def __init__(self, raw: np.ndarray, unit: str):
        padded = np.zeros(len(raw) // 8 * 8 + 16, np.uint8)
        padded[:len(raw)] = raw
        words = padded.view("<u8")
        if unit == "line":
            other = words ^ _LINE_FEEDS     # zero in the bytes looked for
            self.marks = ~(((other & _LOW) + _LOW) | other | _LOW)
        else:
            inner = words & ~(words << _ONE) & _HIGH    # bytes 10xxxxxx go on with a character
            first = inner ^ _HIGH
            self.marks = first >> np.uint64(8) | np.append(first[1:], _HIGH) << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def count(self, place: np.ndarray) -> np.ndarray:
        """Number of unit ends among the bytes before each place."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        below = (_ONE << (byte << np.uint64(3))) - _ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place right after the unit end of each number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, marks = number - self.before[word], self.marks[word]
        for step in range(1, 8):
            marks = np.where(left > step, marks & (marks - _ONE), marks)
        bit = np.bitwise_count((marks & (~marks + _ONE)) - _ONE)
        return (word << 3) + (bit >> 3) + 1


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> pa.StructArray:
    """Number of units of each text, and the bytes before its two cuts: after
    ``first % (units + 1)`` and ``second % (units + 1)`` units, the lesser first."""
    raw, ends = string_bytes(texts.cast(pa.string()))
    found = UnitEnds(raw, unit)
    starts, stops = ends[:-1], ends[1:]
    known = found.count(starts)
    closed = found.count(stops) - known
    last = np.zeros(len(texts), np.int64)
    full = stops > starts
    last[full] = found.count(stops[full]) == found.count(stops[full] - 1)   # text after the last unit end
    units = closed + last
    chosen = np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0)
    places = []
    for number in chosen:
        place = np.where(number > closed, stops - starts, 0)
        inside = (number > 0) & (number <= closed)
        place[inside] = found.after(known[inside] + number[inside]) - starts[inside]
        places.append(pa.array(place))
    return pa.StructArray.from_arrays([pa.array(units), *places], ["units", "from", "to"])


def _draw(place: int) -> Column:
    """An unsigned number from 8 hexadecimal digits of the row's hash."""
    return F.conv(F.substring("_draws", 1 + 8 * place, 8), 16, 10).cast("long")


def fill_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7,
                marks: Marks = Marks()) -> DataFrame:
    """``doc_id``, ``units``, ``form``, the three parts and ``output`` per row.

    ``percent`` of the texts are rearranged, ``suffix_first`` per cent of these
    with the suffix before the prefix (form ``spm``, else ``psm``). Empty texts
    and texts that hold a mark stay ``plain``: null parts, and the text as
    output. A null text counts as empty. All draws depend on ``seed`` and
    ``doc_id`` alone, so repeated rows come out alike. Other columns are
    ignored; an empty table gives an empty one.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")

    @F.arrow_udf("struct<units: long, `from`: long, `to`: long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_places(texts, first.to_numpy(), second.to_numpy(), unit)

    text = F.col("_text")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
                       .alias("_draws"))
    marked = F.lit(False)
    for mark in (marks.prefix, marks.suffix, marks.middle):
        marked = marked | F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (_draw(2) % 100 >= percent), "plain")
            .when(_draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "_text", form.alias("form"), cut("_text", _draw(0), _draw(1)).alias("_cut"))
    raw, start, stop = text.cast("binary"), F.col("_cut.from").cast("int"), F.col("_cut.to").cast("int")
    moved = F.col("form") != "plain"

    def part(at: Column, size: Column) -> Column:
        return F.when(moved, F.substring(raw, at + 1, size).cast("string"))

    rows = rows.select("doc_id", F.col("_cut.units").alias("units"), "form", "_text",
                       part(F.lit(0), start).alias("prefix"), part(start, stop - start).alias("middle"),
                       part(stop, F.octet_length(text) - stop).alias("suffix"))
    head, tail = F.concat(F.lit(marks.prefix), "prefix"), F.concat(F.lit(marks.suffix), "suffix")
    output = F.when(~moved, text).otherwise(F.concat(
        F.when(F.col("form") == "spm", F.concat(tail, head)).otherwise(F.concat(head, tail)), F.lit(marks.middle), "middle"))
    return rows.select("doc_id", "units", "form", "prefix", "middle", "suffix", output.alias("output"))


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text, read from an output and its form alone."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring(output, F.length(F.substring_index(output, left, 1)) + len(left) + 1,
                                             F.length(output)), right, 1)

    middle = F.substring_index(output, marks.middle, -1)
    return (F.when(form == "psm", F.concat(between(marks.prefix, marks.suffix), middle, between(marks.suffix, marks.middle)))
            .when(form == "spm", F.concat(between(marks.prefix, marks.middle), middle, between(marks.suffix, marks.prefix)))
            .otherwise(output))
