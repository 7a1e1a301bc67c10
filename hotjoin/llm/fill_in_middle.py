"""Turn texts into fill-in-the-middle examples: the middle part comes last, after what stands around it.

Texts are kept as seekable compressed frames: pieces of a text that are compressed one by one, each with
the number of units and characters before it. A cut after any number of units decompresses one frame.
Examples and their digests are streamed from the frames in output order. The frames can be stored, so
that examples with other cuts, for another pass over the data, start from them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm.common import stored
from hotjoin.sources import tables

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16

_FRAME = "struct<units_before:long,chars_before:long,in_run:boolean,data:binary>"
_FRAMED = f"struct<units:long,chars:long,frames:array<{_FRAME}>>"
_EXAMPLE = "struct<prefix_chars:long,middle_chars:long,output:string,output_sha256:string>"
_FRAME_ARROW = pa.struct([("units_before", pa.int64()), ("chars_before", pa.int64()), ("in_run", pa.bool_()), ("data", pa.binary())])
_FRAMED_ARROW = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("frames", pa.list_(_FRAME_ARROW))])
_EXAMPLE_ARROW = pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())])


def starts(data: bytes, in_run: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Where units and where characters start in UTF-8 bytes, and whether these end in a run of letters.

    A unit is a run of ASCII letters or any other single character. ``in_run`` tells whether a letter
    comes just before the bytes.
    """
    codes = np.frombuffer(data, np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    char = codes & 0xC0 != 0x80
    return char & ~(letter & np.concatenate(([in_run], letter[:-1]))), char, bool(letter[-1])


def framed(text: str, size: int = FRAME_BYTES) -> dict:
    """The frames of a text and its numbers of units and characters."""
    data, compress = text.encode(), zstandard.ZstdCompressor().compress
    frames, at, units, chars, in_run = [], 0, 0, 0, False
    while at < len(data):
        end = min(at + max(size, 4), len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        unit, char, after = starts(data[at:end], in_run)
        frames.append({"units_before": units, "chars_before": chars, "in_run": in_run, "data": compress(data[at:end])})
        units, chars, in_run, at = units + int(unit.sum()), chars + int(char.sum()), after, end
    return {"units": units, "chars": chars, "frames": frames}


def cut(text: dict, after: int) -> tuple[tuple[int, int], int]:
    """The place after so many units of a framed text, as (frame, byte in the frame), and the characters before it."""
    if after >= text["units"]:
        return (len(text["frames"]), 0), text["chars"]
    k = bisect_right(text["frames"], after, key=lambda f: f["units_before"]) - 1
    frame = text["frames"][k]
    unit, char, _ = starts(zstandard.decompress(frame["data"]), frame["in_run"])
    byte = int(np.flatnonzero(unit)[after - frame["units_before"]])
    return (k, byte), frame["chars_before"] + int(char[:byte].sum())


def stream(frames: list[dict], begin: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
    """The text between two places, frame by frame."""
    for k in range(begin[0], min(end[0] + 1, len(frames))):
        data = zstandard.decompress(frames[k]["data"])
        yield data[begin[1] if k == begin[0] else 0 : end[1] if k == end[0] else len(data)]


def assembled(text: dict, form: str, first: int, second: int, markers: tuple[str, ...]) -> dict:
    """The example of a framed text and its digest, streamed in output order."""
    begin, end = (0, 0), (len(text["frames"]), 0)
    prefix_chars = middle_chars = None
    parts = [("", begin, end)]
    if form != "plain":
        (a, prefix_chars), (b, before_suffix) = cut(text, first), cut(text, second)
        middle_chars = before_suffix - prefix_chars
        prefix, suffix, middle = (markers[0], begin, a), (markers[1], b, end), (markers[2], a, b)
        parts = [prefix, suffix, middle] if form == "psm" else [suffix, prefix, middle]
    digest, pieces = hashlib.sha256(), []
    for marker, start, stop in parts:
        for piece in (marker.encode(), *stream(text["frames"], start, stop)):
            digest.update(piece)
            pieces.append(piece)
    return {"prefix_chars": prefix_chars, "middle_chars": middle_chars, "output": b"".join(pieces).decode(), "output_sha256": digest.hexdigest()}


def _check(markers: tuple[str, ...]) -> None:
    """Refuse markers that couldn't be told from text that stands beside them."""
    if len(set(markers)) != 3 or not all(markers):
        raise ValueError("there must be three different markers")
    if any(b.startswith(a[k:]) for a, b in product(markers, markers) for k in range(1, len(a))):
        raise ValueError("no marker may end as another or itself begins")


def frame_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Each text as compressed frames: ``id``, ``marked`` (it contains a marker) and ``text``.

    A null text counts as empty and has no frames. Repeated rows stay; an empty table gives an empty table.
    """
    _check(markers)

    @F.arrow_udf(_FRAMED)
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array([framed(t.as_py() or "") for t in texts], _FRAMED_ARROW)

    text = F.col(f"`{text_column}`")
    marked = F.coalesce(F.contains(text, F.lit(markers[0])) | F.contains(text, F.lit(markers[1])) | F.contains(text, F.lit(markers[2])), F.lit(False))
    return docs.select(F.col(f"`{id_column}`").alias("id"), marked.alias("marked"), compressed(text).alias("text"))


def examples(frames: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One example per row of ``frame_texts``, cut at two places drawn from ``seed`` and the row's id.

    ``share`` percent of the texts are rearranged, the others stay ``plain``, as do empty texts and those
    that contain a marker. Of the rearranged ones, ``suffix_first`` percent have the form ``spm`` (suffix,
    prefix, middle), the others ``psm``. Returns ``id``, ``units``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output`` and ``output_sha256``. Rows with a null id are all cut by
    one draw.
    """
    _check(markers)

    @F.arrow_udf(_EXAMPLE)
    def example(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = zip(text, form, first, second, strict=True)
        return pa.array([assembled(*(x.as_py() for x in row), markers) for row in rows], _EXAMPLE_ARROW)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    units = F.col("text.units")
    cuts = [d % (units + 1) for d in draws[:2]]
    plain = (units == 0) | F.col("marked") | (draws[2] % 100 >= share)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = frames.select("id", "text", units.alias("units"), form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    return rows.select("id", "units", "form", example("text", "form", "first", "second").alias("example")).select("id", "units", "form", "example.*")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    part = lambda k: F.get(parts, F.lit(k))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's example by form, cuts and digest, with the digest of the text restored from it."""
    frames = stored(frame_texts(tables.load(spark, folder, "documents")), "text-frames")
    text = F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return examples(frames).select(F.col("id").alias("doc_id"), F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", text)
