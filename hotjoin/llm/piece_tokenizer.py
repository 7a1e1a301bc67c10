"""Exact byte-pair encoding with a SentencePiece model, by backtracking.

A tokenisation equals the merge result exactly if every two neighbouring tokens, merged again on
their own, stay as they are. So the encoder takes the longest token at each position, checks it
against the token before, and falls back to shorter tokens, or to an earlier position, when the check
fails. Positions that lead nowhere are kept in a bit field and never tried again.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.sources import tables

SPACE = "▁"

#: Distinct text units whose tokens a worker remembers, and their longest length in characters.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 32

#: Neighbouring token pairs whose check a worker remembers.
CHECKED_PAIRS = 200_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTokenizer:
    """A model's pieces and the merge rules they imply."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i for i in range(size) if library.is_byte(i)}
        long = [p for p in self.ids if len(p) > 1]
        # Two characters that no piece holds side by side never merge, so texts are cut there and each
        # unit is encoded on its own. Told by the bytes that meet; a cut within a character is none.
        self.may_merge = np.zeros((256, 256), bool)
        self.may_merge[:, 0x80:0xC0] = True
        for piece in long:
            chars = [c.encode() for c in piece.replace(SPACE, " ")]
            self.may_merge[[c[-1] for c in chars[:-1]], [c[0] for c in chars[1:]]] = True
        self.fits = lru_cache(CHECKED_PAIRS)(lambda a, b: self.merge(a + b) == [a, b])
        self.matcher = ahocorasick.Automaton()
        for piece in long:
            if self.merge(piece) == [piece]:
                self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.known = lru_cache(REMEMBERED)(self.unit_ids)
        # What each id stands for in a decoded text.
        surface = {i: bytes([b]) for b, i in self.byte_ids.items()} | {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.surface = [surface.get(i, " ⁇ ".encode() if library.is_unknown(i) else b"") for i in range(size)]
        self.surface_starts = np.cumsum([0, *map(len, self.surface)])
        self.surface_bytes = np.frombuffer(b"".join(self.surface), np.uint8)
        # The space that the library puts before a text, and drops if the first piece has it.
        dummy = library.normalize("a").startswith(SPACE)
        self.drops_space = [dummy and library.id_to_piece(i).startswith(SPACE) for i in range(size)]

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first; only for texts of two tokens at most."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            joined = parts[best] + parts[best + 1]
            if joined not in self.scores:
                break
            parts[best : best + 2] = [joined]
        return parts

    def tokens(self, text: str) -> list[str]:
        """The pieces of a normalised text; characters without a piece stand alone."""
        # Matches arrive by their end, so the longest one at a position comes last.
        lengths: dict[int, list[int]] = {}
        for end, length in self.matcher.iter(text):
            start = end - length + 1
            if start in lengths:
                lengths[start].append(length)
            else:
                lengths[start] = [1, length]
        failed = bytearray(len(text) // 8 + 1)
        out: list[str] = []
        tried: list[int] = []  # how many of the longest matches at a token's position were passed over
        alone = [1]
        at, skip, fits = 0, 0, self.fits
        while at < len(text):
            options = lengths.get(at, alone)
            for k in range(skip, len(options)):
                length = options[-1 - k]
                end = at + length
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                token = text[at:end]
                if not out or fits(out[-1], token):
                    out.append(token)
                    tried.append(k)
                    at, skip = end, 0
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(out.pop())
                skip = tried.pop() + 1
        return out

    def unit_ids(self, unit: str) -> bytes:
        """Ids, as 32-bit numbers, of a text between two places that nothing merges across."""
        ids: list[int] = []
        for token in self.tokens(unit.replace(" ", SPACE)):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids += [self.byte_ids[b] for b in token.encode()] if self.byte_ids else [self.library.unk_id()]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Ids of each text; a null text is encoded as an empty one."""
        content = [self.library.normalize(t).replace(SPACE, " ").encode() if t else b"" for t in texts]
        ends = np.cumsum([len(c) for c in content])
        data = np.frombuffer(b"".join(content), np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.may_merge[data[:-1], data[1:]]
        cut[[0, *ends.tolist()]] = True
        bounds = np.flatnonzero(cut)
        units = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = [self.known(u) if len(u) <= REMEMBERED_LENGTH else self.unit_ids(u) for u in units.dictionary.to_pylist()]
        starts = np.cumsum([0, *map(len, distinct)]) // 4
        flat, offsets = gather(np.frombuffer(b"".join(distinct), np.int32), starts, units.indices.to_numpy())
        at = np.searchsorted(bounds, np.concatenate(([0], ends)))
        return pa.ListArray.from_arrays(pa.array(offsets[at].astype(np.int32)), pa.array(flat))

    def decode(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids, as the library gives it; null counts as empty."""
        ids = ids.fill_null([])
        flat, offsets = gather(self.surface_bytes, self.surface_starts, ids.flatten().to_numpy(zero_copy_only=False))
        starts = offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        data = flat.tobytes()
        first = pc.list_element(pc.if_else(pc.equal(pc.list_value_length(ids), 0), pa.scalar([self.library.unk_id()], ids.type), ids), 0).to_pylist()
        return [data[a + self.drops_space[i] : b].decode("utf-8", "each_byte") for i, a, b in zip(first, starts, starts[1:], strict=False)]


def gather(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the stretches ``which`` of ``values``; also returns where each begins, and the end."""
    counts = np.diff(starts)[which]
    offsets = np.concatenate(([0], np.cumsum(counts)))
    return values[np.repeat(starts[which] - offsets[:-1], counts) + np.arange(offsets[-1])], offsets


@lru_cache(2)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def _parts(texts: pa.Array, most: int = 1 << 21) -> Iterator[pa.Array]:
    """Texts in slices of about ``most`` bytes, which bounds the memory of a worker."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    cuts = np.flatnonzero(np.diff(total // most, prepend=0)).tolist()
    for begin, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(begin, end - begin)


def encoded(text: Column, model: bytes) -> Column:
    """The ids of a text column, without begin and end ids. A null text has no ids.

    Each text is encoded on its own, so repeated rows get equal ids and an empty table stays empty.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_tokenizer(model).encode(part.to_pylist()) for part in _parts(texts)])

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of a column of ids. No ids and null both give an empty text.

    Repeated rows get equal texts and an empty table stays empty.
    """

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        step = 500
        return pa.concat_arrays([pa.array(_tokenizer(model).decode(lists.slice(at, step)), pa.string()) for at in range(0, len(lists) or 1, step)])

    return decode(ids)


def encoded_and_decoded(text: Column, model: bytes) -> Column:
    """A struct of the ``ids`` of a text column and the ``text`` decoded from them.

    One worker does both, so its tables are held once.
    """

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        tokenizer, parts = _tokenizer(model), []
        for part in _parts(texts):
            ids = tokenizer.encode(part.to_pylist())
            parts.append(pa.StructArray.from_arrays([ids, pa.array(tokenizer.decode(ids), pa.string())], ["ids", "text"]))
        return pa.concat_arrays(parts)

    return both(text)


def read_model(path: str | None = None) -> bytes:
    """The model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    It is read where the job is planned and travels with it, so workers need no access to the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    model = read_model()
    docs = tables.load(spark, folder, "documents").select("doc_id", encoded_and_decoded(F.col("text"), model).alias("t"))
    return docs.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("t.text", 256).alias("decoded_sha256"),
    )
