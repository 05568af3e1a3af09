"""Subword encoding that keeps every piece's place in the source text.

A SentencePiece model normalises a text before it cuts it into pieces.  Here the
model's compiled character map is read directly: a double-array trie over UTF-8
bytes that gives the longest known prefix and its replacement.  While it is
applied, the source byte of every normalised byte is written down, so that each
piece can be projected back to the bytes it came from.

No piece of these models has a space after another character, so pieces never
span the start of a word and words are encoded one by one, repeated ones once.
A model with such pieces is encoded text by text.

Null texts count as empty.  Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import WordCache, slabs, texts_of

SPACE = "▁"           # how pieces write a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """The compiled map of a model: longest prefix to replacement."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4:4 + size], dtype="<u4").tolist()
        self.strings = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of data[at:] in the map."""
        units, found = self.units, None
        if not units:
            return None
        node = units[0] >> 10 << ((units[0] & 1 << 9) >> 6)
        for end in range(at, len(data)):
            node ^= data[end]
            unit = units[node]
            if unit & (1 << 31 | 0xFF) != data[end]:
                break
            node ^= unit >> 10 << ((unit & 1 << 9) >> 6)
            if unit >> 8 & 1:
                start = units[node] & (1 << 31) - 1
                found = end + 1 - at, self.strings[start:self.strings.index(b"\0", start)]
        return found


@dataclass(frozen=True)
class Normalised:
    text: str
    source: np.ndarray   # for each byte of the text its source byte, then the source's length


class Normaliser:
    """A model's normalisation with its alignment."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: str) -> Normalised:
        data = text.encode("utf-8", "replace")
        out, source = (self._mapped(data) if self.map else
                       (np.frombuffer(data, dtype=np.uint8), np.arange(len(data))))
        space = out == 32
        if self.squeeze:
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if space.any() and not space.all():
                keep &= np.arange(len(out)) <= np.flatnonzero(~space)[-1]
            out, source, space = out[keep], source[keep], space[keep]
        if self.prefix and len(out):
            out, source = np.append(np.uint8(32), out), np.append(source[0], source)
            space = out == 32
        # A space becomes a character of three bytes.
        text = out.tobytes().decode("utf-8", "replace").replace(" ", SPACE)
        source = np.repeat(source, np.where(space, 3, 1))
        if self.squeeze:
            text = text.rstrip(SPACE)
            source = source[:len(text.encode())]
        return Normalised(text, np.append(source, len(data)))

    def _mapped(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        parts, source, at = [], [], 0
        while at < len(data):
            found = self.map.longest(data, at)
            if found is None:
                size = 1 if data[at] < 0xC0 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                found = size, data[at:at + size]
            parts.append(found[1])
            source += [at] * len(found[1])
            at += found[0]
        return (np.frombuffer(b"".join(parts), dtype=np.uint8),
                np.array(source, dtype=np.int64))


@dataclass(frozen=True)
class Encoded:
    """Ids of a text, and where each piece begins and ends in its UTF-8 bytes."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_file=model_file)
        with open(model_file, "rb") as f:
            model = ModelProto.FromString(f.read())
        self.normalise = Normaliser(model.normalizer_spec)
        self.by_word = not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        # The pieces alone: texts reach this processor normalised.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.size = np.array([1 if self.library.is_byte(i) else len(p.piece.encode())
                              for i, p in enumerate(model.pieces)])
        self.unknown = self.library.unk_id()
        self.words = WordCache(self._ids)

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 4096):
            for ids in self.segmenter.encode(words[at:at + 4096], num_threads=1):
                yield np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[Encoded]:
        found = [self.normalise(t) for t in texts]
        words = [WORD.findall(n.text) if self.by_word else [n.text] for n in found]
        known = self.words.learn(w for ws in words for w in ws)
        for n, ws in zip(found, words, strict=True):
            ids = np.frombuffer(b"".join(map(known.__getitem__, ws)), dtype="<u4")
            ends = self.size[ids].cumsum()
            if self.unknown in ids:  # stands for characters of any length
                ends = self._ends(n.text)
            place = n.source[np.append(0, ends)]
            yield Encoded(ids, place[:-1], place[1:])

    def _ends(self, text: str) -> np.ndarray:
        pieces = self.segmenter.encode(text, out_type="immutable_proto").pieces
        sizes = [len(p.surface.encode()) for p in pieces]
        return np.array(sizes, dtype=np.int64).cumsum()


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, starts, ends)``: the ids of every text and the bytes of
    the text that each piece covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in slabs(batches):
            found = list(encoder.encode(texts_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([getattr(e, c) for e in found], pa.list_(pa.int32()))
                   for c in ("ids", "starts", "ends"))], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text with begin and end ids and decode it again: ``(doc_id,
    n_tokens, ids_sha256, decoded_sha256, covered_bytes)``, where the last counts
    the source bytes that some piece projects to."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        begin, end = ([encoder.library.bos_id()], [encoder.library.eos_id()])
        for batch in slabs(batches):
            rows = []
            for e in encoder.encode(texts_of(batch)):
                ids = np.concatenate([begin, e.ids, end]).astype("<u4")
                text = encoder.library.decode(ids.tolist())
                rows.append((len(ids), sha256(ids.tobytes()).hexdigest(),
                             sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                             int((e.ends - e.starts).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
             "covered_bytes long")
