"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are
read here, and an equal tokenizer is put together: the model's own character
map, the visible space marker before words, unigram scores or merges ranked by
score, and single bytes for characters the model doesn't know.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from eventlens.llm.parts import PartEncoder, one_thread
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

SPACE = "▁"
# Kinds of pieces and of models, as the message numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, message[at : at + size]
        at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    charsmap: bytes = b""
    lead_space: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, message: bytes) -> PieceModel:
        pieces, settings = [], {}
        for field, value in _fields(message):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
                pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                settings["kind"] = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                own = dict(_fields(value))
                settings |= {
                    "charsmap": own.get(2, b""), "lead_space": bool(own.get(3, 1)), "trim_spaces": bool(own.get(4, 1))
                }
        return cls(pieces, **settings)

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        as_bytes = any(p[2] == BYTE for p in self.pieces)
        if self.kind == UNIGRAM:
            # Only text may match a piece, never the name of a control mark.
            scores = [(p, s if kind in (NORMAL, USER_DEFINED, UNKNOWN, BYTE) else -1e9) for p, s, kind in self.pieces]
            model = models.Unigram(scores, unk_id=unknown, byte_fallback=as_bytes)
        elif self.kind == BPE:
            model = models.BPE(
                {p: i for i, (p, _, _) in enumerate(self.pieces)}, self._merges(),
                unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=as_bytes,
            )
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] * self.lead_space + [normalizers.Replace(" ", SPACE)]
        built = Tokenizer(model)
        built.normalizer = normalizers.Sequence(steps)
        back = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        built.decoder = decoders.Sequence(back + [decoders.Strip(" ", 1, 0)] * self.lead_space)
        return built

    def _merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, the best piece first."""
        scores = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        ranked = sorted(scores, key=lambda p: -scores[p])
        return [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]

    def parts_are_safe(self) -> bool:
        """Whether no piece goes on after a word's end into the next space, so
        that texts may be encoded part by part."""
        inner = any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces)
        return self.lead_space and not self.trim_spaces and not self.charsmap and not inner


class PieceEncoder:
    """Encodes texts to arrays of ids and tells which texts they restore.

    Where texts may be encoded part by part, each distinct part is also decoded
    once.  Ids of parts that aren't restored are remembered, and texts that
    hold one are decoded whole.
    """

    def __init__(self, model: PieceModel):
        self.tokenizer = model.tokenizer()
        self.alone = [self.tokenizer.token_to_id(SPACE)]
        self.doubtful: set[int] = set()
        starts = np.array([piece.startswith(SPACE) for piece, _, _ in model.pieces])
        self.parts = PartEncoder(self._part_ids, starts=starts) if model.parts_are_safe() else None

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _decoded(self, ids: Sequence[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _part_ids(self, parts: Sequence[str]) -> list[list[int]]:
        found = [ids if part else self.alone for part, ids in zip(parts, self._ids(parts))]
        for part, ids, back in zip(parts, found, self._decoded(found)):
            if part != back:
                words = part.split(" ")
                own = self._ids(words)
                self.doubtful.update(*([i for w, i, b in zip(words, own, self._decoded(own)) if w != b] or [ids]))
        return found

    def __call__(self, texts: Sequence[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
        if self.parts:
            arrays = self.parts(texts)
            doubtful = np.fromiter(self.doubtful, np.int32)
            check = [i for i, ids in enumerate(arrays) if len(doubtful) and np.isin(ids, doubtful).any()]
        else:
            arrays = [np.array(ids, np.int32) for ids in self._ids([t or "" for t in texts])]
            check = range(len(arrays))
        restored = np.ones(len(arrays), bool)
        for i, back in zip(check, self._decoded([arrays[i].tolist() for i in check])):
            restored[i] = (texts[i] or "") == back
        return arrays, restored


def encode_pieces(docs: DataFrame, model_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each whole text as ``ids`` (array of int) and whether
    decoding them gives back the text, as ``restored``.

    NULL and empty texts have no ids and count as restored.  Existing columns
    of these names are replaced; repeated rows are encoded alike.
    """
    docs = docs.drop(ids, "restored")
    schema = StructType([
        *docs.schema, StructField(ids, ArrayType(IntegerType())), StructField("restored", BooleanType())
    ])
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread()
        encode = PieceEncoder(PieceModel.parse(model_file))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                arrays, restored = encode(rows.column(place).to_pylist())
                ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(arrays))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, pa.array(restored)], names=schema.names)

    return docs.mapInArrow(run, schema)
