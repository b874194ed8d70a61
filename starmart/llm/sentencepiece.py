"""Encoding text into the pieces of a SentencePiece vocabulary, and back.

The encoding is the segmentation with the highest sum of piece scores. The
library's own search finds it for ordinary documents. Giant documents are cut
into chunks that are worked on in parallel. A piece may cross a chunk's end, so
each chunk first yields a transfer matrix: the best score from every place where
its first piece may start to every place in the next chunk where its last piece
may end. In the max-plus algebra these matrices multiply associatively, their
products, formed in a tree, give the best place at every chunk boundary, and with
both ends known each chunk is encoded by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .common import materialize

# Documents with more code points are cut into chunks of CHUNK or more.
GIANT = 1 << 16
CHUNK = 1 << 13
# Code points whose tokens are held at once.
SLICE = 1 << 20
# Transfer matrices that are multiplied in one task.
FAN = 64
SPACE_MARK = "▁"
# Stands for a space mark that is itself part of a text; no vocabulary holds it.
_NOT_A_SPACE = "￿"
# Pieces scored below this are never chosen by score in their own model; here they get the lowest ordinary score.
_RESERVED_SCORE = -1e8


class Pieces:
    """A vocabulary, read from a model file's bytes, whose scores are added up along a text."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """From a model file that the driver can open; the executors get its contents."""
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def _proto(self):
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model)
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        ordinary = [p for p in proto.pieces if p.type == p.NORMAL]
        lowest = min(p.score for p in ordinary if p.score > _RESERVED_SCORE)
        for p in ordinary:
            p.score = max(p.score, lowest)
        return proto

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._proto.SerializeToString())

    @cached_property
    def scores(self) -> dict[str, float]:
        return {p.piece: p.score for p in self._proto.pieces if p.type == p.NORMAL}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.scores))

    @cached_property
    def unknown_score(self) -> float:
        """Of a character that is no piece; it is written as its bytes."""
        return min(self.scores.values()) - 10

    def _bytes(self, text: str) -> list[int]:
        return [self._library.piece_to_id(f"<0x{b:02X}>") for b in text.encode()]

    def encode(self, text: str) -> list[int]:
        """Ids of the best segmentation. No piece holds a newline, so lines are encoded one by one."""
        breaks = {c: self._bytes(c) for c in ("\n", SPACE_MARK)}
        parts = [text]
        for c in breaks:
            parts = [x for p in parts for x in _cut(p, c)]
        ids: list[int] = []
        for own, part in zip(self._library.encode(parts, num_threads=1), parts):
            ids += breaks.get(part, own)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each start in ``text`` to each end at ``size`` or after it, in ``longest`` places each."""
        text = text.replace(SPACE_MARK, _NOT_A_SPACE).replace(" ", SPACE_MARK)
        n, scores, starts = self.longest, self.scores, self._starts
        best = np.full((size + n, n), -np.inf)
        best[np.arange(n), np.arange(n)] = 0
        for at in range(size):
            here, known = best[at], False
            for end in range(at + 1, min(at + n, len(text)) + 1):
                piece = text[at:end]
                if piece in scores:
                    known |= end == at + 1
                    np.maximum(best[end], here + scores[piece], out=best[end])
                if piece not in starts:
                    break
            if not known:
                np.maximum(best[at + 1], here + self.unknown_score, out=best[at + 1])
        return best[size:].T

    @cached_property
    def _starts(self) -> set[str]:
        return {p[:k] for p in self.scores for k in range(1, len(p))}


def _cut(text: str, mark: str) -> list[str]:
    """``text`` cut around every ``mark``, which stays as a part of its own."""
    parts = [x for p in text.split(mark) for x in (p, mark)]
    return [p for p in parts[:-1] if p]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None]).max(axis=1)


def boundaries(matrices: list[np.ndarray], first: int = 0, last: int = 0) -> list[int]:
    """Where the best path from ``first`` to ``last`` crosses the ends of the chunks, both places included."""
    reached = list(accumulate(matrices[1:], lambda best, m: (best[:, None] + m).max(axis=0), initial=matrices[0][first]))
    places = [last]
    for k in range(len(matrices) - 1, 0, -1):
        places.append(int((reached[k - 1] + matrices[k][:, places[-1]]).argmax()))
    return [first, *places[::-1]]


def _token_batches(columns: list[pa.Array], texts: pa.Array, names: list[str], tokens, whole) -> Iterator[pa.RecordBatch]:
    """The columns with ``token_ids`` and ``lossless``, in batches of about SLICE code points."""
    start, held, ids, exact = 0, 0, [], []
    for n in range(len(texts)):
        text = texts[n].as_py()
        found = None if text is None else tokens(n, text)
        ids.append(None if found is None else pa.array(found, pa.int32()))
        exact.append(None if found is None else whole(n, text, found))
        held += len(text or "")
        if held >= SLICE or n == len(texts) - 1:
            offsets = np.cumsum([0, *(0 if i is None else len(i) for i in ids)], dtype=np.int32)
            flat = pa.concat_arrays([i for i in ids if i is not None] or [pa.array([], pa.int32())])
            lists = pa.ListArray.from_arrays(pa.array(offsets), flat, mask=pa.array([i is None for i in ids]))
            yield pa.record_batch([*(c.slice(start, n + 1 - start) for c in columns), lists, pa.array(exact, pa.bool_())],
                                  [*names, "token_ids", "lossless"])
            start, held, ids, exact = n + 1, 0, [], []


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", giant: int = GIANT,
           chunk: int = CHUNK) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, token_ids, lossless``.

    ``lossless`` tells that decoding gives back the exact text. A NULL text has
    NULL tokens, an empty one none. Characters outside the vocabulary become
    their UTF-8 bytes. Repeated rows are encoded each. ``giant`` must be at
    least twice ``chunk``, and ``chunk`` longer than any piece.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(pieces)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = sent.value
        for batch in batches:
            yield from _token_batches([batch.column(0)], batch.column(1), ["doc_id"],
                                      lambda n, text: p.encode(text), lambda n, text, ids: p.decode(ids) == text)

    small = source.where(F.coalesce(F.char_length("text") <= giant, F.lit(True))) \
        .mapInArrow(encode_all, f"doc_id {id_type}, token_ids array<int>, lossless boolean")
    large = _encode_giants(source.where(F.char_length("text") > giant), sent, chunk, pieces.longest)
    return small.unionByName(large).select("doc_id", F.when(F.col("token_ids").isNotNull(), F.size("token_ids")).alias("n_tokens"),
                                           "token_ids", "lossless")


def _encode_giants(docs: DataFrame, sent, chunk: int, longest: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks with as much of what follows as their last piece may take."""
        for batch in batches:
            for n in range(batch.num_rows):
                text = batch.column(2)[n].as_py()
                starts = range(0, len(text) // chunk * chunk, chunk)
                for some in range(0, len(starts), SLICE // chunk + 1):
                    at = starts[some:some + SLICE // chunk + 1]
                    sizes = [chunk if a != starts[-1] else len(text) - a for a in at]
                    yield pa.record_batch([
                        *(pa.repeat(c[n], len(at)) for c in batch.columns[:2]), pa.array([a // chunk for a in at], pa.int32()), pa.array(sizes, pa.int32()),
                        pa.array([text[a:a + size + longest] for a, size in zip(at, sizes)])], ["row", "doc_id", "no", "size", "text"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [sent.value.transfer(t, s).tobytes() for t, s in zip(b["text"], b["size"])]
            yield b[["row", "no"]].assign(matrix=found)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = sent.value
        for batch in batches:
            yield from _token_batches(batch.columns[:3], batch.column(3), ["row", "no", "doc_id"],
                                      lambda n, text: p.encode(text), lambda n, text, ids: p.decode(ids) == text)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = materialize(numbered.mapInArrow(cut, f"row long, doc_id {id_type}, no int, size int, text string").repartition("row", "no"))
    most = chunks.agg(F.max("no")).first()[0] or 0
    ends = _meet(materialize(chunks.select("row", "no", "size", "text").mapInPandas(matrices, "row long, no int, matrix binary")), most + 1, longest)
    own = F.substring(F.col("text"), F.col("first") + 1, F.col("size") + F.col("last") - F.col("first"))
    encoded = chunks.join(ends, ["row", "no"]).select("row", "no", "doc_id", own.alias("text")) \
        .mapInArrow(encode_chunks, f"row long, no int, doc_id {id_type}, token_ids array<int>, lossless boolean")
    parts = F.sort_array(F.collect_list(F.struct("no", "token_ids")))
    return encoded.groupBy("row", "doc_id").agg(parts.alias("parts"), F.every("lossless").alias("lossless")) \
        .select("doc_id", F.flatten("parts.token_ids").alias("token_ids"), "lossless")


def _meet(matrices: DataFrame, most: int, longest: int, fan: int = FAN) -> DataFrame:
    """``row, no, first, last``: where the best path through a text enters and leaves each of its ``row, no, matrix``.

    The matrices of ``fan`` chunks at a time are multiplied into one, and these
    again, until at most ``fan`` are left of the text with the ``most``. Their
    boundaries are those of the blocks below, and so on down to the chunks."""
    def read(group: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(m).reshape(longest, longest) for m in group["matrix"]]

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("no")
        return pd.DataFrame({"row": group["row"][:1], "no": group["block"][:1], "matrix": [reduce(combine, read(group)).tobytes()]})

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("no")
        places = boundaries(read(group), group["first"].iloc[0], group["last"].iloc[0])
        return pd.DataFrame({"row": group["row"], "no": group["no"], "first": places[:-1], "last": places[1:]})

    placed = matrices.withColumn("block", F.floor(F.col("no") / fan).cast("int"))
    if most > fan:
        blocks = materialize(placed.groupBy("row", "block").applyInPandas(multiply, "row long, no int, matrix binary"))
        placed = placed.join(_meet(blocks, math.ceil(most / fan), longest, fan).withColumnRenamed("no", "block"), ["row", "block"])
    else:
        placed = placed.withColumns({"first": F.lit(0), "last": F.lit(0)})
    return placed.groupBy("row", "block").applyInPandas(split, "row long, no int, first int, last int")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text`` rebuilt from ``token_ids``; NULL where those are."""
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else sent.value.decode(x.tolist()))

    return encoded.withColumn("text", text("token_ids"))
