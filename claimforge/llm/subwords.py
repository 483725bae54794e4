"""SentencePiece encoding and decoding of texts of any length.

A text is cut into chunks, and no chunk needs to know the others.  At a cut one
token covers the character after it; the possible tokens there are the cut's
states.  A chunk's transfer matrix holds, for each pair of a state at its left
and one at its right cut, 0 if the model would encode the span from the one to
the other with exactly these tokens at its ends, else minus infinity.  Products
of such matrices over (max, +) are associative.  They leave one path of states
through a text, and then each chunk is encoded alone between its two states.
The result is the encoding that the model gives the whole text in one call.

Null and empty texts have no tokens.  Literal control symbols are plain text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.wordcache import WordCache

CHUNK_CHARS = 32_768
SLICE_CHARS = 1_000_000
MODEL_FILE = "piece_bpe_32k.model"
NEVER = -np.inf


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Encoder:
    """One model in one Python worker, encoding spans without adding a leading space."""

    def __init__(self, model: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            proto.ParseFromString(file.read())
        self.leading_space = proto.normalizer_spec.add_dummy_prefix
        proto.normalizer_spec.add_dummy_prefix = False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = {p.piece.replace("▁", " ") for p in proto.pieces if p.type in (1, 4)}
        self.reach = max(map(len, self.pieces))
        self.is_text = np.array([p.type in (1, 4) for p in proto.pieces])
        # A character outside the vocabulary becomes one token a byte; its first byte stands for it.
        self.chars = np.array([len(p.piece) if p.type in (1, 4) else
                               int(p.type != 6 or int(p.piece[1:-1], 16) & 0xC0 != 0x80) for p in proto.pieces])
        self.words = WordCache(self.model.encode)

    def prepared(self, text: str) -> str:
        return " " + text if self.leading_space and text else text

    def ids(self, span: str) -> np.ndarray:
        return np.frombuffer(self.words.encode(span), "<i4")

    def text(self, ids: np.ndarray | None, chunk: int) -> str:
        """What a chunk's ids stand for; the space that encoding put before a text is taken off again."""
        text = self.model.decode(ids.tolist()) if ids is not None and len(ids) else ""
        return text[1:] if chunk == 0 and self.leading_space else text

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Spans of the tokens that can cover the character at ``cut``."""
        return [(a, b) for a in range(max(0, cut - self.reach + 1), cut + 1)
                for b in range(cut + 1, min(len(text), a + self.reach) + 1)
                if b - a == 1 or text[a:b] in self.pieces]

    def starts_with(self, text: str, state: tuple[int, int], end: int) -> bool:
        if end < state[1]:
            return False
        token = self.ids(text[slice(*state)])
        return np.array_equal(self.ids(text[state[0]:end])[:len(token)], token)

    def ends_with(self, text: str, start: int, state: tuple[int, int]) -> bool:
        if start > state[0]:
            return False
        token = self.ids(text[slice(*state)])
        span = self.ids(text[start:state[1]])
        return np.array_equal(span[max(0, len(span) - len(token)):], token)

    def transfer(self, text: str, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> np.ndarray:
        """The (max, +) matrix between the states at two cuts of ``text``."""
        out = np.full((len(left), len(right)), NEVER)
        lo, hi = max(b for _, b in left), min(a for a, _ in right)
        inner = range(lo, min(hi, len(text) - 1) + 1)
        first = next((k for k in inner if text[k] == " " and text[k - 1] != " "), None)
        if first is not None:  # a word starts in between, so the two ends don't depend on each other
            last = next(k for k in reversed(inner) if text[k] == " " and text[k - 1] != " ")
            enter = np.array([0 if self.starts_with(text, s, first) else NEVER for s in left])
            leave = np.array([0 if self.ends_with(text, last, s) else NEVER for s in right])
            return enter[:, None] + leave[None, :]
        for i, s in enumerate(left):
            anchor = self.anchor(text, s, hi)
            for j, t in enumerate(right):
                out[i, j] = 0 if self.joined(text, s, anchor, t) else NEVER
        return out

    def anchor(self, text: str, state: tuple[int, int], end: int) -> tuple[int, int] | None:
        """A token some way before ``end`` in the encoding from ``state`` on, if it begins with that state."""
        if not self.starts_with(text, state, end):
            return None
        ids = self.ids(text[state[0]:end])
        at = state[0] + np.cumsum(self.chars[ids]) - self.chars[ids]
        k = np.flatnonzero(self.is_text[ids] & (at <= max(state[0], end - 8 * self.reach)))
        return (int(at[k[-1]]), int(at[k[-1]] + self.chars[ids[k[-1]]])) if len(k) else state

    def joined(self, text: str, left: tuple[int, int], anchor: tuple[int, int] | None, right: tuple[int, int]) -> bool:
        """Whether the span from ``left`` to ``right`` is encoded with these two tokens at its ends.

        Two encodings that share a token join into one, so only the part after the anchor is encoded
        anew for each right state; without a shared token the whole span is encoded.
        """
        if anchor and self.starts_with(text, anchor, right[1]):
            return self.ends_with(text, anchor[0], right)
        return self.starts_with(text, left, right[1]) and self.ends_with(text, left[0], right)


@functools.lru_cache(maxsize=2)
def encoder(model: str) -> Encoder:
    """The worker's encoder; its word cache lasts from task to task."""
    return Encoder(model)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two transfer matrices over (max, +)."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """The state at each inner cut on the best path through a text's chunks."""
    ahead = [np.zeros((matrices[-1].shape[1], 1))]
    for matrix in reversed(matrices[1:]):
        ahead.append(combine(matrix, ahead[-1]))
    state, path = 0, []
    for matrix, rest in zip(matrices[:-1], reversed(ahead[1:]), strict=True):
        state = int(np.argmax(matrix[state] + rest[:, 0]))
        path.append(state)
    return path


def encode(docs: DataFrame, model: str | None = None, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id",
           text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every text: one row for each of its chunks.

    Returns ``id_col``, chunk (from 0), n_chunks, ids, and if ``decoded`` the text that :func:`decode` gives,
    without a second Python step.  Repeated rows are encoded each.  A text's chunks are dealt to many
    tasks; only its matrices, a few hundred numbers a chunk, meet in one.
    """
    model = model or default_model()
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def result(e: Encoder, rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["id", "chunk", "n_chunks", "ids"])
        return out.assign(text=[e.text(x, k) for x, k in zip(out.ids, out.chunk, strict=True)]) if decoded else out

    def short(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole texts, some at a time, so that few ids and decoded texts are held at once."""
        e = encoder(model)
        for frame in frames:
            part = frame.text.str.len().cumsum() // SLICE_CHARS
            for _, some in frame.groupby(part):
                yield result(e, [(row.id, 0, 1, e.ids(e.prepared(row.text))) for row in some.itertuples()])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Chunks with the characters around them that their states can reach."""
        e = encoder(model)
        margin = 2 * e.reach
        for frame in frames:
            for row in frame.itertuples():
                text = e.prepared(row.text)
                n = max(1, len(text) // chunk_chars)
                edges = [chunk_chars * k for k in range(n)] + [len(text)]
                for k in range(n):
                    lo = max(0, edges[k] - margin)
                    yield pd.DataFrame({"row": [row.row], "id": [row.id], "chunk": [k], "n_chunks": [n],
                                        "at": [edges[k] - lo], "until": [edges[k + 1] - lo],
                                        "part": [text[lo:edges[k + 1] + margin]]})

    def cut_states(e: Encoder, row) -> tuple[list, list]:
        left = e.states(row.part, row.at) if row.chunk else [(0, 0)]
        end = len(row.part)
        return left, e.states(row.part, row.until) if row.chunk + 1 < row.n_chunks else [(end, end)]

    def transfers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        e = encoder(model)
        for frame in frames:
            found = []
            for row in frame.itertuples():
                left, right = cut_states(e, row)
                matrix = e.transfer(row.part, left, right) if row.n_chunks > 1 else np.zeros((1, 1))
                found.append((row.row, row.chunk, matrix.shape[0], (matrix == 0).astype("u1").tobytes()))
            yield pd.DataFrame(found, columns=["row", "chunk", "n_left", "matrix"])

    def trace(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        path = best_path([np.where(np.frombuffer(m, "u1").reshape(n, -1) == 1, 0, NEVER)
                          for n, m in zip(frame.n_left, frame.matrix, strict=True)])
        return pd.DataFrame({"row": frame.row, "chunk": frame.chunk, "enter": [0, *path], "leave": [*path, 0]})

    def between(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        e = encoder(model)
        for frame in frames:
            for row in frame.itertuples():
                left, right = cut_states(e, row)
                span = row.part[left[row.enter][0]:right[row.leave][0]]
                yield result(e, [(row.id, row.chunk, row.n_chunks, e.ids(span))])

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, chunk int, n_chunks int, ids array<int>" + (", text string" if decoded else "")
    # The chunks are read twice, and their row numbers must be the same both times.
    parts = (docs.where(F.length("text") >= chunk_chars).withColumn("row", F.monotonically_increasing_id())
             .mapInPandas(cut, f"row long, id {id_type}, chunk int, n_chunks int, at int, until int, part string")
             .repartition("row", "chunk").checkpoint())
    paths = (parts.mapInPandas(transfers, "row long, chunk int, n_left int, matrix binary")
             .groupBy("row").applyInPandas(trace, "row long, chunk int, enter int, leave int"))
    whole = docs.where(F.length("text") < chunk_chars).mapInPandas(short, schema)
    long = parts.join(paths, ["row", "chunk"]).mapInPandas(between, schema)
    return whole.unionByName(long).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str | None = None, ids_col: str = "ids", chunk_col: str = "chunk") -> DataFrame:
    """Add ``text``: what the ids stand for; a text is its chunks' texts in order.

    Null ids give an empty text.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def text(ids: pd.Series, chunk: pd.Series) -> pd.Series:
        e = encoder(model)
        return pd.Series([e.text(x, k) for x, k in zip(ids, chunk, strict=True)])

    return encoded.withColumn("text", text(ids_col, chunk_col))
