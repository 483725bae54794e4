"""Pack tokenised texts into training sequences of a fixed size with hardly any padding.

A text's tokens are cut into full sequences and a rest.  The rests are placed by
the dot-product heuristic of vector bin packing: of the pieces that fit, the one
whose demands on tokens, segments and loss-bearing tokens point most along the
room that is left goes next.  When none fits, a piece is cut to fill the gap.
Each task packs the texts it reads, so no text moves to another machine, and one
sequence for each batch of texts can stay short.

A null or empty text is a single end token.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The vocabulary of byte_bpe_50k.json, and how it splits a text before merging bytes.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@functools.lru_cache(maxsize=2)
def encoding(ranks: str):
    """The worker's tokenizer, from a file of base64 tokens and their ids."""
    import tiktoken

    with open(ranks, "rb") as file:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def place(lengths: np.ndarray, losses: np.ndarray, limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (item, tokens of it already placed, tokens) that hold every item's tokens once.

    An item's loss-bearing tokens are its last ones.
    """
    left, loss = lengths.astype(float), losses.astype(float)
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    # Items of one size are alike, so the best one is searched among the sizes.
    piles: dict[tuple[float, float], list[int]] = {}
    for item in np.flatnonzero(left > 0):
        piles.setdefault((left[item], loss[item]), []).append(int(item))
    sizes = np.array(sorted(piles), float).reshape(-1, 2)
    counts = np.array([len(piles[tuple(s)]) for s in sizes])
    rest: list[int] = []  # what is left of items that were cut
    while counts.any() or rest:
        room, sequence = caps.copy(), []

        def put(item: int, n: float) -> None:
            sequence.append((item, int(lengths[item] - left[item]), int(n)))
            bearing = max(0.0, n - (left[item] - loss[item]))
            room[:] -= (n, 1, bearing)
            left[item] -= n
            loss[item] -= bearing

        while rest and room[1] >= 1:
            item = rest.pop()
            n = min(left[item], room[0], left[item] - loss[item] + room[2])
            if n > 0:
                put(item, n)
            if left[item]:
                rest.append(item)
                break
        while room[0] >= 1 and room[1] >= 1 and counts.any():
            fits = (counts > 0) & (sizes[:, 0] <= room[0]) & (sizes[:, 1] <= room[2])
            if not fits.any():
                break
            along = sizes[:, 0] * room[0] / caps[0] ** 2 + sizes[:, 1] * room[2] / caps[2] ** 2
            best = int(np.argmax(np.where(fits, along, -1)))
            counts[best] -= 1
            item = piles[tuple(sizes[best])].pop()
            put(item, left[item])
        if room[0] >= 1 and room[1] >= 1 and counts.any():  # the rest of this item opens the next sequence
            best = int(np.flatnonzero(counts)[-1])
            item = piles[tuple(sizes[best])][-1]
            n = min(room[0], left[item] - loss[item] + room[2])
            if n > 0:
                counts[best] -= 1
                piles[tuple(sizes[best])].pop()
                put(item, n)
                rest.append(item)
        yield sequence


def pack(docs: DataFrame, ranks: str | None = None, limits: Limits = Limits(), end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """Pieces of all texts with their places in sequences.

    Each text is its tokens and ``end_id``.  ``prompt_col`` may hold the number of leading tokens that
    bear no loss, as in instruction data.  Names of special tokens in a text are plain text.  Returns
    ``id_col``, start, length, ids (unsigned little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset, one row for each piece.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    prompt = F.coalesce(F.col(prompt_col).cast("long"), F.lit(0)) if prompt_col else F.lit(0).cast("long")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       prompt.alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks).encode_ordinary
        sequence = TaskContext.get().partitionId() << 36
        for frame in frames:
            ids = [np.array(encode(text), "<u4").tobytes() + end for text in frame.text]
            totals = np.array([len(x) // 4 for x in ids], int)
            prompts = np.minimum(frame.prompt.to_numpy(), totals)
            size = min(limits.tokens, limits.loss_tokens)
            rests = totals % size
            doc, start, length, sequences, offset = [], [], [], [], []
            for k in np.flatnonzero(totals >= size):
                n = int(totals[k] // size)
                doc += [k] * n
                start += range(0, n * size, size)
                length += [size] * n
                sequences += range(sequence, sequence + n)
                offset += [0] * n
                sequence += n
            losses = np.minimum(rests, totals - prompts)
            for pieces in place(rests, losses, limits):
                at = 0
                for k, done, n in pieces:
                    doc.append(k)
                    start.append(int(totals[k] - rests[k]) + done)
                    length.append(n)
                    sequences.append(sequence)
                    offset.append(at)
                    at += n
                sequence += 1
            out = pd.DataFrame({
                "id": frame.id.to_numpy()[doc], "start": start, "length": length,
                "ids": [ids[k][4 * a:4 * (a + n)] for k, a, n in zip(doc, start, length, strict=True)],
                "doc_tokens": totals[doc], "sequence_id": sequences, "offset": offset})
            for at in range(0, len(out), 10_000):
                yield out.iloc[at:at + 10_000]

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(packed, f"id {id_type}, {SCHEMA}").withColumnRenamed("id", id_col)
