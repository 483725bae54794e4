"""Pack whole texts into as few token sequences as possible, planned from counts of lengths.

Best fit needs the lengths, not the texts, and texts of one length are alike.  So
the plan is made from the number of texts of each length: the longest first, each
into the fullest sequences that still hold it, many equal sequences at a time.
The plan's size depends on the sequence size, not on the number of texts.  Every
text then takes the planned slot of its rank among the texts of its length.

A rank is a text's place in its task plus the number of such texts in the tasks
before.  So no text is moved to another machine, and a length that a third of all
texts share is no heavier than others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.packing import RANKS_FILE, encoding
from claimforge.session import new_run_dir

SEQUENCE_TOKENS = 2048
RANK_BITS = 48


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Slots for ``counts[length]`` items of each length in sequences of ``size`` tokens.

    Each row gives the slots of the ranks from ``rank`` on of one length: ``each`` of them side by side
    from ``offset`` on in every sequence from ``sequence`` on.  Rows are in order of length and rank.
    """
    slots, n_sequences = [], 0
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by free tokens: first sequence, how many
    for length in sorted(counts, reverse=True):
        rank, free = 0, length
        while rank < counts[length]:
            while free <= size and not room[free]:
                free += 1
            if free > size:  # nothing holds one more
                free = size
                n_new = -(-(counts[length] - rank) // (size // length))
                room[size].append((n_sequences, n_new))
                n_sequences += n_new
            first, many = room[free].pop()
            each, left = free // length, counts[length] - rank
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            for begin, n, items in ((first, full, each), (first + full, int(rest > 0), rest)):
                if n:
                    slots.append((length, rank, begin, items, size - free))
                    room[free - items * length].append((begin, n))
                    rank += n * items
            used = full + int(rest > 0)
            if used < many:
                room[free].append((first + used, many - used))
    return pd.DataFrame(slots, columns=["length", "rank", "sequence", "each", "offset"]).sort_values(["length", "rank"])


def pack(docs: DataFrame, ranks: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all texts with their places in sequences of at most ``size`` tokens.

    Each text is its tokens and ``end_id``.  Only a text longer than a sequence is cut: into full sequences,
    after a first piece with what is left over.  Returns ``id_col``, piece (from 0), start, length, ids
    (unsigned little-endian 32-bit numbers), sequence_id and offset, one row for each piece.  A null or empty
    text is a single end token, repeated rows are packed each, names of special tokens in a text are plain
    text, and other columns are left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packed_by_length")
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoding(ranks).encode_ordinary, TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                some = frame.iloc[at:at + 1000]
                ids = [np.array(encode(text), "<u4").tobytes() + end for text in some.text]
                totals = np.array([len(x) // 4 for x in ids])
                n_pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(some)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                stop = totals[doc] - (n_pieces[doc] - 1 - piece) * size
                start = np.maximum(stop - size, 0)
                length = stop - start
                # Where a piece stands among those of its length in this task.
                order = np.argsort(length, kind="stable")
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order])
                place += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                yield pd.DataFrame({
                    "id": some.id.to_numpy()[doc], "piece": piece, "start": start, "length": length,
                    "ids": [ids[k][4 * a:4 * b] for k, a, b in zip(doc, start, stop, strict=True)],
                    "task": task, "place": place})

    id_type = texts.schema["id"].dataType.simpleString()
    texts.mapInPandas(pieces, f"id {id_type}, piece int, start long, length long, ids binary, task int, place long") \
        .write.option("compression", "zstd").parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    # Stored, so that Spark knows its size and only sends it to all tasks if it is small.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    (stored.groupBy("length", "task").agg(F.count("*").alias("n"))
     .select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    slots = plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    keys = (slots.length.to_numpy(np.int64) << RANK_BITS) + slots["rank"].to_numpy(np.int64)
    first_rank, sequence, each, offset = (slots[c].to_numpy(np.int64) for c in ("rank", "sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(keys, (length.to_numpy() << RANK_BITS) + rank.to_numpy(), side="right") - 1
        turn = rank.to_numpy() - first_rank[k]
        return pd.DataFrame({"sequence_id": sequence[k] + turn // each[k], "offset": offset[k] + turn % each[k] * length.to_numpy()})

    ranked = stored.join(counts.drop("n"), ["length", "task"])
    return ranked.withColumn("slot", slot("length", F.col("place") + F.col("before"))).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids", "slot.sequence_id", "slot.offset")
