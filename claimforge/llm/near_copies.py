"""Find all pairs of texts whose word shingles overlap by a wanted Jaccard similarity.

An LSH forest holds each text once in every tree, under a label of MinHash values.
A label is one number with a byte for each level, so labels in sorted order are a
prefix trie: texts that share a prefix follow each other.  Texts meet first
where whole labels are equal, and each pair is compared exactly.  The links found,
each weighted by its chance to be found, tell how many are still missing.  The
prefixes are then shortened as far as the target recall needs, and only pairs that
meet anew are compared.  At the shortest prefix even the least similar links meet
with the target recall.

Pairs are never written out.  Equal texts are compared once; a large group is
split into blocks of texts of similar size, and blocks whose sizes rule out a link
never meet.  A task that compares two blocks returns each text's number of links
and just enough links to hold the group together.  Groups are the connected
components of all links.

Null texts and texts without words are groups of their own.  Each row gives one
row; repeated rows count as copies, and texts with the same id are in one group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A label has a byte for each level, so a tree has at most eight.
TREES, DEPTH = 16, 8
RECALL = 0.998
BLOCK_ROWS = 512
BLOCK_SHINGLES = 2_000_000
COLUMNS = 4096
COMMON = 1000
#: Odd numbers: multiplying by one puts hashes in a random order.
MIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = np.random.default_rng(11).integers(1, 1 << 63, (TREES, DEPTH), np.uint64) | np.uint64(1)


def meeting_chance(similarity: float, depth: int) -> float:
    """The probability that two texts share a prefix of ``depth`` levels in some tree."""
    level = similarity + (1 - similarity) / 256  # different minima may have equal bytes
    return 1 - (1 - level ** depth) ** TREES


def shortened(depth: int, links: dict[float, int], similarity: float, recall: float) -> int:
    """The longest prefix, ``depth`` at most, under which the target part of all links is expected to meet.

    ``links`` counts the links that met at ``depth`` by their similarity.  One more link, as unlike as a link
    can be, is assumed, so that few links don't pass for proof.
    """
    weights = Counter({s: n / meeting_chance(s, depth) for s, n in links.items()})
    weights[similarity] += 1
    while depth > 1 and sum(w * meeting_chance(s, depth) for s, w in weights.items()) < recall * sum(weights.values()):
        depth -= 1
    return depth


class WordHashes(dict):
    """A 64-bit hash for each word."""

    def __missing__(self, word: str) -> int:
        import xxhash

        found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = found
        return found


def shingles(text: str, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one run."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(h))):
        out = (out ^ h[k:k + n]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(values: np.ndarray) -> np.ndarray:
    """One text's label in each tree: a byte of each minimum under random orders, the first level's on top."""
    scales = ORDERS.ravel()
    minima = np.full(len(scales), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 4096):
        np.minimum(minima, (values[at:at + 4096, None] * scales).min(axis=0), out=minima)
    levels = (minima * MIX >> np.uint64(56)).astype(np.uint8)
    return levels.reshape(TREES, DEPTH).view(">i8").ravel().astype(np.int64)


def compare(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (positions i in ``left``, j in ``right``) at ``similarity`` or more, and how similar each is."""
    sizes = np.array([len(s) for s in sets])
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[where] > 1  # a shingle of one text alone is in no overlap
    rank = np.cumsum(counts > 1) - 1
    rows, cols = rows[shared], rank[where[shared]]
    order = np.argsort(cols, kind="stable")
    rows, cols = rows[order], cols[order]
    common = np.zeros((len(left), len(right)), np.float32)
    place_left, place_right = np.full(len(sets), -1), np.full(len(sets), -1)
    place_left[left], place_right[right] = np.arange(len(left)), np.arange(len(right))
    for at in range(0, int(cols[-1]) + 1 if len(cols) else 0, COLUMNS):
        a, b = np.searchsorted(cols, (at, at + COLUMNS))
        r, c = rows[a:b], cols[a:b] - at
        x, y = np.zeros((len(left), COLUMNS), np.float32), np.zeros((len(right), COLUMNS), np.float32)
        x[place_left[r[place_left[r] >= 0]], c[place_left[r] >= 0]] = 1
        y[place_right[r[place_right[r] >= 0]], c[place_right[r] >= 0]] = 1
        common += x @ y.T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    i, j = np.nonzero(common >= similarity * union - 1e-6)
    return i, j, common[i, j] / union[i, j]


def met_before(a: np.ndarray, b: np.ndarray, tree: int, depth: int, before: int | None) -> np.ndarray:
    """Which pairs of labels share a prefix in a tree before ``tree``, or a longer one of ``before`` levels in any."""
    differ = (a ^ b).view(np.uint64)
    met = (differ[:, :tree] >> np.uint64(64 - 8 * depth) == 0).any(axis=1)
    return met if before is None else met | (differ >> np.uint64(64 - 8 * before) == 0).any(axis=1)


def spanning(n: int, pairs: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``pairs`` connect, at most one fewer than there are members."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for i, j in zip(*(p.tolist() for p in pairs), strict=True):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append((i, j))
    return kept


def components(edges: DataFrame) -> DataFrame:
    """The smallest member of each member's connected component: (id, group), for ids with an edge.

    Every round links each member's neighbours to the smallest one around it, larger ones and then smaller
    ones, so that a component becomes a star in a number of rounds that grows with the logarithm of its size.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
        state = now


def prefix(label: str, depth: int) -> Column:
    """The first ``depth`` levels of a label."""
    return F.shiftrightunsigned(label, 64 - 8 * depth)


def at_nodes(rows: DataFrame, nodes: DataFrame, n_texts: int) -> DataFrame:
    """Join rows to their trie nodes (tree, prefix), which have ``n`` rows each.

    In each tree, at most COMMON nodes can hold more than a COMMONth of the texts; those are broadcast, so that
    their rows stay where they are.
    """
    large = F.col("n") > max(100, n_texts // COMMON)
    hot = F.broadcast(nodes.where(large))
    rest = rows.join(hot.select("tree", "prefix"), ["tree", "prefix"], "left_anti")
    return rows.join(hot, ["tree", "prefix"]).unionByName(rest.join(nodes.where(~large), ["tree", "prefix"]))


def grow_forest(texts: DataFrame, depth: int, n_texts: int) -> DataFrame:
    """The sorted labels (tree, label, key, size) of all texts that share ``depth`` levels with another one."""
    # The counts, the join and the sorting all read these rows.
    labels = (texts.select("key", "size", F.posexplode("labels").alias("tree", "label")).checkpoint()
              .withColumn("prefix", prefix("label", depth)))
    nodes = labels.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return (at_nodes(labels, nodes, n_texts).select("tree", "label", "key", "size")
            .repartitionByRange("tree", "label", "key").sortWithinPartitions("tree", "label", "key").checkpoint())


def meetings(forest: DataFrame, depth: int, before: int | None, similarity: float, n_texts: int) -> DataFrame:
    """Each text's block at every node where pairs meet anew, with the blocks to compare it with.

    ``before`` is the longer prefix whose pairs are known already.  A node with few texts is one block.  In a
    larger one, texts are dealt by size into classes so wide that only neighbours can hold links.
    """
    width = max(math.log(1 / similarity), 0.01) + 1e-9
    rows = forest.withColumn("prefix", prefix("label", depth)).withColumn("class", F.floor(F.log("size") / width))
    known = F.lit(False) if before is None else prefix("low", before) == prefix("high", before)
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("size") / BLOCK_SHINGLES))
    nodes = (rows.groupBy("tree", "prefix", "class").agg(
                 F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.min("key").alias("one"),
                 F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("members"), F.min("label").alias("low"),
                 F.max("label").alias("high"))
             .groupBy("tree", "prefix").agg(
                 F.sum("n").alias("n"), F.sum("size").alias("node_size"), F.min("one").alias("one"),
                 F.sum("members").alias("members"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.collect_list(F.struct("class", n_blocks.alias("blocks"))).alias("classes"))
             .where("n > 1")
             # The same texts often meet in several trees; the first is enough.
             .groupBy("members", "n", "one").agg(
                 F.min_by(F.struct("tree", "prefix", "node_size", "classes"), "tree").alias("node"),
                 F.max(known).alias("known"))
             .where("not known").select("n", "node.*").checkpoint())
    small = (F.col("n") <= BLOCK_ROWS) & (F.col("node_size") <= BLOCK_SHINGLES)
    own = F.expr("filter(classes, c -> c.class = class)[0].blocks")
    near = F.expr("""flatten(transform(filter(classes, c -> abs(c.class - class) <= 1), c -> transform(
        sequence(0L, c.blocks - 1), k -> shiftleft(c.class, 40) + k)))""")
    return at_nodes(rows, nodes, n_texts).select(
        "tree", "prefix", "key",
        F.when(small, 0).otherwise(F.shiftleft("class", 40) + F.pmod(F.xxhash64("key"), own)).alias("block"),
        F.when(small, F.array(F.lit(0).cast("long"))).otherwise(near).alias("others"))


def verify(met: DataFrame, sets: DataFrame, depth: int, before: int | None, similarity: float) -> DataFrame:
    """Compare the blocks that meet, each pair of texts once.

    Returns rows (key, other, n) of three kinds: (text, null, its number of links), (text, text, 0) for links
    that hold a group together, and (null, similarity in thousandths, number of such links).
    """

    def links(at: tuple | None, rows: list) -> list[tuple[int | None, int | None, int]]:
        if len(rows) < 2:
            return []
        tree, _, i, j = at
        blocks = np.array([r.block for r in rows])
        left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
        if not len(left) or not len(right):
            return []
        a, b, alike = compare([np.frombuffer(r.shingles, np.uint64) for r in rows], left, right, similarity)
        a, b = left[a], right[b]
        labels = np.stack([r.labels for r in rows])
        new = np.full(len(a), True) if i != j else a < b
        for k in range(0, len(a), 65536):
            part = slice(k, k + 65536)
            new[part] &= ~met_before(labels[a[part]], labels[b[part]], tree, depth, before)
        a, b = a[new], b[new]
        counts = np.bincount(np.concatenate([a, b]), minlength=len(rows))
        shares = np.bincount((alike[new] * 1000 + 1e-3).astype(int))
        return ([(rows[k].key, None, int(counts[k])) for k in np.flatnonzero(counts)]
                + [(rows[x].key, rows[y].key, 0) for x, y in spanning(len(rows), (a, b))]
                + [(None, int(s), int(shares[s])) for s in np.flatnonzero(shares)])

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows of a pair of blocks follow each other."""
        at, rows = None, []
        for frame in frames:
            out: list[tuple[int | None, int | None, int]] = []
            for row in frame.itertuples(index=False):
                if row[:4] != at:
                    out += links(at, rows)
                    at, rows = row[:4], []
                rows.append(row)
            yield pd.DataFrame(out, columns=["key", "other", "n"], dtype=object)
        yield pd.DataFrame(links(at, rows), columns=["key", "other", "n"], dtype=object)

    dealt = met.join(sets, "key").withColumn("other", F.explode("others")).select(
        "tree", "prefix", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "key", "labels", "shingles")
    return (dealt.repartition("tree", "prefix", "i", "j").sortWithinPartitions("tree", "prefix", "i", "j")
            .mapInPandas(linked, "key long, other long, n long").checkpoint())


def find_links(texts: DataFrame, source: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Link counts and connecting links, as ``verify`` returns them, of all ``texts``; ``source`` has their words."""
    least, n_texts = shortened(DEPTH, {}, similarity, recall), texts.count()
    forest = grow_forest(texts, least, n_texts)
    wanted = texts.join(forest.select("key").distinct(), "key").select("key", "id", "digest", "labels")

    @F.pandas_udf("binary")
    def shingle_bytes(values: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shingles(t, hashes).tobytes() for t in values], dtype=object)

    sets = (source.join(wanted, ["id", "digest"]).select("key", "labels", shingle_bytes("text").alias("shingles"))
            .dropDuplicates(["key"]).checkpoint())
    depth, before, links, found = DEPTH, None, Counter(), None
    while True:
        new = verify(meetings(forest, depth, before, similarity, n_texts), sets, depth, before, similarity)
        found = new if found is None else found.unionByName(new)
        for r in new.where("key is null").groupBy("other").agg(F.sum("n").alias("n")).collect():
            links[max(r.other / 1000, similarity)] += r.n
        enough = max(least, shortened(depth, links, similarity, recall))
        if enough >= depth:
            return found.where("key is not null")
        depth, before = enough, depth


def link_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """For each document ``id_col``, class_id, n_links and n_copies.

    class_id is the smallest id of the group; n_links counts the other texts at ``similarity`` or more, equal
    texts once; n_copies counts the other documents with the same text.  Null ids are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")

    @F.pandas_udf("labels array<long>, size long")
    def sign(texts: pd.Series) -> pd.DataFrame:
        hashes, labels, sizes = WordHashes(), [], []
        for text in texts:
            found = shingles(text, hashes)
            labels.append(signature(found) if len(found) else None)
            sizes.append(len(found))
        return pd.DataFrame({"labels": pd.Series(labels, dtype=object), "size": pd.Series(sizes, dtype="int64")})

    digest = F.unhex(F.sha2("text", 256))
    # The signatures are small beside the texts, and several steps read them.
    signed = docs.select("id", digest.alias("digest"), sign("text").alias("s")).select("id", "digest", "s.*").checkpoint()
    # One text stands for its copies and gets a short key.
    texts = (signed.where("labels is not null").groupBy("digest")
             .agg(F.min("id").alias("id"), F.first("labels").alias("labels"), F.first("size").alias("size"),
                  F.count(F.lit(1)).alias("n"))
             .withColumn("key", F.monotonically_increasing_id()).checkpoint())
    found = find_links(texts, docs.withColumn("digest", digest), similarity, recall)
    counts = found.where("other is null").groupBy("key").agg(F.sum("n").alias("n_links"))
    ids = texts.select("key", "id")
    edges = (found.where("other is not null").join(ids.withColumnRenamed("id", "a"), "key")
             .join(ids.select(F.col("key").alias("other"), F.col("id").alias("b")), "other").select("a", "b"))
    verdict = texts.join(counts, "key", "left").join(components(edges), "id", "left").select(
        "digest", F.coalesce("group", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("n") - 1).alias("n_copies"))
    # Fewer than COMMON texts can have more than a COMMONth of all documents each, so those are broadcast.
    frequent = F.col("n_copies") > max(1000, signed.count() // COMMON)
    hot = F.broadcast(verdict.where(frequent).checkpoint())
    with_words, columns = signed.where("labels is not null").select("id", "digest"), ["id", "class_id", "n_links", "n_copies"]
    none = signed.where("labels is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                                                 F.lit(0).cast("long").alias("n_copies"))
    rest = with_words.join(hot, "digest", "left_anti").join(verdict.where(~frequent), "digest")
    return (rest.select(columns).unionByName(with_words.join(hot, "digest").select(columns)).unionByName(none)
            .withColumnRenamed("id", id_col))
