"""Fingerprints of texts that don't depend on the order of their paragraphs.

A fingerprint is a sum of wide vectors, one hashed from each paragraph and from
each of its sentences, modulo powers of two.  So equal texts have equal
fingerprints, and adding or taking out a paragraph adds or subtracts its vector
without the rest of the text.  Two of the numbers are plain hash sums that tell
texts apart.  The others count single hash bits; as the bits are independent,
the counts' distances from one half estimate how many parts two texts share.

Everything is a built-in SQL function.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each part is hashed HASHES times, and 60 bits of each hash are counted, three of them in one number.
HASHES = 3
LANE = 20
COUNTS = f"transform(sequence(1, {LANE}), s -> 0L)"
ONES = (1 << 2 * LANE) | (1 << LANE) | 1
MODULUS = (1 << 3 * LANE) - 1


def parts(text: str) -> str:
    """A text's paragraphs and sentences, hashed."""
    return (f"transform(concat(split({text}, '\\n'), split({text}, '(?<=[.!?]) |\\n')), "
            f"part -> xxhash64(part))")


def fingerprint(hashes: str) -> Column:
    """The sum of the vectors of hashed parts: their number, two hash sums, then the bit counts."""
    counts = [f"""aggregate(transform({hashes}, h -> xxhash64(h, {k})), {COUNTS}, (sums, h) -> transform(
        sums, (sum, s) -> (sum + (shiftrightunsigned(h, s) & {ONES})) & {MODULUS}))""" for k in range(HASHES)]
    return F.expr(f"""concat(
        array(bigint(size({hashes})),
              aggregate({hashes}, 0L, (sum, h) -> (sum + (h & {MODULUS})) & {MODULUS}),
              aggregate({hashes}, 0L, (sum, h) -> (sum + (xxhash64(h) & {MODULUS})) & {MODULUS})),
        {", ".join(counts)})""")


def merged(a: str, b: str, sign: int = 1) -> Column:
    """The fingerprint after inserting (sign 1) or deleting (sign -1) the parts behind ``b``."""
    return F.expr(f"zip_with({a}, {b}, (x, y) -> (x + {MODULUS + 1} * {int(sign < 0)} + ({sign}) * y) & {MODULUS})")


def as_text(fp: str) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each number."""
    return F.expr(f"array_join(transform({fp}, x -> lpad(lower(hex(x)), 16, '0')), '')")


def _tilts(fp: str) -> str:
    """How far each bit count lies from one half of the parts, doubled.

    Counts are known modulo a power of two, and of the values that leaves, the one next to zero is taken.  That is
    the right one unless a text repeats one part about a million times.
    """
    lane, turn = (1 << LANE) - 1, 1 << (LANE + 1)
    return "flatten(transform(slice({0}, 4, {1}), x -> array({2})))".format(fp, HASHES * LANE, ", ".join(
        f"((2 * (shiftright(x, {s}) & {lane}) - {fp}[0] + {turn // 2}) & {turn - 1}) - {turn // 2}" for s in (0, LANE, 2 * LANE)))


def likeness(a: str, b: str) -> Column:
    """The share of common parts, estimated from two fingerprints: 1 if equal, about 0 if nothing is shared."""
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> double(x) * y), 0D, (s, x) -> s + x)"
    ta, tb = _tilts(a), _tilts(b)
    whole = f"(({dot.format(ta, ta)}) + ({dot.format(tb, tb)}))"
    return F.expr(f"if({a} = {b}, 1D, coalesce(greatest(0D, least(1D, try_divide("
                  f"2 * ({dot.format(ta, tb)}), {whole}))), 0D))")


def followers(keys: DataFrame, id_col: str) -> DataFrame:
    """Each key (``id_col``, hash) with ``next``, the one after it; the first follows the last.

    The keys are dealt out by ranges, so the next one is in the same range but for one key a range, and only
    those few are joined.
    """
    ranged = keys.repartitionByRange(id_col, "hash").withColumn("range", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy("range").orderBy(id_col, "hash")
    key = F.struct(F.col(id_col).alias("id"), "hash")
    paired = ranged.withColumn("next", F.lead(key).over(order)).withColumn("k", F.row_number().over(order))
    # One row for each range.
    after = F.coalesce(F.lead("range").over(Window.orderBy("range")),
                       F.min("range").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)))
    ranges = ranged.select("range").distinct().select("range", after.alias("after"))
    heads = paired.where("k = 1").select(F.col("range").alias("after"), key.alias("next"))
    lasts = paired.where("next is null").drop("next").join(ranges, "range").join(heads, "after")
    columns = [*keys.columns, "next"]
    return paired.where("next is not null").select(columns).unionByName(lasts.select(columns))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form, whose second half comes from the next document by ``id_col``.

    Returns ``id_col``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Texts with the same id follow each other in the order of their hashes, and repeated rows share a place.
    """
    # As a structure, a missing id equals another one, and all joins and groups below share one way to deal out rows.
    docs = (docs.select(F.struct(F.col(id_col).alias("id")).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("hash", F.xxhash64("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    places = followers(docs.select("key.id", "hash", half.alias("half")).distinct(), "id").select(
        F.struct("id").alias("of_key"), F.col("hash").alias("of_hash"), "half", F.struct("next.id").alias("next_key"),
        F.col("next.hash").alias("next_hash"))
    # Of the next text only its start and its fingerprint travel.
    starts = (docs.join(places, (F.col("key") == F.col("next_key")) & (F.col("hash") == F.col("next_hash")))
              .withColumn("parts", F.expr(parts("text")))
              .select("of_key", "of_hash", F.expr("left(text, half)").alias("start"), fingerprint("parts").alias("next_fp"))
              .dropDuplicates(["of_key", "of_hash"]))
    rows = (docs.join(starts, (F.col("key") == F.col("of_key")) & (F.col("hash") == F.col("of_hash")))
            .withColumn("edited", F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 2)))"), "start"))
            .withColumns({f"{c}_parts": F.expr(parts(c)) for c in ("text", "edited")})
            .withColumns({f"{c}_fp": fingerprint(f"{c}_parts") for c in ("text", "edited")}))
    return rows.select(F.col("key.id").alias(id_col), F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), as_text("text_fp").alias("fingerprint"),
                       as_text("edited_fp").alias("edited_fingerprint"),
                       likeness("text_fp", "edited_fp").alias("near_edited"),
                       likeness("text_fp", "next_fp").alias("near_next"))
