"""Parse the legacy JSON-lines export into claim rows.

The export's Spanish keys map onto the claim fields.  A JSON string counts by
its text, a JSON number by its value written as text (so 12345.0 reads as the
integer 12345 and 12345.5 does not), any other JSON value by its JSON text; a
missing key or JSON null is NULL and extra keys are ignored.  Blank lines are
skipped and a line that is not one JSON object is flagged ``malformed``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.parsing import is_blank, one_json_object
from claimforge.functions.written import written_object, written_objects

# Export key -> claim field, in claim field order.
LEGACY_KEYS = {
    "siniestro_id": "claim_id",
    "fecha_accidente": "accident_date",
    "tipo_seguro": "policy_type",
    "importe_reclamado": "amount",
    "dni_asegurado": "national_id",
    "codigo_proveedor": "provider_code",
}
MALFORMED = "malformed"

_LINE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in LEGACY_KEYS])


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with the six claim fields as text and a ``malformed`` flag."""
    parsed = lines.filter(~is_blank(F.col(line_col))).withColumn("_j", one_json_object(F.col(line_col), _LINE_SCHEMA))
    fields = [F.col(f"_j.{k}").alias(v) for k, v in LEGACY_KEYS.items()]
    return parsed.select(*lines.columns, *fields, F.col("_j").isNull().alias(MALFORMED))


def _raw_records(texts: DataFrame, keys: list[Column], text_col: str, read: Callable[[str], list[dict] | None]) -> DataFrame:
    """One row per object that ``read`` finds in a text; a malformed text is kept as one row."""

    @F.pandas_udf(T.ArrayType(_LINE_SCHEMA))
    def records(text: pd.Series) -> pd.Series:
        return text.map(read)

    found = texts.filter(~is_blank(F.col(text_col))).select("*", records(text_col).alias("_records"))
    # The text goes along only where it is the result, not with each of its objects.
    rows = F.when(F.col("_records").isNotNull(), F.transform("_records", lambda r: F.struct(
        r.alias("claim"), F.lit(None).cast("string").alias(MALFORMED)))).otherwise(F.array(F.struct(
            F.lit(None).cast(_LINE_SCHEMA).alias("claim"), F.col(text_col).alias(MALFORMED))))
    each = found.select(*keys, F.posexplode(rows).alias("_place", "_r"))
    return each.select("source_format", "source_id", F.coalesce("record_no", "_place").alias("record_no"),
                       *[F.col(f"_r.claim.{k}").alias(v) for k, v in LEGACY_KEYS.items()], f"_r.{MALFORMED}")


def raw_line_records(lines: DataFrame) -> DataFrame:
    """Untyped claims of an export with one object a line; a malformed line is kept as text."""
    keys = [F.lit("jsonl").alias("source_format"), F.col("batch_id").alias("source_id"), F.col("line_no").alias("record_no")]

    def read(text: str) -> list[dict] | None:
        found = written_object(text, LEGACY_KEYS)
        return None if found is None else [found]

    return _raw_records(lines, keys, "line", read)


def raw_file_records(files: DataFrame) -> DataFrame:
    """Untyped claims of exports with one array a file; a file that is anything else is kept as text."""
    keys = [F.lit("array").alias("source_format"), F.col("file_id").alias("source_id"), F.lit(None).cast("int").alias("record_no")]
    return _raw_records(files, keys, "content", lambda text: written_objects(text, LEGACY_KEYS))


def line_outcome(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Checked export lines as valid claims or quarantined lines, told apart by ``status``.

    ``checked`` is :func:`parse_lines` output annotated with the claim rules.
    Quarantined lines keep their codes (``malformed_json`` alone for a line
    that is not one JSON object) and the original line.
    """
    from claimforge.functions.codes import codes_of
    from claimforge.operators.validate import ERRORS, typed_claim_columns
    from claimforge.schema import VALID_CLAIMS

    malformed = F.col(MALFORMED)
    ok = ~malformed & (F.size(ERRORS) == 0)
    codes = F.when(malformed, F.array(F.lit("malformed_json"))).otherwise(codes_of(F.col(ERRORS)))
    return checked.select(
        "batch_id", "line_no", *extra,
        *[F.when(ok, c).alias(n) for c, n in zip(typed_claim_columns(), VALID_CLAIMS.fieldNames()[2:])],
        F.when(~ok, codes).alias("codes"), F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, "valid").otherwise("quarantined").alias("status"))
