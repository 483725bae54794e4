"""JSON-lines readers and writers for raw, valid and quarantined claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimforge.schema import CLAIM_FIELDS


ROWS_PER_FILE = 1_000_000


def write_jsonl(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Replace ``path`` with UTF-8 JSON lines; dates and times as yyyy-MM-dd, NULLs as JSON null.

    Field names and repeated values make plain JSON several times as large as the feed, so the files are gzipped;
    ``compression="none"`` leaves them plain.  A gzipped file is read by one task, so no file gets too many rows.
    """
    (df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false").option("compression", compression).option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("encoding", "UTF-8").json(path))


def read_typed_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines read with a fixed schema (no inference)."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path).select(*schema.fieldNames())


def read_raw_jsonl(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Untyped raw claims: every field read as text, unparseable lines kept.

    Blank lines are skipped by the reader; ``multiline`` reads one JSON array.
    """
    schema = ", ".join(f"{c} string" for c in CLAIM_FIELDS) + ", _corrupt_record string"
    df = (spark.read.schema(schema).option("multiLine", multiline).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").option("primitivesAsString", True).json(path))
    return df.select(*CLAIM_FIELDS, F.col("_corrupt_record").isNotNull().alias("malformed"))
