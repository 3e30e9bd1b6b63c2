"""CSV extracts as they land: header line, text fields, optional declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Stands for an unquoted empty field, which is NULL, so that a quoted one stays empty text.
NULL_FIELD = "\x00"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    With a schema, fields are read as declared and nothing is inferred; a header that
    names other columns, or in another order, is an error. Without
    one, every column is text unless `infer` asks for an extra inference pass.
    Padding is preserved: cleaning rules, not the reader, decide what is blank.
    Quotes within quoted fields are doubled. An empty field is NULL, a quoted empty
    one is empty text. Quoted values may hold line breaks, so one task reads a whole
    file: land large extracts as several files.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("nullValue", NULL_FIELD)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
