"""Import of message histories delivered as CSV or JSON Lines files.

Columns are matched by name, so their order does not matter.  Every value is read as text and
then given its declared type; a record with a value that does not fit, or that can't be read
at all, is quarantined with the reason instead of losing the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.schema import CHAT_LOG
from chatlens.sources.sinks import CSV_OPTIONS, READ_OPTIONS
from chatlens.sources.tables import MissingColumnError

RECORD = "_record"


def _texts(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*columns, RECORD]])


def _check(path: str, found: list[str], schema: T.StructType) -> None:
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise MissingColumnError(f"{path} lacks column(s): {', '.join(missing)}")


def read_csv_texts(spark: SparkSession, path: str, schema: T.StructType = CHAT_LOG) -> DataFrame:
    """The columns of ``schema`` as text from CSV with a header line; ``_record`` holds unreadable records.

    An unquoted empty field is null, a quoted one is empty text.  Files of one folder must
    agree in their header.  Text may contain line breaks, so each file is read by one task.
    """
    reader = spark.read.options(**CSV_OPTIONS, **READ_OPTIONS)
    header = reader.csv(path).columns
    _check(path, header, schema)
    reader = reader.schema(_texts(header)).option("enforceSchema", "false").option("columnNameOfCorruptRecord", RECORD)
    return reader.csv(path).select(*schema.names, RECORD)


def read_json_texts(spark: SparkSession, path: str, schema: T.StructType = CHAT_LOG) -> DataFrame:
    """The columns of ``schema`` as text from JSON Lines; ``_record`` holds unreadable records.

    Fields that a record leaves out are null, but each must occur in some record.
    """
    lines = spark.read.text(path)
    first = lines.select(F.json_object_keys("value").alias("keys")).where("keys is not null").head()
    if first:
        found = list(first.keys)
        for c in set(schema.names) - set(found):
            found += [c] if lines.where(F.array_contains(F.json_object_keys("value"), c)).head() else []
        _check(path, found, schema)
    return spark.read.schema(_texts(schema.names)).option("columnNameOfCorruptRecord", RECORD).json(path)


def _typed(field: T.StructField) -> Column:
    """The value in its declared type, or null if it does not fit; amounts are never rounded."""
    value = F.col(field.name)
    typed = value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)
    if isinstance(field.dataType, T.DecimalType):
        return F.when(typed == value.try_cast("decimal(38,18)"), typed)
    return typed


def typed_records(texts: DataFrame, schema: T.StructType = CHAT_LOG) -> DataFrame:
    """The records in their declared types, with ``reason``: null, or why the record can't be used."""
    reasons = [
        F.when(F.col(f.name).isNotNull() & _typed(f).isNull(), F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), F.col(f.name)))
        for f in schema
    ]
    reason = F.when(F.col(RECORD).isNotNull(), F.lit("unreadable record")).otherwise(F.coalesce(*reasons))
    return texts.select(*[_typed(f).alias(f.name) for f in schema], reason.alias("reason"), F.struct(*schema.names, RECORD).alias("source"))


def import_messages(spark: SparkSession, csv: list[str], json: list[str], out: str) -> DataFrame:
    """Import message files into ``<out>/messages``, and unusable records into ``<out>/quarantine``.

    ``csv`` and ``json`` list files or folders.  A missing file or column raises an error that
    names it.  Quarantined records keep their texts in ``source``.  Returns the stored messages.
    """
    found = [read_csv_texts(spark, path) for path in csv] + [read_json_texts(spark, path) for path in json]
    if not found:
        raise ValueError("no message files given")
    records = typed_records(reduce(DataFrame.unionByName, found))
    records.where("reason is null").select(*CHAT_LOG.names).write.parquet(f"{out}/messages")
    records.where("reason is not null").select("reason", "source").write.parquet(f"{out}/quarantine")
    return spark.read.schema(CHAT_LOG).parquet(f"{out}/messages")
