"""Clean a document corpus for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.decontamination import contaminated_documents
from chatlens.llm.graph import cut_lineage, small_side
from chatlens.llm.mixing import mix_documents
from chatlens.llm.near_documents import near_duplicate_groups
from chatlens.llm.near_lines import drop_repeated_lines
from chatlens.llm.quality import ACCEPT_SCORE, fit_quality_model, with_quality_score
from chatlens.session import scratch_path
from chatlens.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose doc_id is not in ``dropped``; rows with a null doc_id stay."""
    dropped = cut_lineage(dropped.select("doc_id").distinct())
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return with_quality_score(docs, model, "_score").where(F.col("_score") >= ACCEPT_SCORE).select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines, and documents that have nothing else; ``n_chars`` follows the text."""
    left = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, contaminated_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mix_documents(docs).where("sampled").drop("sampled")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", keep_first_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        written = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
