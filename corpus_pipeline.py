"""A training corpus from raw documents: good texts, no copies, no benchmarks, no secrets, mixed by source.

Each stage takes the session, the documents that the stage before it kept, and the
folder of input tables. It returns documents with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubrica.llm import decontamination, mixture, near_duplicates, quality, secret_scan
from rubrica.llm.storage import written


BATCH_BYTES = 4 << 20


def _with_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time for the rest of the session.

    Executors hold a batch several times over, in the JVM and in each Python worker, and
    keep that memory from stage to stage.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is one, as long as the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _with_small_batches(spark)
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _with_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a benchmark holds."""
    _with_small_batches(spark)
    return _recounted(decontamination.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, keys and tokens masked."""
    return _recounted(secret_scan.mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled or repeated until every source has its share of the words."""
    return mixture.mix(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
