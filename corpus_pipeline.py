"""From raw documents to token files, in five stages.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a table; all but the last return documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontaminate, language, mixing, simhash, token_files
from accesslens.llm.queries import tokenizer_path
from accesslens.session import new_work_dir, scratch_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.keep_identified(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items beyond the allowed share."""
    return decontaminate.decontaminate(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mix_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return what they hold for each document.

    Documents keep the order in which the mix was written, file by file, so that
    sources stay mixed and repeats of a document apart."""
    return token_files.token_digest(spark, docs, tokenizer_path(), order=F.struct(
        F.col("_metadata.file_name"), F.col("_metadata.row_index")))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``. Each result is written
    to the work folder and read back before the next stage starts; what a stage
    wrote on the way is removed then. The token files stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with scratch_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
