"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; ``run`` stores
every stage's result in the cluster's shared folder and hands it to the next. The first stage gives each
row a ``row_id``, by which the others keep, drop and repeat rows, as doc_ids can repeat or be null.
"""

from pyspark.sql import DataFrame, SparkSession

from myolake.llm.decontamination import without_benchmark_text
from myolake.llm.quality_classifier import good_documents
from myolake.llm.shingle_join import one_of_each_group
from myolake.llm.source_mixing import mixed_documents, rotating_schedules
from myolake.llm.tables import read_text_table, with_row_ids, written
from myolake.llm.token_files import read_token_files, write_token_files
from myolake.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(with_row_ids(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs, "row_id")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_text(docs, read_text_table(spark, tables_dir, "benchmark"), "row_id")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share, in training order."""
    return mixed_documents(docs, rotating_schedules(docs), "row_id")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as packed token ids in training order and return what the files hold
    per document."""
    folder = run_folder(spark, "corpus-tokens")
    write_token_files(docs, folder, order=("training_position", "row_id"))
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
