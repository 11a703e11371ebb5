"""The text and vector jobs over a folder of tables: each takes ``(spark, tables_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.llm.decontamination import contamination
from myolake.llm.fill_in_middle import fill_in_middle, restored
from myolake.llm.language_id import identify_language, learn_languages
from myolake.llm.license_scan import find_licenses
from myolake.llm.quality_classifier import KEEP_FROM, learn_quality, rate_quality
from myolake.llm.repeated_spans import without_repeats
from myolake.llm.shingle_join import similar_documents
from myolake.llm.source_divergence import audit_sources
from myolake.llm.source_mixing import mix_sources, rotating_schedules
from myolake.llm.suffix_tree_model import score_texts
from myolake.llm.tables import read_text_table
from myolake.llm.token_counts import token_counts
from myolake.llm.token_files import read_token_files, write_token_files
from myolake.llm.vector_search import nearest, whole_vectors
from myolake.session import run_folder


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, in training order."""
    documents = read_text_table(spark, tables_dir, "documents")
    return mix_sources(documents, rotating_schedules(documents)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read_text_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids and list what the files hold."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_text_table(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state or consist of."""
    return find_licenses(read_text_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from two thirds of the labelled documents; the last third
    is marked as held out, to measure the predictions."""
    documents = read_text_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and a digest of the items found in it."""
    found = contamination(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector id."""
    vectors = whole_vectors(read_text_table(spark, tables_dir, "embeddings"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is removed as repeated text, and a digest of what remains."""
    cleaned = without_repeats(read_text_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document and whether a filter would keep it."""
    documents = read_text_table(spark, tables_dir, "documents")
    return rate_quality(documents, learn_quality(documents)).withColumn("keep", F.col("quality") >= KEEP_FROM)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read_text_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set them apart."""
    return audit_sources(read_text_table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle training texts and of the texts rebuilt from these."""
    made = restored(fill_in_middle(read_text_table(spark, tables_dir, "documents")))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a word model of nine tenths of the documents; the last tenth
    is marked as held out, to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(read_text_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
