"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the documents that the one before it kept and is written as a
Parquet table, so a lost executor only costs tasks of the stage at work. Every
row is a document of its own, also without a ``doc_id`` or with one that others
share, and keeps all its columns up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from monthclose.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from monthclose.llm.jobs import tokenizer_file
from monthclose.llm.staging import staged, use_short_batches
from monthclose.sources.tables import read_table


#: Rows that a Python worker gets at a time. It bounds the worker's memory, whatever the texts' lengths.
ROWS_PER_BATCH = 200


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``row``, its ``text``, and as ``doc_id`` a key of its own that sorts by the row's id.

    The key holds the row's place in its file. Rows that come from no file are written to one first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select(F.struct("*").alias("row"), place["file_path"].alias("file"), place["row_index"].alias("place"))
    except AnalysisException:
        return with_row_keys(staged(docs, "documents"))
    return placed.select("row", "row.text", F.struct("row.doc_id", F.xxhash64("file").alias("file"), "place").alias("doc_id"))


def without(keyed: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The rows of ``keyed`` whose key is not in ``rejected``, as they were."""
    return keyed.join(staged(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    use_short_batches(spark, ROWS_PER_BATCH)
    return quality.good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the least id."""
    use_short_batches(spark, ROWS_PER_BATCH)
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, shingle=3, max_distance=3)
    return without(keyed, groups.where("doc_id <> component_id"), "near-duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    keyed = with_row_keys(docs)
    passages = decontamination.benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"))
    return without(keyed, passages.where("start IS NOT NULL"), "contaminated")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets within the texts, and count the characters anew."""
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    text = secret_scan.masked(F.col("document.text"), F.col("secrets"))
    masked = secret_scan.with_secrets(docs, model).select("document", F.explode(F.array(text)).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return masked.select(*(new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its very text."""
    use_short_batches(spark, ROWS_PER_BATCH)
    encode, decode = byte_bpe.byte_bpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", encode("text").alias("ids"))
    lossless = decode("ids") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return encoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), F.col("ids").alias("token_ids"), lossless.alias("lossless"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
