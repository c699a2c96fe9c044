"""Jobs over a data folder: each reads whole tables and returns one row per document, page or packed row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthclose.llm import (
    byte_bpe,
    decontamination,
    language_id,
    nearest_vectors,
    packing,
    quality,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    url_filter,
)
from monthclose.llm.staging import staged, use_short_batches
from monthclose.sources.tables import read_table

#: Verdict, host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The document's fold for held-out tests, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def predict_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    documents = read_table(spark, data_folder, "documents")
    rank_path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    model = language_id.train(documents.where(fold(4) != 2).select("text", "lang"), rank_path)
    found = documents.select("doc_id", language_id.language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def score_toxicity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Chance of every document to be toxic, learned from the texts and labels of four of five folds."""
    documents = read_table(spark, data_folder, "documents")
    labels = read_table(spark, data_folder, "labels").where(fold(5) != 0).where("toxic IS NOT NULL")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train(documents.where(fold(5) != 0), labels, prior)
    scored = documents.select("doc_id", toxicity.toxicity_of(spark, model)("text").alias("score"))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten benchmark words, and of which items."""
    passages = decontamination.benchmark_passages(
        read_table(spark, data_folder, "documents"), read_table(spark, data_folder, "benchmark")
    )
    places = F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length")))
    words = F.transform(F.col("places"), lambda place: F.sequence(place["start"], place["start"] + place["length"] - 1))
    return (
        passages.groupBy("doc_id")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            places.alias("places"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct(F.flatten(words))).cast("bigint").alias("n_hit"),
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.size("places") > 0).alias("contaminated"),
        )
    )


def judge_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    documents = read_table(spark, data_folder, "documents")
    counted = staged(quality.counted(documents).select("document.doc_id", "lang", "source", "quality"), "quality-counts")
    counts = [f"quality.{name}" for name in quality.COUNTS[:5]]
    return quality.judged(counted, quality.quality_limits(counted)).select("doc_id", *counts, "base_failed", "kept")


def scan_secrets(spark: SparkSession, data_folder: str) -> DataFrame:
    """The secrets of every document, as counts and places."""
    documents = read_table(spark, data_folder, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_strings(documents))
    found = secret_scan.with_secrets(documents, model)
    kinds = F.lit(secret_scan.KINDS)

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.FORMS))
    return found.select(
        "document.doc_id",
        *(number(i).alias(f"n_{form[0]}") for i, form in enumerate(secret_scan.FORMS)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def count_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = token_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    count = token_counts.token_count(spark, vocabulary)
    return read_table(spark, data_folder, "documents").select("doc_id", count("text").alias("n_tokens"))


def filter_urls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Which rule decides on the URL of every page, and how."""
    pages = read_table(spark, data_folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def group_near_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """SimHash of every document, and the least document that links of up to three bits lead to."""
    groups = simhash.near_duplicates(read_table(spark, data_folder, "documents"), shingle=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_token_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Every document's token ids, packed into rows of 2,048."""
    encode, _ = byte_bpe.byte_bpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    documents = read_table(spark, data_folder, "documents").select("doc_id", encode("text").alias("token_ids"))
    return packing.pack_documents(documents, row_length=2048, end_id=50256, pad_id=50256)


def encode_and_decode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encode, decode = byte_bpe.byte_bpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, data_folder, "documents").select("doc_id", encode("text").alias("token_ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode("token_ids"), 256).alias("decoded_sha256"),
    )


def find_greatest_products(spark: SparkSession, data_folder: str) -> DataFrame:
    """The five vectors with the greatest inner products for every fiftieth vector, in steps of 1/256."""
    vectors = read_table(spark, data_folder, "embeddings").select("vec_id", nearest_vectors.fixed_point(F.col("embedding")).alias("vector"))
    return nearest_vectors.greatest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def align_tokenizers(spark: SparkSession, data_folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual their links are in all of them."""
    use_short_batches(spark, 250)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_documents(read_table(spark, data_folder, "documents"), *files)
