"""The corpus operators applied to whole tables. Every job takes (spark, tables_dir).

``tables_dir`` holds documents, labels, embeddings and pages as Parquet tables.
Tokenizer files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.llm import (
    bytepair, line_rules, manifest, mixing, packing, quality, secrets, simhash, toxicity, url_rules, vector_links, whitening,
)
from roaskit.llm.token_counts import token_count
from roaskit.llm.training_rows import labelled_sample

#: Most labelled documents that a classifier is fitted on, and the longest of them in characters.
TRAINING_DOCUMENTS = 4000
TRAINING_CHARACTERS = 50_000
#: Rules of the URL filter.
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                token_count(F.col("text"), vocabulary_path()).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 512)
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document with checksums of its token ids and of the text they decode to."""
    path = vocabulary_path()
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", bytepair.encode_column(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("decoded", bytepair.decode_column(F.col("ids"), path))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    return simhash.near_copies(read_table(spark, tables_dir, "documents"), max_distance=3, shingle=3).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_on(labelled_sample(
        documents, read_table(spark, tables_dir, "labels"), "toxic", _fold(3) != 1, TRAINING_DOCUMENTS, TRAINING_CHARACTERS))
    return documents.select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _quality_model(spark: SparkSession, tables_dir: str) -> quality.AdditiveModel:
    return quality.fit_on(labelled_sample(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "quality", _fold(5) != 0,
        TRAINING_DOCUMENTS, TRAINING_CHARACTERS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        quality.quality_score(F.col("text"), _quality_model(spark, tables_dir)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality model does not reject, all columns as they were."""
    return documents.where(quality.quality_score(F.col("text"), _quality_model(spark, tables_dir)) >= 0.3)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding within its label at a cosine of 0.93, and the one kept of each group."""
    return vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and checksum of the basic kinds, and all spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(basic), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mixing.mixed_copies(
        read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most_copies=2.0,
    ).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def line_cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it survives line-first cleaning."""
    return line_rules.judged(read_table(spark, tables_dir, "documents")).drop("cleaned")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest URL rule that fits every page, and its verdict."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rules_table(spark, URL_RULES))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest and proof in the manifest, and whether a row with n_chars changed in one of seven still verifies."""
    documents = read_table(spark, tables_dir, "documents")

    def digest(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    proofs = manifest.prove(documents.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
        F.when(_fold(7) == 0, digest(F.col("n_chars") + 1)).alias("claimed")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 whitened components of largest variance."""
    return whitening.whitened_vectors(read_table(spark, tables_dir, "embeddings"), components=16)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the documents packed into sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary_path(), length=1024, end=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
