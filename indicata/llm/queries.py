"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import personal_data, secret_scan
from indicata.llm.collocations import collocations
from indicata.llm.decontamination import find_benchmark_passages
from indicata.llm.language import fit_languages, identify_language
from indicata.llm.line_dedup import drop_repeated_lines
from indicata.llm.simhash import near_duplicates
from indicata.llm.sketches import compare_with_edits
from indicata.llm.spans import base_only, count_of, listed
from indicata.llm.tier_packing import pack_in_tiers
from indicata.llm.token_matrices import token_matrices
from indicata.llm.tokens import ADDED_TOKENS
from indicata.sources.tables import read_table


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document.  A quarter of them, by a checksum of the id, is held
    out from training, to measure accuracy on."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed for training with several context lengths up to 1024 tokens,
    with a checksum of each piece's ids."""
    packed = pack_in_tiers(read_table(spark, tables, "documents"), end_id=0, added=ADDED_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that give away an item of the benchmark."""
    return find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, all places, and a digest of the plain ones."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    return _span_report(found, ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts, all places, and a digest of the plain ones."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))
    return _span_report(found, ("assign", "access", "hex"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(listed(base_only(F.col("spans"))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """A fingerprint of every document, and how it responds to a heavy edit and to the next
    document."""
    compared = compare_with_edits(read_table(spark, tables, "documents"))
    return compared.select("doc_id", "n_chars", "edited_sha256", F.base64("sketch").alias("fingerprint"),
                           F.base64("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")


def document_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return token_matrices(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses because others repeat them, and a digest of what
    stays."""
    kept = drop_repeated_lines(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables, "documents"))
