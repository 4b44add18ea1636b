"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes every result
as Parquet in the shared work folder before it goes on, so a stage never depends on the
executors of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm.decontamination import find_benchmark_passages
from indicata.llm.durable import durable
from indicata.llm.language import UNDETERMINED, fit_languages, language_column
from indicata.llm.personal_data import mask_personal_data
from indicata.llm.simhash import fingerprint_column, near_duplicates
from indicata.llm.tier_packing import pack_in_tiers
from indicata.session import work_dir
from indicata.sources.tables import read_table

#: Documents without a language more likely than all others together are rejected.
LEAST_SCORE = 0.5
#: Ids or digests that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose text is null, has no letters or fits no language clearly.

    The languages are learnt from the documents' own labels; where there are none, every
    document stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = language_column(spark, model, F.col("text"))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= LEAST_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id are told apart by their fingerprints, so a different text under
    the same id stays.  Documents without an id all stay.
    """
    groups = durable(near_duplicates(docs)).where("doc_id is not null")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without(docs, groups.where("doc_id <> component_id"))
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*")
    rows = docs.where("doc_id is not null").select(
        "doc_id", fingerprint_column(F.col("text")).alias("fingerprint"), F.struct(*docs.columns).alias("doc"))
    kept = rows.join(first, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return kept.select("doc.*").unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose text gives away an item of the benchmark.

    They are told apart by a digest of the text, so a clean text stays whatever shares its
    id, and a leaking one goes even without an id.
    """
    texts = docs.select(F.md5(F.col("text").cast("string")).alias("doc_id"), "text")
    leaks = _sent(find_benchmark_passages(texts, read_table(spark, sf_dir, "benchmark")))
    return docs.join(leaks, F.md5(docs["text"].cast("string")) == leaks["doc_id"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind.  Every document stays; one that changes gets the
    new length of its text as ``n_chars``."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, one row per piece with its token ids."""
    return pack_in_tiers(docs)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose id isn't among those found."""
    return docs.join(_sent(found), "doc_id", "left_anti").select(docs.columns)


def _sent(found: DataFrame) -> DataFrame:
    """The different ids found, for a join that sends them to every task if they are few."""
    ids = durable(found.select("doc_id").distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table.  What each stage returned stays in a new folder
    below the work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
