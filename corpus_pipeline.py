"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, works on all rows its predecessor kept
and returns a DataFrame. :func:`run` writes every stage's result to the shared
scratch folder and reads it back for the next, so a lost executor never costs
more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.language import UNKNOWN, identify_language, language_profiles
from featurelake.llm.near_copies import near_copy_groups
from featurelake.llm.packing import pack_documents
from featurelake.llm.phrase_index import contamination
from featurelake.llm.secret_scan import learn_secrets, scan_secrets
from featurelake.llm.textbytes import stored
from featurelake.session import read_table

MASK = "[removed]"


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document under a key of its own: ids may be missing, or shared by different texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def _as_documents(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told; texts that are NULL, empty or without letters go.

    Where no document names its language, none can be learned, and every text with a
    letter stays.
    """
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = identify_language(docs.select(row), language_profiles(docs), text="row.text")
    return judged.where(F.col("language.lang_pred") != UNKNOWN).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies (5-word shingles, similarity of at least 0.8).

    Rows with the same ``doc_id`` and text leave one.
    """
    keyed = _keyed(docs)
    copies = near_copy_groups(_as_documents(keyed)).where("NOT kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` item."""
    keyed = _keyed(docs)
    found = contamination(_as_documents(keyed), read_table(spark, root, "benchmark")).where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in a text by a mask and correct ``n_chars``; no document goes."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scanned = scan_secrets(docs.select(row, "text"), learn_secrets(docs), mask=MASK).select("row.*", F.col("secrets.redacted").alias("_redacted"))
    new = {"text": F.col("_redacted"), "n_chars": F.length("_redacted").cast("long")}
    return scanned.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 4096 tokens; one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
