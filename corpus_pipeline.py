"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes the result of each stage to the shared folder and reads it back as the
next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import read_table
from slowlens.llm.languages import UNKNOWN, fit_languages, identify
from slowlens.llm.mixing import mix_documents
from slowlens.llm.near_text import near_duplicates
from slowlens.llm.packing import pack, word_tokenizer
from slowlens.llm.surrogates import replace_personal_data
from slowlens.operators.normalize import join_dimension
from slowlens.session import cut_lineage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    found = identify(docs.select(*COLUMNS), fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are compared by their texts alone: those that share an id, or have none, count one by one.
    """
    docs = cut_lineage(docs.select(*COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"))
    repeats = cut_lineage(found.where("NOT kept").select(F.col("doc_id").alias("_row"), "component_id"), "repeats")
    members = repeats.unionByName(repeats.select(F.col("component_id").alias("_row"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row"))
    first = members.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    dropped = cut_lineage(members.join(first.select("_row"), "_row", "left_anti").select("_row"), "dropped")
    # Sent to all tasks up to a number of rows, so that texts are not shuffled.
    return join_dimension(docs, dropped, "_row", "left_anti").select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by surrogates."""
    key = spark.conf.get("spark.slowlens.surrogateKey", "slowlens")
    return replace_personal_data(docs.select(*COLUMNS), key).drop("replaced")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their weights."""
    mixed = mix_documents(docs.select(*COLUMNS))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    return mixed.withColumn("_time", F.explode(F.array_repeat(F.lit(0), times))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into token sequences; one row per piece, with its ids."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("language", keep_language),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
