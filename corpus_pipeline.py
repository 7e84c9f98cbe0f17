"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read again as the ``docs`` of the next one.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.llm import bpe, line_dedup, mixing, near_dups, quality
from riskwise.llm.queries import RANKS_FILE
from riskwise.llm.tables import in_buckets, read_table
from riskwise.session import cut_lineage


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.  Only the labelled sample is counted before
    the rules exist; then each document is judged where it is read, so no text is shuffled or
    stored in between."""
    labels = read_table(spark, folder, "labels")
    known = cut_lineage(quality.text_statistics(quality.labelled_sample(docs, labels)), "statistics")
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    judged = quality.judge(quality.text_statistics(whole, carry="document"), quality.learn_rules(known, labels))
    # a filter would be moved below the counts and evaluate them anew for every condition
    return judged.select(F.explode(F.expr("if(kept, array(document), array())")).alias("document")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier place has, and documents with no word left."""
    shorter = line_dedup.remove_repeated_runs(docs)
    return (shorter.where(r"n_removed_lines = 0 or text rlike r'[^\x20\x09-\x0D]'")
            .withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text"))
                        .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose shingle sets are at least 80 % alike.  The
    documents are stored in buckets of their id, so that both joins on it leave texts in place."""
    docs = in_buckets(docs, "doc_id")
    repeated = near_dups.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that every source has the same weight, in shuffled order."""
    return mixing.mix(docs, cut_lineage(mixing.source_rates(docs), "rates")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the token ids and their number, one row per (repeated) document."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return bpe.encode(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", balance_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage but the last is stored in the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
