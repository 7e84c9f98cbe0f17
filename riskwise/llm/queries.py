"""The corpus operators applied to a dataset folder, one function per job."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.llm import (bpe, collocations, line_dedup, mixing, near_dups, passage_dedup, pseudonyms, quality,
                          substring_dedup, vector_search)
from riskwise.llm.tables import read_table
from riskwise.session import cut_lineage

RANKS_FILE = "byte_bpe_50k.tiktoken"


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return a digest of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the ids as
    little-endian 32-bit numbers and ``decoded_sha256`` over the decoded bytes.
    A null text is an empty one: no tokens and the digests of nothing."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = read_table(spark, folder, "documents")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count text statistics of every document, learn rules from ``labels`` and judge.

    One row per document: ``doc_id``, the counts, ``base_failed``, the ``rule`` that
    rejects it (0: none) and ``kept``.  A null text has no words and fails."""
    statistics = cut_lineage(quality.text_statistics(read_table(spark, folder, "documents")), "statistics")
    rules = quality.learn_rules(statistics, read_table(spark, folder, "labels"))
    return quality.judge(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat documents so that all sources weigh the same, in one shuffled order.

    The result is about as large as the input.  Rows are whole documents with
    ``copy`` and ``position``."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, cut_lineage(mixing.source_rates(docs), "rates"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of three or more lines, or of 50 or more words, that an
    earlier place has.

    Rows are whole documents with the shortened ``text`` and ``n_removed_lines``."""
    return line_dedup.remove_repeated_runs(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents whose five-word shingle sets are at least 85 % alike.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``."""
    return near_dups.near_duplicates(read_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document has.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` over
    the words kept, joined by single spaces."""
    result = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
                         .alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 100 or more bytes that stand at an earlier place.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256`` over the remaining bytes."""
    result = substring_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for every row of ``embeddings`` whose id is divisible by 100.

    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), "id % 100 = 0")


def pseudonymised(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms of the same format.

    Rows are whole documents with ``n_pseudonyms``.  The setting ``riskwise.pseudonymKey`` holds
    the key: whoever has it can turn the pseudonyms back, and runs with the same key agree.
    Without the setting a random key is drawn and forgotten, so nobody can."""
    secret = spark.conf.get("riskwise.pseudonymKey", None)
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest() if secret else secrets.token_bytes(32)
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key)


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together the most.

    ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts (``l``, ``r``), the language's
    ``n`` words and the ``score``."""
    return collocations.collocations(read_table(spark, folder, "documents"))
