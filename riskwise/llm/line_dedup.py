"""Line de-duplication by winnowing.

Every line is hashed.  Of each window of ``run`` consecutive lines the smallest
hash is selected as its fingerprint, so two places that share such a window are
sure to share a fingerprint.  Windows whose fingerprint is found more than once are
compared by the hash of their lines, and those that also stand at an earlier place
are deleted from the later one.  Shorter runs, down to a single line, are windows
too if they hold a whole passage of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.tables import WORD, inner_join_hot
from riskwise.session import cut_lineage


def fingerprints(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text",
                 passage: int = 50) -> DataFrame:
    """One row per document and window: the ``fingerprint`` it selects, ``start``, the number
    of its first line among lines with a word, its number of ``lines`` and ``window``, the
    hash of them.  Windows have ``run`` lines, or fewer that hold ``passage`` words or more."""
    lines = docs.select(key, F.expr(rf"""
        transform(filter(split({text}, '\n'), line -> line rlike r'[^\x20\x09-\x0D]'),
                  line -> named_struct('hash', xxhash64(line), 'words', regexp_count(line, r'{WORD}')))""").alias("_lines"))

    def windows_of(n: int) -> str:
        long_enough = "true" if n == run else (
            f"aggregate(slice(_lines, i + 1, {n}).words, 0, (sum, words) -> sum + words) >= {passage}")
        return f"""transform(
            filter(sequence(0, size(_lines) - 1), i -> i >= 0 and i + {n} <= size(_lines) and {long_enough}),
            i -> named_struct('fingerprint', array_min(slice(_lines, i + 1, {n}).hash), 'start', i,
                              'lines', {n}, 'window', xxhash64(slice(_lines, i + 1, {n}).hash)))"""

    windows = F.expr(f"concat({', '.join(windows_of(n) for n in range(1, run + 1))})")
    return lines.select(key, F.explode(windows).alias("w")).select(key, "w.*")


def repeated_windows(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text",
                     passage: int = 50) -> DataFrame:
    """``key``, ``start`` and ``lines`` of every window that an earlier place has: a smaller
    key, or the same document further up."""
    marks = cut_lineage(fingerprints(docs, run, key, text, passage), "fingerprints")
    shared = cut_lineage(marks.groupBy("fingerprint").agg(F.count("*").alias("_n")).where("_n > 1"), "shared")
    candidates = inner_join_hot(marks, shared, "fingerprint", "_n").select(key, "start", "lines", "window")
    first = cut_lineage(candidates.groupBy("window")
                        .agg(F.min(F.struct(key, "start")).alias("_first"), F.count("*").alias("_n"))
                        .where("_n > 1"), "first")
    return (inner_join_hot(candidates, first, "window", "_n")
            .where(F.struct(key, "start") > F.col("_first")).select(key, "start", "lines"))


def remove_repeated_runs(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text",
                         passage: int = 50) -> DataFrame:
    """``docs`` without the lines of runs that stand at an earlier place.

    A line goes if it lies in ``run`` consecutive lines, or in fewer with ``passage`` words
    or more, that also begin in a document of smaller key or further up in the same one;
    places are compared as they are in the input.  Lines without a word neither match nor break a run, and stay.  Adds
    ``n_removed_lines``.  All rows stay: a null text stays null, and a text whose
    lines all go becomes empty.  Keys must be unique and not null."""
    hits = (repeated_windows(docs, run, key, text, passage).groupBy(key)
            .agg(F.collect_list(F.struct("start", "lines")).alias("_starts")))
    columns = [name for name in docs.columns if name != "n_removed_lines"]
    # the other columns travel in one, so that none of them meets a name used here
    rest = F.struct(*[F.col(f"`{name}`") for name in columns if name != text])
    joined = docs.select(F.col(key), F.col(text), rest.alias("_rest")).join(hits, key, "left")
    numbered = joined.select(
        "*", F.expr(rf"if(_starts is null, null, split({text}, '\n'))").alias("_lines"))
    placed = numbered.select("*", F.expr(
        r"""filter(sequence(0, size(_lines) - 1), i -> get(_lines, i) rlike r'[^\x20\x09-\x0D]')""").alias("_filled"))
    gone = placed.select("*", F.expr("""
        array_distinct(flatten(transform(_starts, at -> slice(_filled, at.start + 1, at.lines))))""").alias("_gone"))
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(_lines) - 1), _gone),
                                          i -> get(_lines, i)), '\n')""")
    # generated columns, because a caller's filter on them would otherwise be moved below the
    # arrays above and evaluate them anew for every line
    out = F.struct(F.when(F.col("_starts").isNull(), F.col(text)).otherwise(kept).alias("text"),
                   F.when(F.col("_starts").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n"))
    shorter = gone.select("_rest", F.explode(F.array(out)).alias("_out"))
    return shorter.select(*[F.col("_out.text").alias(text) if name == text else F.col(f"_rest.`{name}`") for name in columns],
                          F.col("_out.n").alias("n_removed_lines"))
