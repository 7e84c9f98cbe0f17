"""Quality rules: text statistics and a decision list learned from labels.

Statistics are SQL expressions over the whole text.  The rules are learned by
sequential covering.  Each rule is a conjunction of thresholds that grows until it
covers hardly any good document, is pruned on held-out documents, and then hands
the documents it leaves to the next rule.  The ordered list becomes one Spark
conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.tables import WORD

#: Ratios that the rules may test, as SQL over the counts of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words": "n_words",
}


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    carry: str | None = None) -> DataFrame:
    """One row of counts per document; a null text has no words and all counts 0.
    ``carry`` names a column to keep beside them.

    ``n_repeat_words`` counts the words that lie in a window of five words found
    twice or more in the text.  Windows are compared by 64-bit hashes; their sorted
    positions give the covered words without comparing windows pairwise."""
    kept = [key, carry] if carry else [key]
    base = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    words = base.select(
        *kept, "_text",
        F.expr(rf"regexp_extract_all(_text, r'{WORD}', 0)").alias("_words"),
        F.expr(r"filter(split(_text, '\n'), line -> line rlike r'[^\x20\x09-\x0D]')").alias("_lines"))
    hashed = words.select(
        *kept, "_text", "_words", "_lines",
        F.expr("transform(_words, word -> xxhash64(word))").alias("_hashes"))
    windows = hashed.select(
        "*", F.expr("""if(size(_hashes) < 6, array(), transform(sequence(0, size(_hashes) - 5), i -> xxhash64(
            _hashes[i], _hashes[i + 1], _hashes[i + 2], _hashes[i + 3], _hashes[i + 4])))""")
        .cast("array<bigint>").alias("_windows"))
    # Only texts with a repeated window sort theirs; each staged array is read more than
    # once below, which keeps Spark from evaluating it again for every element.
    placed = windows.select("*", F.expr("""if(size(array_distinct(_windows)) = size(_windows), array(),
        array_sort(transform(_windows, (h, i) -> named_struct('h', h, 'i', i))))""")
        .cast("array<struct<h:bigint,i:int>>").alias("_placed"))
    starts = placed.select("*", F.expr("""sort_array(transform(
        filter(_placed, (w, k) -> coalesce(get(_placed, k - 1).h = w.h, false)
                               or coalesce(get(_placed, k + 1).h = w.h, false)), w -> w.i))""").alias("_starts"))
    return starts.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.expr(r"regexp_count(_text, r'[#*$%&|<>]')").cast("long").alias("n_symbols"),
        F.expr("size(_lines) - size(array_distinct(_lines))").cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(_starts, (at, k) -> least(5, coalesce(get(_starts, k + 1) - at, 5))),
            0, (total, n) -> total + n)""").cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.expr(r"regexp_count(_text, r'\p{Lu}')").cast("long").alias("n_upper"),
        F.expr(r"regexp_count(_text, r'[!?=_{}\[\]\\]')").cast("long").alias("n_marks"))


@dataclass(frozen=True)
class Test:
    """One threshold: ``feature`` above (or at most) ``cut``."""

    feature: str
    above: bool
    cut: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.cut!r}D"


#: The tests of one rule, all of which must hold.
Rule = tuple[Test, ...]


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                    sample: int = 20_000) -> DataFrame:
    """The documents that ``learn_rules`` learns from with the same ``sample``: no others need
    statistics beforehand.  At most ``sample`` ids are sent to the executors; no text is shuffled."""
    known = labels.where(F.col(label).isin(0, 1)).select(key).distinct()
    ids = docs.select(key).join(known, key).orderBy(F.xxhash64(F.lit(5), key)).limit(sample).distinct()
    return docs.join(F.broadcast(ids), key, "left_semi")


def learn_rules(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                sample: int = 20_000, cuts: int = 24, max_tests: int = 3, max_rules: int = 12,
                precision: float = 0.97, support: int = 8) -> list[Rule]:
    """Learn rules that recognise documents labelled 0 among those labelled 0 or 1.

    At most ``sample`` labelled documents are used, those with the smallest hashed
    ids.  Their features are cut at up to ``cuts`` quantiles, and Spark counts the
    labels for each combination of intervals; the rules grow from these counts.  A
    third of the documents is held out: a rule drops tests while that does not lower
    its held-out precision, and joins the list if it reaches ``precision`` on at
    least ``support`` held-out documents.  Without documents of both labels the list
    is empty."""
    known = (labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).alias("_label"))
             .dropDuplicates([key]))
    rows = (statistics.join(known, key)
            .select(F.xxhash64(F.lit(5), key).alias("_order"), "_label",
                    *[F.expr(f"cast({sql} as double)").alias(name) for name, sql in FEATURES.items()])
            .orderBy("_order").limit(sample))
    steps = [i / (cuts + 1) for i in range(1, cuts + 1)]
    # the quantiles are taken within each class, so that a rare class has its own borders, and
    # exactly, so that the rules do not depend on the order of rows
    found = rows.groupBy("_label").agg(*[F.percentile(name, F.array(*map(F.lit, steps))).alias(name) for name in FEATURES])
    # a cut lies halfway between neighbouring values, as far as it can be from both
    borders: dict[str, list[float]] = {}
    by_class = found.collect()
    for name in FEATURES:
        values = sorted({value for row in by_class for value in row[name] or []})
        borders[name] = [(low + high) / 2 for low, high in zip(values, values[1:])]
    if not any(borders.values()):
        return []
    bins = [F.expr(f"size(filter(array({', '.join(f'{c!r}D' for c in borders[name])}), c -> {name} > c))")
            .alias(name) for name in FEATURES]
    cells = [(tuple(row[name] for name in FEATURES), row.held, row.bad, row.good)
             for row in rows.select((F.pmod("_order", F.lit(3)) == 0).alias("held"), "_label", *bins)
             .groupBy("held", *FEATURES)
             .agg(F.sum(F.expr("1 - _label")).alias("bad"), F.sum("_label").alias("good")).collect()]
    names = list(FEATURES)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow([c for c in cells if not c[1]], borders, names, max_tests)
        rule = _prune([c for c in cells if c[1]], rule)
        bad, good = _covered([c for c in cells if c[1]], rule)
        if not rule or bad + good < support or bad < precision * (bad + good):
            break
        rules.append(tuple(Test(names[f], above, borders[names[f]][b]) for f, above, b in rule))
        cells = [c for c in cells if not _holds(rule, c[0])]
    return rules


def _holds(rule, bins) -> bool:
    return all((bins[f] > b) == above for f, above, b in rule)


def _covered(cells, rule) -> tuple[int, int]:
    inside = [c for c in cells if _holds(rule, c[0])]
    return sum(c[2] for c in inside), sum(c[3] for c in inside)


def _grow(cells, borders, names, max_tests) -> list[tuple[int, bool, int]]:
    """Add the test with the largest information gain until no good document is left."""
    rule: list[tuple[int, bool, int]] = []
    while len(rule) < max_tests:
        bad, good = sum(c[2] for c in cells), sum(c[3] for c in cells)
        if not bad or not good:
            break
        best, choice = 0.0, None
        for f, name in enumerate(names):
            counts = [[0, 0] for _ in range(len(borders[name]) + 1)]
            for bins, _, b, g in cells:
                counts[bins[f]][0] += b
                counts[bins[f]][1] += g
            low_bad = low_good = 0
            for cut in range(len(borders[name])):
                low_bad += counts[cut][0]
                low_good += counts[cut][1]
                for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if p:
                        gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                        if gain > best + 1e-9:
                            best, choice = gain, (f, above, cut)
        if choice is None:
            break
        rule.append(choice)
        cells = [c for c in cells if _holds([choice], c[0])]
    return rule


def _prune(cells, rule):
    """Drop the last tests while held-out precision does not suffer."""
    def score(tests):
        bad, good = _covered(cells, tests)
        return (bad + 1) / (bad + good + 2)
    while len(rule) > 1 and score(rule[:-1]) >= score(rule):
        rule = rule[:-1]
    return rule


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the number of the first rule
    that holds, from 1, or 0 for a document that none of them recognises."""
    if not rules:
        return F.lit(0)
    cases = " ".join(f"when {' and '.join(test.sql() for test in rule)} then {i}"
                     for i, rule in enumerate(rules, 1))
    return F.expr(f"case {cases} else 0 end")


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed`` (under ten words, or over a fifth of them repeated), ``rule``
    (the learned rule that rejects the document, or 0) and ``kept``."""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (statistics.withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .withColumn("kept", F.expr("not base_failed and rule = 0")))
