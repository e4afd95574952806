"""Quality rules: an ordered list of readable conditions, learned from labelled documents.

Sequential covering grows one rule at a time, a conjunction of thresholds on
text statistics that picks out poor documents, prunes it on rows it hasn't
seen, and goes on with the documents that no rule covers yet. The finished list
is a Spark ``CASE WHEN`` over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.shingles import window_hashes
from panelcast.workers import ship_package

#: Counts taken from each text; see ``_counts``.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals",
          "n_digits", "n_marks"]
#: What the rules may test, over the counts.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
}
#: Too short, or more than a fifth of the words in repeated windows: rejected without asking a rule.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
#: Labelled documents that rules are learned from: those with the smallest hashes of their ids.
LABELLED = 20_000
#: A rule is kept if so large a share of the unseen documents it covers is poor, and it covers so many.
PRECISION, SUPPORT = 0.97, 5
CONDITIONS, RULES, THRESHOLDS = 4, 20, 64


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    hashes = window_hashes(words, 5)
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    repeated = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    np.add.at(repeated, starts, 1)
    np.add.at(repeated, starts + 5, -1)
    return (len(words), len(text) - (len(raw) - sum(map(len, words))), without(b"#*$%&|<>"), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(repeated) > 0)), len(lines), len(set(words)),
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"0123456789"), without(b"!\"'(),-./:;?@[\\]^_`{}~+="))


def text_counts(text: Column) -> Column:
    """The counts of whole texts as a struct of bigints; a null text counts as empty."""
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    kind = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"
    return F.pandas_udf(counts, kind).asNondeterministic()(text)  # else each later use would count again


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.feature].to_numpy()
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), bool)


def _grow(values: pd.DataFrame, poor: np.ndarray, choices: list[Condition]) -> Rule:
    """Add the condition with the highest information gain until only poor documents are covered."""
    rule: Rule = ()
    covered = np.ones(len(values), bool)
    held = np.array([c.holds(values) for c in choices])
    while len(rule) < CONDITIONS and (covered & ~poor).any():
        good_after, poor_after = (held & (covered & ~poor)).sum(axis=1), (held & (covered & poor)).sum(axis=1)
        share = np.maximum(poor_after, 1e-9) / np.maximum(poor_after + good_after, 1e-9)
        gains = poor_after * (np.log2(share) - np.log2((covered & poor).sum() / covered.sum()))
        best = int(np.argmax(gains))
        if gains[best] <= 1e-9:
            break
        rule, covered = (*rule, choices[best]), covered & held[best]
    return rule


def _centred(rule: Rule, covered: pd.DataFrame) -> Rule:
    """Move each threshold halfway towards the covered documents, so that the gap before them is shared."""
    def moved(c: Condition) -> Condition:
        nearest = covered[c.feature].min() if c.above else covered[c.feature].max()
        return Condition(c.feature, c.above, float((c.threshold + nearest) / 2))

    return tuple(map(moved, rule))


def learn_rules(values: pd.DataFrame, poor: np.ndarray) -> list[Rule]:
    """An ordered list of rules that pick out poor documents, from one row of ``FEATURES`` per document.

    Every third row is left out when rules grow and judges them. Without poor
    documents, or without a rule that is precise enough, the list is empty.
    """
    unseen = np.arange(len(values)) % 3 == 2
    choices = [Condition(name, above, float(t)) for name in FEATURES
               for t in np.unique(np.quantile(values[name], np.linspace(0, 1, THRESHOLDS))) for above in (True, False)] if len(values) else []
    rules: list[Rule] = []
    left = np.ones(len(values), bool)
    while len(rules) < RULES and (poor & left & ~unseen).any():
        rule = _grow(values[left & ~unseen], poor[left & ~unseen], choices)

        def worth(length: int) -> tuple[float, int]:
            covered = _covered(rule[:length], values) & left & unseen
            return ((poor & covered).sum() / max(covered.sum(), 1), -length)

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covered(rule, values) & left
        if not rule or (covered & unseen & poor).sum() < SUPPORT or worth(len(rule))[0] < PRECISION:
            break
        rules.append(_centred(rule, values[covered & poor]))
        left &= ~covered
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that a row of counts meets, as text, else null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        chosen = F.when(F.expr(" AND ".join(c.sql() for c in rule)), F.lit(" AND ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def rules_from_labels(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> list[Rule]:
    """Learn rules from at most ``limit`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1)."""
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    known = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", text_counts(F.col("text")).alias("counts")).select("doc_id", "quality", "counts.*")
             .where(f"NOT ({BASE_FAILED})")
             .select("doc_id", "quality", *[F.expr(sql).alias(f"f_{name}") for name, sql in FEATURES.items()]).toPandas())
    known = known.sort_values(["doc_id"], ignore_index=True)
    values = known[[f"f_{name}" for name in FEATURES]].set_axis(list(FEATURES), axis=1).astype(float)
    return learn_rules(values, known["quality"].to_numpy() == 0)


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts and the verdict on every row, beside the row itself in the struct ``document``."""
    ship_package(docs.sparkSession)
    rules = rules_from_labels(docs, labels)
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), text_counts(docs["text"]).alias("counts"))
            .select("document", "counts.*").withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judgements(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the base rules and the learned rules say of every document.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and ``rule`` (the
    first learned rule that the document meets, as text), one row per input
    row. A null or blank text has no words and fails the base rules. Without
    labels only the base rules reject. Other columns of ``docs`` are ignored.
    """
    return _judged(docs.select("doc_id", "text"), labels).select("document.doc_id", *COUNTS, "base_failed", "kept", "rule")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    return _judged(docs, labels).where("kept").select("document.*")
