"""Text quality by a character n-gram model with interpolated modified Kneser-Ney smoothing.

The model is a table: a row for every n-gram of the trusted texts, and one for
what each context leaves to n-grams not seen after it. It grows with the corpus
and never leaves Spark. Documents are dealt into shards of bounded size. Each
shard's distinct n-grams are joined with the table, and the shard's documents
are scored from the rows that come back. Documents much less likely than
trusted text of their language are rejected.

A second model, of toxic texts, finds what an average hides: a few insults in
ordinary prose. Documents that it explains much better than the first one does
are rejected too, whether as a whole or in a single short passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import saved, with_keys
from panelcast.workers import ship_package

#: Characters in an n-gram, and the bits that each takes in an n-gram's number, the last character lowest.
ORDER, BITS = 4, 12
#: Characters up to this one count as themselves; later ones share the remaining numbers.
OWN, CLASSES = 3072, 1 << BITS
#: Above an n-gram's number in a key of the model: its length, or this plus the length of what follows a context.
KEY, LEFT_OVER = 1 << (ORDER * BITS), 8
#: Share of trusted texts of a language that stay under its threshold.
QUANTILE = 0.995
#: Characters in a passage that is judged on its own.
WINDOW = 12
#: What documents are judged by; trusted text sets a threshold for each.
MEASURES = ["perplexity", "toxic_mean", "toxic_peak"]
#: Characters in a shard on average, and those numbered at a time.
SHARD, PIECE = 1 << 24, 1 << 22


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The number of the n-gram that ends at each character, piece by piece; a text starts after spaces."""
    text = text or ""
    for start in range(0, len(text), PIECE):
        part = text[max(start - ORDER + 1, 0): start + PIECE]
        part = part if start else " " * (ORDER - 1) + part
        points = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.int64)
        points = np.where(points < OWN, points, OWN + points % (CLASSES - OWN))
        codes = points[: len(points) - ORDER + 1]
        for i in range(1, ORDER):
            codes = codes << BITS | points[i: len(points) - ORDER + 1 + i]
        yield codes


def _counted(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams and their counts, for about ``PIECE`` characters at a time."""
    held, size = [], 0
    for text in texts:
        for codes in ngrams(text):
            held.append(codes)
            size += len(codes)
            if size >= PIECE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for codes, counts in _counted(text.as_py() for batch in batches for text in batch.column(0)):
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts, pa.int64())], names=["gram", "n"])


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken from counts of 1, of 2, and of 3 or more, given how many n-grams have counts of 1 to 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.95, 1.9, 2.9]).tolist()


def train(texts: DataFrame) -> DataFrame:
    """The model of the column ``text`` of every row: ``key`` and the logarithm ``value``.

    The longest n-grams are counted as they occur, shorter ones by the distinct
    characters before them. Each length's discounted mass goes to the next
    shorter one, at last to equal shares.
    """
    ship_package(texts.sparkSession)
    levels = [saved(texts.select("text").mapInArrow(_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")]
    for length in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << length * BITS) - 1)
        levels.append(saved(levels[-1].groupBy(suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "ngrams"))

    shorter, rows = None, []
    for length, level in enumerate(reversed(levels), 1):
        once, twice, more = discounts(*level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
        level = (level.withColumn("taken", F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more))
                 .withColumn("context", F.shiftright("gram", BITS)))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left_over"))
        level = level.join(contexts, "context")
        if shorter is None:
            level = level.withColumn("lower", F.lit(1 / CLASSES))
        else:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND((1 << (length - 1) * BITS) - 1)).join(
                shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        shorter = saved(level.select("gram", F.expr("(n - taken) / total + left_over * lower").alias("p")), "ngram-shares")
        rows += [shorter.select((F.col("gram") + length * KEY).alias("key"), F.ln("p").cast("float").alias("value")),
                 contexts.select((F.col("context") + (LEFT_OVER + length) * KEY).alias("key"), F.ln("left_over").cast("float").alias("value"))]
    model = rows[0]
    for more_rows in rows[1:]:
        model = model.union(more_rows)
    return saved(model, "ngram-model")


def _keys(grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The model's keys of the last ``length`` characters of n-grams, and of the contexts in them."""
    ends = grams & ((1 << length * BITS) - 1)
    return ends + length * KEY, (ends >> BITS) + (LEFT_OVER + length) * KEY


def log_probabilities(grams: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Of each n-gram's last character after the others, from the model's rows in the order of their keys."""
    def found(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], np.nan)

    result = np.full(len(grams), -np.log(CLASSES))
    for length in range(1, ORDER + 1) if len(keys) else ():
        seen, left_over = map(found, _keys(grams, length))
        result = np.where(np.isnan(seen), np.nan_to_num(left_over) + result, seen)
    return result


def _distinct(texts: Iterable[str | None]) -> np.ndarray:
    grams = np.empty(0, np.int64)
    for codes, _ in _counted(texts):
        grams = np.union1d(grams, codes)
    return grams


def _wanted(docs: pd.DataFrame) -> pd.DataFrame:
    """The keys that a shard's documents need."""
    grams = _distinct(docs["text"])
    keys = np.unique(np.concatenate([k for length in range(1, ORDER + 1) for k in _keys(grams, length)]))
    return pd.DataFrame({"shard": docs["shard"].iloc[0], "key": keys})


def passage_peak(pieces: Iterable[np.ndarray]) -> float:
    """The largest sum of up to ``WINDOW`` values in a row, which may lie in two pieces."""
    peak, before = -np.inf, np.zeros(WINDOW)
    for piece in pieces:
        values = np.concatenate((before, piece))
        sums = np.cumsum(values)
        peak = max(peak, float((sums[WINDOW:] - sums[:-WINDOW]).max()))
        before = values[-WINDOW:]
    return peak


def _scored(rows: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """The measures of a shard's documents from the models' rows for it."""
    rows = rows.sort_values("key")
    grams = _distinct(docs["text"])

    def logs_by(column: str) -> np.ndarray:
        own = rows[rows[column].notna()]
        return log_probabilities(grams, own["key"].to_numpy(np.int64), own[column].to_numpy(np.float64))

    logs = logs_by("value")
    excess = logs_by("toxic_value") - logs if rows["toxic_value"].notna().any() else None

    def measures(text: str | None) -> tuple[float | None, float | None, float | None]:
        if not text:
            return None, None, None
        total, toxic_total = 0.0, 0.0

        def pieces() -> Iterator[np.ndarray]:
            nonlocal total, toxic_total
            for codes in ngrams(text):
                at = np.searchsorted(grams, codes)
                total += float(logs[at].sum())
                if excess is not None:
                    toxic_total += float(excess[at].sum())
                    yield excess[at]

        peak = passage_peak(pieces())
        perplexity = float(np.exp(-total / len(text)))
        return (perplexity, None, None) if excess is None else (perplexity, toxic_total / len(text), peak)

    return docs[["doc_id", "lang"]].assign(**dict(zip(MEASURES, zip(*map(measures, docs["text"])))))


def perplexities(docs: DataFrame, model: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``lang`` and the ``perplexity`` of every whole text; null for texts without characters.

    With a model of ``toxic`` texts, ``toxic_mean`` says how much likelier a
    character is under it on average (difference of logarithms), and
    ``toxic_peak`` how much likelier the passage is that speaks most for it.
    Both are null without that model, or if it is empty.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "text")
    shards = (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // SHARD + 1
    if toxic is None:
        models = model.withColumn("toxic_value", F.lit(None).cast("float"))
    else:
        models = model.join(toxic.withColumnRenamed("value", "toxic_value"), "key", "full")
    # Both uses below share one shuffle of the texts.
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
    rows = (sharded.groupBy("shard").applyInPandas(_wanted, "shard bigint, key bigint").join(models, "key")
            .select("shard", "key", "value", "toxic_value"))
    return rows.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(
        _scored, "doc_id bigint, lang string, " + ", ".join(f"{name} double" for name in MEASURES))


def perplexity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare every document with trusted and with toxic text.

    ``docs`` has ``doc_id`` (bigint), ``text`` and ``lang``. Documents labelled
    with ``quality`` 1 and not ``toxic`` are trusted: by the hash of their ids, one
    half trains the model and the other sets the thresholds. The same half of
    those labelled ``toxic`` trains the toxic model. Returns ``doc_id``,
    ``perplexity``, ``threshold``, ``kept`` and ``toxic``, one row per input row;
    ``toxic`` says that the text is too much like toxic ones to be kept. A
    language without trusted text gets the thresholds of all languages, and so
    do documents of null language. Null and empty texts have no perplexity and
    aren't kept. With no trusted text at all, everything else is kept.
    """
    marked = saved(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
                   .selectExpr("doc_id", "coalesce(toxic, 0) = 1 AS toxic", "quality = 1 AS good").where("toxic OR good"), "marked")
    trusted, toxic = marked.where("NOT toxic").select("doc_id"), marked.where("toxic").select("doc_id")
    docs = docs.select("doc_id", "text", "lang")
    learned = F.xxhash64("doc_id") > 0  # a text that a model was trained on looks likelier than new ones like it
    models = [train(with_keys(docs, ids.where(learned), "doc_id")) for ids in (trusted, toxic)]
    scores = saved(perplexities(docs, *models), "perplexities")
    known = with_keys(scores, trusted.where(~learned), "doc_id").where("perplexity IS NOT NULL")
    quantiles = [F.percentile_approx(name, QUANTILE, 10_000).alias(f"{name}_limit") for name in MEASURES]
    by_language = saved(known.where("lang IS NOT NULL").groupBy("lang").agg(*quantiles), "thresholds")
    of_all = known.agg(*quantiles).first()
    judged = with_keys(scores, by_language, "lang", "left").withColumns({
        f"{name}_limit": F.coalesce(f"{name}_limit", F.lit(of_all[f"{name}_limit"]).cast("double")) for name in MEASURES})
    return (judged.withColumn("toxic", F.expr("coalesce(toxic_mean > toxic_mean_limit, false) OR coalesce(toxic_peak > toxic_peak_limit, false)"))
            .select("doc_id", "perplexity", F.col("perplexity_limit").alias("threshold"), F.expr(
                "perplexity IS NOT NULL AND (perplexity_limit IS NULL OR perplexity <= perplexity_limit) AND NOT toxic").alias("kept"), "toxic"))
