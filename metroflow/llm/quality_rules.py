"""Quality rules: surface counts, then a log-likelihood ratio of hashed n-grams.

A document reads like trusted text if its words and word pairs are likelier under the trusted documents' n-gram
distribution than under the whole corpus's. N-grams are hashed to a fixed number of buckets, so both distributions are
two short vectors however large the corpus is. The mean log ratio over a document's n-grams meets a fixed threshold:
no sampling, so reruns agree.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.words import words

BUCKETS = 10_000
#: Trusted documents that the target distribution is fitted on, at most; the raw distribution covers every document.
TRUSTED_DOCUMENTS = 20_000
#: Least mean log ratio of a document that is kept.
THRESHOLD = -0.05
SYMBOLS = "[#*$%&|<>]"


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _bucket(*tokens: Column) -> Column:
    """Hash bucket of a word or a pair; a pair that runs off the end hashes as its first word."""
    return F.pmod(F.hash(*tokens), F.lit(BUCKETS))


def add_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of three words that occurs twice or more in ``tokens``.

    A window's hash and its place share one long, so one sort of longs brings equal windows together; the place takes
    just the bits that the document needs."""
    n = F.size("tokens")
    bits = F.length(F.bin(n.cast("long")))
    # Never null, so that Spark sorts plain longs.
    packed = F.expr("transform(slice(tokens, 1, greatest(size(tokens) - 2, 0)), (w, i) -> coalesce(shiftleft(xxhash64(w, get(tokens, i + 1), get(tokens, i + 2)), _bits) | i, 0L))")
    docs = docs.withColumn("_bits", bits).withColumn("_windows", F.sort_array(packed))
    # Each window that equals its neighbour in sorted order puts both places on the list.
    equal = F.expr("filter(_windows, (x, i) -> shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits))")
    docs = docs.withColumn("_first", equal)
    after = F.expr("filter(_windows, (x, i) -> i > 0 and shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits))")
    docs = docs.withColumn("_places", F.when(F.size("_first") > 0, F.array_union("_first", after)).otherwise(F.col("_first"))).drop("_first")
    docs = docs.withColumn("_places", F.sort_array(F.expr("transform(_places, x -> x & (shiftleft(1L, _bits) - 1))")))
    covered = F.expr("aggregate(transform(_places, (p, i) -> least(3L, coalesce(get(_places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)")
    return docs.withColumn("n_repeat_words", covered).drop("_bits", "_windows", "_places")


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id") -> list[float]:
    """Log ratio of each bucket's smoothed share in the trusted documents to its share in all of them.

    ``trusted_ids`` has one column ``trusted`` of at most ``TRUSTED_DOCUMENTS`` ids; hence the broadcast."""
    marked = docs.join(F.broadcast(trusted_ids), docs[id_column] == trusted_ids["trusted"], "left")
    marked = marked.select(F.col("trusted").isNotNull().cast("long").alias("t"), words(F.col("text")).alias("tokens"))
    pairs = marked.select("t", F.explode(F.arrays_zip("tokens", F.expr("slice(tokens, 2, greatest(size(tokens) - 1, 0))").alias("next"))).alias("x"))
    grams = pairs.select("t", F.explode(F.array(_bucket(F.col("x.tokens")), _bucket(F.col("x.tokens"), F.col("x.next")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("t").alias("target"))
    raw, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts.collect():  # a row for each bucket at most
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = log(sum(raw)) - log(sum(target))
    return [log(t) - log(r) + shift for r, t in zip(raw, target)]


def quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Surface counts and verdict of each document.

    ``docs`` has an id and ``text`` (null: no words); ``labels`` has the id and ``quality``, 1 for trusted. A document
    fails the base rules with under 50 words or over half of them in repeated windows; ``kept`` is false for those,
    and otherwise tells whether ``score``, the mean log ratio, reaches the threshold. Without trusted labels every
    ratio would only measure the smoothing, so every document then scores 0. Repeated rows are each judged."""
    docs = docs.select(F.col(id_column), F.col("text"))
    order = [F.xxhash64(id_column), F.col(id_column)]
    trusted = labels.filter("quality = 1").select(id_column).distinct().orderBy(*order).limit(TRUSTED_DOCUMENTS)
    weights = bucket_weights(docs, trusted.toDF("trusted"), id_column)
    weight_list = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = docs.select(
        id_column, words(F.col("text")).alias("tokens"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, F.lit("")))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    counted = counted.withColumn("n_words", F.size("tokens").cast("long"))
    counted = add_repeated_words(counted.withColumn("word_chars", F.length(F.array_join("tokens", "")).cast("long")))
    tokens = F.col("tokens")
    ratios = F.transform(tokens, lambda w, i: F.get(weight_list, _bucket(w)) + F.get(weight_list, _bucket(w, F.get(tokens, i + 1))))
    score = F.when(F.col("n_words") > 0, F.aggregate(ratios, F.lit(0.0), lambda a, b: a + b) / (2 * F.col("n_words"))).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("score", score).select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= THRESHOLD)).alias("kept"), "score",
    )
