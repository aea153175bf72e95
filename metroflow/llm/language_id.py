"""Tell the language of texts from what they say and where they come from.

Letter triples give each language a likelihood. A page also declares a language in its markup, has an address with a
suffix, and lies on a host with other pages. How often each of these goes with each language is counted over the whole
corpus, by the languages that the texts alone suggest. Host counts are smoothed by those of the site, and these by the
whole corpus, so a host with few pages says little. All evidence adds up as logarithms to one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.session import stored

BUCKETS = 1 << 14
#: Triples overlap and depend on each other; each counts for this share of an independent one.
SHARE = 1 / 3
#: Imagined pages by which a host's or a site's own counts are smoothed.
SMOOTHING = 5.0
#: Least probability of a language, and least number of letter triples, to accept a text.
LEAST_PROBABILITY = 0.5
LEAST_TRIPLES = 3


def _triples(text: str | None) -> np.ndarray:
    """Buckets of the letter triples of a text; anything but letters counts as a space, runs of it as one."""
    data = np.frombuffer((" " + (text or "") + " ").encode(), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letter, data, 32)[letter | np.concatenate([[True], letter[:-1]])].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    return ((data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:]) * np.uint32(2654435761) >> np.uint32(18)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages and the log probability of each bucket in each, 128 KB a language. ``labelled`` has ``text`` and ``lang``."""
    labelled = labelled.filter("lang is not null")
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    places = {lang: k for k, lang in enumerate(languages)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                own = sums.setdefault(places[lang], np.zeros(BUCKETS, np.int64))
                own += np.bincount(_triples(text), minlength=BUCKETS)
        for k, own in sums.items():
            bucket = np.flatnonzero(own)
            yield pd.DataFrame({"lang": k, "bucket": bucket, "n": own[bucket]})

    totals = np.full((len(languages), BUCKETS), 0.5)
    counts = labelled.select("text", "lang").mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # one row for each language and bucket at most
    totals[found["lang"], found["bucket"]] += found["n"]
    return languages, np.log(totals / totals.sum(axis=1, keepdims=True)) if languages else totals


def _score(texts: Iterable[str | None], weights: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Number of triples of each text, and its score in each language. The triples of one text are held at a time, since they
    take more memory than the text."""
    sizes, scores = [], []
    for text in texts:
        triples = _triples(text)
        sizes.append(len(triples))
        scores.append(weights[:, triples].sum(axis=1) * SHARE)
    return sizes, np.array(scores).reshape(len(sizes), -1)


def _shares(counts: Column, prior: Column, own: Column) -> Column:
    """Counts by language, or null for none, as shares, smoothed by prior shares. ``own`` is the language under which
    the text itself was counted, or null; it is taken out, or a text would support its own verdict."""
    total = F.aggregate(F.map_values(counts), F.lit(0.0), lambda a, b: a + b) - own.isNotNull().cast("double")
    others = lambda k: F.coalesce(F.try_element_at(counts, k), F.lit(0.0)) - F.coalesce(own == k, F.lit(False)).cast("double")
    return F.when(counts.isNull(), prior).otherwise(F.transform(prior, lambda p, k: (others(k) + SMOOTHING * p) / (total + SMOOTHING)))


def identify(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``language``, ``probability``, ``text_language`` (by the text alone) and ``accepted`` to the keys of ``texts``.

    ``texts`` has ``text``, ``declared``, ``suffix``, ``host`` and ``site``, any of which may be null, and key columns,
    which are returned. Missing evidence changes nothing. Texts without letters, or whose likeliest language is under
    ``LEAST_PROBABILITY``, are not accepted; without any known language all are accepted, with a null language."""
    spark = texts.sparkSession
    languages, weights = model
    evidence = ["declared", "suffix", "host", "site"]
    keys = [c for c in texts.columns if c not in ("text", *evidence)]
    if not languages:
        return texts.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"), F.lit(True).alias("accepted"))

    @F.pandas_udf("triples int, scores array<double>, best int")
    def rate(column: pd.Series) -> pd.DataFrame:
        triples, scores = _score(column, weights)
        return pd.DataFrame({"triples": triples, "scores": list(scores), "best": scores.argmax(axis=1)})

    rated = stored(spark, texts.withColumn("r", rate("text")).select(*keys, *evidence, "r.*"), "text_languages")
    sure = rated.filter(F.col("triples") >= LEAST_TRIPLES)
    overall = np.ones(len(languages))
    for row in sure.groupBy("best").agg(F.count("*").alias("n")).collect():
        overall[row.best] += row.n
    shares = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    joined = rated
    for c in evidence:
        counts = sure.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias(f"_{c}"), "best").agg(F.count("*").cast("double").alias("n"))
        counts = counts.groupBy(f"_{c}").agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias(f"n_{c}"))
        joined = joined.join(counts, F.col(c) == F.col(f"_{c}"), "left").drop(f"_{c}")
    own = F.when(F.col("triples") >= LEAST_TRIPLES, F.col("best"))
    joined = joined.withColumn("by_site", _shares(F.col("n_site"), shares, own))
    joined = joined.withColumn("prior", _shares(F.col("n_host"), F.col("by_site"), own))
    for c in ("declared", "suffix"):  # how much likelier than usual each language is with this value
        joined = joined.withColumn(f"by_{c}", F.zip_with(_shares(F.col(f"n_{c}"), shares, own), shares, lambda a, b: a / b))
    total = F.expr("transform(scores, (s, k) -> s + ln(prior[k]) + ln(by_declared[k]) + ln(by_suffix[k]))")
    joined = joined.withColumn("total", total).withColumn("top", F.array_max("total"))
    joined = joined.withColumn("probability", 1 / F.aggregate("total", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("top"))))
    names = F.array(*[F.lit(x) for x in languages])
    return joined.select(
        *keys, F.element_at(names, F.array_position("total", F.col("top")).cast("int")).alias("language"), "probability",
        F.element_at(names, F.col("best") + 1).alias("text_language"),
        ((F.col("triples") >= LEAST_TRIPLES) & (F.col("probability") >= LEAST_PROBABILITY)).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text and evidence of web pages with ``url`` and ``html``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), "(?i)<html[^>]*\\slang=[\"']?([a-z]+)", 1))
    text = F.regexp_replace(F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>", " "), "<[^>]*>|&[a-z]+;", " ")
    site, suffix = F.regexp_extract(host, "([^.]+\\.[^.]+)$", 1), F.regexp_extract(host, "\\.([a-z]+)$", 1)
    found = {"declared": declared, "suffix": suffix, "host": host, "site": site}
    return pages.select("page_id", text.alias("text"), *[F.when(c != "", c).alias(name) for name, c in found.items()])


def document_evidence(docs: DataFrame) -> DataFrame:
    """Plain documents: their ``source`` takes the place of a host. They declare nothing: ``lang`` trains the model, and
    a wrong label must not support itself."""
    none = F.lit(None).cast("string")
    return docs.select("doc_id", "text", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("site"))
