"""Language identification from several kinds of evidence, joined by Bayes' rule.

* The text: likelihood of its byte trigrams under one model per language.
* The language that the page's markup declares, which is mostly right.
* The address: what else comes from the same host, from hosts with the same
  suffix, and overall. Each level's share is smoothed towards the next one's,
  and a page doesn't count in its own prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import look_up, parts, read, stored
from claimlens.llm.shingles import LOWER

#: Trigrams are hashed into this many buckets.
BUCKETS = 1 << 16
#: Expected number of labelled texts that the trigram models learn from ...
SAMPLE = 20_000
#: ... and how many each language has at least, or all of its texts.
LEAST = 500
#: Chance that a declared language is right.
DECLARED_RIGHT = 0.9
#: Neighbouring trigrams share letters, so each counts as this part of an observation.
TRIGRAM_WEIGHT = 0.3
#: Pages that a prior from the next level up counts for.
SMOOTHING = 10.0
STEP = 1 << 20


@dataclass
class TextModel:
    languages: list[str]
    log_likelihood: np.ndarray  # one row per bucket; the last column stands for none of the languages


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts in a row, and where each text's begin and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] - offsets[0] < 3:
        return np.zeros(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
    letters = LOWER.astype(np.uint32)[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA77)) ^ (letters[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.uint16), offsets - offsets[0]


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE, least: int = LEAST) -> TextModel:
    """Trigram models of all languages in ``label_col``.

    They learn from about ``sample`` texts picked by hash, and from more of the
    languages that would have fewer than ``least`` among these.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.lower(label_col).alias("lang")).where("text <> '' AND lang <> ''")
    counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(counts)
    number = {lang: k for k, lang in enumerate(languages)}
    share = sample / max(sample, sum(counts.values()))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, int(min(1.0, max(share, least / n)) * 1_000_000)) for lang, n in counts.items()], "lang string, share bigint")
    picked = (labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))
              .select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0, STEP):
            found, bounds = trigrams(batch.column(0))
            language = np.array([number[lang] for lang in batch.column(1).to_pylist()], np.int64)
            sizes = np.diff(np.minimum(bounds, len(found)))
            keys, n = np.unique(np.repeat(language, sizes) * BUCKETS + found, return_counts=True)
            yield pa.RecordBatch.from_pydict({"language": keys // BUCKETS, "bucket": keys % BUCKETS, "n": n})

    table = np.full((BUCKETS, len(languages)), 0.5)
    sums = picked.mapInArrow(count, "language bigint, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    for at, bucket, n in zip(*(c.to_numpy() for c in sums.toArrow().columns)):  # at most one row per language and bucket
        table[bucket, at] += n
    none = np.full((BUCKETS, 1), -np.log(BUCKETS))
    return TextModel(languages, np.hstack([np.log(table / table.sum(0)), none]).astype(np.float32))


def text_evidence(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` with ``evidence`` in place of ``text``: a log-likelihood per language and for none of them.

    It is null for a text of under three bytes.
    """
    table = rows.sparkSession.sparkContext.broadcast(model.log_likelihood)
    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", evidence array<double>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", STEP):
            found, bounds = trigrams(batch.column("text"))
            sums = np.zeros((len(bounds) - 1, table.value.shape[1]))
            starts, stops = bounds[:-1], np.minimum(bounds[1:], len(found))
            for i, (a, b) in enumerate(zip(starts.tolist(), stops.tolist())):
                for low in range(a, b, STEP):
                    sums[i] += table.value[found[low:min(b, low + STEP)]].sum(0, dtype=np.float64)
            evidence = [list(s) if b - a > 2 else None for s, a, b in zip(TRIGRAM_WEIGHT * sums, bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({f.name: batch.column(f.name) for f in kept}
                                             | {"evidence": pa.array(evidence, pa.list_(pa.float64()))})

    return rows.mapInArrow(score, schema)


def let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed only once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda done, v: done + v)


def softmax(logs: Column) -> Column:
    powers = let(logs, lambda ls: let(F.array_max(ls), lambda top: F.transform(ls, lambda v: F.exp(v - top))))
    return let(powers, lambda parts: let(total(parts), lambda whole: F.transform(parts, lambda v: v / whole)))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """``id, lang, confidence, text_lang`` for rows of ``id, text, declared, host, suffix``.

    ``lang`` is null where the text is like none of the languages, or too
    short (or null) to tell. A null or unknown declared language is no
    evidence. Rows without a host share one prior, and so do those without a
    suffix. Repeated rows stay. An empty table gives an empty result.
    """
    n = len(model.languages)
    names = F.array(*[F.lit(v) for v in model.languages], F.lit(None).cast("string"))
    declared = F.lower("declared")
    rows = rows.select("id", "text", F.when(declared.isin(model.languages), declared).otherwise(F.substring(declared, 1, 2)).alias("declared"),
                       F.coalesce("host", F.lit("")).alias("host"), F.coalesce("suffix", F.lit("")).alias("suffix"))
    rows = text_evidence(rows, model)
    wrong = float(np.log((1 - DECLARED_RIGHT) / n))
    at = F.coalesce(F.array_position(names, F.col("declared")), F.lit(0)) - 1
    text = F.coalesce("evidence", F.array_repeat(F.lit(0.0), n + 1))
    logs = F.when(at < 0, text).otherwise(let(at, lambda right: F.transform(
        text, lambda v, k: v + F.when(k == right, float(np.log(DECLARED_RIGHT))).otherwise(wrong))))
    rows = rows.select("id", "host", "suffix", "evidence", logs.alias("l"))
    rows = stored(rows.select("*", softmax(F.col("l")).alias("p")))

    def sums(df: DataFrame, keys: list[str], source: str, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array(*[F.sum(F.get(source, F.lit(k))) for k in range(n + 1)]).alias(name))

    hosts = sums(rows, ["host", "suffix"], "p", "h")
    suffixes = stored(sums(hosts, ["suffix"], "h", "s"))
    whole = [v or 0 for v in sums(suffixes, [], "s", "g").first().g]
    overall = F.array(*[F.lit(float((v + 1) / (sum(whole) + n + 1))) for v in whole])
    hosts = hosts.join(suffixes, "suffix").withColumn("host", F.concat_ws("\n", "host", "suffix")).drop("suffix")
    rows = look_up(rows.withColumn("host", F.concat_ws("\n", "host", "suffix")), hosts, "host", "id")

    def prior(level: str, above: Column) -> Column:
        """Shares among the other pages of one level, smoothed by those ``above``."""
        others = F.zip_with(level, "p", lambda all_pages, own: F.greatest(all_pages - own, F.lit(0.0)))
        return let(others, lambda o: let(total(o) + SMOOTHING, lambda size: F.zip_with(o, above, lambda v, a: (v + SMOOTHING * a) / size)))

    fused = softmax(F.zip_with("l", prior("h", prior("s", overall)), lambda v, share: v + F.log(share)))
    rows = rows.select("id", "evidence", fused.alias("fused"))

    def likeliest(scores: Column) -> Column:
        return F.when(F.col("evidence").isNotNull(), F.get(names, F.array_position(scores, F.array_max(scores)).cast("int") - 1))

    return rows.select("id", likeliest(F.col("fused")).alias("lang"), F.array_max("fused").alias("confidence"),
                       likeliest(F.col("evidence")).alias("text_lang"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``id, text, declared, host, suffix`` of web pages with ``page_id, url, html``."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select(F.col("page_id").alias("id"), text.alias("text"),
                        F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every web page, with models learned from labelled documents."""
    found = identify(page_evidence(read(spark, base, "pages")), fit(read(spark, base, "documents")))
    return found.withColumnRenamed("id", "page_id")
