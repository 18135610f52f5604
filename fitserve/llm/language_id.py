"""Language identification by weighing text, markup, address and host together.

Four kinds of evidence are combined by Bayes' rule: how likely each language makes the text
(letter trigrams), which language the page declares, the suffix of its address, and how often
each language occurs on its host. How far a declaration or a suffix can be trusted is measured
on the corpus itself, and a host's prior is smoothed towards that of its domain and then the
whole corpus, so a host with one page decides little and one with many decides much. All counts
are grouped aggregations of the text's own verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fitserve.llm.markup import visible_text
from fitserve.sources.tables import read_table
from fitserve.workspace import staged

UNKNOWN = "und"
_BUCKET_BITS = 17


def trigram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the runs of three letters in lower case.

    Whatever stands between letters counts as one space, which words begin and end with.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    points = np.where(_letters()[np.minimum(points, 0xFFFF)], points, 0)
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))].astype(np.uint64)
    runs = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
    runs = runs[points[1:-1] != 0] * np.uint64(0x9E3779B97F4A7C15)
    return (runs >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


@cache
def _letters() -> np.ndarray:
    """Which of the first 65,536 code points are letters; those beyond count as the last."""
    return np.array([chr(point).isalpha() for point in range(0xFFFF)] + [True])


class TrigramModel:
    """Letter-trigram likelihoods of the languages it was fitted on, and of none of them.

    ``texts`` has the trigram buckets of each language's texts. The unknown language is likelier
    than the best known one where a text fits that one far worse than its own texts do, each
    scored without its part in the counts. Short texts vary more and are given more room, and half
    of any text may be strange to its language: names, quotations, menus or legal lines.
    Trigrams found in fewer than ``least_texts`` of a language's texts count as never seen.
    """

    def __init__(self, texts: dict[str, list[np.ndarray]], least_texts: int = 3, room: float = 4.0):
        self.languages = [*sorted(texts), UNKNOWN]
        self._room = room
        size = 1 << _BUCKET_BITS
        seen, spread = np.zeros((2, len(texts), size), dtype=np.int64)
        for row, language in enumerate(self.languages[:-1]):
            for buckets in texts[language]:
                found, times = np.unique(buckets, return_counts=True)
                seen[row, found] += times
                spread[row, found] += 1
        counts = np.where(spread >= least_texts, seen, 0)
        unseen = 0.5 * ((counts > 0).any(axis=0).sum() + 1)
        totals = counts.sum(axis=1)
        self._table = np.log((counts + 0.5) / (totals[:, None] + unseen)).T.astype(np.float32)
        # Per language: the usual score of a trigram, its variance between texts and within one,
        # and the score of one never seen.
        self._usual = np.zeros((len(texts), 4))
        self._usual[:, 3] = np.log(0.5 / (totals + unseen))
        for row, language in enumerate(self.languages[:-1]):
            scores = []
            for buckets in texts[language]:
                if not len(buckets):
                    continue
                found, times = np.unique(buckets, return_counts=True)
                others = np.where(spread[row, found] > least_texts, seen[row, found] - times, 0)
                total = totals[row] - (counts[row, found] - others).sum()
                values = np.log((others + 0.5) / (total + unseen))
                mean = np.average(values, weights=times)
                scores.append((mean, np.average((values - mean) ** 2, weights=times)))
            if scores:
                # Medians, as some texts have a wrong label.
                means, within = np.array(scores).T
                between = 1.4826 * np.median(np.abs(means - np.median(means)))
                self._usual[row, :3] = np.median(means), between ** 2, np.median(within)

    def log_likelihoods(self, text: str) -> np.ndarray:
        """How likely each language makes the text, from the sum over its trigrams.

        Neighbouring trigrams repeat each other's evidence, so the sum is divided by the square
        root of their number.
        """
        buckets = trigram_buckets(text)
        if not len(buckets) or len(self.languages) == 1:
            return np.zeros(len(self.languages))
        known = self._table[buckets].mean(axis=0, dtype=float)
        usual, between, within, never = self._usual[known.argmax()]
        # A letter is part of three trigrams, so only every third is evidence of its own.
        spread = math.sqrt(between + 3 * within / len(buckets))
        level = min(usual - self._room * spread, (usual + never) / 2)
        return np.append(known, level) * math.sqrt(len(buckets))


def fit(labelled: DataFrame, per_language: int = 300, least_texts: int = 3,
        fewest: int = 10) -> TrigramModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``).

    Each language gives ``per_language`` documents, drawn by a hash of their id, which bounds
    the sample whatever the corpus. Rows without a text or language are left out, and so are
    trigrams found in fewer than ``least_texts`` of a language's texts: a few documents with a
    wrong label then teach the model nothing. A language with fewer than ``fewest`` texts in the
    sample cannot be learnt and is no part of the model.
    """
    known = labelled.where("text is not null and lang is not null")
    drawn = F.min_by(F.struct("lang", "text"), F.xxhash64("doc_id"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(per_language))
    sample = known.groupBy("lang", part).agg(drawn.alias("row")).select("row.*")
    texts: dict[str, list[np.ndarray]] = {}
    for row in sample.toLocalIterator():
        texts.setdefault(row.lang, []).append(trigram_buckets(row.text).astype(np.int32))
    return TrigramModel({language: found for language, found in texts.items()
                         if len(found) >= fewest}, least_texts)


def _text_verdicts(table: DataFrame, model: TrigramModel, markup: bool) -> DataFrame:
    """``table`` with its text replaced by ``likelihoods``, one per language."""
    schema = table.drop("text").schema.add("likelihoods", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.log_likelihoods(visible_text(text) if markup else text)
                     for text in (item.as_py() or "" for item in batch["text"])]
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch({name: batch[name] for name in others}
                                  | {"likelihoods": pa.array([item.tolist() for item in found],
                                                             pa.list_(pa.float64()))})

    return table.mapInArrow(run, schema)


def _softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    weights = F.transform(scores, lambda score: F.exp(score - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda weight: weight / total)


def _sums(column: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(column)[place]) for place in range(size)])


def _smoothed(counts: Column, towards: Column, strength: float) -> Column:
    """Shares of ``counts`` with ``strength`` observations of ``towards`` added."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, towards,
                      lambda count, prior: (count + strength * prior) / (total + strength))


def identify(table: DataFrame, model: TrigramModel, declared: Column | None = None,
             address: Column | None = None, host: Column | None = None, markup: bool = False,
             strength: float = 5.0) -> DataFrame:
    """Judge the language of ``text``, which is html if ``markup`` is set.

    Returns the other columns with ``language``, ``confidence`` and ``text_language`` added.
    ``declared``, ``address`` (a suffix) and ``host`` are optional evidence; a null or missing
    one says nothing. Rows without letters are judged by the other evidence, and without any by
    the corpus. ``und`` means none of the model's languages. ``strength`` is the number of
    documents that the wider prior counts for. Input columns of the three names are replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    size = len(model.languages)
    none = F.lit(None).cast("string")
    domain = F.regexp_substr(host, F.lit(r"[^.]+\.[^.]+$")) if host is not None else none
    evidence = {"__declared": F.lower(F.substring_index(declared, "-", 1))
                if declared is not None else none,
                "__address": F.lower(address) if address is not None else none,
                "__host": F.lower(host) if host is not None else none,
                "__domain": F.coalesce(F.lower(domain), F.lit(""))}
    kept = [name for name in table.columns
            if name not in ("text", "language", "confidence", "text_language")]
    rows = table.select(*[F.col(name).alias(f"_{name}") for name in kept],
                        F.col("text").cast("string").alias("text"),
                        *[column.alias(name) for name, column in evidence.items()])
    rows = staged(_text_verdicts(rows, model, markup)
                  .withColumn("verdict", _softmax(F.col("likelihoods"))), "text_verdicts")

    # One count per language.
    counts = rows.agg(_sums("verdict", size)).first()[0]
    counts = [(count or 0.0) + 1.0 for count in counts]
    corpus = F.array(*[F.lit(count / sum(counts)) for count in counts])
    nothing = F.array_repeat(F.lit(0.0), size)

    # Tables of one row per value are written first: Spark then knows their size and sends
    # them to every task only where they are small.
    hosts = (rows.where("__host is not null").groupBy("__host", "__domain")
             .agg(_sums("verdict", size).alias("counts")))
    domains = (hosts.groupBy("__domain").agg(_sums("counts", size).alias("counts"))
               .select("__domain", _smoothed(F.col("counts"), corpus, strength).alias("wider")))
    priors = staged(hosts.join(domains, "__domain").select(
        "__host", _smoothed(F.col("counts"), F.col("wider"), strength).alias("prior")),
        "host_priors")
    scored = rows.join(priors, "__host", "left")
    score = F.zip_with("likelihoods", F.coalesce("prior", corpus), lambda a, b: a + F.log(b))
    for key in ("__declared", "__address"):
        # How much likelier each language is beside this value than in the whole corpus.
        shares = (rows.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(_sums("verdict", size).alias("counts")))
        lift = F.zip_with(_smoothed(F.col("counts"), corpus, strength), corpus,
                          lambda share, usual: F.log(share / usual))
        scored = scored.join(staged(shares.select(key, lift.alias(f"{key}_lift")), "evidence"),
                             key, "left")
        score = F.zip_with(score, F.coalesce(f"{key}_lift", nothing), lambda a, b: a + b)
    languages = F.array(*[F.lit(language) for language in model.languages])

    def best(shares_of: Column) -> Column:
        return languages[(F.array_position(shares_of, F.array_max(shares_of)) - 1).cast("int")]

    return (scored.withColumn("posterior", _softmax(score))
            .select(*[F.col(f"_{name}").alias(name) for name in kept],
                    best(F.col("posterior")).alias("language"),
                    F.array_max("posterior").alias("confidence"),
                    best(F.col("verdict")).alias("text_language")))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is one that the corpus declares, with all their columns.

    The model is fitted on the documents' own declarations, and a document's source serves as
    its host. What goes is text in other languages or of random letters. Documents that declare
    a language with too few texts to learn it from stay, as nothing speaks against them.
    """
    model = fit(documents)
    learnt = model.languages[:-1]
    if not learnt:
        return documents
    judged = identify(documents.select("doc_id", "text", "lang", "source"), model,
                      declared=F.col("lang"), host=F.col("source"))
    rejected = (judged.where(F.col("language") == UNKNOWN)
                .where(F.col("lang").isNull() | F.col("lang").isin(learnt))
                .select("doc_id").distinct())
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]),
                          "left_anti")


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of ``pages``, with ``documents`` as labelled texts.

    The page's ``lang`` attribute is its declaration and the top-level domain its suffix.
    """
    pages = read_table(spark, tables_dir, "pages").withColumnRenamed("html", "text")
    declared = F.regexp_extract("text", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    host = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    suffix = F.regexp_extract(host, r"\.([^.]+)$", 1)
    model = fit(read_table(spark, tables_dir, "documents"))
    return identify(pages, model, *[F.when(column != "", column)
                                    for column in (declared, suffix, host)], markup=True)
