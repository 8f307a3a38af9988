"""Quality classifier: perplexity under a model of trusted text, with a limit for each language.

A Kneser-Ney model of word runs is counted for each language from its documents labelled as good. Each
document is scored by its mean log probability for a word, without what it added to the model itself;
the limit of a language is taken from the scores of its own trusted documents, so that nearly all of
them pass, with room for the wider spread of short texts. A language with few trusted documents
learns from all its documents, and its limit is set by how they are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import word_model
from loglens.llm.columns import free_names
from loglens.llm.membership import without_ids
from loglens.llm.storage import written

PASSING = 0.99  # share of a language's trusted documents below its limit
MARGIN = 0.05  # added to the limits of trusted documents, in log10 perplexity
LEAST_TRUSTED = 10  # with fewer, they are too few to learn a language from
LEAST_DOCS = 20  # a language with fewer documents has no spread to take a limit from
WIDTH = 4.0  # distances from the median to the upper quartile that such a limit lies above the median
ALLOWANCE = 1.5  # added to the limit for a text of one word; falls with the root of the length


def _limits(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, lang: str, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """All scores (written) and each language's limit (written)."""
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
    trusted = written(trusted, "trusted")  # shows Spark how small the list is, so that it need not shuffle the texts to join them
    marked = docs.select(*dict.fromkeys([doc_id, lang, *keep, text])).join(trusted, docs[doc_id] == trusted["_trusted"], "left")
    known = marked.groupBy(F.col(lang).alias("_of")).agg((F.count("_trusted") < LEAST_TRUSTED).alias("_few"))
    marked = marked.join(F.broadcast(written(known, "trusted-languages")), F.col(lang).eqNullSafe(F.col("_of")), "left")  # one row for each language
    columns = list(dict.fromkeys([doc_id, lang, *keep]))
    scored = word_model.score_texts(marked, F.col("_trusted").isNotNull() | F.col("_few"), text, lang, [*columns, "_trusted"])
    # A text without words has no perplexity.
    score = F.when(F.col("n_tokens") > 1, F.col("log_perplexity")).otherwise(0.0)
    scored = written(scored.select(*columns, "_trusted", score.alias("_log_perplexity"), (F.col("n_tokens") - 1).alias("_n_words")), "quality-scores")
    score, quartiles = F.col("_log_perplexity"), F.col("_quartiles")
    spread = scored.where("_n_words > 0").groupBy(F.col(lang).alias("_lang")).agg(
        F.count("*").alias("_n"), F.count("_trusted").alias("_n_trusted"),
        F.percentile_approx(score, F.array(F.lit(0.5), F.lit(0.75)), 10_000).alias("_quartiles"),
        (F.percentile_approx(F.when(F.col("_trusted").isNotNull(), score), PASSING, 10_000) + MARGIN).alias("_of_trusted"),
    )
    # Copies of other documents score low, so the half above the median shows how far plain text is spread.
    of_all = F.when(F.col("_n") >= LEAST_DOCS, quartiles[0] + WIDTH * (quartiles[1] - quartiles[0]))
    limit = F.when(F.col("_n_trusted") >= LEAST_TRUSTED, F.col("_of_trusted")).otherwise(F.greatest("_of_trusted", of_all))
    return scored, written(spread.select("_lang", limit.alias("_limit")), "quality-limits")


def _judged(scored: DataFrame, limits: DataFrame, lang: str) -> DataFrame:
    """Scored documents with their language's limit and whether they keep to it."""
    judged = scored.join(limits, scored[lang].eqNullSafe(F.col("_lang")), "left")
    judged = judged.withColumn("_limit", F.coalesce("_limit", F.lit(float("inf"))))
    # The mean of few words strays further.
    allowed = F.col("_limit") + ALLOWANCE / F.sqrt(F.greatest(F.col("_n_words"), F.lit(1)))
    return judged.withColumn("_accepted", F.col("_log_perplexity") <= allowed)


def classify_quality(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id", "lang"), doc_id: str = "doc_id",
                     text: str = "text", lang: str = "lang") -> DataFrame:
    """Score every document against trusted text and accept those within their language's limit.

    ``labels`` has doc_id and quality (1: trusted). All trusted documents are learned from and set
    the limits. Returns the ``keep`` columns, log_perplexity (log10, for each word), limit and
    accepted. A language without trusted documents takes its limit from the scores of all its
    documents, one with few of them the higher of both limits; with too few documents for that,
    all of them are accepted. A null or empty text scores 0 and is accepted; without any trusted
    document every language is judged by its own spread.
    """
    own = [f"_column_{i}" for i in range(len(docs.columns))]  # so that no column of theirs clashes with one of ours
    name = dict(zip(docs.columns, own))
    scored, limits = _limits(docs.toDF(*own), labels, name[doc_id], name[text], name[lang], [name[c] for c in keep])
    names = free_names(keep, ("log_perplexity", "limit", "accepted"))
    return _judged(scored, limits, name[lang]).select(
        *[F.col(name[c]).alias(new) for c, new in names.items()], F.col("_log_perplexity").alias("log_perplexity"), F.col("_limit").alias("limit"), F.col("_accepted").alias("accepted"))


def keep_accepted(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that ``classify_quality`` accepts, with all their columns."""
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so that no column of theirs clashes with one of ours
    own = dict(zip(docs.columns, names))
    plain = docs.toDF(*names)
    plain = plain.withColumn("_row", F.xxhash64(own[doc_id], own[text], own[lang]))  # rows that are equal in these are judged alike
    scored, limits = _limits(plain, labels, own[doc_id], own[text], own[lang], ["_row"])
    rejected = _judged(scored, limits, own[lang]).where(~F.col("_accepted")).select("_row").distinct()
    kept = without_ids(plain, "_row", written(rejected, "rejected"))
    return kept.select(*[F.col(new).alias(old) for old, new in own.items()])
