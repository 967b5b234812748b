"""Mix documents so that soft domain memberships add up to target weights."""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.session import new_run_folder


def _with_words(docs: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.withColumn("__words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def train_domains(docs: DataFrame, labelled: DataFrame, max_rows: int = 4_000, slots: int = 1 << 12) -> PipelineModel:
    """Fit a classifier of domains to labelled documents.

    ``labelled`` has doc_id and domain.  At most ``max_rows`` of its rows are
    used, chosen by a hash of their doc_id.
    """
    some = (labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain")
            .orderBy(F.xxhash64("doc_id"), "domain").limit(max_rows))
    rows = _with_words(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")).select("domain", "__words")
    stages = [StringIndexer(inputCol="domain", outputCol="__label", stringOrderType="alphabetAsc"),
              HashingTF(inputCol="__words", outputCol="__counts", numFeatures=slots),
              Normalizer(inputCol="__counts", outputCol="__features"),
              LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__chances",
                                 predictionCol="__best", rawPredictionCol="__raw", family="multinomial",
                                 maxIter=25, regParam=1e-4, standardization=False)]
    rows = rows.persist()
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def with_posteriors(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add n_tokens, the number of words, and posteriors, the chance of each domain."""
    applied = PipelineModel(model.stages[1:]).transform(_with_words(docs))
    return (applied.withColumns({"n_tokens": F.size("__words").cast("long"), "posteriors": vector_to_array("__chances")})
            .drop(*(set(applied.columns) - set(docs.columns))))


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps from 1, none below 0."""
    return reduce(lambda rate, step: F.greatest(F.lit(0.0), rate - sum(
        F.col("posteriors")[k] * F.lit(float(x)) for k, x in enumerate(step))), steps, F.lit(1.0))


def fit_rates(members: DataFrame, weights: dict[str, float], domains: list[str],
              tolerance: float = 1e-3, max_steps: int = 40) -> tuple[Column, list[float]]:
    """Rates for which the expected tokens of each domain come closest to its weight.

    ``members`` has n_tokens and posteriors.  Minimises the squared distance
    between the expected tokens by domain and the targets, which share out the
    tokens there are, over rates of at least 0.  Each step moves all rates
    against the gradient, in the metric in which one step solves the problem
    without the bound, and cuts negative ones off.  A step needs only one sum a
    domain from Spark, and a rate follows from the posteriors and the steps, so
    no rate is ever stored.  Returns the rate as an expression and the tokens by
    domain it leads to.  Warns if they miss the targets, as they must where the
    classifier cannot tell domains apart.
    """
    n, p = F.col("n_tokens"), [F.col("posteriors")[k] for k in range(len(domains))]
    products = members.agg(*(F.sum(n * a * b) for a in p for b in p)).first()
    metric = np.linalg.pinv(np.array([x or 0.0 for x in products]).reshape(len(p), -1), rcond=1e-9, hermitian=True)
    total = sum(x or 0.0 for x in products)
    share = np.array([max(0.0, weights.get(d, 0.0)) for d in domains])
    target = total * share / max(share.sum(), 1e-12)
    steps: list[np.ndarray] = []
    while True:
        rate = _rate(steps)
        now = np.array([x or 0.0 for x in members.agg(*(F.sum(n * rate * x) for x in p)).first()])
        missed = abs(now - target).sum() > tolerance * total
        if missed and len(steps) == max_steps:
            shares = ", ".join(f"{d}: {a:.1%} for {b:.1%}" for d, a, b in zip(domains, now / total, target / total))
            warnings.warn(f"the mix misses its target weights ({shares})", stacklevel=2)
        if not missed or len(steps) == max_steps:
            return rate, now.tolist()
        steps.append(metric @ (now - target))


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """Give each document the rate at which it enters a mix with the target weights.

    ``docs`` needs doc_id and text, ``labelled`` doc_id and domain, and
    ``weights`` has the wanted share of tokens by domain; domains it leaves out
    get none.  Returns two tables.  The first has doc_id, n_tokens, posteriors
    (by domain in alphabetical order), rate and copies; the second is ``docs``
    with each row repeated ``copies`` times, none for 0.  ``copies`` is the rate
    rounded up or down by a hash of doc_id and text, so its mean is the rate, also
    among equal texts.

    Everything runs as DataFrame operations.  Null and blank texts have no
    tokens and get the rate their posteriors give.  Rows that repeat a doc_id
    are judged each by itself.  A wanted domain without a labelled document cannot
    be recognised; the others share its weight.  Without any labelled document of
    two domains, or any token, all rates are 1.
    """
    if labelled.join(docs.select("doc_id"), "doc_id").select("domain").where("domain is not null").distinct().limit(2).count() < 2:
        members = _with_words(docs).select("doc_id", F.size("__words").cast("long").alias("n_tokens"),
                                           F.array().cast("array<double>").alias("posteriors"))
        return members.withColumns({"rate": F.lit(1.0), "copies": F.lit(1)}), docs
    model = train_domains(docs, labelled)
    folder = new_run_folder(docs.sparkSession, "domain-mixing")
    turn = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("turn")
    with_posteriors(docs.select("doc_id", "text"), model).select("doc_id", "n_tokens", "posteriors", turn).write.parquet(folder)
    members = docs.sparkSession.read.parquet(folder)
    rate, _ = fit_rates(members, weights, model.stages[0].labels)
    copies = F.floor(F.col("rate") + F.col("turn")).cast("int")
    rates = members.withColumn("rate", rate).withColumn("copies", copies).drop("turn")
    again = (with_posteriors(docs.select(F.struct("*").alias("own_row"), "doc_id", "text"), model)
             .withColumn("rate", rate).withColumn("turn", turn)
             .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))))
    return rates, again.select("own_row.*")
