"""Document quality classifier with hierarchical empirical Bayes priors per host and path.

A logistic regression on text features provides the evidence as a log-likelihood ratio. The prior
is the rate of good documents under the same path, shrunk towards the host rate, which is in turn
shrunk towards the corpus rate. Shrinkage strength is estimated from the variance between hosts and
between paths. A large site therefore strongly influences its borderline documents, while a site
with only a few documents has little effect.

Texts are read once and never shuffled. Site statistics use partial aggregation, and only a
fixed-size sample and a few totals are collected to the driver.
"""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    try_parse_url,
    zip_with,
)

from shoplake.llm.corpus import (
    WORD_PATTERN,
    document_key,
    with_document_key,
    materialize_join_side,
    text_or_empty,
    workspace,
)
from shoplake.llm.expressions import sigmoid
from shoplake.llm.fitting import collect_stratified_sample, fit_logistic
from shoplake.llm.text_profile import text_profile
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

# Minimum and maximum weight of the parent-level prior, as a pseudo-count of documents.
PRIOR_WEIGHTS = (1.0, 10_000.0)


def parse_url_site(url: Column) -> dict[str, Column]:
    """Extract a URL's `host` and first `path` segment as keyword arguments for `score_quality`."""
    path = try_parse_url(url, lit("PATH"))
    return {
        "host": lower(try_parse_url(url, lit("HOST"))),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    sample_size: int = 20_000,
    least_score: float = 0.5,
) -> DataFrame:
    """Return `key`, `doc_id`, `evidence`, `host_prior`, `path_prior`, `score` and `kept` per row.

    `score` is the probability that the document is good, and the `least_score` threshold is
    inclusive. The text model is fitted on at most `sample_size` documents that have a `quality` in
    `labels`. Site priors use all of a site's documents, taking the label where available and the
    text model's prediction otherwise. Priors are leave-one-out: they exclude the document itself.

    Texts without words, including nulls, are never kept. Null labels are ignored, and conflicting
    labels for an id are averaged. Without both positive and negative examples, no model is fitted
    and all texts with words are kept. A null host or path is treated as its own site. Duplicate
    rows get the same result. Ids may be null, and other columns are ignored. Long texts are
    profiled in full. Empty input returns no rows.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("verdict")
    )
    host, path = (
        col(level) if isinstance(level, str) else level for level in (host, path)
    )
    with workspace(documents.sparkSession, "quality") as scratch:
        profiles = documents.select(
            document_key().alias("key"),
            "doc_id",
            struct(host.alias("host")).alias("host"),
            struct(host.alias("host"), path.alias("path")).alias("path"),
            text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
            text_profile(text_or_empty()).alias("profile"),
        )
        profiles = scratch.store(lookup(profiles, mean_labels, ["doc_id"]))
        evidence = _fit_log_likelihood_ratio(profiles, sample_size)
        with_evidence = profiles.withColumn(
            "evidence", lit(0.0) if evidence is None else evidence
        )
        text_score = sigmoid(
            col("evidence") + _log_odds(lit(_smoothed_mean(profiles, "verdict")))
        )
        outcomes = materialize(
            with_evidence.withColumn("outcome", coalesce("verdict", text_score)).drop(
                "profile", "verdict"
            )
        )
    score = sigmoid(col("evidence") + _log_odds(col("path_prior")))
    return _with_site_priors(outcomes).select(
        "key",
        "doc_id",
        "evidence",
        "host_prior",
        "path_prior",
        score.alias("score"),
        (col("has_words") & (lit(evidence is None) | (score >= least_score))).alias(
            "kept"
        ),
    )


def filter_by_quality(documents: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their columns."""
    rejected_keys = (
        score_quality(documents, labels, **kwargs).filter(~col("kept")).select("key")
    )
    return (
        with_document_key(documents)
        .join(materialize_join_side(rejected_keys), "key", "left_anti")
        .select("row.*")
    )


def _fit_log_likelihood_ratio(profiles: DataFrame, sample_size: int) -> Column | None:
    """Fit the log-likelihood ratio of `profile`: the model's log odds minus the sample's log odds.

    Returns None unless the sample contains both classes.
    """
    labelled = profiles.dropna(subset="verdict").withColumn(
        "label", col("verdict") >= 0.5
    )
    sample = collect_stratified_sample(labelled, col("profile"), sample_size)
    is_positive = sample["label"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return None
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    weights, intercept = fit_logistic(features.astype(float), is_positive)
    adjusted_intercept = intercept - math.log(is_positive.sum() / (~is_positive).sum())
    terms = zip_with(
        "profile", lit(weights.tolist()), lambda value, weight: value * weight
    )
    return aggregate(terms, lit(adjusted_intercept), lambda acc, x: acc + x)


def _with_site_priors(df: DataFrame) -> DataFrame:
    corpus_rate = lit(_smoothed_mean(df, "outcome"))
    path_stats = df.groupBy("host", "path").agg(
        F.count("*").alias("path_size"), F.sum("outcome").alias("path_good")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    site_stats = materialize_join_side(
        lookup(path_stats, host_stats, ["host"]).drop("host")
    )
    host_weight = _estimate_prior_weight(host_stats, "host", corpus_rate)
    path_weight = _estimate_prior_weight(
        site_stats, "path", _posterior_mean("host", corpus_rate, host_weight)
    )

    # To avoid double counting documents, a path's prior uses only the host's other paths. Its
    # uncertainty combines the between-path variance with the uncertainty of the host estimate.
    leave_one_out_stats = {
        "host_size": col("host_size") - col("path_size"),
        "host_good": col("host_good") - col("path_good"),
        "path_size": col("path_size") - 1,
        "path_good": col("path_good") - col("outcome"),
    }
    host_concentration = host_weight + col("host_size")
    effective_weight = (
        path_weight * host_concentration / (path_weight + host_concentration + 1)
    )
    return (
        lookup(df, site_stats, ["path"])
        .withColumns(leave_one_out_stats)
        .withColumn("host_prior", _posterior_mean("host", corpus_rate, host_weight))
        .withColumn(
            "path_prior", _posterior_mean("path", col("host_prior"), effective_weight)
        )
    )


def _posterior_mean(
    level: str, prior_mean: Column, prior_weight: Column | float
) -> Column:
    """Return the mean of a site's beta posterior."""
    return (col(f"{level}_good") + prior_weight * prior_mean) / (
        col(f"{level}_size") + prior_weight
    )


def _estimate_prior_weight(
    site_stats: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the beta-binomial concentration from the overdispersion between sites."""
    size = col(f"{level}_size")
    positives = col(f"{level}_good")
    bernoulli_variance = prior_mean * (1 - prior_mean)
    excess_variance = F.sum(
        size * (positives / size - prior_mean) ** 2 - bernoulli_variance
    )
    correlation = (
        site_stats.agg(
            try_divide(excess_variance, F.sum(bernoulli_variance * (size - 1)))
        ).first()[0]
        or 0.0
    )
    min_weight, max_weight = PRIOR_WEIGHTS
    return max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)


def _smoothed_mean(df: DataFrame, column: str) -> float:
    """Return the Laplace-smoothed mean of a column in [0, 1], which is never exactly 0 or 1."""
    total, count = df.agg(F.sum(column), F.count(column)).first()
    return ((total or 0) + 1) / (count + 2)


def _log_odds(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))
