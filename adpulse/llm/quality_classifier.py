"""Document quality from the text and from the site it comes from.

A small logistic model reads the text.  Its verdicts are averaged per host and
per section of a host, and each average is pulled towards the level above as
strongly as that level's own spread suggests (empirical Bayes): a section with
few documents follows its host, a host with few documents follows the whole
collection.  The site's posterior then shifts each document's own evidence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import map_documents, utf8
from adpulse.operators.joins import join_unique
from adpulse.session import saved

# Labelled documents that the text model is fitted on at most.
TRAINING_ROWS = 20_000
FEATURES = ("log_words", "symbols", "separators", "exclaims", "capitals", "digits", "repeats",
            "distinct", "sentence_ends", "word_length")


def text_features(text: bytes) -> list[float]:
    """Figures that tell prose from junk; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [float(np.log(n)),
            (size - len(text.translate(None, b"#*$%&<>"))) / n,
            text.count(b"|") / n, text.count(b"!") / n,
            (size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
            (size - len(text.translate(None, b"0123456789"))) / size,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(words)) / n,
            sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / len(lines),
            size / n / 10]


def document_features(docs: DataFrame, sites: tuple[str, ...]) -> DataFrame:
    def make():
        def work(part):
            table = np.array([text_features(t) for t in utf8(part)]).T
            return {"doc_id": part["doc_id"], **{s: part[s] for s in sites}, **dict(zip(FEATURES, table))}
        return work

    named = docs.select("doc_id", "text", *(F.col(c).cast("string").alias("_site{}".format(i))
                                            for i, c in enumerate(sites)))
    sites = tuple("_site{}".format(i) for i in range(len(sites)))
    return map_documents(named, make, {"doc_id": "long", **dict.fromkeys(sites, "string"),
                                       **dict.fromkeys(FEATURES, "double")})


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton steps on standardised columns, with an L2 penalty."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w = np.zeros(z.shape[1])
    ridge = np.diag([1e-6] + [penalty] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w[1:] / scale, float(w[0] - (w[1:] / scale) @ mean)


def _prior_weight(sums: DataFrame, prior: Column) -> float:
    """How many documents the prior of a group counts for.

    That comes from how far group means spread beyond what their sizes explain
    (method of moments).
    """
    mean = F.col("good") / F.col("n")
    spread = sums.select(F.col("n").alias("n"), mean.alias("m"), prior.alias("p")).agg(
        F.sum(F.col("n") * (F.col("m") - F.col("p")) ** 2).alias("between"),
        F.sum(F.col("p") * (1 - F.col("p"))).alias("within"), F.sum("n").alias("n"),
        F.sum(F.col("p") * (1 - F.col("p")) * F.col("n")).alias("total")).collect()[0]
    extra = max((spread["between"] or 0) - (spread["within"] or 0), 0.0)
    return max(1e-6, min((spread["total"] or 0) / extra, 1e6)) if extra else 1e6


def _shrunk(good: Column, n: Column, weight: float, prior: Column) -> Column:
    """A group's mean, drawn towards ``prior`` the more the fewer documents it has."""
    return (good + weight * prior) / (n + weight)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def classify_quality(docs: DataFrame, labels: DataFrame, sites: tuple[str, str] = ("source", "lang"),
                     training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``[doc_id, text_quality, site_quality, quality, kept]``, one row per input row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The text model is
    fitted on at most ``training_rows`` labelled documents, chosen by a hash of
    their id; without both kinds of label every text counts 0.5.  ``sites``
    names the host and the section within it; NULL is a site of its own.  A site is
    rated by its other documents, so one that is alone there has the rating of its host.
    ``kept`` is whether ``quality`` reaches 0.5.
    """
    rows = saved(document_features(docs, sites), "features")
    host, section = "_site0", "_site1"
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    train = rows.join(F.broadcast(chosen), "doc_id").select(*FEATURES, "quality").toPandas()
    y = train["quality"].to_numpy(float)
    weights, intercept = (fit_logistic(train[list(FEATURES)].to_numpy(float), y)
                          if 0 < y.sum() < len(y) else (np.zeros(len(FEATURES)), 0.0))
    evidence = F.lit(intercept)
    for name, weight in zip(FEATURES, weights.tolist()):
        evidence = evidence + F.col(name) * F.lit(weight)
    # Keys for NULL sites, so that they join like any other.
    key = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c) for c in (host, section)]
    judged = rows.select("doc_id", *key, (1 / (1 + F.exp(-evidence))).alias("text_quality"))

    sums = saved(judged.groupBy(host, section).agg(F.sum("text_quality").alias("good"),
                                                   F.count(F.lit(1)).alias("n")), "sites")
    whole = sums.agg((F.sum("good") / F.sum("n")).alias("mean")).collect()[0]["mean"]
    overall = F.lit(0.5 if whole is None else whole)
    hosts = sums.groupBy(host).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    host_weight = _prior_weight(hosts, overall)
    sections = sums.join(hosts.withColumnsRenamed({"good": "host_good", "n": "host_n"}), host)
    section_weight = _prior_weight(
        sections, _shrunk(F.col("host_good"), F.col("host_n"), host_weight, overall))
    # What the other documents of the site say: its own text already counts by itself.
    own = F.col("text_quality")
    site = _shrunk(F.col("good") - own, F.col("n") - 1, section_weight,
                   _shrunk(F.col("host_good") - own, F.col("host_n") - 1, host_weight, overall))
    judged = join_unique(judged, sections, [host, section], ["doc_id"], "inner").withColumn("site", site)
    shifted = _logit(F.col("text_quality")) + _logit(F.col("site")) - _logit(overall)
    return judged.select("doc_id", "text_quality", F.col("site").alias("site_quality"),
                         (1 / (1 + F.exp(-shifted))).alias("quality")).withColumn("kept", F.col("quality") >= 0.5)
