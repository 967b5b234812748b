"""Equi-joins of a large table against a dimension with one row per key.

A single key may carry a large share of the rows (a house account booked for
a tenth of all stays, say).  A plain shuffle join would send all of them to
one task.  ``lookup`` therefore spreads each hot key over ``salt_buckets``
tasks and replicates only that key's dimension row.

Hot keys are found by one small job over a sample of the key columns.  A key
is hot when its sampled share implies at least ``hot_rows`` rows, so no more
than ``rows / hot_rows`` keys can qualify.  Whether the dimension itself is
broadcast is left to adaptive execution, which measures its size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS_CONF = "staylytics.skew.hotKeyRows"
SAMPLE_CONF = "staylytics.skew.sampleFraction"
SALT_CONF = "staylytics.skew.saltBuckets"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_SAMPLE = 0.01
DEFAULT_SALT_BUCKETS = 64


def _conf(df: DataFrame, key: str, default):
    return type(default)(df.sparkSession.conf.get(key, str(default)))


# Hot keys found per session, input plan and settings.  The list only steers
# how rows are spread over tasks, never which rows match, so reusing it for a
# later query over the same folder is safe even if the data has changed since.
_HOT_CACHE: dict[tuple, dict[str, list]] = {}
_HOT_CACHE_SIZE = 64


def hot_key_values(df: DataFrame, keys: list[str], hot_rows: int | None = None,
                   fraction: float | None = None) -> dict[str, list]:
    """Hot values of each column in ``keys``, found in one sampled pass."""
    hot_rows = hot_rows or _conf(df, HOT_ROWS_CONF, DEFAULT_HOT_ROWS)
    fraction = fraction or _conf(df, SAMPLE_CONF, DEFAULT_SAMPLE)
    cache_key = (df.sparkSession.sparkContext.applicationId, df.select(*keys).semanticHash(), tuple(keys), hot_rows, fraction)
    if cache_key not in _HOT_CACHE:
        if len(_HOT_CACHE) >= _HOT_CACHE_SIZE:
            _HOT_CACHE.pop(next(iter(_HOT_CACHE)))
        _HOT_CACHE[cache_key] = _find_hot(df, keys, hot_rows, fraction)
    return {k: list(v) for k, v in _HOT_CACHE[cache_key].items()}


def _find_hot(df: DataFrame, keys: list[str], hot_rows: int, fraction: float) -> dict[str, list]:
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).cast("string").alias("v"))
                                for k in keys]))
    sample = df.select(*keys)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=17)
    counts = (sample.select(pairs.alias("p")).select("p.k", "p.v")
              .filter(F.col("v").isNotNull()).groupBy("k", "v").count()
              .filter(F.col("count") >= max(1.0, hot_rows * fraction)))
    types = dict(df.select(*keys).dtypes)
    out: dict[str, list] = {k: [] for k in keys}
    for row in counts.collect():
        out[row["k"]].append(int(row["v"]) if types[row["k"]] in ("bigint", "int") else row["v"])
    return out


def lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
           hot: list | None = None, salt_buckets: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` where ``dim`` has one row per key.

    ``how`` is ``left`` or ``inner``.  The result has the fact's columns
    followed by the dimension's other columns.  NULL keys never match.

    ``hot`` lists the hot key values.  Pass a list found on a cheap source
    (the scanned key columns) when ``fact`` is an expensive plan; by default
    it is found on ``fact``.
    """
    if hot is None:
        hot = hot_key_values(fact, [key])[key]
    fact_cols = fact.columns
    dim_cols = [c for c in dim.columns if c != key]
    if not hot:
        return fact.join(dim, key, how).select(*fact_cols, *dim_cols)
    buckets = salt_buckets or _conf(fact, SALT_CONF, DEFAULT_SALT_BUCKETS)
    is_hot = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int"))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return salted_fact.join(salted_dim, [key, "_salt"], how).select(*fact_cols, *dim_cols)


def lookup_known_hot(fact: DataFrame, dim: DataFrame, key: str, hot_keys: DataFrame,
                     how: str = "left", salt_buckets: int | None = None) -> DataFrame:
    """``lookup`` where the hot keys come as a lazily computed DataFrame.

    Use it when a query already counts rows per key (so finding hot keys
    needs no extra pass) and the count proves the bound: with keys holding at
    least ``hot_rows`` rows each, ``hot_keys`` has at most rows / hot_rows
    rows, which is what makes broadcasting it safe.
    """
    buckets = salt_buckets or _conf(fact, SALT_CONF, DEFAULT_SALT_BUCKETS)
    fact_cols = fact.columns
    dim_cols = [c for c in dim.columns if c != key]
    flags = F.broadcast(hot_keys.select(key).withColumn("_hot", F.lit(True)))
    salted_fact = (fact.join(flags, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]),
                                                                     F.lit(buckets)))
                               .otherwise(F.lit(0)).cast("int")).drop("_hot"))
    salted_dim = (dim.join(flags, key, "left")
                  .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                 .otherwise(F.array(F.lit(0))))).drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).select(*fact_cols, *dim_cols)


