"""Documents whose statistics lie far from those of their language and source.

Each text gets a few counts. Texts that are too short or mostly repeat
themselves fail outright. The others are compared, as vectors of transformed
counts, with the centre and covariance of their language and source. Those are
minimum-covariance-determinant estimates: they come from the most central
three quarters of the rows, so the outliers sought cannot distort them. A text
is rejected when its Mahalanobis distance is beyond ``CUTOFF``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import documents, let, saved, text_of

WHITESPACE = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["_words", "_length", "_symbols", "_lines", "_repeats"]
# The least spread a feature is taken to have, so that a feature that is constant
# among central rows does not make every other value an outlier.
LEAST_SPREAD = [0.5, 0.1, 0.5, 0.5, 0.5]
CENTRAL = 0.75
CHI2_MEDIAN = 4.351  # of as many degrees of freedom as there are features
CUTOFF = 60.0  # squared distance; a normal vector exceeds it once in 10^11 rows
LEAST_ROWS = 50


def _repeated_words(words: Column, width: int = 8) -> Column:
    """How many words lie in a run of ``width`` words that occurs again in the text."""
    def covered(runs: Column) -> Column:
        by_run = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        repeated = let(by_run, lambda s: F.filter(s, lambda x, i: F.coalesce(
            x["run"] == F.get(s, i - 1)["run"], F.lit(False)) | F.coalesce(
            x["run"] == F.get(s, i + 1)["run"], F.lit(False))))
        return let(F.array_sort(F.transform(repeated, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.coalesce(F.least(F.lit(width), F.get(at, i + 1) - x), F.lit(width))),
            F.lit(0), lambda total, n: total + n))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                       lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) <= width, 0).otherwise(let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``COUNTS``; columns of those names are replaced.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line. A missing text has no words.
    """
    text = text_of()
    blank = F.translate(text, WHITESPACE, "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITESPACE, "") != "")
    counted = docs.drop(*COUNTS).withColumn("_c", let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))))
    return (counted
            .withColumn("n_words", F.col("_c.n_words"))
            .withColumn("word_chars", F.length(blank).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", F.col("_c.n_repeat_words")).drop("_c"))


def _with_features(counted: DataFrame) -> DataFrame:
    per_word = lambda n: F.log1p(100 * F.col(n) / F.greatest(F.col("n_words"), F.lit(1)))
    return (counted
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("_words", F.log1p(F.col("n_words").cast("double")))
            .withColumn("_length", F.log(F.greatest(F.col("word_chars"), F.lit(1))
                                         / F.greatest(F.col("n_words"), F.lit(1))))
            .withColumn("_symbols", per_word("n_symbols"))
            .withColumn("_lines", per_word("n_dup_lines"))
            .withColumn("_repeats", per_word("n_repeat_words")))


def _strata(rows: DataFrame) -> DataFrame:
    """The stratum of each language and source: itself, or the small ones together."""
    pairs = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_n"))
    small = pairs.where(F.col("_n") < LEAST_ROWS).groupBy("lang").agg(F.sum("_n").alias("_small"))
    small = small.withColumnRenamed("lang", "_lang")
    name = (F.when(F.col("_n") >= LEAST_ROWS, F.to_json(F.struct(F.lit(0), "lang", "source")))
            .when(F.col("_small") >= LEAST_ROWS, F.to_json(F.struct(F.lit(1), "lang"))).otherwise("rest"))
    return (pairs.join(small, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), name.alias("_stratum")))


def _with_distance(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_d2``, the squared Mahalanobis distance, by forward substitution."""
    out = rows.join(limits, "_stratum", "left")
    for i, f in enumerate(FEATURES):
        rest = reduce(lambda a, j: a - F.col("_l")[i * len(FEATURES) + j] * F.col(f"_y{j}"), range(i),
                      F.col(f) - F.col("_mean")[i])
        out = out.withColumn(f"_y{i}", rest / F.col("_l")[i * len(FEATURES) + i])
    parts = [f"_y{i}" for i in range(len(FEATURES))]
    return out.withColumn("_d2", reduce(lambda a, y: a + F.col(y) * F.col(y), parts, F.lit(0.0))).drop(*parts)


def _factorised(moments: DataFrame) -> DataFrame:
    """Means and the Cholesky factor of each stratum's covariance, row after row."""
    n, out = len(FEATURES), moments
    for i in range(n):
        for j in range(i + 1):
            cov = F.coalesce(F.col(f"_c{i}_{j}"), F.lit(0.0)) + (F.lit(LEAST_SPREAD[i] ** 2) if i == j else 0)
            rest = reduce(lambda a, k: a - F.col(f"_l{i}_{k}") * F.col(f"_l{j}_{k}"), range(j), cov)
            out = out.withColumn(f"_l{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}_{j}"))
    return out.select(
        "_stratum", F.array(*[f"_m{i}" for i in range(n)]).alias("_mean"),
        F.array(*[F.col(f"_l{i}_{j}") if j <= i else F.lit(0.0) for i in range(n) for j in range(n)]).alias("_l"),
        reduce(lambda a, i: a + 2 * F.log(F.col(f"_l{i}_{i}")), range(n), F.lit(0.0)).alias("_logdet"))


def robust_limits(rows: DataFrame, most_steps: int = 20) -> DataFrame:
    """Per ``_stratum``: centre, covariance factor and scale of the features.

    The start is the median and the median absolute deviation. Each step takes
    the ``CENTRAL`` share of rows nearest to the centre and estimates both anew
    from them, which never raises the determinant of the covariance by more
    than the approximation of the quantile. Steps end when none falls further.
    """
    n = len(FEATURES)
    # Small tables are saved before they are joined: with their size known from
    # the files, no join has to bring all rows of a stratum together.
    middle = saved(rows.groupBy("_stratum").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"_m{i}")
                                                  for i, f in enumerate(FEATURES)]), "middles")
    spread = rows.join(middle, "_stratum").groupBy("_stratum").agg(
        *[F.first(f"_m{i}").alias(f"_m{i}") for i in range(n)],
        *[F.pow(1.4826 * F.percentile_approx(F.abs(F.col(f) - F.col(f"_m{i}")), 0.5, 1000), 2).alias(f"_c{i}_{i}")
          for i, f in enumerate(FEATURES)])
    for i in range(n):
        for j in range(i):
            spread = spread.withColumn(f"_c{i}_{j}", F.lit(0.0))
    limits = saved(_factorised(spread), "centres")
    for _ in range(most_steps):
        near = _with_distance(rows, limits)
        edge = saved(near.groupBy("_stratum").agg(F.percentile_approx("_d2", CENTRAL, 1000).alias("_edge")), "edges")
        moments = near.join(edge, "_stratum").where("_d2 <= _edge").groupBy("_stratum").agg(
            *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"_c{i}_{j}") for i in range(n) for j in range(i + 1)])
        last, limits = limits, saved(_factorised(moments), "centres")
        falls = limits.join(last.select("_stratum", F.col("_logdet").alias("_last")), "_stratum")
        if falls.where("_last - _logdet > 0.01").isEmpty():
            break
    scale = _with_distance(rows, limits).groupBy("_stratum").agg(
        F.greatest(F.percentile_approx("_d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"))
    return saved(limits.join(scale, "_stratum"), "limits")


def with_verdict(counted: DataFrame) -> DataFrame:
    """Rows of ``with_text_counts`` with ``base_failed``, ``distance`` and ``kept``.

    Estimates come from all rows that pass the base rules. A language and
    source with fewer than ``LEAST_ROWS`` rows is judged with the other small
    sources of its language, and if those are few too, with all such rows.
    Missing languages and sources are values like any other. An empty table
    gives an empty result. Repeated rows each count.
    """
    wide = _with_features(counted.drop("base_failed", "distance", "kept"))
    light = wide.select("lang", "source", "base_failed", *FEATURES)
    strata = saved(_strata(light.where(~F.col("base_failed"))), "strata")

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(strata, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")

    # Every step of the estimate reads the features again, and nothing else.
    limits = robust_limits(saved(named(light.where(~F.col("base_failed"))).select("_stratum", *FEATURES), "features"))
    judged = _with_distance(named(wide), limits)
    distance = F.when(~F.col("base_failed"), F.sqrt(F.col("_d2") / F.col("_scale")))
    return (judged.withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF ** 0.5, F.lit(True)))
            .select(*counted.columns, "base_failed", "distance", "kept"))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """The counts and the verdict for every document."""
    counted = with_text_counts(documents(spark, base)).select("doc_id", "lang", "source", *COUNTS)
    return with_verdict(saved(counted, "counts")).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
