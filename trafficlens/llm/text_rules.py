"""Plain quality rules and multivariate outliers, per language and source.

Each text gets counts of words, symbols, repeated lines and repeated passages.
Texts that are too short or too repetitive fail outright. The others are held
against their own language and source: transformed statistics have a robust
center and covariance there, by minimum covariance determinant, and texts too
far away by Mahalanobis distance are rejected.

The estimate starts at the median and repeats concentration steps: keep the
three quarters of the rows nearest to the current center, and take their mean
and covariance, which never raises the determinant. A small constant on the
diagonal keeps statistics that hardly vary from making everything an outlier.

Few rows say little about their group, so its estimate is drawn towards that of
its language, and that one towards the estimate of all rows. The own part is
n / (n + PRIOR_ROWS): a lone text is held against its language almost entirely,
and a source of thousands of texts against itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

SPACE = r"[\\x20\\x09-\\x0D]"
STEPS = 3
NEAREST = 0.75
CUTOFF = 60.0
PRIOR_ROWS = 20
MEDIAN_CHI2 = 3.357  # median of the chi-squared distribution with four degrees of freedom
# Transformed statistics, with the least spread each is given.
STATISTICS = {
    "log1p(n_words)": 0.3,
    "ln(word_chars / greatest(n_words, 1) + 1)": 0.05,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.05,
    "sqrt((n_dup_lines + n_repeat_words) / greatest(n_words, 1))": 0.1,
}

# Words in five-word windows that occur twice or more: windows are hashed, equal
# hashes are found side by side after sorting, and their places are measured.
REPEATED = """
transform(array(if(size(words) < 5, array(), transform(sequence(0, size(words) - 5),
    i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))),
  g -> if(size(array_distinct(g)) = size(g), 0L,
    transform(array(sort_array(transform(g, (h, i) -> struct(h, i)))),
      s -> transform(array(sort_array(transform(
          filter(s, (x, k) -> (k > 0 and s[greatest(k - 1, 0)].h = x.h)
                           or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = x.h)), x -> x.i))),
        p -> aggregate(sequence(1, size(p) - 1), 5L, (sum, k) -> sum + least(5, p[k] - p[k - 1])))[0])[0]))[0]
"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); null texts have none."""
    text = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = text.withColumns(
        {
            "words": F.expr(f"filter(split(text, '{SPACE}+'), w -> w <> '')"),
            "lines": F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"),
        }
    )
    return split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(REPEATED).alias("n_repeat_words"),
    )


def _distance(centers: dict[int, Column], factor: dict[tuple[int, int], Column]) -> Column:
    """Squared length of L^-1 (x - center), by forward substitution."""
    solved = []
    for i, center in centers.items():
        rest = F.col(f"x{i}") - center
        for j, y in enumerate(solved):
            rest = rest - factor[i, j] * y
        solved.append(rest / factor[i, i])
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _concentrated(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """The estimate from the nearest rows of each group under the current one."""
    size = len(STATISTICS)
    limits = with_distance(rows, estimate).groupBy("grp").agg(
        F.percentile_approx("distance", NEAREST, 10_000).alias("limit"), F.count("*").alias("n"), F.max("broader").alias("within")
    )
    limited = stored(estimate.drop("n", "within").join(limits, "grp"), "outlier-limits")
    near = with_distance(rows, limited, "limit", "n", "within").where("distance <= limit")
    moments = [F.avg(f"x{i}").alias(f"m{i}") for i in range(size)]
    moments += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
    return _factored(near.groupBy("grp").agg(*moments, F.max("n").alias("n"), F.max("within").alias("within")))


def _factored(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor l of the covariances c with a widened diagonal."""
    spreads = list(STATISTICS.values())
    for i, spread in enumerate(spreads):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + spread**2) if i == j else value / F.col(f"l{j}{j}")
            moments = moments.withColumn(f"l{i}{j}", value)
    return moments


def with_distance(rows: DataFrame, estimate: DataFrame, *more: str) -> DataFrame:
    """`rows` with the squared Mahalanobis distance to their group's center, and columns `more` of the estimate."""
    size = len(STATISTICS)
    factor = {(i, j): F.col(f"l{i}{j}") for i in range(size) for j in range(i + 1)}
    distance = _distance({i: F.col(f"m{i}") for i in range(size)}, factor)
    return rows.join(estimate, "grp").select(*rows.columns, distance.alias("distance"), *more)


def _estimated(rows: DataFrame) -> DataFrame:
    """Center m, covariance c and its factor l, and row count n of each group of `rows(grp, broader, x0, ...)`.

    `within` is the broader group that a group belongs to.
    """
    size = len(STATISTICS)
    start = [F.percentile_approx(f"x{i}", 0.5, 10_000).alias(f"m{i}") for i in range(size)]
    start += [(F.var_pop(f"x{i}") if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
    estimate = stored(_factored(rows.groupBy("grp").agg(*start)), "outlier-estimate")
    for _ in range(STEPS):
        estimate = stored(_concentrated(rows, estimate), "outlier-estimate")
    return estimate


def _middles(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """(grp, middle): the median distance in each group, at least 1."""
    middle = F.greatest(F.percentile_approx("distance", 0.5, 10_000), F.lit(1.0))
    return with_distance(rows, estimate).groupBy("grp").agg(middle.alias("middle"))


def _drawn(estimate: DataFrame, broader: DataFrame) -> DataFrame:
    """`estimate` drawn towards that of the broader groups, whose median distance it gets as `usual`."""
    size = len(STATISTICS)
    own = F.col("n") / (F.col("n") + PRIOR_ROWS)
    names = [f"m{i}" for i in range(size)] + [f"c{i}{j}" for i in range(size) for j in range(i + 1)]
    values = {name: own * F.col(name) + (1 - own) * F.col(f"b.{name}") for name in names}
    few = broader.select(F.col("grp").alias("within"), F.struct(*values, "middle").alias("b"))
    joined = estimate.join(F.broadcast(few), "within")
    columns = ["grp", "n", *(value.alias(name) for name, value in values.items()), F.col("b.middle").alias("usual")]
    return stored(_factored(joined.select(*columns)), "outlier-estimate")


def _middle_drawn(estimate: DataFrame, middles: DataFrame) -> DataFrame:
    """`estimate` with the median distance of each group, drawn towards the usual one.

    Logarithms are averaged, so that a lone outlier doesn't set its own scale.
    """
    own = F.col("n") / (F.col("n") + PRIOR_ROWS)
    middle = F.pow("middle", own) * F.pow("usual", 1 - own)
    return stored(estimate.join(middles, "grp").withColumn("middle", middle), "outlier-estimate")


def _group_estimates(rows: DataFrame) -> DataFrame:
    """Estimate and median distance of each group, drawn towards its language and all rows."""
    values = [f"x{i}" for i in range(len(STATISTICS))]
    pairs = ((F.col("broader"), F.lit("all")), (F.lit("all"), F.lit("")))
    levels = F.array(*(F.struct(grp.alias("grp"), broader.alias("broader")) for grp, broader in pairs))
    wide = rows.select(F.explode(levels).alias("level"), *values).select("level.*", *values)
    broad = _estimated(wide)
    every = broad.where("grp = 'all'")
    every = stored(every.join(_middles(wide.where("grp = 'all'"), every), "grp"), "outlier-estimate")
    languages = _drawn(broad.where("grp <> 'all'"), every)
    languages = _middle_drawn(languages, _middles(wide.where("grp <> 'all'"), languages))
    groups = _drawn(_estimated(rows), languages)
    return _middle_drawn(groups, _middles(rows, groups))


def ruled(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics, base_failed, kept and distance of every row of `docs(doc_id, text, lang, source)`.

    base_failed: under 10 words, or over 20 % of the words in repeated
    five-word passages. Rows that pass are rejected if their distance exceeds
    `cutoff`, in units in which the median row of a group is at the median of a
    four-dimensional normal distribution. The fewer passing rows a group has, the
    more it is measured by its language and by all rows. Null lang and source values group
    together; repeated rows count as often as they occur.
    """
    size = len(STATISTICS)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counted = with_statistics(docs).withColumn("base_failed", failed).withColumn("grp", F.struct("lang", "source"))
    counted = counted.withColumns({f"x{i}": F.expr(x) for i, x in enumerate(STATISTICS)})
    counted = counted.withColumns({"grp": F.to_json("grp"), "broader": F.to_json(F.struct("lang"))})
    counted = stored(counted.drop("lang", "source"), "text-statistics")
    rows = counted.where("not base_failed").select("grp", "broader", *(f"x{i}" for i in range(size)))
    estimate = _group_estimates(rows)
    factor = {(i, j): F.col(f"l{i}{j}") for i in range(size) for j in range(i + 1)}
    distance = _distance({i: F.col(f"m{i}") for i in range(size)}, factor) * MEDIAN_CHI2 / F.col("middle")
    far = F.coalesce(F.col("distance") > cutoff, F.lit(False))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = counted.join(estimate, "grp", "left").withColumn("distance", distance)
    return judged.select(*columns, (~F.col("base_failed") & ~far).alias("kept"), "distance")


def text_quality(spark, folder: str) -> DataFrame:
    """Rule verdicts on the whole documents table."""
    return ruled(spark.read.parquet(f"{folder}/documents.parquet"))
