"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Every document gets counts over its whole text and, from them, a vector of transformed shares.  For each cell (language
and source) the minimum-covariance-determinant method estimates centre and covariance from the three quarters of its
documents that lie closest together: it starts from each part's quartiles, and each concentration step keeps the closest
documents and estimates again.  After a few steps only the start with the smallest determinant goes on.  Two last steps estimate from all documents that aren't outliers by then, so that habits of a
minority count as well.  A cell's estimates are blended with its language's, and these with those of all documents, by
weights that grow smoothly with the documents behind them.  A document's distance allows for the counting noise of its own
length besides the estimated covariance: the shares of a short text scatter more.  Documents beyond a quantile of
chi-squared are rejected.  Everything is column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightbook.functions.joins import broadcast_dimension
from flightbook.llm.tables import saved

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"

# Plain limits.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Parts of the vector as SQL, and the variance that counting alone gives each.  The square root of a share has the
# variance clump / (4 * total) when the counted things come in clumps: symbols and marks by about four, repeated words by
# about a dozen (a repeated half-sentence).  Word lengths vary by about half their mean.
PARTS = {
    "word_length": ("ln(word_chars / n_words)", "0.25 / n_words"),
    "symbols": ("sqrt(n_symbols / word_chars)", "1.0 / word_chars"),
    "repeats": ("sqrt(n_repeat_words / n_words)", "3.0 / n_words"),
    "capitals": ("sqrt(n_capitals / word_chars)", "0.25 / word_chars"),
    "marks": ("sqrt(n_marks / word_chars)", "1.0 / word_chars"),
}
SIZE = len(PARTS)
# Share of a cell's documents that its first estimates rest on, concentration steps, and steps over all but outliers.
CORE_SHARE = 0.75
STEPS = 4
STEPS_OF_ALL_STARTS = 2
LAST_STEPS = 2
# With this many documents a cell's own estimates weigh as much as its language's, and a language's as much as all.
BLEND_ROWS = 200
# Cells sent whole to every task; with more of them, documents and cells are shuffled.
MAX_BROADCAST_CELLS = 50_000
# Quantiles of chi-squared with five degrees of freedom: 0.975 bounds the last estimates, 0.999 what is kept.
INLIER_DISTANCE = 12.833
MAX_DISTANCE = 20.515
# Medians of chi-squared with 0 to 5 degrees of freedom.
MEDIANS = (0.0, 0.455, 1.386, 2.366, 3.357, 4.351)
# The covariance holds the counting noise of typical texts already.  Allowing for it again at most halves a distance, so
# a cell whose median asks for a larger factor is full of copies.
MAX_SCALE = 2.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often and deeply ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first ones included."""
    n = F.size(words) - 2
    # Power of two above every position: a window's hash gives the upper bits, its position the lower.
    room = F.pow(F.lit(2.0), F.ceil(F.log2(n + 1.0))).cast("bigint")

    def positions(room: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-room).bitwiseOR(i.cast("bigint")))
        top = lambda x: x.bitwiseAND(-room)
        return let(F.sort_array(packed), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: top(x).eqNullSafe(top(F.get(s, i + 1))) | top(x).eqNullSafe(top(F.get(s, i - 1)))),
            lambda x: x.bitwiseAND(room - 1))))

    covered = lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(
        F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.when(n < 2, F.lit(0)).otherwise(let(let(room, positions), covered)).cast("bigint")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of every whole text (a null text counts as empty), keeping all columns but the text."""
    text = F.coalesce(text_col, F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                           F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                                           _repeat_words(w).alias("n_repeat_words")))
    own = [c for c in docs.columns if c != text_col]
    return docs.select(*own, counts.alias("__words"), without(SYMBOLS).cast("bigint").alias("n_symbols"),
                       let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                       without(r"\p{Lu}").alias("n_capitals"), without("[!?]").alias("n_marks")).select(
        *own, "__words.*", "n_symbols", "n_dup_lines", "n_capitals", "n_marks")


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` from the cell's centre, and the ``determinant`` of the matrix behind it.

    The matrix is the cell's covariance and the text's own counting noise.  It is eliminated part by part, each in
    projections of their own, so every number is computed once and in compiled code.  A row without parts has no distance.
    """
    own, results = [c for c in rows.columns if c not in ESTIMATES], ["distance", "determinant"]
    cell, gap = (lambda i, j: F.col(f"c{i}{j}")), (lambda i: F.col(f"m{i}"))
    noise = [F.when(F.col(c).isNotNull(), F.expr(e)) for c, (_, e) in PARTS.items()]
    rows = rows.select(
        *own, F.lit(0.0).alias("distance"), F.lit(1.0).alias("determinant"),
        *((F.col(c) - gap(i)).alias(f"m{i}") for i, c in enumerate(PARTS)),
        *((cell(i, j) + noise[i] if i == j else cell(i, j)).alias(f"c{i}{j}") for i, j in UPPER))
    for k in range(SIZE):
        left, rest = range(k + 1, SIZE), [(i, j) for i, j in UPPER if i > k]
        kept = [*own, *(f"m{i}" for i in left), *(f"c{i}{j}" for i, j in rest)]
        rows = rows.select(*kept, *results, gap(k), *(cell(k, j) for j in range(k, SIZE)), (1 / cell(k, k)).alias("__share"))
        rows = rows.select(
            *own, (F.col("distance") + gap(k) * gap(k) * F.col("__share")).alias("distance"),
            (F.col("determinant") * cell(k, k)).alias("determinant"),
            *((gap(i) - gap(k) * cell(k, i) * F.col("__share")).alias(f"m{i}") for i in left),
            *((cell(i, j) - cell(k, i) * cell(k, j) * F.col("__share")).alias(f"c{i}{j}") for i, j in rest))
    return rows


def _blended(cells: DataFrame, columns: list[str]) -> DataFrame:
    """The cells (own, pool, begin, n documents) with each column's mean drawn to its language's, and that to the mean of all."""
    # One row for each beginning; the window holds a row per source of a language.
    total = cells.groupBy("begin").agg(F.sum("n").alias("__n"), *(F.sum(F.col("n") * F.col(c)).alias(f"__{c}") for c in columns))
    language = Window.partitionBy("pool", "begin")

    def mean(c: str) -> Column:
        everywhere = F.when(F.col("__n") > 0, F.col(f"__{c}") / F.col("__n"))
        pooled = ((F.sum(F.col("n") * F.col(c)).over(language) + BLEND_ROWS * everywhere)
                  / (F.sum("n").over(language) + BLEND_ROWS))
        return (F.col("n") * F.col(c) + BLEND_ROWS * pooled) / (F.col("n") + BLEND_ROWS)
    return cells.join(F.broadcast(total), "begin").select("own", "pool", "begin", *(mean(c).alias(c) for c in columns))


# Means of the parts and of their products, which both may be blended.
UPPER = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
MOMENTS = [f"m{i}" for i in range(SIZE)] + [f"s{i}{j}" for i, j in UPPER]
# Centre and covariance.
ESTIMATES = [f"m{i}" for i in range(SIZE)] + [f"c{i}{j}" for i, j in UPPER]


def _estimates(cells: DataFrame) -> DataFrame:
    """Centre and covariance of each cell from its MOMENTS."""
    blended = _blended(saved(cells, "moments"), MOMENTS)
    covariance = [(F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")).alias(f"c{i}{j}") for i, j in UPPER]
    return saved(blended.select("own", "pool", "begin", *MOMENTS[:SIZE], *covariance), "cells")


def _smallest(cells: DataFrame, start: DataFrame) -> DataFrame:
    """For each cell the estimates with the smallest determinant, at the counting noise of its mean text."""
    typical = start.select("own", "n_words", "word_chars", *(F.col(c)[1].alias(c) for c in PARTS))
    measured = _with_distance(cells.withColumn("estimates", F.struct(*ESTIMATES)).join(typical, "own"))
    best = measured.groupBy("own", "pool").agg(F.min(F.struct("determinant", "begin", "estimates")).alias("best"))
    return saved(best.select("own", "pool", F.lit(1).alias("begin"), "best.estimates.*"), "cells")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, distance and kept.

    A document fails the plain limits with fewer than MIN_WORDS words or more than MAX_REPEAT_PERCENT % repeated ones;
    it then has no distance and takes no part in the estimates.  Null languages and sources form cells of their own.
    A null text counts as empty, and a repeated row is judged each time.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.lit(1), F.coalesce(lang_col, F.lit("\0")), F.coalesce(source_col, F.lit("\0")))
                       .alias("own"), F.xxhash64(F.lit(2), F.coalesce(lang_col, F.lit("\0"))).alias("pool"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(text_statistics(rows).withColumn("base_failed", failed).select(
        "*", *(F.when(~F.col("base_failed"), F.expr(x)).alias(c) for c, (x, _) in PARTS.items())), "text-statistics")
    names = list(PARTS)
    good = rows.where("not base_failed").select("own", "pool", "n_words", "word_chars", *names)
    x = [F.col(c) for c in names]
    of_cell = lambda df, cells: df.join(broadcast_dimension(cells, MAX_BROADCAST_CELLS), "own")
    median = lambda c, q=0.5: F.percentile_approx(c, q, 1000)
    start = saved(good.groupBy("own", "pool").agg(F.count("*").alias("n"), F.avg("n_words").alias("n_words"), F.avg(
        "word_chars").alias("word_chars"), *(
        median(c, [0.25, 0.5, 0.75]).alias(c) for c in names)), "cells")
    # The middle half of a normal variable is 1.349 standard deviations wide.
    spread = lambda i: F.pow((x[i][2] - x[i][0]) / 1.349, 2)
    middle = [c[F.col("begin")] for c in x]
    cells = _estimates(start.withColumn("begin", F.explode(F.array(*map(F.lit, range(3))))).select(
        "own", "pool", "begin", "n", *(middle[i].alias(f"m{i}") for i in range(SIZE)),
        *((middle[i] * middle[j] + (spread(i) if i == j else 0)).alias(f"s{i}{j}") for i, j in UPPER)))
    good = good.drop("pool")
    for step in range(STEPS + LAST_STEPS):
        if step == STEPS_OF_ALL_STARTS:
            cells = _smallest(cells, start)
        measured = _with_distance(of_cell(good, cells))
        if step < STEPS:
            limits = saved(measured.groupBy("own", "begin").agg(median("distance", CORE_SHARE).alias("limit")), "limits")
            measured = measured.join(broadcast_dimension(limits, MAX_BROADCAST_CELLS), ["own", "begin"])
        limit = F.col("limit") if step < STEPS else F.lit(INLIER_DISTANCE)
        # The core's means are conditional: a filter would be moved below the elimination, with all its terms written out.
        measured = measured.select("own", "begin", *names, (F.col("distance") <= limit).alias("inside"))
        inside = lambda value: F.avg(F.when(F.col("inside"), value))
        core = measured.groupBy("own", "begin").agg(
            F.count_if("inside").alias("n"), *(inside(x[i]).alias(f"m{i}") for i in range(SIZE)),
            *(inside(x[i] * x[j]).alias(f"s{i}{j}") for i, j in UPPER))
        # A cell without any inlier takes over its language's estimates.
        cells = _estimates(cells.select("own", "pool", "begin").join(core, ["own", "begin"], "left").fillna(0, ["n", *MOMENTS]))
    # A part with one value in the middle half of a cell adds nothing to the median distance.
    varying = sum((F.when(c[2] > c[0], 1.0).otherwise(0.0) for c in x), F.lit(0.0))
    reached = _with_distance(of_cell(good, cells)).groupBy("own").agg(median("distance").alias("median"))
    reached = _blended(start.select("own", "pool", F.lit(1).alias("begin"), "n", varying.alias("varying"))
                       .join(reached, "own"), ["varying", "median"])
    low = F.floor("varying").cast("int")
    medians = F.array(*map(F.lit, (*MEDIANS, MEDIANS[-1])))
    expected = medians[low] + (F.col("varying") - low) * (medians[low + 1] - medians[low])
    scale = F.when((expected > 0) & (F.col("median") > 0), F.least(expected / F.col("median"), F.lit(MAX_SCALE))).otherwise(1.0)
    cells = saved(cells.join(reached.select("own", scale.alias("scale")), "own"), "cells")
    judged = (_with_distance(rows.join(broadcast_dimension(cells.drop("pool"), MAX_BROADCAST_CELLS), "own", "left"))
              .withColumn("distance", F.col("distance") * F.col("scale"))
              .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)))
    # Saved, so that a caller's filter stays above the elimination too.
    return saved(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "distance", "kept"), "verdicts")
