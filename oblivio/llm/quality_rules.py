"""Rules on simple text statistics whose cutoffs reject good documents only at a limited rate.

The rules form one sequence, from rejecting only the worst texts to rejecting ever more of them: first
the share of symbols counts, from all down to one percent, then that of repeated words, then that of
repeated lines. For every stratum of documents, those labelled good show how many of them each step of the
sequence would reject. An exact binomial test admits the steps in order up to the first that fails. As
that order is fixed beforehand, no correction for the number of steps is needed, only one for the number
of strata, so about 220 good labels suffice. Of the admitted steps, the one that tells good from bad
labels best is used. Where labels prove none, nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.operators.joins import broadcast_if_small
from oblivio.plans.workspace import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# Share of good documents that a cutoff may reject, and the chance of being wrong.
FALSE_REJECTIONS = 0.02
RISK = 0.05
STEPS = 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(windows: Column) -> Column:
    """Positions in windows of three that occur more than once, from the windows' hashes."""
    def count(found: Column) -> Column:
        def twin(w: Column, i: Column) -> Column:
            return F.coalesce(w["h"] == F.get(found, i - 1)["h"], F.lit(False)) | F.coalesce(
                w["h"] == F.get(found, i + 1)["h"], F.lit(False))
        return let(F.sort_array(F.transform(F.filter(found, twin), lambda w: w["i"])),
                   lambda at: F.aggregate(
                       F.transform(at, lambda p, i: F.least(
                           F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3))),
                       F.lit(0), lambda a, b: a + b))
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(F.sort_array(pairs), count))


def _repeated_words(words: Column) -> Column:
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), _covered)


def text_statistics(text: Column | str) -> Column:
    """A struct of the whole text's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; all 0 where the text is NULL or empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(lines, lambda x: F.size(x)).cast("bigint").alias("n_lines"))


def _ln_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1: Stirling's series at x + 7, stepped back down."""
    y = x + F.lit(7.0)
    steps = F.lit(0.0)
    for i in range(7):
        steps = steps + F.ln(x + F.lit(float(i)))
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.ln(y) - y + F.lit(0.9189385332046727) + series - steps  # ln(2 pi) / 2


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial in ``n`` trials of ``rate``, for k below n * rate; else 1.

    Terms fall from k downwards; those left out are together below 1e-20 of the first.
    """
    top = (_ln_gamma(n + 1.0) - _ln_gamma(k + 1.0) - _ln_gamma(n - k + 1.0)
           + k * F.ln(F.lit(rate)) + (n - k) * F.ln(F.lit(1 - rate)))
    last = F.least(k, F.ceil(10 * F.sqrt(k)) + 50).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(so_far: Column, j: Column) -> Column:
        term = so_far["term"] * (k - j + 1) / (n - k + j) * F.lit((1 - rate) / rate)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    falling = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(falling, start, add, lambda s: s["total"])
    return F.when(k < n * F.lit(rate), F.exp(top) * total).otherwise(F.lit(1.0))


def sequence_step(steps: int = STEPS) -> Column:
    """The first step of the sequence that rejects a document, from 0; NULL if none does."""
    part = lambda a, b: F.least(F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)), F.lit(1.0))
    shares = [part("n_symbols", "word_chars"), part("n_repeat_words", "n_words"), part("n_dup_lines", "n_lines")]
    levels = [F.floor(share * steps) for share in shares]
    return F.coalesce(*[F.when(level > 0, (i + 1) * steps - level) for i, level in enumerate(levels)]).cast("int")


def choose_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                   risk: float = RISK) -> DataFrame:
    """``(stratum, cutoff)`` from ``(stratum, good, step)``: documents rejected by step ``cutoff`` or an
    earlier one go.

    With a chance of ``1 - risk`` no stratum loses more than ``false_rejections`` of its good
    documents. A stratum whose labels prove no step, or in which no step tells bad documents from good
    ones, has no row."""
    seen = labelled.groupBy("stratum", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    # A stratum has one row for each step of the sequence at most.
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy(F.asc_nulls_last("step")).rowsBetween(Window.unboundedPreceding, 0)
    tried = seen.select("stratum", "step", *[
        F.sum(c).over(w).cast("double").alias(c + name) for c in ("good", "bad") for w, name in ((so_far, ""), (whole, "_all"))])
    strata = max(1, labelled.select("stratum").distinct().count())
    gain = F.coalesce(F.try_divide("bad", "bad_all"), F.lit(0.0)) - F.try_divide("good", "good_all")
    return tried.where(F.col("step").isNotNull() & (gain > 0) & (
        binomial_tail(F.col("good"), F.col("good_all"), false_rejections) <= risk / strata)).groupBy("stratum").agg(
        F.max_by("step", F.struct(gain, -F.col("step"))).alias("cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                stratum: str = "lang", label: str = "quality") -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``.

    Documents of under 50 words, and those with more than half their words in repeated windows,
    fail by the fixed rule; the others are held against the cutoff of their stratum. NULL is a stratum
    of its own. ``labels`` has one row per labelled document.
    """
    shared_dir(docs.sparkSession)
    stats = docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"),
                        text_statistics(text).alias("s"))
    stats = stats.select("doc_id", "stratum", "s.w.*", "s.n_symbols", "s.n_dup_lines", "s.n_lines").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    marks = labels.where(F.col(label).isNotNull()).select(
        F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("good"))
    labelled = stats.where(~failed).withColumn("step", sequence_step()).join(marks, F.col("doc_id") == F.col("_id"))
    cutoffs, _ = broadcast_if_small(choose_cutoffs(labelled).toDF("_stratum", "_cutoff").checkpoint())
    passed = F.coalesce(sequence_step() > F.col("_cutoff"), F.lit(True))
    return stats.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").select(
        *stats.columns, failed.alias("base_failed"), (~failed & passed).alias("kept"))
