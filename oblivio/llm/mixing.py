"""Mix the sources of a corpus to target weights, repeating small sources and cutting large ones.

Documents of a source are put in random order by a hash, their words are added up in that order,
and the source is cut where its budget ends. A budget above the source's own size first takes
whole passes over it. The cut is one key per source, so the documents themselves are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oblivio.llm.prefix_sums import key_range, running_totals, uniform_key
from oblivio.operators.joins import broadcast_if_small
from oblivio.operators.sequence import with_sequence
from oblivio.plans.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words, a word being what stands between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: float) -> DataFrame:
    """Words to take from each source, from a checkpointed table ``(source, source_size)``.

    Sources in code-point order, NULL last, get ``weights`` in turn. They divide ``share`` times
    all words by weight. What lies above ``max_epochs`` times a source's size goes to the others,
    again by weight, until no source is above.
    """
    ranked = with_sequence(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * F.lit(float(max_epochs)))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(per_weight)
        row = ranked.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("used"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        level = (total - row["used"]) / row["open"]
        if level <= per_weight:
            break
        per_weight = level
    target = F.least("most", F.col("weight") * F.lit(per_weight))
    if not row["open"]:
        target = F.col("most")
    return ranked.select("source", "source_size", target.alias("target"))


def mixing_cuts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """One row per source: its size and target in words, the whole passes over it, and the key
    at which the last pass ends, with the words that documents at that key still give."""
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col(source).alias("source"), mixing_key(doc_id, text).alias("key"),
        word_count(text).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    targets = source_targets(sources, weights, share, max_epochs)
    # Whole words first, so that the rest is always less than one pass.
    targets = targets.withColumn("whole", F.round("target").cast("bigint")).withColumns({
        "passes": F.expr("if(source_size > 0, whole div source_size, 0L)"),
        "rest": F.expr("if(source_size > 0, whole % source_size, 0L)")}).drop("whole")
    # Rows of one key (a document given twice) are cut as one, each giving an equal part.
    keyed = sized.where("size > 0").groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    before = running_totals(keyed.withColumn("range", key_range("key")),
                            "source", "range", ["key"], "size", "before")
    plan, _ = broadcast_if_small(targets.checkpoint())
    budgets = plan.select(F.col("source").alias("_source"), "rest")
    cuts = before.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
    cuts = cuts.select("_source", F.col("key").alias("cut_key"),
                       F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop(
        "_source", "rest").checkpoint()


def mixing_key(doc_id: str, text: str) -> Column:
    return uniform_key(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))


def taken_words(docs: DataFrame, cuts: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """``docs`` as a struct ``doc`` with ``size``, ``source_size``, ``target`` and ``taken``, the
    words that the mix takes from the document, repeats counted.

    Without words (text NULL or empty) nothing is taken. The same table gives the same mix in
    every run. No row is moved: each is held against its source's cut.
    """
    side, _ = broadcast_if_small(cuts)
    keyed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("_source"),
                        mixing_key(doc_id, text).alias("_key"), word_count(text).alias("size"))
    last = (F.when(F.col("_key") < F.col("cut_key"), F.col("size"))
            .when(F.col("_key") == F.col("cut_key"), F.least("size", "cut_words"))
            .otherwise(F.lit(0)))
    return keyed.join(side, F.col("_source").eqNullSafe(F.col("source")), "left").select(
        "doc", "size", "source_size", "target",
        (F.col("size") * F.col("passes") + last).cast("bigint").alias("taken"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", **how) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a document stands in it once for each pass
    that takes it, cut to its first words where its source's budget ends inside it. Documents
    without words, of which a mix by words takes nothing, are left out."""
    names = docs.columns
    taken = taken_words(docs, mixing_cuts(docs, doc_id, text, source, **how), doc_id, text, source)
    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = taken.where("taken > 0").select("doc", "size", "taken", F.explode(passes).alias("_pass"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_pass") - 1) * F.col("size"))
    whole = F.col(f"doc.`{text}`")
    parts = F.split(whole, SPACE, words.cast("int") + whole.rlike("^" + SPACE).cast("int") + 1)
    first = F.regexp_replace(F.left(whole, F.length(whole) - F.length(F.element_at(parts, -1))), SPACE + "$", "")
    cut = F.when(words == F.col("size"), whole).otherwise(first)
    return rows.select(*[cut.alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in names])
