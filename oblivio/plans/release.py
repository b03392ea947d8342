"""How coarse dates and addresses must be before a hashed table can be passed on.

Digests hide names, but a date and an address may still point to one person. Both are made coarser
step by step until every combination that is left is shared by enough customers.

Nearly every address is one customer's own, which makes it a group of one whatever the date. So only shared
addresses are counted date by date. Groups by postal code are few; there the counts are sent on, never the
rows. What a customer risks at each pair of levels is one bit of a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.functions.dates import day_first_date
from oblivio.operators.joins import broadcast_if_small, hot_keys, left_join_unique
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

KEY = SUBSCRIPTION_SCHEMA.key
SHARED_BY = 5
LEVELS = 4
# Stands for a missing date or place; no day, code or digest of an address is this number.
NONE = -(1 << 31)


def _mark(*values: Column) -> Column:
    return F.xxhash64(*[x for v in values for x in (v.isNull(), v)])


def _dates(day: str) -> list[Column]:
    return [F.unix_date(day), F.year(day) * 12 + F.month(day), F.year(day), F.lit(None)]


def _groups_of(rows: DataFrame, of: str, places: list[Column], first_level: int, once: bool = False) -> DataFrame:
    """``of``, ``pair`` and ``held``: the groups that each row's date and ``places``, from ``first_level`` on, put
    it in. A pair of levels is the number ``date_level * LEVELS + address_level``.

    With ``once``, each ``of`` gets a group once, however many of its rows are in it. Its rows in one place are
    read by date, where those of a group follow each other, so only the row before has to be known."""
    placed = rows.select(of, "day", F.posexplode(F.array(*places)).alias("j", "place"))
    dates = F.array(*_dates("day"))
    if once:
        by_date = Window.partitionBy(of, "j", "place").orderBy("day")
        placed = placed.select("*", F.row_number().over(by_date).alias("nth"), F.lag("day").over(by_date).alias("before"))
        # A date that differs at one level differs at all finer ones.
        new = F.when(F.col("nth") == 1, LEVELS)
        for i in reversed(range(LEVELS - 1)):
            new = new.when(~_dates("day")[i].eqNullSafe(_dates("before")[i]), i + 1)
        dates = F.slice(dates, 1, new.otherwise(0))
    dated = placed.select(of, "j", "place", F.posexplode(dates).alias("i", "date"))
    pair = (F.col("i") * LEVELS + F.col("j") + first_level).alias("pair")
    return dated.select(of, pair, F.xxhash64("i", "j", F.coalesce("date", F.lit(NONE)), F.coalesce("place", F.lit(NONE))).alias("held"))


def _by_code(rows: DataFrame, of: str, once: bool = False) -> DataFrame:
    return _groups_of(rows, of, [F.col("code"), F.expr("CAST(code DIV 1000 AS INT)"), F.lit(None)], 1, once)


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("pair", "held").agg(F.count(F.lit(1)).alias("n"))


def _risks(members: DataFrame, sizes: DataFrame, of: str, k: int) -> DataFrame:
    """Per ``of``, the pairs of levels at which one of its groups has fewer than ``k`` customers."""
    small, _ = broadcast_if_small(sizes.where(F.col("n") < k).select(F.col("held").alias("_small")))
    return members.join(small, F.col("held") == F.col("_small"), "left_semi").groupBy(F.col(of).alias(f"_{of}")).agg(
        F.bit_or(F.expr("shiftleft(1, pair)")).alias("_risks"))


def release_coarsening(typed: DataFrame, k: int = SHARED_BY, key: str = KEY, date: str = "DateDeSouscription",
                       address: str = "Adresse") -> DataFrame:
    """One row per pair of levels: ``date_level`` (0 day, 1 month, 2 year, 3 nothing), ``address_level``
    (0 address, 1 postal code, 2 its first two digits, 3 nothing), customers in the ``smallest_group``,
    customers ``at_risk`` in groups of fewer than ``k``, whether that makes it ``safe``, and whether it is
    among the ``finest`` safe pairs. Missing values are one value of their own."""
    code = F.regexp_extract(address, r"(?s)^.*, ([0-9]{5}) (?!.*, )", 1).try_cast("int")
    rows = typed.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), day_first_date(date).alias("day"), code.alias("code"), _mark(F.col(address)).alias("address"))

    # A customer's rows lie together, so repeats go before anything is sent on; those of a hot key are spread.
    hot = F.col("key").isin(hot_keys(rows, "key"))
    coded = rows.select("key", "day", "code")
    members = _by_code(coded.where(~hot).repartition("key"), "key", once=True).unionByName(
        _by_code(coded.where(hot), "key").distinct())
    sizes = _sizes(members).checkpoint()
    cell = _mark(F.col("day"), F.col("code")).alias("cell")
    cells = coded.select("day", "code").distinct().select("*", cell)
    by_code = _risks(_by_code(cells, "cell"), sizes, "cell", k).checkpoint()

    shared = rows.groupBy("address").agg(F.min("key").alias("low"), F.max("key").alias("high")).where(
        "low < high").select(F.col("address").alias("_shared")).checkpoint()
    rows = left_join_unique(rows.select("key", "day", "address", cell), shared, "address", "_shared")
    together = _groups_of(rows.where("_shared IS NOT NULL"), "key", [F.col("address")], 0).distinct().checkpoint()
    together_sizes = _sizes(together).checkpoint()

    own = F.col("_shared").isNull()
    alone = F.when(own, sum(1 << i * LEVELS for i in range(LEVELS)) if k > 1 else 0).otherwise(0)
    risks = left_join_unique(rows, by_code, "cell", "_cell").select(
        "key", F.coalesce("_risks", F.lit(0)).bitwiseOR(alone).alias("risks"), own.alias("own"))
    risks = risks.unionByName(_risks(together, together_sizes, "key", k).select(
        F.col("_key").alias("key"), F.col("_risks").alias("risks"), F.lit(False).alias("own")))
    pairs = range(LEVELS * LEVELS)
    total = risks.groupBy("key").agg(F.bit_or("risks").alias("risks"), F.max("own").alias("own")).agg(
        F.max("own").alias("own"), *[F.sum(F.getbit("risks", F.lit(p)).cast("bigint")).alias(f"r{p}") for p in pairs])
    levels = total.select("own", F.posexplode(F.array(*[F.coalesce(f"r{p}", F.lit(0)) for p in pairs])).alias("pair", "at_risk"))
    least = sizes.unionByName(together_sizes).groupBy("pair").agg(F.min("n").alias("least"))
    smallest = F.when(F.col("own") & (F.col("pair") % LEVELS == 0), 1).otherwise(F.col("least"))
    table = levels.join(F.broadcast(least), "pair", "left").select(
        F.expr(f"CAST(pair DIV {LEVELS} AS INT)").alias("date_level"), (F.col("pair") % LEVELS).alias("address_level"),
        smallest.cast("bigint").alias("smallest_group"), "at_risk")
    table = table.withColumn("safe", F.col("at_risk") == 0).checkpoint()
    # Sixteen rows: each looks for a safe pair that is as fine or finer in both.
    finer = table.where("safe").select(F.col("date_level").alias("_d"), F.col("address_level").alias("_a"))
    beaten = table.join(F.broadcast(finer), (F.col("_d") <= F.col("date_level")) & (F.col("_a") <= F.col("address_level"))
                        & ((F.col("_d") != F.col("date_level")) | (F.col("_a") != F.col("address_level"))), "left_semi"
                        ).select("date_level", "address_level", F.lit(True).alias("_beaten"))
    return table.join(F.broadcast(beaten), ["date_level", "address_level"], "left").select(
        *table.columns, (F.col("safe") & F.col("_beaten").isNull()).alias("finest"))
