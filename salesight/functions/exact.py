"""Exact sums of doubles, the same in whatever order a cluster adds them.

A double counts as its shortest decimal text. One decimal type cannot hold the whole range
of doubles, so amounts are summed in bins: bin k holds amounts as multiples of 10^(10k).
Ordinary amounts (below 1e17, ten decimal places at most) all lie in bin 0, so a key's sum
is one decimal, ``near``. Amounts of other bins, if any, follow as a short list, ``far``.
The bins merge by plain addition and are put together only to compare or to round.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "decimal(27,10)"
SUM = "decimal(38,10)"
UNITS = "decimal(38,0)"


def bin_and_part(x: str) -> tuple[str, str]:
    """SQL for the bin of column ``x`` and its amount there; NULL for NULL, NaN and infinities."""
    near = f"try_cast({x} as {PART})"
    is_near = f"cast({near} as double) = {x} and abs({x}) < 1e17D"
    # The text is "123.45" from 0.001 to 10 million and "1.2345E-7" elsewhere.
    exponent = f"case when {x} like '%E%' then cast(substring_index({x}, 'E', -1) as int) end"
    place = f"coalesce(cast(floor(({exponent} - 7) / 10) as int), -1)"
    moved = f"substring_index({x}, 'E', 1) || 'E' || (coalesce({exponent}, 0) - 10 * {place})"
    finite = f"abs({x}) < double('Infinity')"
    return (f"case when {is_near} then 0 when {finite} then {place} end",
            f"case when {is_near} then {near} when {finite} then try_cast({moved} as {PART}) end")


def exact_sums(rows: DataFrame, keys: list[str], values: list[str], **others: tuple[Column, str]) -> DataFrame:
    """Per key and value ``v``: the sum as ``v_near`` and ``v_far``, and ``v_count`` amounts.

    ``others`` names further sums: an aggregate of the rows, and the aggregate function that
    merges its results. Rows are summed per key and bin first, before any shuffle.
    """
    columns, sums = [], []
    for v in values:
        x = F.col(v)
        # Amounts in whole cents, by far the most, are added as integers.
        cents = F.rint(x * 100)
        is_cents = (cents / 100 == x) & (F.abs(x) < 1e7)
        place, part = (F.expr(text) for text in bin_and_part(v))
        columns += [F.when(is_cents, 0).otherwise(place).alias(f"{v}_bin"), F.when(~is_cents, part).alias(f"{v}_part"),
                    F.when(is_cents, cents.cast("long")).alias(f"{v}_cents")]
        of_parts, of_cents = F.sum(f"{v}_part").cast(SUM), (F.sum(f"{v}_cents") * F.lit(Decimal("0.01"))).cast(SUM)
        sums += [F.coalesce(of_parts + of_cents, of_parts, of_cents).cast(SUM).alias(f"{v}_part"),
                 (F.count(f"{v}_part") + F.count(f"{v}_cents")).alias(f"{v}_count")]
    per_bin = rows.select("*", *columns).groupBy(*keys, *[f"{v}_bin" for v in values]).agg(
        *sums, *[first.alias(name) for name, (first, _) in others.items()])
    out = []
    for v in values:
        is_near = F.col(f"{v}_bin") == 0
        out += [F.sum(F.when(is_near, F.col(f"{v}_part"))).alias(f"{v}_near"),
                F.collect_list(F.when(~is_near, F.struct(F.col(f"{v}_bin").alias("bin"),
                                                         F.col(f"{v}_part").alias("amount")))).alias(f"{v}_far"),
                F.sum(f"{v}_count").alias(f"{v}_count")]
    return per_bin.groupBy(*keys).agg(*out, *[getattr(F, merge)(name).alias(name) for name, (_, merge) in others.items()])


def _bins(near: str, far: str, more: str = "") -> str:
    """All bins, highest first, with their amounts as whole numbers of 10^(10 bin - 10)."""
    return f"""sort_array(transform(
        concat(array(struct(0 as bin, cast(coalesce({near}, 0) as {SUM}) as amount) {more}), {far}),
        p -> struct(p.bin as bin, cast(floor(p.amount) * 10000000000BD
                                       + cast(pmod(p.amount, 1BD) * 10000000000BD as decimal(11,0)) as {UNITS}) as units)), false)"""


def _folded(bins: str) -> str:
    """The sum of all bins in units of the lowest, or beyond 2e37 of them if it is too large.

    From 2e37 on, higher bins outweigh all that lower bins can hold, so the sign is right.
    """
    def lifted(bins_up: int) -> str:
        return (f"when t.bin - p.bin = {bins_up} and abs(t.units) < {2 * 10 ** (37 - 10 * bins_up)}BD "
                f"then cast(t.units * {10 ** (10 * bins_up)}BD as {UNITS})")

    return f"""aggregate({bins}, struct(0 as bin, cast(0 as {UNITS}) as units), (t, p) -> struct(p.bin as bin, cast(
        case when t.units = 0 or t.bin = p.bin then t.units {lifted(1)} {lifted(2)} {lifted(3)}
             else cast(sign(t.units) as int) * {2 * 10 ** 37}BD end + p.units as {UNITS}) as units)).units"""


def exceeds_mean(x: str) -> Column:
    """Whether column ``x`` is strictly above its key's mean, given the columns of its ``exact_sums``."""
    place, part = bin_and_part(x)
    apart = _folded(_bins(f"{x}_near", f"{x}_far", ", struct(o.bin as bin, cast(-o.times as decimal(38,10)) as amount)"))
    # The array of one binds the value, so that it is planned and computed once.
    return F.expr(f"""transform(
        array(struct({place} as bin, cast({part} * cast({x}_count as decimal(10,0)) as {SUM}) as times)),
        o -> case when size({x}_far) = 0 and o.bin = 0 then o.times > {x}_near else {apart} < 0 end)[0]""")


def exact_total(near: str, far: str, count: str = "1") -> Column:
    """The sum, or the mean of ``count`` amounts, as a double."""
    return F.expr(f"""case when size({far}) = 0 then cast({near} as double) / {count} else aggregate({_bins(near, far)}, 0D,
        (t, p) -> t + cast(p.units as double) / {count} * power(10D, 10 * p.bin - 10)) end""")


def exact_mean(near: str, far: str, count: str) -> Column:
    """The mean in whole cents as a double, half cents rounded away from zero.

    Where amounts of several bins meet, the mean is rounded to 20 places before.
    """
    n = f"cast({count} as decimal(10,0))"
    finer = f"""aggregate(filter({far}, p -> p.bin < -1), 0D,
        (t, p) -> t + cast(p.amount as double) * power(10D, 10 * (p.bin + 1)))"""
    units = _folded(_bins(near, f"filter({far}, p -> p.bin >= -1)", f", struct(-1 as bin, cast({finer} as {SUM}) as amount)"))
    cent = f"({n} * {10 ** 18}BD)"
    return F.coalesce(F.expr(f"""case when size({far}) = 0 then cast(round(try_cast({near} as {PART}) / {n}, 2) as double)
        else transform(array({units}), u -> case when abs(u) < {5 * 10 ** 36}BD then sign(u) * double(
            cast((abs(u) - abs(u) % {cent}) / {cent} as decimal(20,0)) + int(abs(u) % {cent} * 2 >= {cent})) / 100 end)[0] end"""),
        F.round(exact_total(near, far, count), 2))
