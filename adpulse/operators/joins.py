"""Join helpers that broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A side table is shipped to every task only when it has at most this many
# rows and this many bytes of data.  Dictionaries, stop-word lists and cell
# tables are sized by apps, words and map cells, not by the log.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _value_bytes(name: str, dtype) -> Column:
    c = F.col("`{}`".format(name))
    if isinstance(dtype, StringType):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
        return (F.coalesce(F.octet_length(F.array_join(c, "")), F.lit(0))
                + F.coalesce(F.size(c), F.lit(0)) * F.lit(8) + F.lit(16))
    return F.lit(8)


def is_small(side: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
             byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``side`` has at most ``row_limit`` rows and ``byte_limit`` bytes.

    One small job reads at most ``row_limit + 1`` rows of the side and sums
    their byte sizes, so the check stops early on a large table.
    """
    sizes = [_value_bytes(f.name, f.dataType) for f in side.schema.fields]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    row = (side.limit(row_limit + 1)
           .agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("b"))
           .collect()[0])
    n, b = row["n"], row["b"] or 0
    return n <= row_limit and b <= byte_limit


# A key is hot when it holds more than this share of the rows, so there are at
# most 256 hot keys however large the table is.
HOT_SHARE = 1 / 256
HOT_PARTS = 64


def join_unique(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str],
                how: str = "left", total: int | None = None, parts: int = HOT_PARTS) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per key, without a hot task.

    Rows of a hot key are dealt over ``parts`` sub-keys by a hash of
    ``spread_by`` and only that key's single table row is repeated for each of
    them; every other key joins as usual.  NULL keys never match.  The list of
    hot keys is broadcast: it has at most ``1 / HOT_SHARE`` entries.
    """
    if total is None:
        total = rows.count()
    hot = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(total * HOT_SHARE))
           .select(*keys, F.lit(True).alias("_hot")))
    same = [F.col("r.`{}`".format(k)).eqNullSafe(F.col("h.`{}`".format(k))) for k in keys]
    cond = same[0]
    for s in same[1:]:
        cond = cond & s
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*["r.`{}`".format(c) for c in spread_by]),
                                        F.lit(parts))).otherwise(F.lit(0).cast("long"))
    dealt = (rows.alias("r").join(F.broadcast(hot).alias("h"), cond, "left")
             .select("r.*", part.alias("_part")))
    every = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    repeated = (table.alias("r").join(F.broadcast(hot).alias("h"), cond, "left")
                .select("r.*", F.explode(F.coalesce(every, F.array(F.lit(0).cast("long"))))
                        .alias("_part")))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")


def join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with one row per ``key``.

    The table is broadcast only when :func:`is_small` proves it small;
    otherwise both sides shuffle and hot keys are dealt over many tasks.
    """
    if is_small(table):
        return rows.join(F.broadcast(table), key, "left")
    return join_unique(rows, table, [key], rows.columns)
