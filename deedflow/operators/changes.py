"""Changes between two snapshots of the raw table, compared as bags of source rows.

The snapshots are unioned, each row tagged with the side it comes from, and
counted by a digest of the row, so that unchanged rows are shuffled as a few
numbers and an exact repeated row, however frequent, is combined before the
shuffle.  Only rows whose counts differ, and a few others, are shuffled with
their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.schemas import SOURCE_COLUMNS

REPLICATE_CHUNK = 10_000


def replicate(df: DataFrame, times: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row repeated ``times`` times (the column is dropped); rows with 0 or less vanish.

    A count up to ``chunk`` is expanded in place.  A larger count (a row
    repeated a huge number of times) is first split into chunk ids, which are
    spread over tasks, and each task expands its chunks; no task builds an
    array longer than ``chunk`` or carries all copies of one row.
    """
    t = F.col(times).cast("long")
    small = df.where((t > 0) & (t <= chunk)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), t))).drop("_copy")
    chunks = df.where(t > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((t - 1) / chunk).cast("long"))))
    big = (chunks.repartition(*chunks.columns)
           .withColumn("_copy", F.explode(F.sequence(
               F.lit(1).cast("long"), F.least(F.lit(chunk).cast("long"), t - F.col("_chunk") * chunk))))
           .drop("_chunk", "_copy"))
    return small.unionByName(big).drop(times)


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row.  Hashing skips NULLs, so it also covers which columns are NULL."""
    return F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns))


#: Two independent hashes, 128 bits, stand for a row.
DIGEST = ["_digest", "_digest2"]


def _tagged(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    o = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    n = new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    return o.unionByName(n).withColumns({name: row_hash(columns, seed) for seed, name in enumerate(DIGEST)})


#: Bits of the filter below, and how many of them one of its rows holds.
FILTER_BITS, ROW_BITS = 1 << 27, 1 << 15


def with_bit_set(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose 64-bit hash ``key`` is among those of ``wanted``, and a few others.

    At most 16 MB are broadcast, however many are wanted, and the rows aren't
    shuffled.  12 million wanted ones let one in twelve of the others pass.
    """
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS))
    part, at = F.floor(bit / ROW_BITS), bit % ROW_BITS
    bits = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", part).join(F.broadcast(bits), "_part")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def change_feed(old: DataFrame, new: DataFrame, columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Inserted and deleted rows; a row's surplus on either side is emitted that many times.

    Old minus deletes plus inserts equals new, as bags.  NULL equals NULL.
    """
    rows = _tagged(old, new, columns)
    surplus = F.sum(F.col("_new") - F.col("_old"))
    differing = rows.groupBy(*DIGEST).agg(surplus.alias("_more")).where("_more <> 0").select(DIGEST[0])
    # Unchanged rows that pass the filter do so with all their copies, which cancel out here.
    found = with_bit_set(rows, differing, DIGEST[0]).groupBy(*columns).agg(surplus.alias("_more")).where("_more <> 0")
    typed = found.select(
        F.when(F.col("_more") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change_type"),
        *columns,
        F.abs("_more").alias("_times"),
    )
    # Surplus copies are re-emitted by a generator; no row is paired with another.
    return replicate(typed, "_times")


def changed_keys(old: DataFrame, new: DataFrame, key: str = "serial_number",
                 columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Per key whose bag of rows differs: 'added', 'removed' or 'changed', with row counts.

    NULL keys are ignored.  Rows are told apart by their digests.  The second
    aggregation runs on distinct rows and is partially aggregated per task, so
    a key with very many rows is combined before its shuffle.
    """
    rows = _tagged(old.where(F.col(key).isNotNull()), new.where(F.col(key).isNotNull()), columns)
    counted = rows.groupBy(key, *DIGEST).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))
    per_key = counted.groupBy(key).agg(
        F.sum("old_rows").cast("long").alias("old_rows"),
        F.sum("new_rows").cast("long").alias("new_rows"),
        F.max(F.col("old_rows") != F.col("new_rows")).alias("_differs"),
    ).where(F.col("_differs"))
    kind = (F.when(F.col("old_rows") == 0, F.lit("added"))
            .when(F.col("new_rows") == 0, F.lit("removed")).otherwise(F.lit("changed")))
    return per_key.select(key, kind.alias("change_type"), "old_rows", "new_rows")


def remove_rows(current: DataFrame, removals: DataFrame, match: list[str], key: str) -> DataFrame:
    """``current`` minus ``removals`` as bags, matching rows on the ``match`` columns.

    For every row of ``removals`` one matching row of ``current`` is removed;
    other columns of ``current`` (such as a timestamp) are kept on the rows that
    stay.  ``key``, one of the ``match`` columns, splits the table first: rows
    whose key has no removals pass through an anti-join on that column alone
    (broadcast by adaptive execution when the removals are small, so the bulk
    of the table is not shuffled).  Only the other rows are compared on all
    columns: they are counted per distinct value, which also combines a row
    repeated very often before its shuffle, and are then re-expanded.
    """
    rest = [c for c in current.columns if c not in match]
    keys = removals.select(F.col(key).alias("_key")).distinct()
    same_key = current[key].eqNullSafe(keys["_key"])
    untouched = current.join(keys, same_key, "left_anti")
    affected = current.join(keys, same_key, "left_semi")

    have = affected.groupBy(*match, *rest).agg(F.count(F.lit(1)).alias("_n"),
                                               F.lit(0).cast("long").alias("_d"))
    drop = removals.groupBy(*match).agg(F.lit(0).cast("long").alias("_n"),
                                        F.count(F.lit(1)).alias("_d"))
    for c in rest:
        drop = drop.withColumn(c, F.lit(None).cast(current.schema[c].dataType))
    both = have.unionByName(drop)
    w = Window.partitionBy(*match)
    before = F.coalesce(F.sum("_n").over(w.orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    removed = F.greatest(F.lit(0), F.least(F.col("_n"), F.sum("_d").over(w) - before))
    keep = F.col("_n") - removed
    staying = both.select(*match, *rest, "_n", keep.alias("_keep")).where(F.col("_n") > 0)
    kept = replicate(staying.drop("_n"), "_keep").select(*current.columns)
    return untouched.unionByName(kept)
