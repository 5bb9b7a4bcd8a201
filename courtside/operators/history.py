"""Every version of each player's record, so that any earlier state of the record table can be read back.

A player's changes are compared with the one just before, in sequence order. To
keep a player with a very long history out of a single task, the order is cut
into blocks of ``BLOCK`` sequence numbers; what a block needs to know of the ones
before and after it is a few values per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas

FIELDS = schemas.RECORD_FIELDS[1:]
BLOCK = 1 << 18


def record_events(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored records and changes as ``(player_id, block, seq, changed_at, record)``, in one order; a delete has no record.

    Stored records come first, with a NULL seq. Copies of a change count once.
    """
    kept = lambda name: F.struct(*[F.col(f"{name}{f}").alias(f) for f in FIELDS])
    first = stored.select("player_id", F.lit(None).cast("bigint").alias("seq"), F.col("saved_at").alias("changed_at"),
                          kept("").alias("record"))
    later = changes.dropDuplicates(["seq"]).select(
        "player_id", "seq", "changed_at", F.when(F.col("op") == "upsert", kept("record.")).alias("record"))
    block = F.coalesce(F.floor(F.col("seq") / BLOCK), F.lit(-1)).cast("bigint")
    return first.unionByName(later).withColumn("block", block)


def _turns(events: DataFrame) -> DataFrame:
    """The events that open a version or close one: those whose record is not equal to the one just before."""
    blocks = Window.partitionBy("player_id").orderBy("block")
    last = F.max_by(F.struct("record"), F.coalesce("seq", F.lit(-1))).alias("last")
    before = events.groupBy("player_id", "block").agg(last).select(
        "player_id", "block", F.lag("last").over(blocks)["record"].alias("record"), F.lit(True).alias("carried"))
    rows = events.withColumn("carried", F.lit(False)).unionByName(before, allowMissingColumns=True)
    inside = Window.partitionBy("player_id", "block").orderBy(F.desc("carried"), "seq")
    changed = ~F.col("carried") & ~F.col("record").eqNullSafe(F.col("before"))
    return rows.withColumn("before", F.lag("record").over(inside)).where(changed).drop("before", "carried")


def player_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a player's record, numbered from 1, with the changes that opened and ended it.

    An upsert opens a version if it differs from the current record or if there
    is none; an equal one changes nothing. ``to_seq`` is NULL for current records.
    """
    turns = _turns(record_events(stored, changes))
    opens = F.col("record").isNotNull()
    blocks = Window.partitionBy("player_id").orderBy("block")
    around = turns.groupBy("player_id", "block").agg(F.min("seq").alias("first"), F.count_if(opens).alias("opened")).select(
        "player_id", "block", F.lead("first").over(blocks).alias("next"),
        (F.sum("opened").over(blocks) - F.col("opened")).alias("earlier"))
    inside = Window.partitionBy("player_id", "block").orderBy("seq")
    numbered = turns.withColumns({"following": F.lead("seq").over(inside), "number": F.count_if(opens).over(inside)})
    return numbered.where(opens).join(around, ["player_id", "block"]).select(
        "player_id", (F.col("earlier") + F.col("number")).cast("int").alias("version"), F.col("seq").alias("from_seq"),
        F.coalesce("following", "next").alias("to_seq"), "changed_at", "record.*")


# An independent statement in DuckDB SQL over the input tables, used by the tests.
_ROW = "struct_pack(" + ", ".join(f"{f} := {{0}}{f}" for f in FIELDS) + ")"

PLAYER_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT seq, player_id, op, changed_at, record FROM player_changes),
e AS (SELECT player_id, CAST(NULL AS BIGINT) AS seq, saved_at AS changed_at, {_ROW.format("")} AS r FROM stored_players
      UNION ALL
      SELECT player_id, seq, changed_at, CASE WHEN op = 'upsert' THEN {_ROW.format("record.")} END FROM d),
l AS (SELECT *, lag(r) OVER (PARTITION BY player_id ORDER BY seq NULLS FIRST) AS p FROM e),
t AS (SELECT *, lead(seq) OVER (PARTITION BY player_id ORDER BY seq NULLS FIRST) AS to_seq FROM l WHERE r IS DISTINCT FROM p)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY seq NULLS FIRST) AS INTEGER) AS version,
  seq AS from_seq, to_seq, changed_at, {", ".join(f"r.{f} AS {f}" for f in FIELDS)}
FROM t WHERE r IS NOT NULL
"""
