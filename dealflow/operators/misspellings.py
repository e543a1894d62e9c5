"""Finds which unknown names are misspellings of known ones.

If two edits (a character inserted, deleted or replaced) turn one name into another, the
same text can be left of both by deleting at most two characters from each. Every name
is listed under all texts that are left of it, and only names that share one are
compared. So no match is missed, and names are never compared with all others.

A name of n characters leaves about n * n / 2 such texts, too many for a long one. Long
names are cut into three parts instead: two edits leave one part as it was, moved by
at most two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.parsing import key_of
from dealflow.operators.quality import DIMENSION_KEYS, orphan_keys

MOST_EDITS = 2
#: Known names longer than this are found by their parts. It lies far above usual lengths, as many long
#: names may share a part.
LONG = 256


def _numbers(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _marks_by_deletion(names: DataFrame) -> DataFrame:
    """``dimension``, ``name`` and ``mark``, a hash of each text left after deleting up to two characters.

    Of two deletions the later place is deleted second, so each pair is made once."""
    one = names.select("*", F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("left"))),
        F.transform(_numbers(F.lit(1), F.length("name")), lambda k: F.struct(k.alias("place"), _without(F.col("name"), k).alias("left"))),
    )).alias("one"))
    left, place = F.col("one.left"), F.col("one.place")
    further = F.when(place > 0, F.transform(_numbers(place, F.length(left)), lambda k: F.xxhash64(_without(left, k))))
    both = F.concat(F.array(F.xxhash64(left)), F.coalesce(further, F.array().cast("array<bigint>")))
    return one.select("dimension", "name", F.explode(both).alias("mark"))


def _part_start(length: Column, part: Column) -> Column:
    return F.floor(length * part / 3).cast("int")


def _marks_by_part(names: DataFrame, spread: int) -> DataFrame:
    """``dimension``, ``name`` and ``mark``, a hash of each third of the name, its number and the name's length.

    With ``spread`` the thirds of all names up to so many characters longer or shorter are looked for,
    up to as many places away."""
    around = F.sequence(F.lit(-spread), F.lit(spread))
    parts = (
        names.select("*", F.explode(F.transform(around, lambda k: F.length("name") + k)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("part"))
        .select("*", F.explode(around).alias("shift"))
    )
    start = _part_start(F.col("length"), F.col("part"))
    size = _part_start(F.col("length"), F.col("part") + 1) - start
    at = start + F.col("shift")
    return parts.where(at >= 0).select(
        "dimension", "name", F.xxhash64("length", "part", F.substring(F.col("name"), at + 1, size)).alias("mark")
    )


def near_names(unknown: DataFrame, known: DataFrame, long: int = LONG) -> DataFrame:
    """All pairs of an ``unknown`` and a ``known`` name of one dimension that one or two edits turn into each
    other: ``dimension``, ``name``, ``match`` and ``edits``, each pair once.

    Both tables have ``dimension`` and ``name``; NULL names and repeated rows change nothing."""
    # A small table of names gives very many marks, so it is dealt over as many tasks as they need.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    unknown, known = (
        t.select("dimension", "name").where("name IS NOT NULL").distinct().repartition(tasks, "name")
        for t in (unknown, known)
    )
    size = F.length("name")
    ways = (
        (_marks_by_deletion(unknown.where(size <= long + MOST_EDITS)), _marks_by_deletion(known.where(size <= long))),
        (_marks_by_part(unknown.where(size > long - MOST_EDITS), MOST_EDITS), _marks_by_part(known.where(size > long), 0)),
    )
    edits = F.levenshtein("name", "match", MOST_EDITS)
    first, second = (
        # Spark judges tables by their files and doesn't see that a name has hundreds of marks, so it would broadcast them.
        a.join(b.withColumnRenamed("name", "match").hint("merge"), ["dimension", "mark"]).select("dimension", "name", "match", edits.alias("edits"))
        for a, b in ways
    )
    return first.unionByName(second).where("edits > 0").distinct()


def match_misspelled_keys(stg_opportunities: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every key of ``orphan_keys`` with the known key that it misspells.

    ``edits`` is the least distance to a known key if that is one or two, ``candidates`` how many known keys
    are as near, and ``match_key`` that key if there is just one. Keys are lower-cased."""
    orphans = orphan_keys(stg_opportunities, dims)
    known = [dims[c].select(F.lit(c).alias("dimension"), key_of(k).alias("name")) for c, k in DIMENSION_KEYS]
    near = near_names(orphans.withColumnRenamed("key", "name"), known[0].unionByName(known[1]).unionByName(known[2]))
    nearest = (
        near.groupBy("dimension", F.col("name").alias("key"), "edits")
        .agg(F.count("*").alias("candidates"), F.min("match").alias("match"))
        .groupBy("dimension", "key")
        .agg(F.min(F.struct("edits", "candidates", "match")).alias("n"))
    )
    return orphans.join(nearest, ["dimension", "key"], "left").select(
        "dimension", "key", "row_count", F.when(F.col("n.candidates") == 1, F.col("n.match")).alias("match_key"),
        F.col("n.edits").cast("bigint").alias("edits"), F.coalesce("n.candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )
