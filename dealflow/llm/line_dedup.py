"""Removes later copies of repeated runs of lines.

A text is a sequence of line ids. A line that occurs once in the corpus ends every
repeated run, so only the others are compared. Prefix doubling names the runs of
1, 2, 4, ... lines that start at each of them: the name of a run is made from the
names of its two halves, so equal runs have equal names wherever they stand. From
these names follows the name of the shortest run from each line that holds
``min_words`` words. Positions with the same name are an interval of the suffix
array whose common prefix is at least that long; its first position stays and the
others are later copies. The same is done backwards from each line. A maximal
repeated run is exactly covered by the short runs inside it, forwards and backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text import SPACES, let
from dealflow.sources.storage import ensure_checkpoint_dir

MIN_WORDS = 50
#: Before every line with words, so that lines without words stay with the line before them.
LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def _line_rows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``at``, ``name`` and ``n`` (words) of every line with words."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", LINE_BREAK)).alias("at", "line")
    )
    uneven = F.col("line").rlike(r"[\x09-\x0D]|\x20\x20|^\x20|\x20$")
    even = F.when(uneven, F.trim(F.regexp_replace("line", SPACES, " "))).otherwise(F.col("line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.withColumn("line", even).where("line <> ''").select(
        "doc_id", "text_key", "at", F.xxhash64("line").alias("name"), (spaces + 1).cast("long").alias("n")
    )


def _short_runs(lines: Column, min_words: int, backwards: bool) -> Column:
    """For each line the shortest run from it with ``min_words`` words: its ``first`` and ``last`` line
    and ``name``. ``lines`` are in order and may have gaps, which no run crosses."""
    levels = max(min_words - 1, 1).bit_length()
    order = F.reverse(lines) if backwards else lines
    sign = -1 if backwards else 1

    def ahead(table: Column, start: Column, index: Column, step) -> Column:
        """The entry ``step`` lines on from ``start``, or NULL behind a gap."""
        return let(F.get(table, index + step), lambda y: F.when(y["at"] == start["at"] + sign * step, y))

    def grow(tables: list[Column]) -> Column:
        if len(tables) == levels:
            return F.transform(tables[0], lambda x, i: F.when(x["n"] >= min_words, alone(x)).otherwise(descend(tables, x, i)))
        step = 1 << (len(tables) - 1)

        def double(x, i):
            return let(ahead(tables[-1], x, i, step), lambda y: F.when(y.isNotNull(), F.struct(
                x["at"].alias("at"), F.xxhash64(x["name"], y["name"]).alias("name"), (x["n"] + y["n"]).alias("n"))))

        return let(F.transform(tables[-1], lambda x, i: F.when(x.isNotNull(), double(x, i))), lambda t: grow([*tables, t]))

    def run(first, last, name, more) -> Column:
        return F.struct(F.least(first, last).alias("first"), F.greatest(first, last).alias("last"), name.alias("name"), more.alias("more"))

    def alone(x: Column) -> Column:
        return run(x["at"], x["at"], x["name"], F.lit(False))

    def descend(tables: list[Column], x: Column, i: Column) -> Column:
        # the longest run that is still too short, from large steps to small; then one line more
        def step(level: int, s: Column) -> Column:
            if level < 0:
                return let(ahead(tables[0], x, i, s["k"]), lambda last: F.when(
                    last.isNotNull() & (s["n"] + last["n"] >= min_words),
                    run(x["at"], last["at"], F.xxhash64(s["name"], last["name"]), F.lit(True))))
            taken = let(ahead(tables[level], x, i, s["k"]), lambda y: F.when(
                y.isNotNull() & (s["n"] + y["n"] < min_words),
                F.struct((s["k"] + (1 << level)).alias("k"), (s["n"] + y["n"]).alias("n"), F.xxhash64(s["name"], y["name"]).alias("name")),
            ).otherwise(s))
            return let(taken, lambda t: step(level - 1, t))

        start = F.struct(F.lit(0).alias("k"), F.lit(0).cast("long").alias("n"), F.lit(int(backwards)).cast("long").alias("name"))
        return let(start, lambda s: step(levels - 1, s))

    return F.array_compact(let(order, lambda t: grow([t])))


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies: ``doc_id``, ``text_key``, ``first`` and ``last`` line, and ``original_id``, the
    document with the first copy. Documents are ordered by ``doc_id``, NULL first."""
    ensure_checkpoint_dir(documents.sparkSession)
    rows = _line_rows(documents).checkpoint()
    shared = rows.groupBy("name").agg(F.count("*").alias("places")).where("places > 1").select(F.col("name").alias("shared"))
    # a set, as rows that repeat a document hold the same places
    texts = rows.join(shared, F.col("name") == F.col("shared")).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "name", "n"))).alias("lines"), F.sum("n").alias("words")
    ).where(F.col("words") >= min_words)
    # a run of one line is the same both ways
    back = F.filter(_short_runs(F.col("lines"), min_words, True), lambda x: x["more"])
    runs = texts.select(
        "doc_id", "text_key", F.explode(F.concat(_short_runs(F.col("lines"), min_words, False), back)).alias("run")
    ).select("run.name", F.struct("doc_id", "text_key", "run.first", "run.last").alias("place")).checkpoint()
    firsts = runs.groupBy("name").agg(F.min("place").alias("original"), F.max("place").alias("final"))
    firsts = firsts.where("original <> final").select(F.col("name").alias("shared"), "original")
    later = runs.join(firsts, F.col("name") == F.col("shared")).where("place <> original")
    return later.select("place.*", F.col("original.doc_id").alias("original_id"))


def without_repeated_lines(
    documents: DataFrame, *, min_words: int = MIN_WORDS, removed: str = "removed_lines", originals: str = "original_ids"
) -> DataFrame:
    """All documents with later copies of repeated line runs deleted from ``text``.

    A run is deleted if it holds at least ``min_words`` words and also starts at an earlier place:
    in a document with a smaller ``doc_id``, or earlier in its own. Lines are compared without
    differences in white space; a line without words goes with the line before it. Adds the
    number of removed lines (those with words) and the documents that hold the first copies, in
    columns named by ``removed`` and ``originals``; these replace columns of the same name. A document that only had copies is left with an empty text. NULL texts stay NULL. Rows
    that repeat a document lose the same lines. Other columns are unchanged."""
    ranges = repeated_runs(documents, min_words).groupBy("doc_id", "text_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("__gone"),
        F.collect_set("original_id").alias("__originals"),
    ).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "__gone", "__originals")
    kept_columns = [c for c in documents.columns if c not in (removed, originals)]
    match = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    left = let(F.split("text", LINE_BREAK), lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("__gone")), lambda i: F.get(x, i)))
    text = F.when(F.col("__gone").isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text"))
    return documents.select(*kept_columns).join(ranges, match, "left").select(
        *[text.alias("text") if c == "text" else F.col(c) for c in kept_columns],
        F.coalesce(F.size("__gone"), F.lit(0)).alias(removed),
        F.coalesce("__originals", F.array().cast(ranges.schema["__originals"].dataType)).alias(originals),
    )
