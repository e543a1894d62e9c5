"""Quality rules for whole documents, with boilerplate found across documents.

Each document is measured on its own (words, symbols, repeated lines and
repeated three-word windows). Across documents, every line is normalised and
hashed, and the different documents that hold it are counted for each host. A
line that stands in too many of a host's documents is boilerplate. A document
that has lost too many of its words with such lines is depleted and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text import SPACES, let, words
from dealflow.sources.storage import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate in a host if more documents than this, and than this share of all, hold it.
LINE_MIN_DOCUMENTS = 10
LINE_MAX_SHARE = 0.1
MIN_LEFT_SHARE = 0.5
WINDOW_WORDS = 3


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in the text."""

    def covered(hashes: Column) -> Column:
        # sorted by hash, equal windows stand side by side
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            def place(row, k):
                same = (F.get(rows, k - 1)["h"] == row["h"]) | (F.get(rows, k + 1)["h"] == row["h"])
                return F.when(same, row["i"])

            return F.sort_array(F.array_compact(F.transform(rows, place)))

        def width(starts: Column) -> Column:
            steps = F.transform(
                starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
            )
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, let(let(order, repeated), width)).otherwise(0)

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        return F.when(
            F.size(w) > WINDOW_WORDS,
            let(F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)])), covered),
        ).otherwise(0)

    return let(tokens, windows).cast("long")


def _normal_line(line: Column) -> Column:
    """A line without case, digits and differences in white space."""
    uneven = line.rlike(r"[\x09-\x0D0-9]|\x20\x20|^\x20|\x20$")
    even = F.trim(F.regexp_replace(F.regexp_replace(line, r"[0-9]+", "0"), SPACES, " "))
    return F.lower(F.when(uneven, even).otherwise(line))


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text_key`` and the counts of each document's own text."""
    text = F.coalesce("text", F.lit(""))
    measured = documents.select("doc_id", "source", text.alias("text"), words(text).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return measured.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_key"),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("w")).alias("n_repeat_words"),
    )


def boilerplate_words(documents: DataFrame, *, min_documents: int = LINE_MIN_DOCUMENTS,
                      max_share: float = LINE_MAX_SHARE) -> DataFrame:
    """``source``, ``text_key`` and ``lost``: words in lines that too many documents of the host hold.
    Exact copies with ids of their own are documents of their own. Texts without such lines have no row."""
    ensure_checkpoint_dir(documents.sparkSession)
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    copies = documents.select(F.col("source").alias("host"), key, "doc_id").groupBy("host", "text_key", "doc_id").agg(
        F.count("*").alias("rows")
    ).groupBy("host", F.col("text_key").alias("key")).agg(F.count("*").alias("docs"), F.sum("rows").alias("rows"))
    lines = documents.select(
        "source", key, F.explode(F.split("text", "\n")).alias("line")
    ).withColumn("line", _normal_line(F.col("line"))).where("line <> ''")
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    lines = lines.select("source", "text_key", F.xxhash64("line").alias("line"), (spaces + 1).alias("n"))
    # one row per different text and line; "n" adds up if the text holds the line again
    held = lines.groupBy("source", "text_key", "line").agg(F.sum("n").alias("n"))
    held = held.join(copies, F.col("source").eqNullSafe(F.col("host")) & (F.col("text_key") == F.col("key"))).select(
        "source", "text_key", "line", F.expr("n div rows").alias("n"), "docs"
    ).checkpoint()
    hosts = held.groupBy("source", "text_key").agg(F.first("docs").alias("docs")).groupBy("source").agg(F.sum("docs").alias("all_docs"))
    common = held.groupBy("source", "line").agg(F.sum("docs").alias("docs")).where(F.col("docs") > min_documents)
    common = common.join(hosts.withColumnRenamed("source", "host"), F.col("source").eqNullSafe(F.col("host"))).where(
        F.col("docs") > max_share * F.col("all_docs")
    ).select("host", F.col("line").alias("common"))
    match = F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common"))
    return held.join(common, match, "left_semi").groupBy("source", "text_key").agg(F.sum("n").alias("lost"))


def judge_documents(documents: DataFrame, *, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    min_left_share: float = MIN_LEFT_SHARE, **line_limits) -> DataFrame:
    """One row per document with its counts, ``boilerplate_words``, ``base_failed`` and ``kept``.

    A document fails the base rules if it is short or mostly repeats itself. It is kept if it
    passes them and at least ``min_left_share`` of its words are left without boilerplate.
    ``source`` names the host; NULL is a host of its own. NULL and empty texts have no words and
    fail. Repeated rows are judged alike. Other columns are not read."""
    lost = boilerplate_words(documents, **line_limits).select(F.col("source").alias("host"), F.col("text_key").alias("key"), "lost")
    own = text_measures(documents)
    joined = own.join(lost, own["source"].eqNullSafe(lost["host"]) & (own["text_key"] == lost["key"]), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    gone = F.coalesce("lost", F.lit(0))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - gone >= min_left_share * F.col("n_words"))).alias("kept"),
        gone.alias("boilerplate_words"),
    )
