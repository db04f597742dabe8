"""Removal of repeated runs of lines.

Single lines repeat by chance; three in a row hardly do. Every window of three consecutive
lines is hashed and its first place in the corpus is found. All later places are removed,
and overlapping windows merge, so that a repeated block of any length goes as a whole. Each
removed line keeps at least one earlier copy: the first place of a window is always before
the window it removes.

Everything is a built-in expression. First places are a minimum combined before the
shuffle, so a block that stands in a large part of all documents makes no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps, read_table

#: A line break before a line that isn't blank; blank lines stay with the line above.
LINE_BREAK = r"\n(?=[^\S\n]*\S)"


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          counts: bool = False, shuffled: bool = False) -> DataFrame:
    """Remove every line that lies in a window of three lines which occurred before.

    Occurrences are ordered by document id, then by place in the text. Lines are compared
    without white space at their ends; blank lines belong to the line above them.

    Returns the input's rows and columns with the remaining lines in ``text_column``. With
    ``counts``, the columns ``n_lines`` and ``n_removed`` follow; they replace columns of
    these names.

    Spark sends the removed lines to the texts while they are few, and shuffles the texts
    otherwise. With ``shuffled`` it always does the latter, so that cost follows the corpus
    and doesn't jump as it grows.

    Null texts stay null, and texts of one or two lines never change. A text may become
    empty; its row stays. Rows without an id are returned as they are. Rows that share an
    id and text are the same occurrence, so none removes another.
    """
    steps = Steps(docs.sparkSession, "lines")
    lines = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.split(F.col(text_column), LINE_BREAK).alias("lines"))
    hashed = lines.filter(F.size("lines") > 2).select("id", F.expr(
        r"transform(lines, line -> xxhash64(trim(BOTH ' \t\r\n' FROM line)))").alias("lines"))
    windows = steps.store("windows", hashed.select("id", F.inline(F.expr(
        """transform(sequence(0, size(lines) - 3), i -> struct(i AS start,
           xxhash64(lines[i], lines[i + 1], lines[i + 2]) AS a,
           xxhash64(1, lines[i], lines[i + 1], lines[i + 2]) AS b))"""))))
    firsts = steps.store("firsts", windows.groupBy("a", "b").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"))
        .filter("first < last").select("a", "b", "first"))
    repeats = steps.store("repeats", windows.join(firsts, ["a", "b"]).filter(F.struct("id", "start") > F.col("first"))
                          .groupBy("id").agg(F.collect_set("start").alias("starts")))
    steps.drop("windows", "firsts")

    gone = repeats.select(F.col("id").alias("_repeats_id"), F.expr(
        "array_distinct(flatten(transform(starts, i -> array(i, i + 1, i + 2))))").alias("_repeats_gone"))
    joined = docs.join(gone.hint("merge") if shuffled else gone, docs[id_column] == gone["_repeats_id"], "left")
    split = F.split(docs[text_column], LINE_BREAK)
    places = F.sequence(F.lit(0), F.size(split) - 1)
    kept = F.array_join(F.transform(F.array_except(places, gone["_repeats_gone"]), lambda i: F.get(split, i)), "\n")
    text = F.when(gone["_repeats_gone"].isNull(), docs[text_column]).otherwise(kept).alias(text_column)
    columns = [text if name == text_column else docs[name] for name in docs.columns
               if not counts or name not in ("n_lines", "n_removed")]
    if counts:
        columns += [F.greatest(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(gone["_repeats_gone"]), F.lit(0)).cast("long").alias("n_removed")]
    return joined.select(*columns)


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without their repeated lines, with the number of lines before and removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, counts=True, shuffled=True)
