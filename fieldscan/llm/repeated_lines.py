"""Removal of lines that many documents share, such as menus, footers and notices.

Hashes of all lines are sorted over the cluster, each line's documents from the last to the
first.  In that order a line's first occurrence is the one to keep, and a few neighbours show
whether enough documents have the line, so no task ever sees all occurrences of a common one.
What goes back to a document is a bitmap of its lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fieldscan.llm.letters import lower_ascii
from fieldscan.llm.ordering import numbered
from fieldscan.llm.tables import read_documents

# Sorted occurrences are judged in runs of this many.
RUN_ROWS = 1024
MIN_CHARS = 40
MIN_DOCUMENTS = 5

# Numbers of the lines that a bitmap drops.
DROPPED = (
    "flatten(transform(keep, w -> filter(transform(sequence(0, 63), b -> w.word * 64 + b), "
    "p -> (shiftright(w.bits, p % 64) & 1) = 0)))"
)
# The text is split once and bound to a name, as a lambda would split it again for each line.
KEPT = (
    "transform(array(split(text, '\\n', -1)), lines -> array_join(transform("
    f"array_except(sequence(0, size(lines) - 1), {DROPPED}), p -> lines[p]), '\\n'))[0]"
)


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z lowered."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines that each document keeps; documents that keep all lines have no row.

    A line whose key has ``min_chars`` characters or more and is in ``min_documents`` documents
    or more stays only in the document with the largest doc_id.  Returns ``doc_id``,
    ``text_key`` (hash of the text), ``n_dropped`` and ``keep``: for each 64 lines that lose
    any, their number ``word`` and ``bits``, where a set bit keeps the line.

    Equal rows are one document.  Rows that share a doc_id but not the text are documents of
    their own; one of them keeps the line.  A missing doc_id is less than any other.  Null and
    empty texts lose nothing.  Keys are compared by 128 bits of hashes.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keyed = lines.select("doc_id", "text_key", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    marks = keyed.groupBy("doc_id", "text_key", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")).agg(
        F.collect_set("position").alias("positions")
    )
    order = [F.asc("high"), F.asc("low"), F.desc("doc_id"), F.asc("text_key")]
    # Each run also gets the last rows of the run before and the first of the next.
    reach = min_documents - 1
    run_rows = max(RUN_ROWS, reach)
    own = F.floor(F.col("place") / run_rows)
    runs = F.array_distinct(F.array(F.floor((F.col("place") - reach) / run_rows), own, F.floor((F.col("place") + reach) / run_rows)))
    placed = numbered(marks, order, "line-marks").withColumn("own", own).withColumn("run", F.explode(runs))
    same = Window.partitionBy("run", "high", "low").orderBy("place")
    judged = placed.select(
        "*", F.row_number().over(same).alias("nth"), F.count("*").over(same.rowsBetween(-reach, reach)).alias("around")
    ).where(f"run = own and nth > 1 and around >= {min_documents}")
    words = (
        judged.select("doc_id", "text_key", F.explode("positions").alias("position"))
        .groupBy("doc_id", "text_key", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
    )
    return words.groupBy("doc_id", "text_key").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep"),
    )


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps of :func:`repeated_lines`: ``docs`` with shorter texts, and ``n_dropped``."""
    bits = bitmaps.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("n_dropped").alias("_dropped"), "keep")
    joined = docs.join(bits, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), "left")
    return joined.withColumns(
        {"text": F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.expr(KEPT)), "n_dropped": F.coalesce("_dropped", F.lit(0))}
    ).drop("_doc_id", "_text_key", "_dropped", "keep")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents and a digest of what is left after common lines went."""
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
    kept = keep_lines(counted, repeated_lines(docs))
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
