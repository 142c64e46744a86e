"""Completion of questionnaire answers from the others that a report gives.

Answers of one report go together, as they describe the same plants.  How often each pair of
answers occurs together is counted once; a gap then gets the answer that the given ones make most
likely, each of them counted as a witness of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.session import materialize

# Added to every pair's count, so that one unseen pair rules nothing out.
SMOOTHING = 0.1
# Logarithms are added as whole millionths: their sum doesn't depend on the order of rows.
UNIT = 1_000_000


def complete_answers(rows: DataFrame, columns: list[str], key: str = "report_id") -> DataFrame:
    """Fill the gaps in ``columns`` of every row that has at least one answer.

    ``rows`` holds each ``key`` once.  Given answers stay; NaN stays too but is no evidence and
    is never filled in.  A row without answers keeps its nulls, as does a column nobody answered.
    Of equally likely answers the more frequent one is taken, then the smaller.
    """
    rows = materialize(rows.select(key, *columns), "answers")
    long = rows.unpivot([key], columns, "question", "answer")
    given = materialize(long.where("answer IS NOT NULL AND NOT isnan(answer)"), "given_answers")
    gaps = long.where("answer IS NULL").select(key, F.col("question").alias("gap"))

    # One row per pair of answers to two questions: as few as the questionnaire has.
    answered = F.array(*[F.struct(F.lit(c).alias("question"), F.col(c).alias("answer")) for c in columns])
    known = F.filter(answered, lambda a: a.answer.isNotNull() & ~F.isnan(a.answer))
    both = rows.select(F.explode(known).alias("a"), known.alias("others")).select("a", F.explode("others").alias("b")).where("a.question <> b.question")
    pairs = both.groupBy(F.col("a.question").alias("gap"), F.col("a.answer").alias("value"), F.col("b.question").alias("question"), F.col("b.answer").alias("answer"))
    pairs = materialize(pairs.agg(F.count("*").alias("n")), "answer_pairs")
    totals = materialize(pairs.groupBy("gap", "value", "question").agg(F.sum("n").alias("total")), "answer_totals")
    values = given.groupBy("question", "answer").agg(F.count("*").alias("frequency"))
    values = materialize(values, "answer_values")
    choices = values.groupBy("question").agg(F.count("*").alias("choices"))

    def millionths(share: F.Column) -> F.Column:
        return F.round(F.log(share) * UNIT).cast("long")

    candidates = gaps.join(given, key).join(values.select(F.col("question").alias("gap"), F.col("answer").alias("value"), "frequency"), "gap")
    rated = (
        candidates.join(pairs, ["gap", "value", "question", "answer"], "left")
        .join(totals, ["gap", "value", "question"], "left")
        .join(choices, "question")
        .withColumn("share", (F.coalesce("n", F.lit(0)) + SMOOTHING) / (F.coalesce("total", F.lit(0)) + SMOOTHING * F.col("choices")))
    )
    scored = rated.groupBy(key, "gap", "value", "frequency").agg(F.sum(millionths(F.col("share"))).alias("witnesses"))
    order = F.struct((F.col("witnesses") + millionths(F.col("frequency"))).alias("score"), "frequency", (-F.col("value")).alias("least"))
    filled = scored.groupBy(key, "gap").agg(F.max_by("value", order).alias("value"))
    filled = filled.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("gap", "value"))).alias("filled"))
    joined = rows.join(filled, key, "left")
    return joined.select(key, *[F.coalesce(F.col(c), F.try_element_at("filled", F.lit(c))).alias(c) for c in columns])
