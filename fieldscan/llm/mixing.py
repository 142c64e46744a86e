"""Mixing of sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent below one, which lifts small
sources.  The exponent is narrowed down until the mix is even enough or a source would
repeat too often.  Sources then run through permutations of their blocks until their budget
is spent: every document once, documents of lifted sources more often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.llm.tables import read_documents
from fieldscan.session import materialize

# A source's documents are dealt to so many blocks; budgets are met to a block.
BLOCKS = 1024
# Exponents tested in each pass over the source table, and passes.
PROBES, PASSES = 16, 4


def token_count(text: str = "text") -> Column:
    """Tokens of a text, counted as its pieces between spaces."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + F.sign(F.length(text)), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, entropy: float, repeats: float) -> float:
    """Largest exponent whose mix reaches the entropy, but none at which a source repeats too often.

    ``entropy`` is a share of the greatest possible; ``repeats`` bounds how often the most
    lifted source is read for each reading of the least lifted one.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        probes = [low + (high - low) * i / PROBES for i in range(PROBES + 1)]
        power = F.pow("share", "exponent")
        rows = (
            shares.withColumn("exponent", F.explode(F.lit(probes)))
            .groupBy("exponent")
            .agg(
                F.sum(power).alias("total"),
                F.sum(power * F.log(power)).alias("spread"),
                F.count("*").alias("n"),
                (F.max(power / F.col("share")) / F.min(power / F.col("share"))).alias("repeats"),
            )
            .select(
                "exponent",
                ((F.col("repeats") <= repeats * (1 + 1e-9)) & ((F.log("total") - F.col("spread") / F.col("total")) <= entropy * F.log("n") + 1e-9)).alias("tame"),
            )
            .orderBy("exponent")
            .collect()
        )
        # Both measures fall as the exponent grows: from some exponent on, all probes are tame.
        tame = next((i for i, r in enumerate(rows) if r.tame), len(rows) - 1)
        high = rows[tame].exponent if rows else 1.0
        low = rows[max(tame - 1, 0)].exponent if rows else 1.0
    return high


def mix_sources(docs: DataFrame, entropy: float = 0.95, repeats: float = 4.0) -> DataFrame:
    """Plan how often and where each document is read, so that sources reach their target weights.

    Reads ``source`` and ``text``.  Returns all columns of ``docs`` with ``target_weight`` (the
    source's share of the mix), ``copies`` (one or more) and ``positions``, a place between 0
    and 1 in the training order for each copy; reading by position mixes the sources evenly.
    No document is dropped.  Null and empty sources count as one.  A source without tokens is
    read once.
    """
    keep = [c for c in docs.columns if c not in ("target_weight", "copies", "positions")]
    source = F.coalesce("source", F.lit(""))
    # All columns count, so that copies of a text spread over the blocks; maps have no hash.
    hashed = [name for name, kind in docs.dtypes if "map<" not in kind]
    block = F.pmod(F.xxhash64(*hashed), F.lit(BLOCKS))
    order = F.xxhash64("mix_source", "mix_block")
    blocks = docs.select(source.alias("mix_source"), block.alias("mix_block"), token_count().alias("tokens")).groupBy("mix_source", "mix_block").agg(F.sum("tokens").alias("tokens"))
    blocks = blocks.persist()
    sources = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("total")).where("total > 0")
    all_tokens = sources.agg(F.sum("total")).first()[0] or 1
    shares = sources.withColumn("share", F.col("total") / F.lit(all_tokens))
    exponent = find_exponent(shares, entropy, repeats)
    lifted = shares.withColumn("power", F.pow("share", F.lit(exponent)))
    sums = lifted.agg(F.sum("power"), F.min(F.col("power") / F.col("share"))).first()
    plan = lifted.select(
        "mix_source",
        "total",
        (F.col("power") / F.lit(sums[0] or 1.0)).alias("target_weight"),
        (F.col("power") / F.col("share") / F.lit(sums[1] or 1.0)).alias("passes"),
    )
    # The last pass stops at the block where the budget ends.
    running = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy(order, "mix_block"))
    last = (
        blocks.join(plan, "mix_source")
        .withColumn("running", running)
        .where("running <= (passes - floor(passes) + 1e-9) * total")
        .groupBy("mix_source")
        .agg(F.max(order).alias("until"))
    )
    plan = plan.join(last, "mix_source", "left").select("mix_source", "target_weight", F.floor("passes").cast("int").alias("whole"), "until")
    # Stored, its size is known: where sources are few the plan goes to the documents, not they to it.
    plan = materialize(plan, "source-plan")
    blocks.unpersist()
    place = lambda k: F.pmod(F.xxhash64("mix_source", "mix_block", k), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        docs.select(F.struct(*keep).alias("kept"), source.alias("mix_source"), block.alias("mix_block"))
        .join(plan, "mix_source", "left")
        .withColumn("copies", F.coalesce(F.col("whole") + F.when(order <= F.col("until"), 1).otherwise(0), F.lit(1)))
        .withColumn("positions", F.transform(F.sequence(F.lit(1), "copies"), place))
        .select("kept.*", F.coalesce("target_weight", F.lit(0.0)).alias("target_weight"), "copies", "positions")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target weight, copies and training positions of every document."""
    return mix_sources(read_documents(spark, data_dir).select("doc_id", "source", "text")).drop("text")
