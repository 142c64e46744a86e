"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup sketches.

A text's passages (sentences and lines) are hashed, and each
digest is added to three cells of a small table.  Subtracting one version's cells from
another's cancels shared passages.  Cells left with a single digest give it back, and taking
it out of its other cells frees further ones.  If that gets stuck, the difference is too
large for the sketch, and larger ones are tried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.llm.tables import read_documents

# Cells in each third of a sketch, and of those tried after it.
WIDTH = 8
LARGER = (8, 16, 64)
# Larger sketches divide the digests into sections of about this many.
SECTION = 5
ROUNDS = 10


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """Distinct hashes of a text's passages; a text of separators alone is one passage."""
    pieces = F.filter(F.split(text, r"[.!?\n]+\s*"), lambda p: p != "")
    return F.array_distinct(
        F.transform(F.when((F.size(pieces) == 0) & (text != ""), F.array(text)).otherwise(pieces), lambda p: F.xxhash64(p))
    )


def placed(digest: Column, width: int) -> Column:
    """A digest with its check value and its three cells, one in each third of a sketch."""
    bits = [F.shiftrightunsigned(digest, 11 * t).bitwiseAND(F.lit(width - 1).cast("long")).cast("int") for t in range(3)]
    if width & (width - 1):
        raise ValueError("the width of a sketch must be a power of two")
    return F.struct(digest.alias("key"), F.xxhash64(digest).alias("check"), *(b.alias(f"cell{t}") for t, b in enumerate(bits)))


def changed(cell: Column, n: Column, entry: Column) -> Column:
    """A cell after adding ``n`` to its count and the digest to its sums."""
    return F.struct(
        (cell["n"] + n).alias("n"),
        cell["key"].bitwiseXOR(entry["key"]).alias("key"),
        cell["check"].bitwiseXOR(entry["check"]).alias("check"),
    )


def sketch(keys: Column, width: int) -> Column:
    """Cells of a set of digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))

    def third(entries: Column, t: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda i: F.aggregate(entries, empty, lambda c, e: F.when(e[f"cell{t}"] == i, changed(c, F.lit(1), e)).otherwise(c)),
        )

    return let(
        F.transform(keys, lambda d: placed(d, width)),
        lambda entries: F.concat(*(third(entries, t) for t in range(3))),
    )


def subtract(a: Column, b: Column) -> Column:
    """Cells of the difference of two sketches of one width."""
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check")
        ),
    )


def peel(cells: Column, width: int) -> Column:
    """Digests recovered from a difference of sketches; null if some stay hidden."""

    def free(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        found = F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"].alias("n"), placed(c["key"], width).alias("entry"))))

        def third(keys: Column, t: int) -> Column:
            return F.transform(
                F.slice(state["cells"], t * width + 1, width),
                lambda c, i: F.aggregate(keys, c, lambda c, k: F.when(k["entry"][f"cell{t}"] == i, changed(c, -k["n"], k["entry"])).otherwise(c)),
            )

        def without(keys: Column) -> Column:
            left = F.concat(*(third(keys, t) for t in range(3)))
            after = F.struct(left.alias("cells"), F.concat(state["found"], keys["entry"]["key"]).alias("found"), F.lit(False).alias("stuck"))
            stuck = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("stuck"))
            return F.when(F.size(keys) > 0, after).otherwise(stuck)

        return F.when(state["stuck"], state).otherwise(let(found, without))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("stuck"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        free,
        lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0)), s["found"]),
    )


def sections(keys: Column, side: Column) -> Column:
    """Digests dealt to ``side`` squared sections by their upper bits, in two steps to stay near linear."""
    upper = lambda d: F.shiftrightunsigned(d, 33).cast("int")
    each = F.sequence(F.lit(0), side - 1)
    return F.flatten(
        F.transform(
            each,
            lambda i: let(
                F.filter(keys, lambda d: upper(d) % side == i),
                lambda part: F.transform(each, lambda j: F.filter(part, lambda d: F.call_function("div", upper(d), side) % side == j)),
            ),
        )
    )


def difference(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Number of digests in just one of two sets, from their sketches or else from larger ones."""

    def of_section(pair: Column) -> Column:
        tries = [F.array_size(peel(subtract(sketch(pair["a"], w), sketch(pair["b"], w)), w)) for w in LARGER]
        result = F.size(F.array_except(pair["a"], pair["b"])) + F.size(F.array_except(pair["b"], pair["a"]))
        for attempt in reversed(tries):
            result = F.coalesce(attempt, result)
        return result

    side = F.greatest(F.lit(1), F.ceil(F.sqrt(F.greatest(F.size(a), F.size(b)) / SECTION))).cast("long")
    paired = let(side, lambda n: F.zip_with(sections(a, n), sections(b, n), lambda x, y: F.struct(x.alias("a"), y.alias("b"))))
    larger = F.aggregate(paired, F.lit(0), lambda total, pair: total + of_section(pair))
    return F.coalesce(F.array_size(peel(subtract(sketch_a, sketch_b), WIDTH)), larger)


def likeness(a: str, b: str) -> Column:
    """Share of passages that two texts have in common, 0 to 1, from their fingerprints' difference."""
    both = F.size(f"{a}.digests") + F.size(f"{b}.digests")
    apart = difference(F.col(f"{a}.digests"), F.col(f"{b}.digests"), F.col(f"{a}.cells"), F.col(f"{b}.cells"))
    return F.when(both == 0, 1.0).otherwise(1 - apart / both)


def written(cells: str) -> Column:
    """A sketch as text: count and digest sum of each cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["key"]))), "-")


def sketched(text: Column) -> Column:
    """Digests of a text and their smallest sketch."""
    return let(digests(text), lambda keys: F.struct(keys.alias("digests"), sketch(keys, WIDTH).alias("cells")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in descending doc_id, the first after the last.

    Documents are dealt to ranges of doc_id and ordered within them; each range ends with the
    first text of the following one.  Equal ids are ordered by text, null ids come last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    ranged = docs.withColumn("range", F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<long>"), lambda c: c <= F.col("doc_id"))))
    ranged = ranged.withColumn("range", F.greatest("range", F.lit(0)))
    firsts = ranged.groupBy("range").agg(F.max(F.struct("doc_id", "text"))["text"].alias("first_text"))
    order = sorted((r[0] for r in ranged.select("range").distinct().collect()), reverse=True)
    follows = docs.sparkSession.createDataFrame(list(zip(order, order[1:] + order[:1], strict=True)), "previous int, range int")
    firsts = firsts.join(follows, "range").select(F.col("previous").alias("range"), "first_text")
    within = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    return (
        ranged.withColumn("following", F.lead(F.struct("text")).over(within))
        .join(firsts, "range")
        .withColumn("next_text", F.when(F.col("following").isNull(), F.col("first_text")).otherwise(F.col("following.text")))
        .drop("range", "following", "first_text")
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version's second half is replaced by the start of the next document.  A null
    text is empty.
    """
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next_text(docs)
        .withColumn("edited_text", edited)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited_text", 256).alias("edited_sha256"),
            sketched(F.col("text")).alias("own"),
            sketched(F.col("edited_text")).alias("edited"),
            sketched(F.col("next_text")).alias("next"),
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            written("own.cells").alias("fingerprint"),
            written("edited.cells").alias("edited_fingerprint"),
            likeness("own", "edited").alias("near_edited"),
            likeness("own", "next").alias("near_next"),
        )
    )
