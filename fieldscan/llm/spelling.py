"""Spelling variants: words that differ by one character, and the frequent word each rare one stands for.

All words are paths in a trie, read from the front and from the back, so the half of a word that
an edit leaves alone always comes first.  States (word, position, node) start at every position
where an edit may be, and joins with the trie's edges take all of them down together.  A state
that reaches the end of a word has found a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscan.llm.letters import lower_ascii
from fieldscan.session import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 7
MIN_COUNT = 2
# A form is this many times as frequent as its variant.
MIN_RATIO = 10
# States repeat their word, so longer words are compared by halves instead.
TRIE_CHARS = 64
# Paths begin with the direction they are read in and end with a mark that sorts before letters.
AHEAD, BACK, END = ">", "<", "."
# Counts grow tenfold along forms, so a chain of them in longs has fewer than 2**5 links.
DOUBLINGS = 5


def word_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every run of ``min_chars`` letters or more in the texts, A-Z lowered: ``doc_id`` and ``word``.  Null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return runs.where(F.char_length("word") >= min_chars).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``; short and rare ones are left out."""
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letter(text: str, position: Column | str) -> Column:
    """Character of ``text`` at ``position`` (from 0); empty behind the end."""
    return F.substring(F.col(text), (F.col(position) if isinstance(position, str) else position) + 1, F.lit(1))


def _trie(paths: DataFrame) -> DataFrame:
    """Edges of the trie: ``node`` (the path so far), its next ``letter``, and the letters ``after`` that one.

    Edits lie in the second half of a path, so nodes higher up are not needed.
    """
    at = F.explode(F.sequence(F.floor((F.char_length("path") - 2) / 2).cast("int") + 1, F.char_length("path") - 1)).alias("depth")
    spots = paths.select("path", at)
    edges = spots.select(F.left("path", F.col("depth")).alias("node"), _letter("path", "depth").alias("letter"), _letter("path", F.col("depth") + 1).alias("then"))
    return edges.distinct().groupBy("node", "letter").agg(F.array_join(F.collect_set("then"), "").alias("after"))


def _neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of words that differ by one character, each pair once, by walks through the trie."""
    spark = words.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ways = F.explode(F.array(F.concat(F.lit(AHEAD), "word"), F.concat(F.lit(BACK), F.reverse("word")))).alias("way")
    paths = words.select(ways).select(F.concat("way", F.lit(END)).alias("path"))
    # Held by node: each round's states come to the edges, which stay where they are.
    edges = materialize(_trie(paths), "trie").repartition(partitions, "node").persist()
    # The middle letter of an odd word is read from the front only.
    size = F.char_length("path") - 2
    start = F.floor((size + F.when(F.col("path").startswith(BACK), 1).otherwise(0)) / 2).cast("int") + 1
    spots = paths.select("path", F.explode(F.sequence(start, size)).alias("position"))
    here, following = _letter("path", "position"), _letter("path", F.col("position") + 1)
    spots = spots.select("path", "position", F.left("path", F.col("position")).alias("node"), here.alias("old"), following.alias("next"))
    met = spots.join(edges, "node")
    # Replace the letter by a later one, or leave it out; of equal letters in a row the last is left out.
    replaced = F.expr("letter > old and contains(after, next)")
    skipped = F.expr("letter = next and old <> next")
    beyond = _letter("path", F.col("position") + 2)
    moves = F.array_compact(
        F.array(
            F.when(replaced, F.struct((F.col("position") + 2).alias("position"), F.concat("node", "letter", "next").alias("node"))),
            F.when(
                skipped & (F.col("next").eqNullSafe(END) | F.expr("contains(after, beyond)")),
                F.struct((F.col("position") + 3).alias("position"), F.concat("node", "letter", "beyond").alias("node")),
            ),
        )
    )
    states = met.withColumn("beyond", beyond).select("path", F.explode(moves).alias("to")).select("path", "to.*")
    rounds = []
    while True:
        states = materialize(states, "trie-states")
        rounds.append(states.where(F.col("node").endswith(END)))
        going = states.where(~F.col("node").endswith(END))
        if going.isEmpty():
            break
        going = going.withColumns({"letter": _letter("path", "position"), "next": _letter("path", F.col("position") + 1)})
        onward = going.join(edges, ["node", "letter"]).where(F.col("letter").eqNullSafe(END) | F.expr("contains(after, next)"))
        states = onward.select("path", (F.col("position") + 2).alias("position"), F.concat("node", "letter", "next").alias("node"))
    edges.unpersist()
    found = rounds[0]
    for more in rounds[1:]:
        found = found.union(more)

    def plain(path: str) -> Column:
        word = F.regexp_replace(path, "[<>.]", "")
        return F.when(F.col(path).startswith(BACK), F.reverse(word)).otherwise(word)

    return found.select(plain("path").alias("word"), plain("node").alias("near")).distinct()


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of long words that differ by one character: they share the half without it, and the rest is compared.

    Both words are keyed by the length of the longer one and half of that many characters.
    """
    sized = words.withColumn("size", F.char_length("word"))

    def keyed(size: Column) -> DataFrame:
        half = F.floor((size - 1) / 2).cast("int")
        sides = F.array(F.xxhash64(F.lit(AHEAD), F.left("word", half)), F.xxhash64(F.lit(BACK), F.right("word", half)))
        return sized.select("word", size.alias("longer"), F.explode(sides).alias("half"))

    longer = keyed(F.col("size"))
    other = keyed(F.col("size")).union(keyed(F.col("size") + 1)).withColumnRenamed("word", "near")
    pairs = longer.join(other, ["longer", "half"]).where("near > word or char_length(near) < longer")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) that differ by one inserted, deleted or replaced character, both ways round.

    ``words`` has distinct values in ``word``, of letters only and of two or more characters.
    """
    short = words.where(F.char_length("word") <= TRIE_CHARS).select("word")
    # A word at the limit may have a neighbour just beyond it.
    long = words.where(F.char_length("word") >= TRIE_CHARS).select("word")
    once = _neighbours(short)
    if not long.isEmpty():
        once = once.union(_long_neighbours(long)).distinct()
    return once.union(once.select("near", "word"))


def spelling_forms(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The frequent neighbour that each word is probably a variant of.

    ``words`` holds ``word`` and its count ``n`` (see :func:`count_words`).  A word's ``form`` is
    its most frequent neighbour (ties: the smallest in code-point order) if that is at least
    ``min_ratio`` times as frequent, else null; ``root`` follows forms to the last.  ``n_near``
    counts the neighbours, ``form_n`` is the form's count.  No words give no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left")
    frequent = -F.col("best.less") >= min_ratio * F.col("n")
    forms = materialize(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("last"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "roots")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
