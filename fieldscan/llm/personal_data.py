"""Personal data in documents: fixed formats, and further candidates chosen by boosted trees.

Emails, IP addresses, card and phone numbers are found by their formats and checks, and so
are local phone numbers, identity numbers and bank accounts.  A wide pattern proposes further
strings, such as access tokens.  Those that their context names as secrets are redacted.
Boosted trees learn the format of these, and a threshold calibrated on held-back candidates
selects which others to redact.  The trees run as plain SQL expressions inside each row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm.tables import read_documents

# Formats by kind, in the order that ties are listed.  Possessive repeats and a start that is
# either fresh or right after the last match find the same text as plain repeats, in linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Letters and digits of an international account number by country, its two check digits left out.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST",
    22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE",
    27: "MT|SC", 28: "LC", 29: "RU",
}
ALONE = r"(?![A-Za-z0-9]|[.-][0-9])"
# Numbers of people and accounts as they are written within a country.  Each looks at the first signs before the rest,
# which passes over most of a text quickly.
NUMBERS = {
    "phone": r"(?=[(0-9])(?<![A-Za-z0-9.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\(?0[1-9][0-9]{1,4}(?:\) ?|[ /-])[0-9]{3,4}[ -]?[0-9]{3,5})" + ALONE,
    "identity": r"(?=[0-9]{3}[ -])(?<![A-Za-z0-9.+-])(?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}" + ALONE,
    "account": r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{c})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{n}}}" for n, c in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])",
    # Bare digits count when the words before them say what they are.
    "number": r"(?i)(?=[0-9])(?<=\b(?:account|acct|iban|ssn|social security|passport|tax id|phone|tel)(?: (?:number|no))?[.:#= ]{1,3})[0-9](?:[ -]?[0-9]){5,17}(?![a-z0-9])",
}
# Strings that may be secrets or identifiers: long runs without spaces that hold a digit.
CANDIDATE = r"(?<![A-Za-z0-9_/+=.-])(?=[A-Za-z_/+=.-]*+[0-9])[A-Za-z0-9_/+=.-]{12,}+"
CONTEXT_CHARS = 24
NAMED = r"(?i)(token|secret|passw|api.?key|auth|credential|private.?key)[^A-Za-z0-9]{0,6}$"
# Candidates that name themselves: a name with its value, or a key that starts as its issuer's keys do.
SELF_NAMED = (
    r"(?i:token|secret|passw|api.?key|auth|credential|private.?key)[A-Za-z_.-]{0,12}=."
    r"|^(?:A[KS]IA[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{30}|github_pat_|xox[a-z]-[0-9]|sk[_-][A-Za-z0-9_-]{20}|AIza[A-Za-z0-9_-]{30}|eyJ[A-Za-z0-9_-]+\.eyJ)"
)
# Words right before a candidate that make it a public identifier, not a secret.
IDENTIFIER = r"(?i)\b(commit|revision|rev|sha-?[0-9]*|md5|checksum|digest|hash|uuid|guid|version|build|isbn|doi)[^A-Za-z0-9]{0,6}$"
# The last two features tell whether a candidate is named as a secret or as an identifier.  The trees see only the
# format before them: quotes and equals signs around a candidate come with its name, and would teach them the name again.
IS_NAMED, IS_IDENTIFIER = 6, 7
TREES, DEPTH = 8, 3
PRECISION = 0.98
# Fewer candidates than this of either sort are too few to learn from.
ENOUGH = 10
SPANS = "array<struct<first:int,rank:int,last:int,kind:string>>"
FOUND = "array<struct<first:int,last:int,value:string>>"


def matches(pattern: str) -> Column:
    """Leftmost non-overlapping matches in ``text`` with their characters' positions (end exclusive)."""
    pairs = F.zip_with(
        F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("value"))
    )

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]
        last = first + F.length(pair["value"])
        one = F.struct(first.alias("first"), last.alias("last"), pair["value"].alias("value"))
        return F.when(pair["value"].isNull(), state).otherwise(F.struct(last.alias("at"), F.concat(state["found"], F.array(one)).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(pairs, start, add, lambda state: state["found"])


def valid(kind: str, value: Column) -> Column:
    """Check that a match of a format is one: address parts up to 255, digit counts and card checksum."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def luhn(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), luhn)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def of_kind(found: Column, kind: str) -> Column:
    """Matches as spans, with the kind and its place in the lists."""
    rank = F.lit([*FORMATS, *NUMBERS].index(kind))
    return F.transform(found, lambda m: F.struct(m["first"].alias("first"), rank.alias("rank"), m["last"].alias("last"), F.lit(kind).alias("kind")))


def kind_spans(kind: str) -> Column:
    """Valid matches of one format."""
    return of_kind(F.filter(matches(FORMATS[kind]), lambda m: valid(kind, m["value"])), kind)


def base_spans() -> Column:
    """Valid matches of all formats in order of start, then kind."""
    needs = {"email": F.instr("text", "@") > 0, "phone": F.instr("text", "+") > 0}
    digits = F.col("text").rlike("[0-9]")
    return F.array_sort(
        F.concat(*(F.when(needs.get(kind, digits), kind_spans(kind)).otherwise(F.array().cast(SPANS)) for kind in FORMATS))
    )


def account_checks(value: Column) -> Column:
    """Check digits of an international account number: read as one number, it leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, "[ -]", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        return F.when(sign >= "A", (rest * 100 + F.ascii(sign) - 55) % 97).otherwise((rest * 10 + F.ascii(sign) - 48) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def number_spans() -> Column:
    """Local numbers that are not part of a span in ``base``."""
    parts = []
    for kind, pattern in NUMBERS.items():
        found = F.filter(matches(pattern), lambda m: ~F.exists("base", lambda b: (b["first"] <= m["first"]) & (m["last"] <= b["last"])))
        if kind == "account":
            found = F.filter(found, lambda m: account_checks(m["value"]))
        parts.append(F.when(F.col("text").rlike(pattern), of_kind(found, kind)).otherwise(F.array().cast(SPANS)))
    return F.concat(*parts)


def with_fixed_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of the fixed formats, and ``spans``, which has local numbers too."""
    none = F.array().cast(SPANS)
    return docs.withColumn("base", F.coalesce(base_spans(), none)).withColumn("spans", F.concat("base", F.coalesce(number_spans(), none)))


def features(candidate: Column) -> Column:
    """Format and context of a candidate as numbers."""
    value = candidate["value"]
    before = F.substring("text", F.greatest(candidate["first"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(candidate["first"], F.lit(CONTEXT_CHARS)))
    share = lambda letters: F.length(F.regexp_replace(value, f"[^{letters}]", "")) / F.length(value)
    return F.array(
        *(
            x.cast("double")
            for x in (
                F.least(F.length(value), F.lit(200)),
                share("0-9"),
                share("A-Fa-f0-9"),
                share("A-Z"),
                share("_/+=.-"),
                F.size(F.array_distinct(F.split(value, ""))),
                (before.rlike(NAMED) | value.rlike(SELF_NAMED)).cast("int"),
                before.rlike(IDENTIFIER).cast("int"),
            )
        )
    )


def candidates() -> Column:
    """Candidates of a text that overlap none of its ``spans``, with their features."""
    free = F.filter(matches(CANDIDATE), lambda c: ~F.exists("spans", lambda b: (b["first"] < c["last"]) & (c["first"] < b["last"])))
    described = F.transform(free, lambda c: F.struct(c["first"].alias("first"), c["last"].alias("last"), features(c).alias("features")))
    return F.when(F.col("text").rlike(CANDIDATE), described).otherwise(F.array().cast("array<struct<first:int,last:int,features:array<double>>>"))


def tree_sql(node: object) -> str:
    """A fitted tree as nested SQL conditions over ``c.features``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return repr(float(node.prediction())) + "D"
    split = node.split()
    return (
        f"if(c.features[{split.featureIndex()}] <= {float(split.threshold())!r}D, {tree_sql(node.leftChild())}, {tree_sql(node.rightChild())})"
    )


def margin_sql(model: GBTClassificationModel) -> str:
    """Sum of the boosted trees as one SQL expression."""
    return " + ".join(f"{float(w)!r}D * {tree_sql(t._call_java('rootNode'))}" for w, t in zip(model.treeWeights, model.trees, strict=True))


def fit_selector(docs: DataFrame) -> str:
    """SQL condition on a candidate ``c`` that selects it for redaction.

    Fitted on the candidates of all documents; those that look alike are one row with a weight.
    Named candidates are always selected.  The trees learn from them what secrets look like,
    without seeing the name, and so find secrets that nothing names.  A third of the candidates
    is held back to set the threshold: the lowest at which PRECISION of the selected are
    secrets.  Candidates named as identifiers count against it, and so do unnamed ones that the
    trees find less likely named than not.  So a format that identifiers share is not selected
    for its looks.  Where there is too little to learn from, only named candidates are selected.
    """
    rows = (
        with_fixed_spans(docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE)))
        .select(F.posexplode(candidates()).alias("place", "c"), "doc_id")
        .groupBy(
            F.slice("c.features", 1, IS_NAMED).alias("features"),
            F.col("c.features")[IS_NAMED].alias("label"),
            F.col("c.features")[IS_IDENTIFIER].alias("identifier"),
            (F.xxhash64("doc_id", "place") % 3 == 0).alias("held"),
        )
        .agg(F.count("*").cast("double").alias("weight"))
        .cache()
    )
    counts = dict(rows.where("not held").groupBy("label").agg(F.sum("weight")).collect())
    condition = f"c.features[{IS_NAMED}] = 1"
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) >= ENOUGH:
        train = rows.where("not held").withColumn("vector", array_to_vector("features"))
        # Each leaf rests on 2 * ENOUGH candidates at least.
        least = min((2 * ENOUGH - 0.5) / sum(counts.values()), 0.499)
        trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, minWeightFractionPerNode=least, seed=1)
        margin = margin_sql(trees.fit(train))
        judged = rows.where("held").withColumn("margin", F.expr(f"transform(array(struct(features)), c -> {margin})[0]"))
        secret = F.expr("label = 1 or (identifier = 0 and margin >= 0)")
        levels = judged.groupBy("margin").agg(F.sum(F.when(secret, F.col("weight")).otherwise(0)).alias("secrets"), F.sum("weight").alias("n")).orderBy(F.desc("margin")).collect()
        secrets = n = 0.0
        lowest = None
        for level in levels:
            secrets, n = secrets + level.secrets, n + level.n
            if secrets >= PRECISION * n:
                lowest = level.margin
        if lowest is not None:
            condition += f" or (c.features[{IS_IDENTIFIER}] = 0 and ({margin}) >= {lowest!r}D)"
    rows.unpersist()
    return condition


def find_personal_data(docs: DataFrame, selector: str) -> DataFrame:
    """All columns of ``docs`` with ``spans``: kind, first and last character (end exclusive).

    Spans are in order of start, then kind; ``base`` holds those of the fixed formats alone.
    A null text has none.  Every row is judged alone and none is shuffled.
    """
    added = F.expr(f"transform(filter(secret_candidates, c -> {selector}), c -> struct(c.first as first, {len(FORMATS) + len(NUMBERS)} as rank, c.last as last, 'secret' as kind))")
    return (
        with_fixed_spans(docs)
        .withColumn("secret_candidates", F.coalesce(candidates(), F.array().cast("array<struct<first:int,last:int,features:array<double>>>")))
        .withColumn("spans", F.array_sort(F.concat("spans", added)))
        .drop("secret_candidates")
    )


def redact(found: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` by their kind in brackets; overlapping spans become one."""

    def cut(state: Column, span: Column) -> Column:
        part = F.concat(F.substring("text", state["at"] + 1, span["first"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        fresh = F.struct(span["last"].alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))
        inside = F.struct(F.greatest(state["at"], span["last"]).alias("at"), state["parts"].alias("parts"))
        return F.when(span["first"] >= state["at"], fresh).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(
        "spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.length("text")))
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, joined).otherwise(F.col("text")))


def listed(spans: str) -> Column:
    """Spans as ``kind:first:last``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_personal_data(docs, fit_selector(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in FORMATS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
