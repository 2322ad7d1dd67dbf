"""Finds personal data in texts: e-mail and network addresses, card and phone numbers.

Strict patterns with checks confirm plain cases.  Generators with wider patterns propose more
spans, which may overlap: numbers in other notations, spelled-out or broken addresses.
Gradient-boosted trees compare the form and the surroundings of each proposal with
those of the confirmed spans.  Per kind, a threshold calibrated on texts outside the training
limits how many unconfirmed spans are taken in among the confirmed ones.

Texts are scanned once, by Spark's own expressions.  Only matches with a little context go on from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.texts import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the look behind keep the search linear on long runs of one kind of character;
# a span may also start where the last one ended (\G).  Neither changes what is matched.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[\[(](?:at|@)[\])] ?| at | ?@ ?)"
    r"[A-Za-z0-9-]++(?:(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| ?\. ?)[0-9]{1,3}){3}(?![0-9.])",
    "number": r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,}+(?![0-9A-Za-z])",
}
#: Words before a span that speak for its kind, in English, German, French and Spanish.
CUES = {
    "email": r"mail|contact|kontakt|correo|courriel|write|schreib",
    "ip": r"\bip\b|server|host|address|adresse|direcci|login",
    "card": r"card|karte|carte|tarjeta|visa|master|credit|kredit",
    "phone": r"phone|\btel|call|\bfax|mobil|handy|anruf|appel|llam|m.vil|number|nummer",
}
#: Characters kept before and after a match.
BEFORE, AFTER = 32, 1
#: At most about this many spans train the trees, picked by hash over all texts.
TRAINING_SPANS = 100_000
#: Least share of confirmed spans among all that a threshold lets in.
CONFIRMED_SHARE = 0.9
#: Fewest confirmed spans of a kind outside the training for a threshold; below it, nothing is added to the confirmed ones.
CALIBRATION_SPANS = 30
SCORE_STEPS = 100


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_check(kind: Column, match: Column) -> Column:
    """Whether a strict match also passes the check of its kind."""
    n_digits = F.length(_digits(match))
    small_parts = match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    luhn = F.when(n_digits.between(16, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)
    checks = F.when(kind == "email", True).when(kind == "ip", small_parts).when(kind == "card", luhn)
    return checks.otherwise(n_digits.between(8, 15))


def _scan(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document, all matches of each pattern, with the gap before each and a little context."""

    def ends(gap: Column) -> Column:
        return F.struct(F.length(gap).alias("length"), F.right(gap, F.lit(BEFORE)).alias("last"), F.left(gap, F.lit(AFTER)).alias("first"))

    def with_context(name: str) -> Column:
        gaps = F.col(f"{name}_gaps")
        return F.transform(
            f"{name}_found",
            lambda match, i: F.struct(
                F.lit(name).alias("pattern"), i.alias("position"), match.alias("match"), gaps[i]["length"].alias("gap"),
                gaps[i]["last"].alias("before"), gaps[i + 1]["first"].alias("after"),
            ),
        )

    patterns = STRICT | {f"wide_{name}": pattern for name, pattern in WIDE.items()}
    texts = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    parts = []
    for name, pattern in patterns.items():
        parts.append(F.transform(F.split("text", pattern, -1), ends).alias(f"{name}_gaps"))
        parts.append(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"{name}_found"))
    found = texts.select("key", "row", *parts)
    return stored(found.select("key", "row", F.concat(*[with_context(name) for name in patterns]).alias("matches")), "spans")


def _candidates(scanned: DataFrame) -> DataFrame:
    """Confirmed spans, and the proposals that overlap none of them, as rows with their place in the text."""
    matches = scanned.select("row", F.inline("matches")).repartition("row")
    in_order = Window.partitionBy("row", "pattern").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("match")).over(in_order).cast("int")
    placed = matches.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("match"))
    n_digits = F.length(_digits(F.col("match")))
    numbers = F.array_compact(F.array(F.when(n_digits <= 15, "phone"), F.when(n_digits.between(12, 19), "card")))
    strict = F.col("pattern").isin(*KINDS)
    kinds = F.when(F.col("pattern") == "wide_number", numbers).otherwise(F.array(F.regexp_replace("pattern", "wide_", "")))
    spans = placed.withColumns({"kind": F.explode(kinds), "confirmed": strict}).where(
        ~strict | _passes_check(F.col("kind"), F.col("match"))
    )
    from_left = Window.partitionBy("row").orderBy("start", "stop").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_right = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("stop")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = F.max(F.when(F.col("confirmed"), F.col("stop"))).over(from_left)
    following = F.min(F.when(F.col("confirmed"), F.col("start"))).over(from_right)
    spans = spans.withColumns({"reached": F.coalesce(reached, F.lit(0)), "following": following})
    free = (F.col("reached") <= F.col("start")) & (F.col("following").isNull() | (F.col("following") >= F.col("stop")))
    return spans.where(F.col("confirmed") | free).select("row", "kind", "start", "stop", "confirmed", *_features())


def _features() -> list[Column]:
    """Form and surroundings of a span as numbers; what only the strict checks ask for is left out."""
    form = F.regexp_replace("match", r"^[+(]+", "")
    groups = F.filter(F.split(form, "[^0-9]+"), lambda part: part != "")
    lengths = F.transform(groups, lambda part: F.length(part))
    beside = {"letter": r"\p{L}", "digit": "[0-9]", "space": r"\s", "sign": r"[-=_/\\:#$%*]"}
    kind = F.col("kind")
    cue = reduce(lambda found, k: F.when(kind == k, F.lower("before").rlike(CUES[k])).otherwise(found), KINDS, F.lit(False))
    features = {f"is_{k}": kind == k for k in KINDS}
    features |= {"length": F.length(form), "digits": F.length(_digits(form)), "groups": F.size(groups)}
    features |= {"longest": F.array_max(lengths), "letters": F.length(F.regexp_replace(form, r"[^\p{L}]", "")), "cue": cue}
    features |= {f"{name}_before": F.col("before").rlike(f"{c}$") for name, c in beside.items()}
    features |= {f"{name}_after": F.col("after").rlike(f"^{c}") for name, c in beside.items()}
    return [F.coalesce(value.cast("double"), F.lit(0.0)).alias(f"f_{name}") for name, value in features.items()]


def _scored(candidates: DataFrame) -> DataFrame | None:
    """Candidates with the trees' ``score``; None when the sample lacks confirmed or unconfirmed spans."""
    learning = candidates.where(~_held_out())
    share = TRAINING_SPANS / max(1, learning.count())
    picked = learning.where(F.pmod(F.xxhash64("row", "start", "kind"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))
    if picked.select("confirmed").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=[c for c in candidates.columns if c.startswith("f_")], outputCol="features")
    trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=20, stepSize=0.2, seed=1)
    examples = assembler.transform(picked.coalesce(8).withColumn("label", F.col("confirmed").cast("double")))
    model = trees.fit(examples.select("features", "label"))
    scored = model.transform(assembler.transform(candidates))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*SPAN, "row")


def _held_out() -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(4)) == 0


def _thresholds(scored: DataFrame) -> DataFrame:
    """Per kind, the lowest score above which enough of the spans outside the training are confirmed."""
    steps = scored.where(_held_out()).groupBy("kind", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
    counts = steps.agg(F.count_if("confirmed").alias("confirmed"), F.count("*").alias("spans"))
    above = Window.partitionBy("kind").orderBy(F.desc("step"))
    sums = counts.select("kind", "step", F.sum("confirmed").over(above).alias("confirmed"), F.sum("spans").over(above).alias("spans"))
    enough = (F.col("confirmed") >= CALIBRATION_SPANS) & (F.col("confirmed") >= CONFIRMED_SHARE * F.col("spans"))
    return sums.where(enough).groupBy("kind").agg((F.min("step") / SCORE_STEPS).alias("threshold"))


SPAN = ["kind", "start", "stop", "confirmed", "score"]


def _likeliest(spans: DataFrame) -> DataFrame:
    """Of proposals that overlap one another, the one with the highest score."""
    in_order = Window.partitionBy("row").orderBy("start", "stop", "kind")
    apart = F.col("start") >= F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    clusters = spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    clusters = clusters.withColumn("cluster", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    best = Window.partitionBy("row", "cluster").orderBy(F.desc("score"), F.desc(F.col("stop") - F.col("start")), "kind")
    return clusters.withColumn("rank", F.row_number().over(best)).where("rank = 1").select(*SPAN, "row")


def find_personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Spans of personal data per document: ``key`` and ``spans``, one row per row of ``docs``.

    A span has a ``kind``, the place of its first character and of the one after its last, whether the
    strict patterns confirm it, and the trees' score (1 for confirmed ones).  Spans are in the order of :data:`KINDS`,
    then of the text.  Confirmed spans of different kinds may overlap; an added one overlaps no other.

    Null and empty texts have no spans, and documents that share a key keep a row each.  Without confirmed
    spans to learn from, only the strict patterns count.  Other columns of ``docs`` play no part.
    """
    scanned = _scan(docs, key, text)
    candidates = stored(_candidates(scanned), "candidates")
    confirmed = candidates.where("confirmed").withColumn("score", F.lit(1.0)).select(*SPAN, "row")
    scored = _scored(candidates)
    spans = confirmed
    if scored is not None:
        scored = stored(scored, "scored")
        # At most one row per kind.
        likely = scored.where("NOT confirmed").join(F.broadcast(_thresholds(scored)), "kind").where("score >= threshold")
        spans = confirmed.union(_likeliest(likely))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    ordered = spans.select("row", F.lit(None).alias("key"), F.struct(place.alias("order"), "start", "stop", *SPAN[0:1], *SPAN[3:]).alias("span"))
    everything = scanned.select("row", "key", F.lit(None).alias("span")).unionByName(ordered)
    per_doc = everything.groupBy("row").agg(F.first("key", ignorenulls=True).alias(key), F.array_sort(F.collect_list("span")).alias("spans"))
    as_spans = F.transform("spans", lambda s: F.struct(*[s[name].alias(name) for name in SPAN]))
    return per_doc.select(key, as_spans.alias("spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one gap."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("reached"))
    def cut(state, span):
        gap = F.substring(F.col(text), state["reached"] + 1, span["start"] - state["reached"])
        fresh = F.concat(state["done"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.when(span["start"] >= state["reached"], fresh).otherwise(state["done"]).alias("done"),
                        F.greatest(state["reached"], span["stop"]).alias("reached"))
    return F.aggregate(by_place, start, cut, lambda s: F.concat(s["done"], F.substring(F.col(text), s["reached"] + 1, F.length(text))))
