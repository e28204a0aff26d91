"""Personal data in texts: fixed formats, and looser ones judged by weak supervision.

Everything that touches a document is a Spark SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.llm.common import fresh

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds find what the plain patterns find, but
# in one pass and without recursion on very long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Looser candidates: an address that is spelt out, and a number without its country.
SPELT_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++"
               r"(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)++")
# Usual groupings come first, so that two numbers side by side stay two; then any
# run of groups, with a letter that directly follows and makes it no number.
LOCAL_PHONE = (r"(?<![0-9A-Za-z+])(?<![0-9][.,-])(?:(?:0[1-9](?:[ .-]?[0-9]{2}){4}|\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}"
               r"|[0-9]{3}-[0-9]{4})(?![.-]?[0-9]|[A-Za-z])|\(?[0-9]++(?:(?:\)[ -]?|[ ./-]\(?)[0-9]++)*+[A-Za-z]?+)")
# Groupings of telephone numbers, and of dates, years, amounts, versions and ISBNs.
PHONE_SHAPE = (r"^(\+|\(?0[1-9]|\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$|[2-9][0-9]{2}-[0-9]{4}$"
               r"|[6-9][0-9]{2}([ .-][0-9]{2}){3}$|[6-9][0-9]{2}([ .-][0-9]{3}){2}$)")
OTHER_SHAPE = (r"^((1[5-9]|20)[0-9]{2}[ ./-][01]?[0-9][ ./-][0-3]?[0-9]|[0-3]?[0-9][ ./-][0-3]?[0-9][ ./-](1[5-9]|20)[0-9]{2}"
               r"|(1[5-9]|20)[0-9]{2}[ /-](1[5-9]|20)[0-9]{2}|[0-9]{1,3}([ .][0-9]{3})*[ .]000|[0-9]+\.[0-9]+"
               r"|[0-9]{1,3}(\.[0-9]{1,3}){3}|97[89][ -]?[0-9][0-9 -]+)$")

# Characters before a candidate in which the labelers look for words.
CONTEXT = 40
CONTACT_WORDS = r"\b(phone|tel|telephone|call|fax|mobile|cell|contact|mail|email|write|reach|telefon|llama|appel)"
RECORD_WORDS = r"\b(order|isbn|issn|version|invoice|serial|part|item|page|pages|figure|table)\b|[#$€]"
GIVEN_NAMES = r"\b(anna|maria|john|peter|paul|james|mary|david|michael|thomas|laura|jean|marie|carlos|jose|hans|julia|sarah)\b"
COMMON_DOMAINS = r"(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"

SPAN = "array<struct<rank:int,start:int,stop:int>>"
EM_ROUNDS = 50
# How far the estimates lean to labelers that are right more often than wrong.
TRUST = 0.2


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid_ip(match: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3)
                    & (F.concat(F.lit("0"), F.substring(part(p), 1, 3)).cast("int") <= 255))


def valid_card(match: Column) -> Column:
    return F.length(digits(match)).between(16, 19) & F.call_function("luhn_check", digits(match))


def valid_phone(match: Column) -> Column:
    return F.length(digits(match)).between(8, 15)


def valid_local_phone(match: Column) -> Column:
    return F.length(digits(match)).between(7, 15) & ~match.rlike("[A-Za-z]$")


def found(text: Column, kind: str, pattern: str, valid=lambda match: F.lit(True)) -> Column:
    """Spans of the matches of ``pattern`` that are ``valid``, in code points.

    What lies between the matches gives their places.  Only valid matches are
    gathered, so long tables of other numbers cost little.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(SPAN)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(F.lit(KINDS.index(kind)).alias("rank"), start.alias("start"), stop.alias("stop")))
        keep = part["match"].isNotNull() & valid(F.coalesce(part["match"], F.lit("0")))
        return F.struct(stop.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    folded = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), folded).otherwise(none)


def fixed_formats(text: Column) -> Column:
    """Spans in the fixed formats, by kind and then by place."""
    none = F.array().cast(SPAN)
    return F.concat(F.when(F.contains(text, F.lit("@")), found(text, "email", EMAIL)).otherwise(none),
                    found(text, "ip", IP, valid_ip), found(text, "card", CARD, valid_card),
                    F.when(F.contains(text, F.lit("+")), found(text, "phone", PHONE, valid_phone)).otherwise(none))


def apart_from(spans: Column, others: Column) -> Column:
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["stop"]) & (o["start"] < s["stop"])))


def loose_formats(text: Column, fixed: Column) -> Column:
    """Candidates in looser formats that overlap no span of ``fixed``."""
    return apart_from(F.concat(found(text, "email", SPELT_EMAIL), found(text, "phone", LOCAL_PHONE, valid_local_phone)), fixed)


def votes(text: Column, span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 nothing."""
    match = F.substring(text, span["start"] + 1, span["stop"] - span["start"])
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                                 F.least(span["start"], F.lit(CONTEXT))))
    email = span["rank"] == KINDS.index("email")
    n = F.length(digits(match))
    says = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
    return {"shape": says(F.when(email, match.rlike(r"[(\[]dot[)\]]|@.*\.[A-Za-z]{2,}$")).otherwise(match.rlike(PHONE_SHAPE) & ~match.rlike(OTHER_SHAPE)),
                          ~email & match.rlike(OTHER_SHAPE)),
            "digits": says(~email & n.between(10, 12), ~email & (n > 12)),
            "contact": says(before.rlike(CONTACT_WORDS)),
            "record": says(F.lit(False), before.rlike(RECORD_WORDS)),
            "names": says(F.when(email, match.rlike(COMMON_DOMAINS)).otherwise(before.rlike(GIVEN_NAMES)))}


LABELERS = ("shape", "digits", "contact", "record", "names")


Patterns = Sequence[tuple[tuple[int, ...], float]]


def estimate_reliabilities(patterns: Patterns, known: Patterns = ()) -> list[float]:
    """The chance, for each pattern of votes, that its candidates are personal data.

    Expectation-maximisation with a hidden truth: from the present chances it
    estimates how often each labeler casts each vote on true and on false
    candidates, and from those the chances anew.  It starts from the majority.
    ``known`` holds the votes on what is personal data for certain.
    """
    chance = [1 / (1 + math.exp(-2 * sum(v))) for v, _ in patterns]
    for _ in range(EM_ROUNDS):
        true = [(v, n * p) for (v, n), p in zip(patterns, chance)]
        false = [(v, n * (1 - p)) for (v, n), p in zip(patterns, chance)]
        odds = [math.log((sum(w for _, w in true) + 1) / (sum(w for _, w in false) + 1))] * len(patterns)
        for j in range(len(LABELERS)):
            rate = {(truth, vote): (1 - TRUST) * (sum(w for v, w in seen if v[j] == vote) + 1) / (sum(w for _, w in seen) + 3)
                    + TRUST * (0.5 if vote == 0 else 0.4 if vote == truth else 0.1)
                    for truth, seen in ((1, [*true, *known]), (-1, false)) for vote in (-1, 0, 1)}
            odds = [o + math.log(rate[1, v[j]] / rate[-1, v[j]]) for o, (v, _) in zip(odds, patterns)]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return chance


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic models of the labelers' votes, for addresses and for numbers:
    intercept and weights.  Above zero a candidate is taken."""

    email: tuple[float, ...] = (-1.0,) + (0.0,) * len(LABELERS)
    phone: tuple[float, ...] = (-1.0,) + (0.0,) * len(LABELERS)

    def accepts(self, text: Column, span: Column) -> Column:
        said = votes(text, span)
        total = lambda model: reduce(lambda t, x: t + x, [said[name] * w for name, w in zip(LABELERS, model[1:])], F.lit(model[0]))
        return F.when(span["rank"] == KINDS.index("email"), total(self.email)).otherwise(total(self.phone)) > 0


def train_model(spark: SparkSession, patterns: Patterns, known: Patterns) -> tuple[float, ...]:
    """Intercept and weights, fitted to the estimated truth of each pattern of votes.

    ``known`` weighs no more than the candidates, however many there are.  A few
    made-up rows, in which one labeler speaks or none does, stand for what the
    labelers mean, so there is something to tell apart even if all are true.
    """
    share = min(1.0, max(sum(n for _, n in patterns), 20) / max(sum(n for _, n in known), 1))
    known = [(v, n * share) for v, n in known]
    chance = estimate_reliabilities(patterns, known)
    alone = lambda j, vote: tuple(vote if i == j else 0 for i in range(len(LABELERS)))
    meant = [(alone(j, vote), vote == 1, 1.0) for j in range(len(LABELERS)) for vote in (1, -1)] + [(alone(0, 0), False, 2.0)]
    rows = [(v, True, n * p) for (v, n), p in zip(patterns, chance)] + [(v, False, n * (1 - p)) for (v, n), p in zip(patterns, chance)]
    rows += [(v, True, n) for v, n in known] + meant
    table = pa.table({name: [float(v[j]) for v, _, _ in rows] for j, name in enumerate(LABELERS)}
                     | {"label": [float(label) for _, label, _ in rows], "weight": [float(w) for _, _, w in rows]})
    data = VectorAssembler(inputCols=list(LABELERS), outputCol="votes").transform(spark.createDataFrame(table).coalesce(1))
    model = LogisticRegression(featuresCol="votes", weightCol="weight", regParam=0.01).fit(data)
    return float(model.intercept), *map(float, model.coefficients)


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from every address and telephone number in ``docs``, in fixed and in
    looser formats, which votes to trust.

    Only counts of vote patterns leave the executors: for each kind and format,
    3 to the power of the number of labelers at most.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where(F.col("text").rlike(f"[@0-9]|{SPELT_EMAIL}"))
    fixed = F.col("fixed")
    judged = F.filter(fixed, lambda s: s["rank"].isin(KINDS.index("email"), KINDS.index("phone")))
    tagged = lambda spans, known: F.transform(spans, lambda s: F.struct(F.lit(known).alias("known"), s.alias("span")))
    spans = (texts.withColumn("fixed", fixed_formats(F.col("text")))
             .select("text", F.explode(F.concat(tagged(judged, True), tagged(loose_formats(F.col("text"), fixed), False))).alias("found"))
             .select("text", "found.known", "found.span"))
    said = votes(F.col("text"), F.col("span"))
    counts = (spans.select(F.col("span.rank").alias("rank"), "known", *[c.alias(name) for name, c in said.items()])
              .groupBy("rank", "known", *LABELERS).count().orderBy("rank", "known", *LABELERS).collect())
    models = {}
    for kind in ("email", "phone"):
        own = [r for r in counts if r["rank"] == KINDS.index(kind)]
        if own:
            models[kind] = train_model(docs.sparkSession, *[[(tuple(r[2:-1]), r[-1]) for r in own if r["known"] == known]
                                                            for known in (False, True)])
    return SpanClassifier(**models)


def personal_spans(docs: DataFrame, classifier: SpanClassifier | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns, or the like where their names are taken:
    ``fixed_spans`` in the fixed formats and ``more_spans`` that the classifier
    adds.  Spans are (rank in KINDS, start, stop) in code points.  Null texts
    have none."""
    classifier = classifier or fit_span_classifier(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    fixed, more = fresh(docs, "fixed_spans"), fresh(docs, "more_spans")
    return docs.withColumn(fixed, fixed_formats(text)).withColumn(
        more, F.filter(loose_formats(text, F.col(fixed)), lambda s: classifier.accepts(text, s)))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"),
                                                                 s["stop"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["rank"].alias("rank"))))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(s["stop"].alias("at"), F.concat(state["out"], gap, F.get(names, s["rank"])).alias("out"))
                      ).otherwise(F.struct(F.greatest(state["at"], s["stop"]).alias("at"), state["out"].alias("out")))

    whole = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
