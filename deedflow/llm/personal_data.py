"""Finding personal data with weakly supervised labelers, in built-in Spark functions only.

E-mail addresses, IP addresses, payment cards and phone numbers in their
standard forms are always reported.  Other long numbers, bank accounts,
document numbers and full names are candidates.  Three labelers vote on every
span: its pattern, a gazetteer of known names and beginnings of numbers, and
the words before it.  Expectation-maximisation over the counts of vote
patterns estimates how far each labeler can be trusted, and a logistic
regression fitted to the resulting probabilities decides on the candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product
from math import prod
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.tables import read_table
from deedflow.session import materialize

#: Possessive quantifiers and look-behinds find the same matches as the plain forms without retrying inside a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Given names that are common in English-speaking countries.
GIVEN_NAMES = (
    "Alexander Alice Amanda Amy Andrea Andrew Angela Anna Anthony Barbara Benjamin Betty Brian Carol Catherine Charles Christine "
    "Christopher Cynthia Daniel David Deborah Donald Donna Dorothy Edward Elizabeth Emily Emma Eric Frank Gary George Hannah Heather "
    "Helen Henry Jack Jacob James Jane Janet Jason Jennifer Jessica Joan John Jonathan Joseph Joshua Julia Karen Katherine Kenneth "
    "Kevin Kimberly Larry Laura Linda Lisa Margaret Maria Mark Martha Mary Matthew Melissa Michael Michelle Nancy Nicholas Nicole "
    "Olivia Pamela Patricia Patrick Paul Peter Rachel Raymond Rebecca Richard Robert Ronald Ruth Ryan Samantha Samuel Sandra Sarah "
    "Scott Sharon Sophia Stephanie Stephen Steven Susan Thomas Timothy Victoria Virginia William")
#: Candidates, none of them part of a longer word, and how the matches of each kind begin.
CANDIDATES = {
    "number": r"[0-9(](?:[ ().-]{0,2}[0-9]){6,18}+(?![\p{L}0-9_]|[.-][\p{L}0-9])",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9_])",
    "document": r"[A-Z]{1,2}[0-9]{6,9}(?![\p{L}0-9_]|[.-][\p{L}0-9])",
    "name": rf"(?=[A-Z][a-z]+ [A-Z])(?:{'|'.join(GIVEN_NAMES.split())})(?: [A-Z]\.)? [A-Z][\p{{L}}'-]*\p{{Ll}}(?![\p{{L}}0-9_])",
}
CANDIDATE = rf"(?<![\p{{L}}0-9._+-])(?=[0-9(A-Z])(?:{'|'.join(CANDIDATES.values())})"

#: Beginnings of numbers that are given to people: calling codes, card issuers.
KNOWN_START = r"^(?:\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-8])|4|5[1-5]|3[47]|6011)"
PERSONAL_WORDS = (r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|card|visa|account|iban|ssn|passport|licen[cs]e|reach me|my number|"
                  r"name is|dear|mr|mrs|ms|patient|regards|sincerely)\b[^\n]{0,12}$")
OTHER_WORDS = r"(?i)(?:\b(?:version|order|invoice|isbn|issn|page|total|price|part|serial|build|id)\b[^\n]{0,6}|[$#=])$"

SPANS = "array<struct<kind:string,start:int,stop:int,match:string,before:string>>"
#: Matches of a text that are placed at a time.
BLOCK = 256
#: Characters before a span that the context labeler reads, back to the match before at most.
CONTEXT = 30
VOTES = ("pattern", "gazetteer", "context")
#: Votes against the truth, abstentions and votes for it that each labeler is credited with at first.
PRIOR = (1, 3, 6)
FEATURES = (*VOTES, "separators", "digits")


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their places in code points; the end is exclusive.

    The places follow from the lengths of the matches and of the text between them.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(between, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), match.alias("match")))
    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]
        end = first + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), end.alias("stop"),
                        pair["match"].alias("match"), pair["before"].alias("before"))
        return F.when(pair["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(block, start, add, lambda inner: F.struct(
            inner["at"].alias("at"), F.concat(state["blocks"], F.array(inner["spans"])).alias("blocks")))

    def place(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first + 1, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))

    # Arrays are copied as they grow: blocks keep that short in texts with very many matches.
    # As an element of an array, the pairs are computed once, however often they are used.
    return F.transform(F.array(pairs), place)[0]


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_valid(kind: str) -> Callable[[Column], Column]:
    """The check that a span of a kind must pass."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["match"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
        "card": lambda s: F.length(digits(s["match"])).between(13, 19) & F.call_function("luhn_check", digits(s["match"])),
        "phone": lambda s: F.length(digits(s["match"])).between(9, 15),
    }
    return checks[kind]


def is_account(match: Column) -> Column:
    """Whether the check digits of an international bank account number are right."""
    plain = F.replace(match, F.lit(" "))
    signs = F.regexp_extract_all(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), F.lit("[A-Z0-9]"), F.lit(0))
    values = F.transform(signs, lambda sign: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def overlaps(placed: Column, span: Column) -> Column:
    """Whether a span overlaps any of ``placed``, which are in order and apart from each other.

    Only the last one that starts before the span's end can; a binary search finds it.
    """
    size = F.size(placed)
    steps = F.when(size > 0, F.sequence(F.floor(F.log2(size)).cast("int"), F.lit(0), F.lit(-1))).otherwise(F.array().cast("array<int>"))

    def narrow(n: Column, power: Column) -> Column:
        more = n + F.call_function("shiftleft", F.lit(1), power)
        return F.when((more <= size) & (F.get(placed, more - 1)["start"] < span["stop"]), more).otherwise(n)

    return F.coalesce(F.get(placed, F.aggregate(steps, F.lit(0), narrow) - 1)["stop"] > span["start"], F.lit(False))


def with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the standard spans of each document (``base``) and its ``candidates``, apart from those."""
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("doc_id", *(F.filter(spans(F.col("text"), kind, p), is_valid(kind)).alias(kind) for kind, p in PATTERNS.items()),
                        spans(F.col("text"), "", CANDIDATE).alias("candidates"))
    apart = F.filter("candidates", lambda c: ~reduce(or_, (overlaps(F.col(kind), c) for kind in PATTERNS)))
    return found.select("doc_id", F.concat(*PATTERNS).alias("base"), F.transform(apart, with_kind).alias("candidates"))


def with_kind(span: Column) -> Column:
    """A candidate with its kind, which follows from its first characters and its length."""
    match = span["match"]
    kind = (F.when(match.rlike("^[0-9(]"), "number").when(match.rlike("^[A-Z][a-z]"), "name")
            .when(F.length(match) > 11, "account").otherwise("document"))
    return span.withField("kind", kind)


def voted(span: Column) -> Column:
    """A span with the labelers' votes (1 personal, -1 not, 0 none) and its shape."""
    kind, n = span["kind"], F.length(digits(span["match"]))
    votes = {
        "pattern": F.when(kind.isin(*PATTERNS), 1).when(kind == "account", F.when(is_account(span["match"]), 1).otherwise(-1))
        .when((kind != "number") | n.isin(9, 10, 11), 0).otherwise(-1),
        "gazetteer": F.when((kind == "number") & (n > 11), -1)  # a card number that fails its check
        .when(kind.isin("email", "name") | span["match"].rlike(KNOWN_START), 1).otherwise(0),
        "context": F.when(span["before"].rlike(PERSONAL_WORDS), 1).when(span["before"].rlike(OTHER_WORDS), -1).otherwise(0),
        "separators": span["match"].rlike("[ ().-]").cast("int"), "digits": F.least(n, F.lit(20)),
    }
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
                    *(vote.cast("double").alias(name) for name, vote in votes.items()))


def reliabilities(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that a span is personal for each pattern of votes, by expectation-maximisation.

    The labelers are taken as independent given the truth, and as right more
    often than wrong until the counts tell otherwise.  There are 27 patterns,
    so this is arithmetic on a few numbers.
    """
    patterns = list(product((-1, 0, 1), repeat=len(VOTES)))
    belief = {votes: (0.1, 0.5, 0.9)[(sum(votes) > 0) - (sum(votes) < 0) + 1] for votes in patterns}
    for _ in range(rounds):
        chance = {}
        for truth in (0, 1):
            mass = {v: n * (belief[v] if truth else 1 - belief[v]) for v, n in counts.items()}
            total = sum(mass.values()) + sum(PRIOR)
            chance[truth] = total / (sum(counts.values()) + 2 * sum(PRIOR))
            for labeler, vote in product(range(len(VOTES)), (-1, 0, 1)):
                prior = PRIOR[vote + 1 if truth else 1 - vote]
                chance[truth, labeler, vote] = (prior + sum(m for v, m in mass.items() if v[labeler] == vote)) / total
        for votes in patterns:
            yes, no = (chance[t] * prod(chance[t, i, v] for i, v in enumerate(votes)) for t in (1, 0))
            belief[votes] = yes / (yes + no)
    return belief


def span_classifier(found: DataFrame) -> list[float]:
    """Weights for ``FEATURES`` and a constant, fitted to the labelers' combined votes over all spans.

    Spans are first counted by votes and shape, a few hundred rows at most.
    Each pattern of votes counts once more, so that few spans suffice.
    """
    # The outer form keeps Spark from testing for spans first, which would search the text again for each candidate.
    votes = found.select(F.inline_outer(F.transform(F.concat("base", "candidates"), voted))).where("kind is not null")
    counted = materialize(votes.groupBy(*FEATURES).count(), "vote-counts")
    counts = {tuple(int(r[v]) for v in VOTES): r["n"] for r in counted.groupBy(*VOTES).agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return [0.0] * len(FEATURES) + [-1.0]
    each = found.sparkSession.range(3 ** len(VOTES)).select(
        *((F.floor(F.col("id") / 3**i) % 3 - 1).cast("double").alias(v) for i, v in enumerate(VOTES)),
        F.lit(0.5).alias("separators"), F.lit(10.0).alias("digits"), F.lit(1).cast("long").alias("count"))
    pairs = [x for votes, p in reliabilities(counts).items() for x in (F.lit(",".join(map(str, votes))), F.lit(p))]
    belief = F.create_map(*pairs)[F.concat_ws(",", *(F.col(v).cast("int") for v in VOTES))]
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), belief.alias("p")), F.struct(F.lit(0.0).alias("label"), (1 - belief).alias("p"))))
    rows = counted.unionByName(each).select("*", sides.alias("side")).select(
        *FEATURES, "side.label", (F.col("side.p") * F.col("count")).alias("weight"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    return [*map(float, model.coefficients), float(model.intercept)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal-data spans of every document.

    ``doc_id``, counts of the standard kinds, ``base_sha256`` (SHA-256 of the
    standard spans as ``kind:start:end``, by kind, then start) and ``spans``
    (all spans; after the standard kinds ``number``, ``account``, ``document``
    and ``name``).  A null text has none; every input row gives one row.
    """
    found = with_spans(docs)
    *weights, constant = span_classifier(found)

    def accepted(s: Column) -> Column:
        votes = voted(s)
        return sum((F.lit(w) * votes[name] for w, name in zip(weights, FEATURES)), F.lit(constant)) > 0

    def of_kind(column: str, kind: str) -> Column:
        return F.filter(column, lambda s: s["kind"] == kind)

    def written(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    judged = found.select("doc_id", "base", F.filter("candidates", accepted).alias("added"))
    return judged.select(
        "doc_id", *(F.size(of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", *(of_kind("added", kind) for kind in CANDIDATES))).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal-data spans of all ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
