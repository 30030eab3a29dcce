"""Personal data in text, by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers that pass their format's
checks always count. Looser candidates, such as names after a title, need more evidence.
Labelers look at a candidate's format, at word lists and at the words before it, and vote.
Expectation-maximisation estimates how reliable each labeler is, and its probabilities
train the classifier that decides. Each kind has its own estimates and classifier, so
that a rare kind is found as well among very many plain numbers. Texts are only handled by Spark's own functions; the
driver sees counts of vote and feature combinations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_texts, written
from tidemark.llm.spans import Kind, find_spans, joined_spans

LOCAL = "A-Za-z0-9._%+-"
# A match can only begin where a run of its characters does, or right after another match.
KINDS = [
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Kind("id", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", r"[0-9]-[0-9]"),
    Kind("iban", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])", "[A-Z]{2}[0-9]{2}"),
    Kind("name", r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
         r"(?:Mr|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor)"),
]
BASE = ("email", "ip", "card", "phone")
ACCEPTED = 0.9  # probability from which a looser candidate counts
CONTEXT = 40  # characters before a candidate that labelers read
BELIEF = 10  # votes that weigh as much as what is assumed of a labeler

# Gazetteers: frequent first names, top-level domains and calling codes.
FIRST_NAMES = ("Anna|Ana|Carlos|Carmen|Claire|David|Elena|Emma|Hans|James|Jan|Jean|John|José|Juan|Julia|Karl|Laura|Lucas|"
               "Maria|María|Marie|Mary|Michael|Paul|Peter|Pierre|Robert|Sarah|Sofia|Thomas|William")
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|at|ch|mx|ar|ca|au"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
FOR_PERSONS = r"(?i)\b(e-?mail|mail|contact|phone|tel|telefon|teléfono|téléphone|call|mobile|fax|card|visa|account|iban|konto|name|ssn|social security|address|ip)\b"
FOR_THINGS = r"(?i)\b(version|release|build|isbn|issn|doi|order|invoice|item|sku|serial|part|model|article|page|section|figure)\b"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda digit, at: F.when(
        at % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digit.cast("int"))).otherwise(digit.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + F.coalesce(digit, F.lit(0))) % 10 == 0


def _bank_check(account: Column) -> Column:
    """Whether an IBAN's check digits are right: read as a number with its first four characters last, it leaves 1 modulo 97."""
    plain = F.replace(account, F.lit(" "))
    places = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def add(rest: Column, place: Column) -> Column:
        return F.when(place >= "A", rest * 100 + F.ascii(place) - 55).when(place != "", rest * 10 + F.ascii(place) - 48).otherwise(rest) % 97

    return F.aggregate(places, F.lit(0), add) == 1


def _valid() -> Column:
    """Whether a match passes its format's checks. A name has none."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    size, kind = F.char_length(digits), F.col("kind")
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.col("value").rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|\z)){4}"))
            .when(kind == "card", F.when(size.between(14, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(10, 15))
            .when(kind == "id", ~F.col("value").rlike("^(000|666|9)|-00-|-0000"))
            .when(kind == "iban", _bank_check(F.col("value"))).otherwise(False))


def _votes() -> list[Column]:
    """One vote of each labeler: 1 for personal data, 0 against, -1 for no opinion."""
    kind, value, before = F.col("kind"), F.col("value"), F.col("before")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0).otherwise(-1)

    form = F.when(kind == "name", 1).otherwise(F.col("valid").cast("int"))
    listed = (F.when(kind == "email", vote(value.rlike(rf"(?i)\.({DOMAINS})\z"), F.lit(True)))
              .when(kind == "ip", vote(~value.rlike(r"^(0|10|127|192\.168|255)\."), F.lit(True)))
              .when(kind == "card", vote(value.rlike("^(3[47]|4|5[1-5]|6011|65)"), F.lit(True)))
              .when(kind == "phone", vote(value.rlike(rf"^\+({CALLING_CODES})"), F.lit(True)))
              .when(kind == "iban", vote(value.rlike("^(AT|BE|CH|DE|ES|FR|GB|IT|NL|PL|PT)"), F.lit(True)))
              .when(kind == "name", vote(value.rlike(rf"\x20({FIRST_NAMES})\b"), F.lit(False))).otherwise(-1))
    return [form, listed, vote(before.rlike(FOR_PERSONS), before.rlike(FOR_THINGS))]


def _features() -> list[Column]:
    """What the classifier sees of a span: 0 or 1 for its kind, form and surroundings."""
    kind, value, before = F.col("kind"), F.col("value"), F.col("before")
    return [*(kind == k.name for k in KINDS), F.col("valid"), before.rlike(FOR_PERSONS), before.rlike(FOR_THINGS),
            before.rlike(r"[:=(<]\s*\z"), value.rlike(r"\x20"), F.char_length(value) > 12,
            value.rlike(rf"\x20({FIRST_NAMES})\b")]


def label_chances(votes: Sequence[tuple[tuple[int, ...], int]], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability of a true label for each combination of votes, by expectation-maximisation.

    ``votes`` has combinations and their counts. How often each labeler says yes to a true and
    to a false candidate is estimated from how it agrees with the others. Before that it is
    assumed to be right four times in five, which a few votes outweigh. A labeler that always says the same
    cannot be judged by its votes and keeps the assumption. True and false candidates
    are taken to be equally likely; else a vote that all share would prove itself.
    """
    width = len(votes[0][0]) if votes else 0
    right, wrong = [0.8] * width, [0.2] * width
    judged = [i for i in range(width) if {0, 1} <= {v[i] for v, _ in votes}]
    chances: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for vote, _ in votes:
            yes = no = 0.0
            for i, v in enumerate(vote):
                if v >= 0:
                    yes += math.log(right[i] if v else 1 - right[i])
                    no += math.log(wrong[i] if v else 1 - wrong[i])
            chances[vote] = 1 / (1 + math.exp(max(-500.0, min(500.0, no - yes))))
        for i in judged:
            cast = [(v[i], n * chances[v], n * (1 - chances[v])) for v, n in votes if v[i] >= 0]
            right[i] = (0.8 * BELIEF + sum(t for v, t, _ in cast if v)) / (BELIEF + sum(t for _, t, _ in cast))
            wrong[i] = (0.2 * BELIEF + sum(f for v, _, f in cast if v)) / (BELIEF + sum(f for _, _, f in cast))
    return chances


def fit_classifier(examples: Sequence[tuple[tuple[int, ...], float, int]]) -> list[float]:
    """Logistic regression on (features, probability, count) examples; the last weight is the bias.

    Newton's method runs until the weights stand still, so that a single example counts
    among any number of others.
    """
    if not examples:
        return [0.0] * (len(_FEATURE_NAMES) + 1)
    rows = np.array([(*features, 1) for features, *_ in examples], dtype=float)
    chances, counts = (np.array(column, dtype=float) for column in list(zip(*examples))[1:])
    ridge = max(0.01, 1e-9 * counts.sum())
    weights = np.zeros(rows.shape[1])

    def loss(weights: np.ndarray) -> float:
        odds = rows @ weights
        return float((counts * (np.logaddexp(0, odds) - chances * odds)).sum() + ridge / 2 * weights @ weights)

    for _ in range(100):
        found = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (counts * (found - chances)) + ridge * weights
        bend = (rows.T * (counts * found * (1 - found))) @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and abs(step).max() > 1e-6:
            step /= 2
        weights = weights - step
        if abs(step).max() <= 1e-6:
            break
    return weights.tolist()


_FEATURE_NAMES = [*(k.name for k in KINDS), *"valid persons things opened spaced long first_name".split()]


def personal_spans(documents: DataFrame) -> DataFrame:
    """Every candidate span of ``documents`` with ``valid``, ``chance`` and ``personal``.

    Each row of the input has at least one row here, with a null ``kind`` if it has no
    candidates. ``row`` tells repeated rows apart.
    """
    rows = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    found = find_spans(rows, KINDS, CONTEXT).withColumn("valid", F.coalesce(_valid(), F.lit(False)))
    spans = written(found.select("*", F.array(*_votes()).alias("votes"), F.array(*(
        F.coalesce(f.cast("int"), F.lit(0)) for f in _features())).alias("features")).drop("value", "before"), "spans")
    # At most one row for each combination of a few votes and yes/no features.
    counts = spans.where("kind is not null").groupBy("kind", "votes", "features").count().collect()
    chance = F.lit(None).cast("double")
    for kind in sorted({r[0] for r in counts}):
        own = sorted((tuple(r[1]), tuple(r[2]), r[3]) for r in counts if r[0] == kind)
        by_votes: dict[tuple[int, ...], int] = {}
        for votes, _, count in own:
            by_votes[votes] = by_votes.get(votes, 0) + count
        chances = label_chances(list(by_votes.items()))
        weights = fit_classifier([(features, chances[votes], count) for votes, features, count in own])
        odds = sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        chance = F.when(F.col("kind") == kind, 1 / (1 + F.exp(-odds))).otherwise(chance)
    personal = F.when(F.col("kind").isin(*BASE), F.col("valid")).otherwise(chance >= ACCEPTED)
    return spans.withColumn("chance", chance).withColumn("personal", F.col("kind").isNotNull() & personal)


def personal_data(documents: DataFrame) -> DataFrame:
    """Counts and positions of personal data in every row of ``documents``.

    Null texts are empty, and texts without findings have zero counts and empty ``spans``.
    Repeated rows, and rows with a null ``doc_id``, each give their own result.
    """
    base = F.col("personal") & F.col("kind").isin(*BASE)
    return (personal_spans(documents).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        *(F.count_if(F.col("personal") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in BASE),
        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("personal")).alias("spans")).drop("row"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_texts(spark, tables_dir))
