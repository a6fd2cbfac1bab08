"""Personal data in texts: exact patterns, and secrets found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Keys, tokens and passwords have no fixed form.  For these, three labelers
vote on each word that mixes letters and digits: its pattern, a gazetteer of
words before it, and the assignment that it stands in.  Expectation
maximisation estimates how reliable each labeler is.  The resulting
probabilities train a classifier on the form of the word, which decides.

All work on texts is done by Spark's own functions.  Fitting sees only the
counts of vote and form patterns, at most ``2 ** 8`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "secret")
# Possessive quantifiers and the look-behinds keep long runs linear; a match
# starts a run of its characters or follows the match before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_@.+-])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{8,}+(?![@.+-][A-Za-z0-9])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GAZETTEER = r"(?i)(?:password|passwd|secret|token|credential|api[_-]?key|access[_-]?key|auth)\W{0,5}$"
ASSIGNED = r"[=:]\s*[\"']?$"
SECRET_FORM = r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{12,}|gh[a-z]_[A-Za-z0-9]{20,}|sk_[A-Za-z0-9_]{16,})$"
VOTES = ("by_form", "by_gazetteer", "by_assignment")
FORMS = {
    "long": "^.{12,}$", "hexadecimal": "^[0-9a-f]+$", "capitals": "^[0-9A-Z]+$",
    "three_digits": "^(?:[^0-9]*[0-9]){3}", "three_letters": "^(?:[^A-Za-z]*[A-Za-z]){3}",
}
_CHUNK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _sums(values: Column) -> Column:
    """Running sums of an array of integers."""
    empty = F.array().cast("array<int>")
    return F.aggregate(values, empty, lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))


def _running(values: Column) -> Column:
    """Running sums in chunks, so that a text with very many matches stays cheap."""
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _CHUNK).cast("int"))
    inside = F.transform(starts, lambda k: _sums(F.slice(values, k * _CHUNK + 1, F.lit(_CHUNK))))
    return _let(inside, lambda parts: _let(
        _sums(F.transform(parts, lambda p: F.try_element_at(p, F.lit(-1)))),
        lambda heads: F.flatten(F.transform(parts, lambda p, k: F.transform(p, lambda x: x + F.coalesce(F.get(heads, k - 1), F.lit(0))))),
    ))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches as an array of (start, end, found, before); offsets count code points.

    ``before`` is the text between the match and the one before it.
    """
    # The mark must not occur in the text; its stand-in is in no pattern either.
    marked = F.regexp_replace(F.regexp_replace(text, "\x01", "\x02"), f"({pattern})", "\x01$1\x01")
    found = _let(F.split(marked, "\x01"), lambda parts: _let(
        _running(F.transform(parts, F.char_length)),
        lambda ends: F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
            lambda k: F.struct(
                F.get(ends, k - 1).alias("start"), F.get(ends, k).alias("end"), F.get(parts, k).alias("found"), F.get(parts, k - 1).alias("before")
            ),
        ),
    ))
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    size = F.length(digits)
    values = F.transform(F.sequence(F.lit(1), size), lambda k: F.substring(digits, k, F.lit(1)).cast("int") * F.when((size - k) % 2 == 1, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        size = F.length(_digits(found))
        return F.when(size.between(13, 19), _luhn(_digits(found))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _posterior(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of a secret for each pattern of votes, by expectation maximisation.

    Each labeler has a rate of yes-votes for secrets and one for other words.
    Both start from, and are held near, those of a fairly good labeler.
    """
    total = sum(counts.values())
    prior, hit, slip = 0.5, [0.8, 0.6, 0.6], [0.02, 0.05, 0.1]
    hold = 1 + total
    first = (list(hit), list(slip))
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes = prior * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            no = (1 - prior) * math.prod(s if v else 1 - s for v, s in zip(votes, slip))
            chance[votes] = yes / (yes + no)
        some = sum(n * chance[v] for v, n in counts.items())
        prior = (some + 1) / (total + 2)
        for k in range(len(hit)):
            hit[k] = (sum(n * chance[v] * v[k] for v, n in counts.items()) + hold * first[0][k]) / (some + hold)
            slip[k] = (sum(n * (1 - chance[v]) * v[k] for v, n in counts.items()) + hold * first[1][k]) / (total - some + hold)
    return chance


def fit_secrets(candidates: DataFrame) -> list[float]:
    """Weights of the forms, and last the constant, of a logistic classifier of ``candidates`` (votes, forms)."""
    rows = [(tuple(r["votes"]), tuple(r["forms"]), r["count"]) for r in candidates.groupBy("votes", "forms").count().collect()]
    by_votes: dict[tuple[int, ...], float] = {}
    for votes, _, n in rows:
        by_votes[votes] = by_votes.get(votes, 0) + n
    chance = _posterior(by_votes)
    total = sum(n for _, _, n in rows) or 1
    weights = [0.0] * (len(FORMS) + 1)
    for _ in range(500):
        slope = [0.001 * w for w in weights]
        for votes, forms, n in rows:
            x = (*forms, 1)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - chance[votes]
            for k, v in enumerate(x):
                slope[k] += n / total * error * v
        weights = [w - 1.0 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, an array of (kind, start, end) for every document.

    Spans are ordered by kind as in ``KINDS``, then by start; offsets count
    code points and ends are exclusive.  Null and empty texts have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digits = body.rlike("[0-9]")
    none = F.array().cast("array<struct<start:int,end:int>>")

    def plain(kind: str) -> Column:
        right = F.filter(matches(body, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
        spans = F.transform(right, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
        return F.when(F.contains(body, F.lit("@")) if kind == "email" else digits, spans).otherwise(none).alias(kind)

    def bits(tests: list[Column]) -> Column:
        return F.array(*[t.cast("int") for t in tests])

    words = F.transform(matches(body, PATTERNS["secret"]), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        bits([m["found"].rlike(SECRET_FORM), F.right(m["before"], F.lit(24)).rlike(GAZETTEER), F.right(m["before"], F.lit(8)).rlike(ASSIGNED)]).alias("votes"),
        bits([m["found"].rlike(form) for form in FORMS.values()]).alias("forms"),
    ))
    words = F.when(digits, words).otherwise(F.array().cast("array<struct<start:int,end:int,votes:array<int>,forms:array<int>>>"))
    found = stored(docs.select(F.col(key).alias("__key"), *[plain(k) for k in KINDS[:-1]], words.alias("words")), "personal-data")
    weights = fit_secrets(found.select(F.inline("words")).select("votes", "forms"))

    def score(word: Column) -> Column:
        return sum((word["forms"][k] * w for k, w in enumerate(weights[:-1])), F.lit(weights[-1]))

    chosen = F.filter("words", lambda w: score(w) > 0)

    def named(kind: str) -> Column:
        spans = chosen if kind == "secret" else F.col(kind)
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select(F.col("__key").alias(key), F.concat(*map(named, KINDS)).alias("spans"))
