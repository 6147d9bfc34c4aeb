"""Personal data in texts: patterns, and secrets by weak supervision.

E-mail and network addresses, card and telephone numbers follow from patterns
and their checks.  Secrets such as access tokens have no pattern that settles
them.  For these, labelers that know shapes, telling words and surroundings
vote on every long mixed string of the corpus; expectation-maximisation over
the vote counts estimates how reliable each labeler is, and the probabilities
it gives train the classifier that decides on each string.

Everything that runs over the texts is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents

# Runs are taken whole and without going back: a failed start is never tried
# again further on in the same run, so long texts take time in proportion.
LOCAL, HOST, CODE = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "[A-Za-z0-9_+/=-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?<!{CODE})(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z]){CODE}{{16,}}+",
}
BASE = ("email", "ip", "card", "phone")
#: The text that a pattern's matches must hold; spares a search in most texts.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}

#: Matches that are gathered in one array before it joins the others.
RUN = 256

SECRET_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential")
PUBLIC_WORDS = ("version", "isbn", "issn", "doi", "commit", "revision", "checksum", "figure", "page")


def digits(word: Column) -> Column:
    return F.regexp_replace(word, "[^0-9]", "")


def base_check(kind: str, word: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(word, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits(word)).between(16, 19) & F.call_function("luhn_check", digits(word))
    if kind == "phone":
        return F.length(digits(word)).between(8, 15)
    return F.lit(True)


def pieces(text: Column, kind: str) -> Column:
    """The matches of a kind with the text before and after each; the last
    piece has only text before."""
    sign = F.contains(text, F.lit(SIGNS[kind])) if kind in SIGNS else F.lit(True)
    gaps = F.when(sign, F.split(text, PATTERNS[kind], -1)).otherwise(F.array(text))
    words = F.when(sign, F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))).otherwise(F.array().cast("array<string>"))
    after = F.slice(gaps, 2, F.greatest(F.size(gaps) - 1, F.lit(0)))
    return F.arrays_zip(gaps.alias("before"), words.alias("word"), after.alias("after"))


def spans(text: Column, kind: str, check: Callable[[Column], Column]) -> Column:
    """``kind:start:end`` of the matches that pass ``check``, in code points."""
    length = lambda part: F.coalesce(F.char_length(part), F.lit(0))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + length(piece["before"])
        end = start + length(piece["word"])
        name = F.concat_ws(":", F.lit(kind), start, end)
        kept = piece["word"].isNotNull() & check(piece)
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["found"], F.array(name)))
                        .otherwise(done["found"]).alias("found"))

    # Adding to an array copies it, so matches are gathered in short runs, each
    # of which starts where the one before it ended.
    begin = lambda at: F.struct(at.alias("at"), F.array().cast("array<string>").alias("found"))
    runs = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")),
                                    lambda i: F.slice(all_, i * RUN + 1, RUN))
    gather = lambda all_: F.aggregate(runs(all_), F.array(begin(F.lit(0))), lambda done, run: F.concat(
        done, F.array(F.aggregate(run, begin(F.element_at(done, -1)["at"]), step))))
    # The array of one element gives the pieces a name, so that they are found once.
    return F.flatten(F.transform(F.get(F.transform(F.array(pieces(text, kind)), gather), F.lit(0)), lambda done: done["found"]))


def masked(text: Column, kind: str, check: Callable[[Column], Column]) -> Column:
    """The text with the kind's name in place of each match that passes."""
    shown = lambda piece: F.concat(piece["before"], F.when(piece["word"].isNull(), "").when(
        check(piece), f"[{kind.upper()}]").otherwise(piece["word"]))
    return F.array_join(F.transform(pieces(text, kind), shown), "")


# Secrets -------------------------------------------------------------------

def votes(piece: Column) -> list[Column]:
    """What each labeler says of a string: 1 secret, -1 not, 0 nothing."""
    word, before = piece["word"], F.right(piece["before"], F.lit(40))
    told = F.lower(F.regexp_extract(before, r"([A-Za-z]+)[^A-Za-z]*$", 1))
    return [
        F.when(word.rlike("^(?:[0-9a-f]{32,}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{30,}|sk-[0-9A-Za-z-]{20,})$"), 1)
        .when(word.rlike("^[A-Za-z]+[-_]?[0-9]{1,4}$|^[0-9]{1,4}[-_]?[A-Za-z]+$"), -1).otherwise(0),
        F.when(told.isin(*SECRET_WORDS), 1).when(told.isin(*PUBLIC_WORDS), -1).otherwise(0),
        F.when(before.rlike("[=:]\\s*[\"']?$"), 1).when(before.rlike("[/.,?&#]$|\\w\\s$"), -1).otherwise(0),
    ]


def traits(piece: Column) -> list[Column]:
    """Features of a string, each a small number from 0."""
    word = piece["word"]
    share = F.length(digits(word)) / F.length(word)
    return [
        F.least(F.floor(F.length(word) / 8), F.lit(7)).cast("int"),
        F.least(F.floor(share * 6), F.lit(5)).cast("int"),
        word.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]").cast("int"),
        (piece["before"].rlike("[\"'`]$") & piece["after"].rlike("^[\"'`]")).cast("int"),
    ]


def learn_reliability(counts: dict[tuple[int, ...], float], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a string is a secret, for each combination of votes.

    Each labeler has its own distribution of votes on secrets and on other
    strings; a few assumed votes keep those from 0 and tell the sides apart.
    """
    labelers = range(len(next(iter(counts), ())))
    chance = {v: 1 / (1 + exp(-2.0 * sum(v))) for v in counts}
    for _ in range(steps):
        sides = []
        for side in (lambda v: chance[v], lambda v: 1 - chance[v]):
            own = 1 if not sides else -1
            weight = sum(n * side(v) for v, n in counts.items())
            rates = [{vote: (sum(n * side(v) for v, n in counts.items() if v[i] == vote) + (4 if vote == own else 1))
                      / (weight + 6) for vote in (-1, 0, 1)} for i in labelers]
            sides.append((weight + 1, rates))
        odds = {v: log(sides[0][0] / sides[1][0]) + sum(log(sides[0][1][i][v[i]] / sides[1][1][i][v[i]]) for i in labelers)
                for v in counts}
        chance = {v: 1 / (1 + exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chance


def train(docs: DataFrame) -> Callable[[Column], Column]:
    """The secret classifier, learned from all strings in ``docs (text)``.

    Only counts per combination of votes and features leave the cluster: some
    thousands, whatever the size of the corpus.
    """
    piece = F.explode(F.filter(pieces(F.coalesce("text", F.lit("")), "secret"), lambda p: p["word"].isNotNull()))
    found = docs.select(piece.alias("piece"))
    said, has = votes(found["piece"]), traits(found["piece"])
    rows = [(tuple(r["votes"]), tuple(r["traits"]), r["n"]) for r in found.groupBy(
        F.array(*said).alias("votes"), F.array(*has).alias("traits")).agg(F.count("*").alias("n")).collect()]
    counts: dict[tuple[int, ...], float] = {}
    for v, _, n in rows:
        counts[v] = counts.get(v, 0) + n
    chance = learn_reliability(counts)

    # Naive Bayes on features and votes, trained on the estimated labels.
    sizes = [8, 6, 2, 2] + [3] * len(said)
    secret = [[1.0] * size for size in sizes]
    other = [[1.0] * size for size in sizes]
    for v, t, n in rows:
        for i, value in enumerate((*t, *(vote + 1 for vote in v))):
            secret[i][value] += n * chance[v]
            other[i][value] += n * (1 - chance[v])
    total = [sum(side[0]) for side in (secret, other)]
    weights = [[log(a / sum(s) / (b / sum(o))) for a, b in zip(s, o)] for s, o in zip(secret, other)]

    def is_secret(piece: Column) -> Column:
        values = [*traits(piece), *(vote + 1 for vote in votes(piece))]
        scores = [F.element_at(F.array(*map(F.lit, w)), value + 1) for w, value in zip(weights, values)]
        return F.lit(log(total[0] / total[1])) + sum(scores[1:], scores[0]) > 0

    return is_secret


def checks(docs: DataFrame) -> dict[str, Callable[[Column], Column]]:
    return {kind: lambda piece, kind=kind: base_check(kind, piece["word"]) for kind in BASE} | {"secret": train(docs)}


def private_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with one column of spans per kind: an array of
    ``kind:start:end``, counted in code points, the end exclusive.

    A null text counts as empty and has no spans.  Kinds are searched
    independently and may overlap.  Columns named as a kind are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({kind: spans(text, kind, check) for kind, check in checks(docs).items()})


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as
    ``[EMAIL]``; ``n_chars``, where there is one, follows.  Null texts stay null."""
    text = F.col("text")
    for kind, check in sorted(checks(docs).items(), key=lambda item: item[0] != "card"):
        docs = docs.withColumn("text", F.when(text.isNotNull(), masked(text, kind, check)))
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = private_spans(documents(spark, folder).select("doc_id", "text"))
    base = F.concat(*BASE)
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, "secret"), ",").alias("spans"))
