"""Personal data by shape, and unseen identifiers by the words that lead up to them.

Mail addresses, IP addresses, payment cards and phone numbers are found by their shape and seed a
bootstrap. The word before a seed is a lexical pattern, and so are the two words before it. A pattern is as good as the share of its
distinct identifiers that are known to be of one kind; what good patterns lead up to becomes known in turn
and vouches for further patterns in the next round. Texts are read once; the rounds work on the graph of
patterns and identifiers. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import text as text_of
from plantwatch.llm.shared import computed

#: Each expression finds what the plain one finds, but gives up a run of letters or digits at once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
EXPRESSIONS = (EMAIL, IP, CARD, PHONE)
#: Words with a digit or an at sign: what may follow a pattern.
NUMBERED = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Of those, what may be an identifier.
IDENTIFIER = r"^(?=.{6,64}$)(?:[^0-9]*[0-9]){4}|^[^@]+@[^@]+$"
SMALL_NUMBER = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
ROUNDS = 3
#: Known identifiers that a pattern needs, and the share of those that it leads up to.
LEAST_KNOWN, LEAST_SHARE = 3, 0.6
CONTEXT_CHARS = 80


def matches(text: Column, expression: str) -> Column:
    """Start, end and value of each match."""
    parts = F.arrays_zip(F.split(text, expression, -1).alias("before"), F.regexp_extract_all(text, F.lit(expression), F.lit(0)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], one)).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("found"))
    return F.aggregate(parts, empty, step, lambda state: state["found"])


def context(text: Column, start: Column) -> Column:
    """The characters before a match, whatever they belong to."""
    return F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum up to a multiple of ten."""
    places = F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & passes_luhn(digits(value))
    return F.length(digits(value)).between(10, 15) if kind == "phone" else F.lit(True)


def of_kind(rank: int, text: Column, whole: Column) -> Column:
    """The matches of a kind that hold, with the kind and its rank."""
    kind = KINDS[rank]
    found = F.filter(matches(text, EXPRESSIONS[rank]), lambda m: holds(kind, m["value"]))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["value"].alias("value"), context(whole, m["start"]).alias("before")))


def by_shape(text: str) -> Column:
    """All matches of the four kinds that hold, by start and then kind. Texts without a kind's sign aren't searched for it."""
    return F.array_sort(F.concat(*(
        of_kind(rank, F.when(F.contains(F.col(text), F.lit(sign)), F.col(text)).otherwise(F.lit("")), F.col(text)) for rank, sign in enumerate(("@", ".", "", "+")))))


def patterns(before: Column) -> Column:
    """The last word and the last two words, lower-case, as far as there are any."""
    words = (F.regexp_extract(F.lower(before), expression, 1) for expression in (r"(\S+)\s*$", r"(\S+\s+\S+)\s*$"))
    return F.filter(F.array(*(F.regexp_replace(w, r"\s+", " ") for w in words)), lambda w: w != "")


def vouched(edges: DataFrame, rounds: int) -> DataFrame:
    """A row (value, kind) for each identifier of unknown kind that good patterns lead up to.

    `edges` has distinct rows (pattern, value, kind, eligible); kind is null where it is unknown.
    """
    sizes = edges.groupBy("pattern").agg(F.countDistinct("value").alias("size"))
    seeds = edges.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("trust"))
    unknown = edges.where("kind is null").select("pattern", "value", "eligible")
    known = seeds
    for _ in range(rounds):
        good = known.groupBy("pattern", "kind").agg(F.sum("trust").alias("trust")).where(F.col("trust") >= LEAST_KNOWN)
        good = good.join(sizes, "pattern").withColumn("share", F.col("trust") / F.col("size")).where(F.col("share") >= LEAST_SHARE)
        led = unknown.where("eligible").join(good.select("pattern", "kind", "share"), "pattern")
        doubt = F.exp(F.sum(F.log(1.001 - F.least("share", F.lit(1.0)))))
        best = led.groupBy("value", "kind").agg((1 - doubt).alias("trust")).groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best"))
        best = computed(best.where(F.col("best.trust") >= LEAST_SHARE - 0.001).select("value", "best.kind", "best.trust"))
        known = seeds.unionByName(unknown.drop("eligible").join(best, "value"))
    return best.select("value", "kind")


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """A row (id, personal_data) for each document: kind, start and end (code points, end exclusive) of each span.

    Spans found by shape have the kinds email, ip, card and phone; those found by context have the kind of their
    patterns with `context_` before it. They are in the order of start and kind as listed. A null text is empty and has none.
    Repeated rows get a result each.
    """
    given = docs.select(F.col(id).alias("id"), text_of(text).alias("text"))
    shaped = given.select("id", "text", by_shape("text").alias("spans"))
    # Where a text has such a word outside all spans, it may be an identifier of an unseen form.
    numbered = F.filter(matches(F.col("text"), NUMBERED), lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    others = F.transform(numbered, lambda m: F.struct(
        m["start"].alias("start"), F.regexp_replace(m["value"], r"[.,;:!?)\]}\"']+$", "").alias("value"), context(F.col("text"), m["start"]).alias("before")))
    found = computed(shaped.select(
        "id", F.concat_ws(":", F.md5("text"), F.col("id").cast("string")).alias("mark"), "spans",
        F.transform(others, lambda m: F.struct(m["start"].alias("start"), m["value"].alias("value"), patterns(m["before"]).alias("patterns"))).alias("others"),
    ))
    seeds = found.select(F.explode("spans").alias("s")).select(F.explode(patterns(F.col("s.before"))).alias("pattern"), "s.value", "s.kind", F.lit(True).alias("eligible"))
    rest = found.select("mark", F.explode("others").alias("o")).select("mark", "o.*")
    unseen = rest.select(F.explode("patterns").alias("pattern"), "value", F.lit(None).cast("string").alias("kind"), F.col("value").rlike(IDENTIFIER).alias("eligible"))
    edges = computed(seeds.unionByName(unseen).distinct())
    added = rest.join(vouched(edges, rounds), "value").groupBy("mark").agg(F.collect_set(F.struct(
        F.col("start"), F.lit(len(KINDS)).alias("rank"), (F.col("start") + F.length("value")).alias("end"), F.concat(F.lit("context_"), "kind").alias("kind"))).alias("added"))
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    every = F.when(F.col("added").isNull(), plain).otherwise(F.array_sort(F.concat(plain, "added")))
    return found.join(added, "mark", "left").select(F.col("id").alias(id), F.transform(every, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"))).alias("personal_data"))
