"""Personal data in texts: known formats, and identifiers found by their context.

Email addresses, IP addresses, card numbers and phone numbers in their usual
formats are found by pattern. They also serve as seeds. The words in front of
them become lexical patterns; a pattern that nearly always introduces one kind
of identifier marks other strings behind it as that kind too, and what it finds
backs further patterns in the next pass.

Everything is built from column expressions and joins.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import read, stored
from claimlens.llm.fingerprints import bind

# In each pattern a run of characters is taken whole ("++") and starts only at
# its first character or where the last match ended ("\G"). This finds the same
# matches as the plain patterns without trying every suffix of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: The kinds, with a character that each match holds.
KINDS = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+")}
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
#: Strings that may be identifiers: words with a digit or an at sign, numbers in several parts together.
CANDIDATE = r"[^\s]*[0-9@][^\s]*(?: [(]?[0-9][^\s]*)*+"
#: What an identifier of each kind must look like at least, whatever stands before it.
SHAPES = {
    "email": r"[^\s@]+(?:@|[(\[]at[)\]])[^\s@]+",
    "ip": r"[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}|[0-9]+(?:\.[0-9]+){3}",
    "card": r"(?:[ -]?[0-9]){12,19}",
    "phone": r"[(]?(?:[ ().-]*[0-9]){7,15}",
}
SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: string>>"
#: A lexical pattern needs this many different identifiers behind it ...
SUPPORT = 5
#: ... and this share of all candidates behind it, to mark others.
CONFIDENCE = 0.9
PASSES = 3


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` in ``text`` with their places, counted in code points."""
    def places(gaps: Column, found: Column) -> Column:
        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            match = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(match)).alias("spans"))

        pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
        typed = pairs.cast("array<struct<gap: string, value: string>>")
        return F.aggregate(typed, none.cast(f"struct<at: bigint, spans: {SPAN}>"),
                           lambda done, pair: step(done, pair).cast(f"struct<at: bigint, spans: {SPAN}>"), lambda done: done["spans"])

    return places(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 if above 9."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def only_valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: is_valid(kind, s["value"]))


def n_of_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def known_formats(text: Column) -> Column:
    """Spans of all identifiers in a usual format, by start and then kind."""
    found = []
    for i, (kind, (pattern, sign)) in enumerate(KINDS.items()):
        spans = only_valid(kind, matches(text, pattern, i))
        may = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9](?:[ -]?[0-9]){11}")
        found.append(F.when(may, spans).otherwise(F.array().cast(SPAN)))
    return F.sort_array(F.concat(*found))


def context(text: Column, start: Column) -> Column:
    """The last two words in front of a place, without case; an empty string at the beginning."""
    before = F.substring(text, F.greatest(start - 63, F.lit(1)).cast("int"), F.least(start, F.lit(64)).cast("int"))
    return F.trim(F.lower(F.regexp_extract(before, r"(\S*\s*\S*)\s*$", 1)))


def candidates(found: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end, value, kind, words`` of all strings that may be identifiers.

    ``kind`` is null where no known format applies. ``words`` holds the lexical
    patterns that the string stands behind: the last word, and the last two.
    """
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    others = F.filter(matches(F.col("text"), CANDIDATE, -1), lambda s: ~overlaps(s))
    rows = found.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text_key", "text", F.explode(F.concat("base", others)).alias("s"))
    rows = rows.select("doc_id", "text_key", "s.*", context(F.col("text"), F.col("s.start")).alias("before"))
    last = F.regexp_extract("before", r"(\S+)$", 1)
    words = F.array_distinct(F.filter(F.array("before", last), lambda w: w != ""))
    return rows.select("doc_id", "text_key", "start", "end", "value", F.when(F.col("kind") >= 0, F.col("kind")).alias("kind"),
                       words.alias("words"))


def kinds_by_shape(value: Column) -> Column:
    return F.filter(F.array(*[F.when(value.rlike(f"^(?:{shape})[.,;:!?)]*$"), i) for i, shape in enumerate(SHAPES.values())]),
                    lambda k: k.isNotNull())


def discover(found: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE, passes: int = PASSES) -> DataFrame:
    """``doc_id, text_key, start, kind, end, value`` of identifiers that only their context gives away.

    Patterns and strings form a graph. Each pass scores a pattern by the share
    of its strings that are believed to be of one kind, then believes what the
    sure patterns introduce.
    """
    rows = stored(candidates(found))
    # One edge per pattern and string, however often they meet.
    edges = stored(rows.select("value", "kind", F.explode("words").alias("pattern")).groupBy("pattern", "value")
                   .agg(F.max("kind").alias("kind"), F.count(F.lit(1)).alias("n")))
    believed = edges.where("kind IS NOT NULL").select("value", "kind").distinct()
    sure = None
    for _ in range(passes):
        scored = edges.drop("kind").join(believed, "value").groupBy("pattern", "kind").agg(
            F.count(F.lit(1)).alias("strings"), F.sum("n").alias("backed"))
        whole = edges.groupBy("pattern").agg(F.sum("n").alias("whole"))
        sure = (scored.where(F.col("strings") >= support).join(whole, "pattern")
                .where(F.col("backed") >= confidence * F.col("whole")).select("pattern", "kind"))
        sure = stored(sure)
        more = edges.where("kind IS NULL").drop("kind").join(sure, "pattern").where(F.array_contains(kinds_by_shape(F.col("value")), F.col("kind")))
        believed = stored(believed.unionByName(more.select("value", "kind")).distinct())
    introduced = (rows.where("kind IS NULL").drop("kind").withColumn("pattern", F.explode("words")).join(sure, "pattern")
                  .where(F.array_contains(kinds_by_shape(F.col("value")), F.col("kind"))))
    value = F.regexp_replace("value", "[.,;:!?)]+$", "")
    return introduced.select("doc_id", "text_key", "start", "kind", (F.col("start") + F.length(value)).alias("end"), value.alias("value")).distinct()


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, text, base, spans`` and the columns to ``carry`` along.

    ``base`` holds the identifiers in known formats and ``spans`` these and the
    discovered ones, as structs of start, kind (its place in ``KINDS``), end and
    value. A null text counts as empty and has none. Repeated rows stay and have
    equal spans; null ids are kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       *[F.col(c).alias(f"carried_{c}") for c in carry])
    found = docs.withColumn("base", known_formats(F.col("text"))).withColumn("text_key", F.xxhash64("text"))
    extra = discover(found).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "kind", "end", "value")).alias("extra"))
    same = F.expr("f.doc_id <=> e.doc_id AND f.text_key = e.text_key")
    spans = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", F.col("extra").cast(SPAN))))
    return found.alias("f").join(extra.alias("e"), same, "left").select("f.doc_id", "text", "base", spans.alias("spans"),
                                                                          *[F.col(f"carried_{c}").alias(c) for c in carry])


def as_text(spans: Column) -> Column:
    """Spans written ``kind:start:end`` with commas between them."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.get(kinds, s["kind"]))
        fits = s["start"] >= done["at"]
        return F.struct(F.when(fits, s["end"]).otherwise(F.greatest(done["at"], s["end"])).alias("at"),
                        F.when(fits, F.concat(done["parts"], F.array(piece))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data: counts per kind and all spans."""
    found = find(read(spark, base, "documents"))
    counts = [n_of_kind(F.col("base"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
