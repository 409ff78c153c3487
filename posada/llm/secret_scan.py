"""Find secrets in whole texts: fixed patterns, and strings that look random to a Markov model.

Everything is built-in Spark SQL. Texts are read once for matches and once for a sample of
ordinary words; from there on only matches are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.sources.staging import staged

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the secret, least characters of that group. Order breaks ties.
PATTERNS = [
    ("assign", ASSIGNED, 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
    ("random", "[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
KINDS = [kind for kind, *_ in PATTERNS]
#: About so many documents give the ordinary words that the model learns from.
SAMPLE_DOCUMENTS = 20_000
ORDINARY_WORD = "[A-Za-z][A-Za-z0-9_-]{5,}"
#: Characters that can follow another, for smoothing.
ALPHABET_SIZE = 66
#: A string is reported when it is e^6 times likelier as a random string than as an identifier.
LEAST_LOG_RATIO = 6.0


def matches(text: Column, kind: int) -> Column:
    """Array of (kind, gap, whole, value): the characters since the last match, and the match's own."""
    _, pattern, group, _ = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")),
                        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"),
                                           F.length(m["whole"]).alias("size"), m["value"].alias("value")))
    nothing = F.array().cast("array<struct<kind:int,gap:int,size:int,value:string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["value"].isNotNull())).otherwise(nothing)


def transitions(strings: DataFrame) -> DataFrame:
    """``value, a, b``: every character of ``strings.value`` with the one after it."""
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = (strings.where(F.length("value") > 1)
             .select("value", F.explode(F.transform(places, lambda i: F.substr("value", i, F.lit(2)))).alias("pair")))
    return pairs.select("value", F.substring("pair", 1, 1).alias("a"), F.substring("pair", 2, 1).alias("b"))


def markov_log_ratios(random_strings: DataFrame, ordinary: DataFrame) -> DataFrame:
    """``a, b, ratio``: log P(b | a) among random strings less that among ordinary words.

    Both inputs have a column ``value``. Counts are smoothed by one over the alphabet, so a
    transition that neither sample shows says little. The result is bounded by the alphabet.
    """
    counts = (transitions(random_strings).withColumn("random", F.lit(1))
              .unionByName(transitions(ordinary).withColumn("random", F.lit(0)))
              .groupBy("a", "b").agg(F.sum("random").alias("r"), F.sum(1 - F.col("random")).alias("o")))
    after = Window.partitionBy("a")

    def log_share(column: str) -> Column:
        return F.log((F.col(column) + 1) / (F.sum(column).over(after) + ALPHABET_SIZE))

    return counts.select("a", "b", (log_share("r") - log_share("o")).alias("ratio"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: arrays of (start, kind, end, value) in text order.

    Positions count characters from 0, ends exclusive; ``kind`` indexes ``KINDS``. The model's
    random strings are those found by the fixed patterns, its ordinary words come from about
    ``SAMPLE_DOCUMENTS`` documents; spans of kind ``random`` that touch one of another kind are
    left out. A null text is empty and has no spans; repeated rows are scanned each by itself;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("_row"),
        F.concat(*(matches(F.col("text"), kind) for kind in range(len(PATTERNS)))).alias("found")))
    in_order = Window.partitionBy("_row", "kind").orderBy("at")
    placed = (rows.select("_row", F.posexplode("found").alias("at", "m")).select("_row", "at", "m.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order).cast("long")))
    least = F.element_at(F.array(*(F.lit(n) for *_, n in PATTERNS)), F.col("kind") + 1)
    spans = staged(placed.where(F.length("value") >= least)
                   .select("_row", (F.col("end") - F.col("size")).alias("start"), "kind", "end", "value"))

    known = F.col("kind") < KINDS.index("random")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.count()))
    ordinary = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
                .select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY_WORD), F.lit(0))).alias("value")).distinct())
    model = staged(markov_log_ratios(spans.where(known).select("value").distinct(), ordinary))
    random = (transitions(spans.where(~known).select("value").distinct()).join(F.broadcast(model), ["a", "b"], "left")
              .groupBy("value").agg(F.sum(F.coalesce("ratio", F.lit(0.0))).alias("ratio"))
              .where(F.col("ratio") >= LEAST_LOG_RATIO).select("value"))

    by_start = Window.partitionBy("_row").orderBy("start", "kind")
    before, after = by_start.rowsBetween(Window.unboundedPreceding, 0), by_start.rowsBetween(0, Window.unboundedFollowing)
    apart = ((F.coalesce(F.max(F.when(known, F.col("end"))).over(before), F.lit(0)) <= F.col("start"))
             & (F.coalesce(F.min(F.when(known, F.col("start"))).over(after), F.col("end")) >= F.col("end")))
    reported = spans.where(known).unionByName(spans.where(~known).join(random, "value", "left_semi").select(*spans.columns))
    spans_of = (reported.withColumn("apart", apart).where(known | F.col("apart")).groupBy("_row")
                .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value"))).alias("spans")))
    return (rows.select("doc_id", "_row").join(spans_of, "_row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(spans_of.schema["spans"].dataType)).alias("spans")))


def secret_summary(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, for each row of ``find_secrets``."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("random"))
