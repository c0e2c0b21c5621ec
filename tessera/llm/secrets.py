"""Secrets in texts: known forms by pattern, others by tests for randomness.

Everything runs as column expressions. A token that looks like no known form
counts as a secret if its characters can't be told from random ones by three
tests: chi-squared uniformity over its encoding's alphabet, the number of
runs above and below the alphabet's middle, and serial correlation. Short
words pass such tests by luck, and the shorter the more often. So the corpus
itself shows, for each encoding and length, how far the tokens' p-values
depart from those of random strings, and only ranges with a small enough
share of false finds are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.sources.tables import read_table

# kind, pattern, least length, group whose length counts
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# Encodings from the narrowest alphabet to the widest; the first that fits is inferred.
ENCODINGS = (
    ("decimal", r"^[0-9]+$", DIGITS),
    ("hex", r"^[0-9a-f]+$", DIGITS + "abcdef"),
    ("upper_hex", r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("lower", r"^[a-z]+$", LOWER),
    ("upper", r"^[A-Z]+$", UPPER),
    ("base32", r"^[A-Z2-7]+$", UPPER + "234567"),
    ("base36", r"^[0-9a-z]+$", DIGITS + LOWER),
    ("upper_base36", r"^[0-9A-Z]+$", DIGITS + UPPER),
    ("base62", r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    ("base64", r"^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("base64_url", r".", UPPER + LOWER + DIGITS + "-_+/"),
)


def spans(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """Array of (start, end, kind) of the leftmost matches in code points, short ones dropped.

    The text around the matches, cut at the same pattern, gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    around = F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    sizes = F.zip_with(F.zip_with(around, found, lambda a, m: F.struct(F.length(a).alias("gap"), F.length(m).alias("size"))), counted, lambda s, c: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), F.length(c).alias("counted")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string>>").alias("out"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + m["size"]
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(m["counted"] >= least, F.concat(state["out"], one)).otherwise(state["out"]).alias("out"))

    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    matches = F.filter(sizes, lambda m: m["size"].isNotNull())
    return F.when(F.regexp(text, F.lit(pattern)), F.aggregate(matches, start, step, lambda s: s["out"])).otherwise(none)


def above(z: Column) -> Column:
    """Share of the normal distribution above z, by a logistic curve true to 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def inferred(token: Column, value: int) -> Column:
    """The encoding's name (0) or alphabet (2)."""
    out = F.when(F.regexp(token, F.lit(ENCODINGS[0][1])), ENCODINGS[0][value])
    for e in ENCODINGS[1:]:
        out = out.when(F.regexp(token, F.lit(e[1])), e[value])
    return out


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed a single time, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def statistics(token: Column, alphabet: Column) -> Column:
    """Struct of three standard scores: uniform (chi-squared), runs and serial; each takes time linear in the length."""
    n, k = F.length(token), F.length(alphabet)
    middle = (k - 1) / 2
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    times = lambda part, text: ((F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)).cast("double")
    same = total(F.transform(F.split(alphabet, ""), lambda c: times(c, token) * times(c, token)))
    halves = F.call_function("translate", token, alphabet, F.concat(F.repeat(F.lit("0"), (k / 2).cast("int")), F.repeat(F.lit("1"), (k / 2).cast("int"))))
    changes = once(halves, lambda h: times(F.lit("01"), h) + times(F.lit("10"), h))
    codes = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - 1 - middle)
    products = once(codes, lambda c: total(F.zip_with(F.slice(c, 1, n - 1), F.slice(c, 2, n - 1), lambda a, b: a * b)))
    return F.struct(
        ((k / n * same - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))).alias("uniform"),
        ((changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)).alias("runs"),
        (products / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
    )


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Add encoding and p_random: how often a random string of the encoding looks less random than `token`."""
    token = F.col("token")
    scores = once(inferred(token, 2), lambda alphabet: statistics(token, alphabet))
    log = lambda p: F.log(F.greatest(F.lit(1e-300), p))
    logs = once(scores, lambda z: log(above(z["uniform"])) + log(2 * above(F.abs(z["runs"]))) + log(2 * above(F.abs(z["serial"]))))
    # Fisher's sum of three tests: chi-squared with six degrees of freedom.
    return tokens.withColumn("encoding", inferred(token, 0)).withColumn("p_random", once(logs, lambda x: F.exp(x) * (1 - x + x * x / 2)))


def accepted_ranges(scored: DataFrame, false_share: float, bins: int = 20, least_tokens: int = 100) -> DataFrame:
    """For each encoding and length band, the least p_random whose finds hold at most `false_share` of false ones.

    Random strings spread evenly over p_random and words crowd at its low end,
    so the upper half shows how many random strings a band has. A band of
    fewer than `least_tokens` shows little: it goes by all bands of its
    encoding, and where these are few too, by a fixed limit that over
    nine in ten random strings keep. Few letters of a single case can't be told from long
    words and are passed over. Rows: one per encoding and power-of-two step of
    length, however large the corpus.
    """
    names = [f"n{i}" for i in range(bins)]
    counts = scored.groupBy("encoding", "band").agg(*[F.count_if(F.col("p_random") >= i / bins).alias(n) for i, n in enumerate(names)])
    whole = Window.partitionBy("encoding")
    few = F.col("n0") < least_tokens
    pooled = counts.select("encoding", "band", *[F.when(few, F.sum(n).over(whole)).otherwise(F.col(n)).alias(n) for n in names])
    random = F.col(f"n{bins // 2}") * 2
    out = F.lit(None).cast("double")
    for i in reversed(range(1, bins // 2)):
        false = F.greatest(F.lit(0.0), F.col(f"n{i}") - random * (1 - i / bins))
        out = F.when(false <= false_share * F.col(f"n{i}"), i / bins).otherwise(out)
    return pooled.select("encoding", "band", F.when(~few, out).when(~F.col("encoding").isin("lower", "upper"), 0.05).alias("least_p")).where("least_p is not null")


def find_secrets(documents: DataFrame, id_column: str, text_column: str, false_share: float = 0.05) -> DataFrame:
    """One row per document: its id, and `found`, an array of (start, end, kind) in order.

    Places are code points, end exclusive. Kinds: assign, access and hex by
    pattern, random by the randomness tests; a random span that overlaps one
    by pattern is left out. A null text counts as empty; documents whose ids
    repeat stay separate rows. false_share: expected share of ordinary words
    among the random finds of each encoding and length.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.concat(*[spans(text, *form) for form in KNOWN_FORMS])
    tokens = spans(text, "random", CANDIDATE, 20, 0)
    clear = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    cut = F.transform(clear, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.substring(text, t["start"] + 1, t["end"] - t["start"]).alias("token")))
    rows = written(
        documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .select("_id", F.col("_text").alias(text_column))
        .select("_id", text_column, base.alias("base"), tokens.alias("tokens"))
        .select("_id", "base", cut.alias("tokens"), F.monotonically_increasing_id().alias("_row")),
        "secrets",
    )
    band = F.floor(2 * F.log2(F.length("token")))
    scored = with_randomness(rows.select("_row", F.inline("tokens"))).withColumn("band", band)
    limits = F.broadcast(accepted_ranges(scored, false_share))
    random = (
        scored.join(limits, ["encoding", "band"]).where("p_random >= least_p")
        .groupBy("_row").agg(F.collect_list(F.struct("start", "end", F.lit("random").alias("kind"))).alias("random"))
    )
    rank = {kind: i for i, (kind, *_) in enumerate(KNOWN_FORMS)} | {"random": len(KNOWN_FORMS)}
    order = lambda s: F.struct(s["start"], F.element_at(F.create_map(*[F.lit(x) for kv in rank.items() for x in kv]), s["kind"]))
    before = lambda a, b: F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0)
    both = F.concat("base", F.coalesce("random", F.array().cast("array<struct<start:int,end:int,kind:string>>")))
    return rows.join(random, "_row", "left").select(F.col("_id").alias(id_column), F.array_sort(both, before).alias("found"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, source_dir, "documents"), "doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN_FORMS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
