r"""Personal data in texts: fixed patterns, then identifiers discovered by their context.

E-mail addresses, IP addresses, payment cards and telephone numbers are found
by pattern and checked (octets, Luhn digit, digit counts).  These seed a
bootstrap: the words in front of a seed form a context pattern; Spark scores
the graph of patterns and the values that follow them, a pattern by the share
of trusted values behind it, an unseen value by its patterns, in rounds.
Values behind patterns of high confidence are reported as ``identifier``.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.session import materialize

# The lookbehinds and possessive quantifiers keep long runs linear; they change no match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
KINDS = ("email", "ip", "card", "phone", "identifier")
CONTEXT_WORDS = 2
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9
ROUNDS = 3
SPAN = "array<struct<start:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of ``pattern`` as structs of start, end (code points, end exclusive) and value."""
    def found(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rf"\G([\s\S]*?)({pattern})"), F.lit(group))

    pairs = F.arrays_zip(found(1).alias("gap"), found(2).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    return F.aggregate(pairs, start, step, lambda acc: acc["spans"])


def _if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base_spans(text: Column) -> dict[str, Column]:
    """Checked matches of each kind.  A cheap test first skips texts that can't hold any."""
    card = lambda m: F.char_length(_digits(m["value"])).between(13, 19) & F.call_function("luhn_check", _digits(m["value"]))
    phone = lambda m: F.char_length(_digits(m["value"])).between(9, 15)
    return {
        "email": _if(F.contains(text, F.lit("@")), _matches(text, EMAIL)),
        "ip": _if(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), F.filter(_matches(text, IP), lambda m: m["value"].rlike(OCTETS))),
        "card": _if(text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), F.filter(_matches(text, CARD), card)),
        "phone": _if(text.rlike(r"\+[0-9]"), F.filter(_matches(text, PHONE), phone)),
    }


def _mentions(text: Column) -> Column:
    """Words that hold a digit or ``@``, with the ``CONTEXT_WORDS`` words in front as ``context``."""
    words = _matches(text, r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
    before = lambda m: F.substring(text, F.greatest(F.lit(1), m["start"] - 79), F.least(F.lit(80), m["start"]))
    context = lambda m: F.lower(F.regexp_extract(before(m), rf"(?<!\S)(\S+(?:\s+\S+){{{CONTEXT_WORDS - 1}}})\s+$", 1))
    return F.when(text.rlike("[0-9@]"), F.transform(words, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value"), context(m).alias("context"))))


def find_personal_data(docs: DataFrame, text: str = "text", min_seeds: int = MIN_SEEDS,
                       min_confidence: float = MIN_CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` plus one array of ``start, end`` spans for each of ``KINDS``, null texts counting as empty.

    ``email``, ``ip``, ``card`` and ``phone`` hold the checked pattern matches,
    ``identifier`` what only its context gives away.  Columns of ``docs`` with
    these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    based = docs.withColumns(_base_spans(content)).withColumn("_digest", F.md5(content))
    mentions = materialize(based.select("_digest", F.explode(_mentions(content)).alias("m"),
                                        F.concat("email", "ip", "card", "phone").alias("base")).select(
        "_digest", "m.*",
        # The last word character may be punctuation, so a seed is where a checked match starts or touches.
        F.exists("base", lambda b: (b["start"] >= F.col("m.start")) & (b["start"] < F.col("m.end"))).alias("seed"),
        F.exists("base", lambda b: (b["start"] < F.col("m.end")) & (b["end"] > F.col("m.start"))).alias("covered")
    ).where("context <> '' and (seed or not covered)"))
    trusted = _confident_patterns(mentions, min_seeds, min_confidence, rounds)
    new = (mentions.where("not covered").join(trusted, "context", "left_semi")
           .groupBy("_digest").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("identifier")))
    spans = based.drop("identifier").withColumns({k: F.transform(k, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
                               for k in KINDS[:4]})
    return spans.join(new, "_digest", "left").withColumn(
        "identifier", F.coalesce("identifier", F.array().cast(SPAN))).drop("_digest")


def _confident_patterns(mentions: DataFrame, min_seeds: int, min_confidence: float, rounds: int) -> DataFrame:
    """Contexts whose values are personal data with at least ``min_confidence``, from the pattern-value graph."""
    edges = materialize(mentions.groupBy("context", "value").agg(
        F.count("*").alias("n"), F.max("seed").alias("seed")))
    seeds = edges.groupBy("context").agg(F.count(F.when(F.col("seed"), 1)).alias("seeds"))
    usable = materialize(edges.join(seeds.where(F.col("seeds") >= min_seeds), "context", "left_semi"))
    trust = usable.withColumn("trust", F.col("seed").cast("double"))
    score = lambda trust: trust.groupBy("context").agg((F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("score"))
    for _ in range(rounds - 1):
        values = usable.join(score(trust), "context").groupBy("value").agg(
            (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("by_context"))
        trust = usable.join(values, "value").withColumn("trust", F.when(F.col("seed"), 1.0).otherwise(F.col("by_context")))
    return score(trust).where(F.col("score") >= min_confidence).select("context")


def span_list(kinds: tuple[str, ...]) -> Column:
    """Spans of ``kinds`` as ``kind:start:end``, comma-joined, by kind and then start."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))

    return F.array_join(F.concat(*[named(k) for k in kinds]), ",")


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with every span in ``text`` replaced by its kind in angle brackets; the span columns are dropped.

    Of overlapping spans the first gives the label and all are covered.
    """
    def named(kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*[named(k) for k in KINDS]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, m: Column) -> Column:
        fresh = F.array(F.substring(F.col(text), acc["at"] + 1, m["start"] - acc["at"]), F.concat(F.lit("<"), m["kind"], F.lit(">")))
        return F.struct(F.greatest(acc["at"], m["end"]).alias("at"),
                        F.when(m["start"] >= acc["at"], F.concat(acc["parts"], fresh)).otherwise(acc["parts"]).alias("parts"))

    masked = F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(F.col(text), acc["at"] + 1, F.char_length(F.col(text)))))
    some = F.greatest(*[F.size(k) for k in KINDS]) > 0
    return found.withColumn(text, F.when(some, masked).otherwise(F.col(text))).drop(*KINDS)


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(span_list(KINDS[:4]), 256).alias("base_sha256"), span_list(KINDS).alias("spans"))
