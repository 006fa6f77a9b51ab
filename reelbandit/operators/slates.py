"""Slate-level operators over the ranking log.

A request row carries its candidates, shown slate and scores as arrays of
at most a few dozen ids, so per-request work (dedupe, sort, sample, edit
distance) stays inside the row with array functions - no shuffle.  Only
per-movie or per-day summaries aggregate across requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbandit.functions import text
from reelbandit.functions.random import gumbel, seeded_uniform
from reelbandit.functions.vectors import sigmoid
from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ordinal import global_ordinal

INT32_MAX = 2147483647


def cascade_feedback(slates: DataFrame) -> DataFrame:
    """Per shown slot: -1 before the click, the click's value at it, 0 after; no click gives -1 everywhere."""
    ex = slates.select("request_id", "chosen_index", "chosen_value", F.posexplode("slate").alias("slot", "movie_id"))
    c = F.col("chosen_index")
    fb = (F.when(F.col("slot") < c, F.lit(-1.0))
          .when(F.col("slot") == c, F.col("chosen_value"))
          .otherwise(F.lit(0.0)))
    return ex.select("request_id", F.col("slot").cast("int"), "movie_id", fb.alias("feedback"))


def dedupe_slate(slates: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` distinct movies of the slate in slot order, padded with -1."""
    return slates.select("request_id", text.pad_or_truncate(F.array_distinct("slate"), k, -1)
                         .cast("array<long>").alias("deduped"))


def mask_actions(slates: DataFrame, disabled: Column | None = None, max_arms: int = 20) -> DataFrame:
    """Distinct eligible candidates in first-appearance order, cut to the clamped arm count."""
    disabled_fn = (lambda m: F.pmod(m, F.lit(10)) == 7) if disabled is None else disabled
    distinct = F.array_distinct("candidates")
    n = F.least(F.greatest(F.size(distinct), F.lit(1)), F.lit(max_arms))
    eligible = F.filter(distinct, lambda m: ~disabled_fn(m))
    return slates.select("request_id", F.slice(eligible, 1, n).alias("eligible"))


def _sorted_ids(arr: Column, key) -> Column:
    """Ids of ``arr`` ordered by ascending ``key(id)``, ties by id."""
    keyed = F.transform(arr, lambda m: F.struct(key(m).alias("k"), m.alias("m")))
    return F.transform(F.array_sort(keyed), lambda s: s["m"])


def random_slates(slates: DataFrame, slots: int = 5, seed: int = 0) -> DataFrame:
    """A uniform random ranking of the distinct candidates, padded with the int32 maximum."""
    order = _sorted_ids(F.array_distinct("candidates"), lambda m: seeded_uniform(seed, F.col("request_id"), m))
    return slates.select("request_id", text.pad_or_truncate(order, slots, INT32_MAX).cast("array<long>")
                         .alias("ranked"))


def scored_movies(slates: DataFrame) -> Column:
    """Shown movies with a non-null score, each at its highest score, by descending score then id."""
    pairs = F.filter(F.arrays_zip(F.col("slate").alias("m"), F.col("slate_scores").alias("s")),
                     lambda p: p["s"].isNotNull() & p["m"].isNotNull())
    ordered = F.array_sort(F.transform(pairs, lambda p: F.struct((-p["s"]).alias("k"), p["m"].alias("m"),
                                                                p["s"].alias("s"))))
    return F.filter(ordered, lambda s, i: ~F.exists(F.slice(ordered, 1, i), lambda t: t["m"] == s["m"]))


def rank_by_score(slates: DataFrame, slots: int = 2) -> DataFrame:
    top = F.slice(scored_movies(slates), 1, slots)
    ex = slates.select("request_id", F.posexplode(top).alias("r", "s"))
    return ex.select("request_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("s.m").alias("movie_id"),
                     F.col("s.s").alias("score"))


def rank_plackett_luce(slates: DataFrame, slots: int = 5, temperature: float = 1.0, seed: int = 0) -> DataFrame:
    """Sample a ranking by descending ``score/T + Gumbel``: a Plackett-Luce draw without replacement."""
    scored = scored_movies(slates)
    keyed = F.transform(scored, lambda s: F.struct(
        (-(s["s"] / F.lit(temperature) + gumbel(seeded_uniform(seed, F.col("request_id"), s["m"])))).alias("k"),
        s["m"].alias("m")))
    top = F.slice(F.array_sort(keyed), 1, slots)
    ex = slates.select("request_id", F.posexplode(top).alias("r", "s"))
    return ex.select("request_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("s.m").alias("movie_id"))


def partial_greedy_slate(slates: DataFrame, k: int = 16, n_greedy: int = 8, temperature: float = 1.0,
                         seed: int = 0, score_seed: int = 7) -> DataFrame:
    """Top ``n_greedy`` candidates by score, then the rest by softmax sampling without replacement."""
    cands = F.array_distinct("candidates")
    rid = F.col("request_id")
    scored = F.transform(cands, lambda m: F.struct(seeded_uniform(score_seed, rid, m).alias("s"), m.alias("m")))
    by_score = F.array_sort(F.transform(scored, lambda p: F.struct((-p["s"]).alias("k"), p["m"].alias("m"),
                                                                  p["s"].alias("s"))))
    greedy = F.slice(by_score, 1, n_greedy)
    rest = F.slice(by_score, n_greedy + 1, F.greatest(F.size(by_score), F.lit(1)))
    sampled = F.array_sort(F.transform(rest, lambda p: F.struct(
        (-(p["s"] / F.lit(temperature) + gumbel(seeded_uniform(seed, rid, p["m"])))).alias("k"), p["m"].alias("m"))))
    ids = F.concat(F.transform(greedy, lambda p: p["m"]), F.transform(sampled, lambda p: p["m"]))
    return slates.select("request_id", F.slice(ids, 1, k).alias("slate"))


def plan_retry_sequence(slates: DataFrame, budget: int = 3, rewards: list[float] | None = None,
                        penalties: list[float] | None = None) -> DataFrame:
    """Best number ``m`` of top-scored movies to offer in turn before giving up.

    ``value(m) = sum_{i<m} F_i p_i reward_i + F_m penalty_m`` with
    ``F_i = prod_{j<i} (1 - p_j)``; ties go to the smaller ``m``.
    """
    rewards = rewards or [1.0] * budget
    penalties = penalties or [-0.2 * m for m in range(budget + 1)]
    p_sorted = F.transform(scored_movies(slates), lambda s: s["s"])
    count = F.size(p_sorted)
    p = [F.try_element_at(p_sorted, F.lit(i + 1)) for i in range(budget)]
    values = []
    survive = F.lit(1.0)
    gained = F.lit(0.0)
    for m in range(budget + 1):
        v = gained + survive * F.lit(penalties[m])
        values.append(F.when(count >= m, v))
        if m < budget:
            gained = gained + survive * p[m] * F.lit(rewards[m])
            survive = survive * (F.lit(1.0) - p[m])
    arr = F.array(*values)
    best = F.array_max(arr)
    return slates.select("request_id", (F.array_position(arr, best) - 1).cast("int").alias("length"),
                         best.alias("value"))


def position_weights(slates: DataFrame, exponent: float = 1.3) -> DataFrame:
    """Impressions, clicks and inverse-examination-weighted clicks per shown movie."""
    ex = slates.select("chosen_index", F.posexplode("slate").alias("slot", "movie_id"))
    click = F.col("slot") == F.col("chosen_index")
    return ex.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(click).alias("clicks"),
        F.coalesce(F.sum(F.when(click, F.pow(F.col("slot") + 1, F.lit(exponent)))), F.lit(0.0))
        .alias("weighted_clicks"))


def slate_edit_distance(slates: DataFrame) -> DataFrame:
    """Levenshtein distance between the slate and its score-sorted order, over the truth length."""
    slot_scores = F.arrays_zip(F.col("slate").alias("m"), F.col("slate_scores").alias("s"))
    indexed = F.transform(slot_scores, lambda p, i: F.struct(
        p["s"].isNull().alias("nl"), (-p["s"]).alias("k"), i.alias("i"), p["m"].alias("m")))
    truth = F.transform(F.array_sort(indexed), lambda s: s["m"])
    ids = F.array_distinct(F.concat(F.col("slate"), truth))

    def encode(arr: Column) -> Column:
        # One character beyond the basic plane for each id, so that long slates keep distinct ones.
        character = lambda m: F.decode(F.unhex(F.lpad(F.hex(F.array_position(ids, m) + 0x10000), 8, "0")), "UTF-32")
        return F.array_join(F.transform(arr, character), "")

    dist = F.levenshtein(encode(F.col("slate")), encode(truth))
    n = F.size(truth)
    return slates.select("request_id", dist.cast("int").alias("distance"),
                         F.when(n == 0, F.lit(0.0)).otherwise(dist / n).alias("ratio"))


def slot_features(slates: DataFrame, movies: DataFrame) -> DataFrame:
    """Shown movies in slot order with year and genre list (0 and empty when unknown)."""
    attrs = movies.select("movie_id", text.title_year(F.col("title")).alias("year"),
                          text.genre_list(F.col("genres")).alias("genres"))
    ex = slates.select("request_id", F.posexplode("slate").alias("slot", "movie_id"))
    return ex.join(checked_broadcast(attrs), "movie_id", "left").select(
        "request_id", F.col("slot").cast("int"), "movie_id",
        F.coalesce(F.col("year"), F.lit(0)).cast("int").alias("year"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"))


def sample_candidates(slates: DataFrame, movies: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """``min(n, M)`` distinct uniform movies per request by repeated hashed draws, repeats skipped.

    Draw ``j`` of request ``r`` is movie index ``floor(u(r:j) * M)``.  Rows
    start with a few more draws than needed; the rare rows that come up
    short are redrawn with a longer prefix until complete, so the result is
    the exact sequential rule.
    """
    numbered = global_ordinal(movies.select("movie_id").distinct(), ["movie_id"], out="_idx") \
        .select((F.col("_idx") - 1).alias("_idx"), "movie_id")
    m_count = numbered.count()
    want = min(n, m_count)
    if want == 0:
        return slates.sparkSession.createDataFrame([], "request_id long, draw int, movie_id long")

    def drawn(df: DataFrame, draws: int) -> DataFrame:
        idx = F.transform(F.sequence(F.lit(0), F.lit(draws - 1)),
                          lambda j: F.floor(seeded_uniform(seed, F.col("request_id"), j) * m_count).cast("long"))
        return df.select("request_id", F.slice(F.array_distinct(idx), 1, want).alias("_kept"))

    draws = 2 * want + 8
    pending = slates.select("request_id")
    done = None
    while True:
        got = drawn(pending, draws)
        ok = got.where(F.size("_kept") == want)
        done = ok if done is None else done.unionByName(ok)
        pending = got.where(F.size("_kept") < want).select("request_id")
        if pending.limit(1).count() == 0:
            break
        # Every request stays; the few still short are redrawn with a longer prefix.
        draws *= 4
    ex = done.select("request_id", F.posexplode("_kept").alias("draw", "_idx"))
    return ex.join(checked_broadcast(numbered), "_idx", "inner").select(
        "request_id", F.col("draw").cast("int"), "movie_id")


def mixture_weights(slates: DataFrame, forgetting: float = 0.99, eta: float = 0.1) -> DataFrame:
    """Exp3 weights of the sub-policies from decayed importance-weighted rewards.

    The acting policy of a logged request is read from its click slot
    (0 greedy, 1-4 random, else none); propensity is the policy's share of
    requests; step ``t`` is the request's rank by id.
    """
    policy = (F.when(F.col("chosen_index") == 0, F.lit("greedy"))
              .when(F.col("chosen_index").between(1, 4), F.lit("random")).otherwise(F.lit("none")))
    rows = slates.select("request_id", policy.alias("policy"),
                         F.coalesce(F.col("chosen_value"), F.lit(0.0)).alias("reward"))
    ranked = global_ordinal(rows, ["request_id"], out="_t")
    total = slates.count()
    per = ranked.groupBy("policy").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.pow(F.lit(forgetting), F.lit(total) - F.col("_t")) * F.col("reward")).alias("_s"))
    spark = slates.sparkSession
    names = spark.createDataFrame([("greedy",), ("random",), ("none",)], "policy string")
    joined = names.join(per, "policy", "left").select(
        "policy", F.coalesce(F.try_divide(F.col("_s"), F.col("_n") / F.lit(float(total))), F.lit(0.0)).alias("score"))
    w = Window.partitionBy(F.lit(0))
    shifted = F.exp(F.lit(eta) * (F.col("score") - F.max("score").over(w)))
    return joined.withColumn("_e", shifted).select("policy", "score", (F.col("_e") / F.sum("_e").over(w)).alias("weight"))


def reward_curves(slates: DataFrame, trailing: int = 20) -> DataFrame:
    """Daily clicked reward, its running total and trailing mean over days with requests."""
    daily = slates.groupBy(F.to_date("logged_ts").alias("day")).agg(
        F.coalesce(F.sum("chosen_value"), F.lit(0.0)).alias("reward"))
    # One row per calendar day: small enough for a single ordered window.
    w = Window.partitionBy(F.lit(0)).orderBy("day")
    return daily.select("day", "reward",
                        F.sum("reward").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
                        F.avg("reward").over(w.rowsBetween(-(trailing - 1), 0)).alias("trailing_mean"))


def cascade_scores(slates: DataFrame, theta: list[float], a_inv: list[float], alpha: float = 1.0,
                   seed: int = 0) -> DataFrame:
    """Optimistic success score ``clip(sigmoid(w.x), 0, 1) + alpha*sqrt(x^T A^-1 x)`` of each candidate.

    Candidate features are a hashed stand-in of width ``len(theta)``; the
    score depends on the movie only, so it is computed once per distinct
    candidate and joined back.
    """
    d = len(theta)
    pairs = slates.select("request_id", F.explode(F.array_distinct("candidates")).alias("movie_id"))
    movies = pairs.select("movie_id").distinct()
    x = [seeded_uniform(seed, F.col("movie_id"), i) for i in range(d)]
    mean = sum((F.lit(theta[i]) * x[i] for i in range(d)), F.lit(0.0))
    quad = sum((F.lit(a_inv[i * d + j]) * x[i] * x[j] for i in range(d) for j in range(d)), F.lit(0.0))
    scored = movies.select("movie_id", (F.least(F.greatest(sigmoid(mean), F.lit(0.0)), F.lit(1.0))
                                        + F.lit(alpha) * F.sqrt(F.greatest(quad, F.lit(0.0)))).alias("score"))
    return pairs.join(checked_broadcast(scored), "movie_id", "inner").select("request_id", "movie_id", "score")


def _cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two vectors; 0 when either is missing or zero."""
    from reelbandit.functions.vectors import dot

    na = F.sqrt(dot(a, a))
    nb = F.sqrt(dot(b, b))
    ok = a.isNotNull() & b.isNotNull() & (na > 0) & (nb > 0)
    return F.when(ok, dot(a, b) / (na * nb)).otherwise(F.lit(0.0))


def rank_diverse(slates: DataFrame, vectors: DataFrame, slots: int = 5, mixture: float = 1.0) -> DataFrame:
    """Slot-by-slot greedy ranking by ``score - mixture * max cosine similarity to the chosen movies``.

    A request's scored movies (its shown slate, a handful of rows) are
    gathered into one array; the greedy passes run as array expressions on
    that bounded list, so no request ever waits on another.
    """
    ex = slates.select("request_id", F.posexplode(scored_movies(slates)).alias("i", "e")) \
        .select("request_id", F.col("e.m").alias("movie_id"), F.col("e.s").alias("score"))
    j = ex.join(vectors.select("movie_id", "v"), "movie_id", "left")
    cands = j.groupBy("request_id").agg(F.collect_list(F.struct("movie_id", "score", "v")).alias("cands"))
    empty = F.array().cast("array<struct<movie_id:bigint,score:double,v:array<double>>>")

    def step(acc, _):
        remaining = F.filter(F.col("cands"), lambda c: ~F.exists(acc, lambda x: x["movie_id"] == c["movie_id"]))
        keyed = F.transform(remaining, lambda c: F.struct(
            (-(c["score"] - F.lit(mixture) * F.coalesce(
                F.array_max(F.transform(acc, lambda x: _cosine(x["v"], c["v"]))), F.lit(0.0)))).alias("k"),
            c["movie_id"].alias("movie_id"), c["score"].alias("score"), c["v"].alias("v")))
        best = F.element_at(F.array_sort(keyed), 1)
        return F.when(F.size(remaining) > 0, F.concat(acc, F.array(F.struct(
            best["movie_id"].alias("movie_id"), best["score"].alias("score"), best["v"].alias("v"))))).otherwise(acc)

    chosen = F.aggregate(F.sequence(F.lit(1), F.lit(slots)), empty, step)
    out = cands.select("request_id", F.posexplode(chosen).alias("r", "c"))
    return out.select("request_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("c.movie_id").alias("movie_id"))
