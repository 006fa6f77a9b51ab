"""Side features of movies from a subject-predicate-object knowledge graph.

Movies meet graph entities through their external film id (predicate
``P345``, ``tt`` + the zero-padded id).  An entity counts as a film when an
``instance of`` (``P31``) class is the film class or reaches it through
``subclass of`` (``P279``) links; that closure is computed by semi-naive
iteration of a join, one round per level of the class tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbandit.functions import text
from reelbandit.operators.joins import checked_broadcast
from reelbandit.session import materialize

KIND_PREDICATES = {"genre": "P136", "topic": "P921", "cast": "P161"}


def normalize_side_features(links: DataFrame) -> DataFrame:
    """Zero-padded imdb ids (longer ids kept whole) and tmdb ids as text."""
    return links.select("movie_id", text.zero_pad_id(F.col("imdb_id")).alias("imdb_id"),
                        F.col("tmdb_id").cast("string").alias("tmdb_text"))


def english_labels(triples: DataFrame) -> DataFrame:
    """One English label per entity (the least when several)."""
    return (triples.where((F.col("predicate") == "label") & (F.col("object_lang") == "en"))
            .groupBy(F.col("subject").alias("entity")).agg(F.min("object").alias("label")))


def classes_labelled(labels: DataFrame, name: str) -> DataFrame:
    return labels.where(F.col("label") == name).select(F.col("entity").alias("cls")).distinct()


def subclass_closure(triples: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` and every class that reaches one of them through ``P279`` links."""
    edges = triples.where(F.col("predicate") == "P279").select(
        F.col("subject").alias("child"), F.col("object").alias("parent")).distinct()
    edges = checked_broadcast(edges)
    known = roots.select("cls").distinct()
    frontier = known
    while True:  # every pass adds unseen classes, so it ends even where the links form a circle
        step = (edges.join(frontier.withColumnRenamed("cls", "parent"), "parent")
                .select(F.col("child").alias("cls")).distinct()
                .join(known, "cls", "left_anti"))
        # Stored, so that the plan doesn't grow with the depth of the tree.
        step = materialize(step)
        if step.isEmpty():
            break
        known = materialize(known.unionByName(step))
        frontier = step
    return known


def film_entities(links: DataFrame, triples: DataFrame, labels: DataFrame) -> DataFrame:
    """``(movie_id, entity)`` for graph entities that are films."""
    ext = links.select("movie_id", F.concat(F.lit("tt"), text.zero_pad_id(F.col("imdb_id"))).alias("object")) \
        .where(F.col("object").isNotNull())
    linked = triples.where(F.col("predicate") == "P345").select(F.col("subject").alias("entity"), "object") \
        .distinct().join(checked_broadcast(ext), "object").select("movie_id", "entity").distinct()
    film_classes = subclass_closure(triples, classes_labelled(labels, "film"))
    is_film = (triples.where(F.col("predicate") == "P31")
               .select(F.col("subject").alias("entity"), F.col("object").alias("cls"))
               .join(checked_broadcast(film_classes), "cls").select("entity").distinct())
    return linked.join(is_film, "entity", "left_semi")


def side_feature_rows(links: DataFrame, triples: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Distinct ``(movie_id, kind, object, label)`` rows of the given kinds for film entities."""
    labels = english_labels(triples)
    films = film_entities(links, triples, labels)
    kind = F.create_map(*[F.lit(x) for k in kinds for x in (KIND_PREDICATES[k], k)])[F.col("predicate")]
    objs = triples.select(F.col("subject").alias("entity"), kind.alias("kind"), "object").where("kind is not null").distinct()
    if "cast" in kinds:
        humans = classes_labelled(labels, "human")
        human_objs = (triples.where(F.col("predicate") == "P31")
                      .select(F.col("subject").alias("object"), F.col("object").alias("cls"))
                      .join(checked_broadcast(humans), "cls").select("object", F.lit(True).alias("_human")).distinct())
        objs = objs.join(human_objs, "object", "left").where((F.col("kind") != "cast") | F.col("_human")).drop("_human")
    rows = films.join(objs, "entity").select("movie_id", "kind", "object").distinct()
    return rows.join(labels.withColumnRenamed("entity", "object"), "object").select("movie_id", "kind", "object", "label")


def extract_side_features(links: DataFrame, triples: DataFrame, kinds: tuple[str, ...] = ("genre", "topic", "cast")) -> DataFrame:
    """Per movie and kind: labels sorted by label then object id, one per distinct object."""
    return side_feature_rows(links, triples, kinds).groupBy("movie_id", "kind").agg(
        F.array_sort(F.collect_set(F.struct("label", "object"))).alias("_l")
    ).select("movie_id", "kind", F.transform("_l", lambda s: s["label"]).alias("labels"))


def collect_side_features(links: DataFrame, triples: DataFrame) -> DataFrame:
    """Each movie's cast names (one per distinct person, by label then id) and cast size."""
    return extract_side_features(links, triples, ("cast",)).select(
        "movie_id", F.col("labels").alias("names"), F.size("labels").cast("int").alias("n_cast"))
