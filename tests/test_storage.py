"""Text layouts, versions and the session's shared folder."""

from pyspark.sql import functions as F

from reelbandit.operators.side_features import subclass_closure
from reelbandit.operators.slates import slate_edit_distance
from reelbandit.session import drop_stored, materialize, stored_tables
from reelbandit.sources.sinks import VersionedTable, write_csv
from reelbandit.sources.tables import Tables
from reelbandit.sources.text_files import read_text_table, write_text_table


def test_text_layouts_give_the_tables_back(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    for name, separator in (("ratings", "::"), ("ratings", "\t"), ("viewers", "|"), ("movies", "::"), ("movies", "\t")):
        table = getattr(tables, name)
        path = f"{tmp_path}/{name}{ord(separator[0])}"
        write_text_table(table, path, separator)
        back = read_text_table(spark, path, name, separator)
        assert back.count() == table.count()
        assert back.exceptAll(table).count() == 0


def test_versions_of_many_writers_are_pruned(spark, tmp_path):
    for i in range(7):
        VersionedTable(spark, str(tmp_path / "model"), keep=5).save(spark.range(i + 1))
    store = VersionedTable(spark, str(tmp_path / "model"), keep=5)
    assert store.versions() == [3, 4, 5, 6, 7] and store.restore(spark.range(0)).count() == 7


def test_csv_keeps_outer_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(" F", "x ")], "a string, b string").coalesce(1), str(tmp_path / "csv"))
    assert [r.value for r in spark.read.text(str(tmp_path / "csv")).collect()] == ["a,b", " F,x "]


def test_stored_tables_can_be_dropped(spark):
    before = stored_tables()
    assert materialize(spark.range(3)).count() == 3
    (path,) = [p for p in stored_tables() if p not in before]
    drop_stored(spark, [path])
    assert stored_tables() == before


def test_deep_and_circular_class_links(spark):
    links = [(f"c{i + 1}", "P279", f"c{i}") for i in range(70)] + [("c0", "P279", "c70")]
    closure = subclass_closure(spark.createDataFrame(links, "subject string, predicate string, object string"),
                               spark.createDataFrame([("c0",)], "cls string"))
    assert closure.distinct().count() == 71


def test_edit_distance_of_a_long_slate(spark):
    ids = list(range(600))
    table = spark.createDataFrame([(1, ids, [float(-i) for i in ids]), (2, ids, [float(-(i ^ 256)) if i < 512 else float(-i) for i in ids])],
                                  "request_id long, slate array<long>, slate_scores array<double>")
    assert {r.request_id: r.distance for r in slate_edit_distance(table).collect()} == {1: 0, 2: 512}
