"""Two states of a table compared row by row."""

from tillwise.plans.changes import table_changes


def test_rows_match_on_their_key_or_as_a_whole(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "id string, name string")
    before = table(("a", "x"), ("b", None), ("c", "z"), (None, "n"))
    after = table(("a", "x"), ("b", "y"), (None, None), ("d", "w"), ("e", "w"))
    assert table_changes("t", before, after, ["id"]).first()[:] == ("t", 4, 5, 2, 1, 2)
    copies = table_changes("t", table(("a", None), ("a", None), ("b", "y")), table(("a", None), ("c", "y"), ("c", "y")))
    assert copies.first()[:] == ("t", 3, 3, 2, 2, 0)
    assert table_changes("t", table(), table()).first()[:] == ("t", 0, 0, 0, 0, 0)
