from linkrec.streaming.edge_store import read_edges, refresh


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_refreshes_add_only_changes(spark, tmp_out):
    store = f"{tmp_out}/edges"
    old, new = [(1, 2), (1, 2), (2, 3), (3, 3)], [(1, 2), (2, 3), (4, 1), (4, 1)]
    assert sorted(map(tuple, refresh(_edges(spark, old), store).collect())) == [(1, 2, 0, 2), (2, 3, 0, 1), (3, 3, 0, 1)]
    assert sorted(map(tuple, refresh(_edges(spark, new), store).collect())) == [(1, 2, 2, 1), (3, 3, 1, 0), (4, 1, 0, 2)]
    assert sorted(map(tuple, read_edges(spark, store).collect())) == new
    written = spark.read.parquet(store).count()
    assert refresh(_edges(spark, new), store).isEmpty() and spark.read.parquet(store).count() == written
    assert refresh(_edges(spark, []), store).count() == 3 and read_edges(spark, store).isEmpty()


def test_a_refresh_cut_short_is_completed(spark, tmp_out):
    store = f"{tmp_out}/edges"
    spark.createDataFrame([(1, 2, 1)], "src bigint, dst bigint, change bigint").write.parquet(store)
    refresh(_edges(spark, [(1, 2), (1, 2), (5, 6)]), store)
    assert sorted(map(tuple, read_edges(spark, store).collect())) == [(1, 2), (1, 2), (5, 6)]
    nothing = f"{tmp_out}/none"
    assert refresh(_edges(spark, []), nothing).isEmpty() and read_edges(spark, nothing).isEmpty()
