"""Damaged input fails with a message instead of losing rows."""

from types import SimpleNamespace

import pytest

from linkrec.operators.recommend import interactions
from linkrec.session import checkpoint_root
from linkrec.sources.sql_dump import read_sql_dump
from linkrec.sources.wikidata import read_wikidata_sitelinks


def dump(spark, tmp_path, line):
    path = tmp_path / "page.sql"
    path.write_text(line + "\n")
    return [r.fields for r in read_sql_dump(spark, str(path)).collect()]


@pytest.mark.parametrize("line", ["INSERT INTO `page` VALUES (1,0,'A'),(2,0,'B", "INSERT INTO `page` VALUES",
                                  "INSERT INTO `page` VALUES (1,0,_binary 'A');", "INSERT INTO `page` VALUES (1,0,'A'),x;"])
def test_incomplete_dump_lines_fail(spark, tmp_path, line):
    with pytest.raises(Exception, match="incomplete or missing tuple|unknown field"):
        dump(spark, tmp_path, line)


def test_whole_dump_lines_are_read(spark, tmp_path):
    line = r"INSERT INTO `page` VALUES (1,0,'A),(b;'), (2, NULL,'O\'Neil, x');"
    assert dump(spark, tmp_path, line) == [["1", "0", "A),(b;"], ["2", None, "O'Neil, x"]]


def test_damaged_entity_line_fails(spark, tmp_path):
    path = tmp_path / "entities.json"
    path.write_text('[\n{"id":"Q1","sitelinks":{}},\n{"id":"Q2","sitel\n]\n')
    with pytest.raises(Exception, match="damaged entity line"):
        read_wikidata_sitelinks(spark, str(path)).collect()


def test_repeated_histories_count_once(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (1, [6, 7, 7])], "user_id long, page_ids array<long>")
    assert sorted(r.page_id for r in interactions(rows).collect()) == [5, 6, 7]


def test_cluster_needs_a_shared_checkpoint_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
