import gzip
import os

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrec.sinks import text as sinks
from linkrec.sources import histories, revisions, sql_dump, wikidata

DUMP = (
    "-- a comment line, ignored\n"
    "INSERT INTO `t` VALUES (1,0,'a),(b',0),(2,0,'O\\'Neil,_(x)',0),(3,0,'end\\\\',0),(4,0,'\\\"Q\\\"',0),"
    "(5,0,'',0),(6,0,NULL,0),(7,0,'NULL',0),(8,0,'Київ',0),(9,0,'x\\ny',0),(10,0,'(',0);\n"
)
TITLES = ["a),(b", "O'Neil,_(x)", "end\\", '"Q"', "", None, "NULL", "Київ", "x\ny", "("]


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_dump_is_lossless(spark, tmp_out):
    path = _write(f"{tmp_out}/links.sql.gz", DUMP, gz=True)
    rows = sql_dump.read_pagelinks(spark, path).orderBy("src").collect()
    assert [r.title for r in rows] == TITLES
    assert [r.src for r in rows] == list(range(1, 11))


def _quote(s):
    if s is None:
        return "NULL"
    for a, b in [("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\x00", "\\0")]:
        s = s.replace(a, b)
    return f"'{s}'"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12)),
                min_size=1, max_size=25))
def test_any_title_survives_a_dump_round_trip(spark, tmp_path_factory, titles):
    d = tmp_path_factory.mktemp("dump")
    tuples = ",".join(f"({i},0,{_quote(t)},0)" for i, t in enumerate(titles))
    path = _write(f"{d}/d.sql", f"INSERT INTO `pagelinks` VALUES {tuples};\n")
    got = [r.title for r in sql_dump.read_pagelinks(spark, path).orderBy("src").collect()]
    assert got == titles


def test_page_positions_and_malformed_tuples(spark, tmp_out):
    path = _write(f"{tmp_out}/page.sql", "INSERT INTO `page` VALUES (1,0,'A','',7,0),(2,1,'B','',0,0);\n")
    rows = sql_dump.read_pages(spark, path).orderBy("page_id").collect()
    assert [(r.page_id, r.ns, r.title, r.is_redirect) for r in rows] == [(1, 0, "A", True), (2, 1, "B", False)]
    moved = sql_dump.read_pages(spark, path, fields={"is_redirect": 5}).collect()
    assert [r.is_redirect for r in moved] == [False, False]
    short = _write(f"{tmp_out}/short.sql", "INSERT INTO `page` VALUES (1,0,'A');\n")
    with pytest.raises(Exception, match="fewer than 5 fields"):
        sql_dump.read_pages(spark, short).collect()
    text = _write(f"{tmp_out}/text.sql", "INSERT INTO `page` VALUES (x,0,'A','',0);\n")
    with pytest.raises(Exception, match="not a number"):
        sql_dump.read_pages(spark, text).collect()
    with pytest.raises(ValueError):
        sql_dump.read_pages(spark, path, fields={"nope": 3})


# A made-up history fragment in the export format: one redirect page with a named, an
# anonymous and a hidden contributor, and one talk page.
HISTORY_XML = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">
<page><title>B</title><ns>0</ns><id>4</id><redirect title="Beta" />
<revision><id>11</id><timestamp>2016-01-01T00:00:00Z</timestamp><contributor><username>Ann</username><id>7</id></contributor><minor /><comment>c\tq "x</comment><text bytes="120" /></revision>
<revision><id>12</id><timestamp>2016-01-02T00:00:00Z</timestamp><contributor><ip>192.0.2.1</ip></contributor><text bytes="60" /></revision>
<revision><id>13</id><timestamp>2016-01-03T00:00:00Z</timestamp><contributor deleted="deleted" /><text bytes="61" /></revision>
</page>
<page><title>Talk:Alpha</title><ns>1</ns><id>8</id>
<revision><id>14</id><timestamp>2016-01-04T00:00:00Z</timestamp><contributor><username>Ann</username><id>7</id></contributor><text bytes="70" /></revision>
</page>
</mediawiki>
"""


def test_history_xml_to_tsv_and_back(spark, tmp_out):
    from linkrec.plans import jobs

    xml = _write(f"{tmp_out}/xml/h1.xml.gz", HISTORY_XML, gz=True)
    result = jobs.revision_xml_to_tsv_job(spark, os.path.dirname(xml), f"{tmp_out}/tsv")
    rows = sorted((tuple(r) for r in result.output.collect()), key=lambda r: r[6])
    assert rows == [(None, "192.0.2.1", 4, "Beta", False, None, 60, 1451692800),
                    (7, "Ann", 4, "Beta", True, 'c q "x', 120, 1451606400)]
    back = sorted(revisions.read_revisions_tsv(spark, f"{tmp_out}/tsv").collect(), key=lambda r: r.bytes)
    assert [(r.user_id, r.comment, r.minor, r.bytes) for r in back] == [(None, "None", False, 60),
                                                                      (7, 'c q "x', True, 120)]
    assert int(back[1].ts.timestamp()) == 1451606400
    with pytest.raises(Exception):
        jobs.revision_xml_to_tsv_job(spark, os.path.dirname(xml), f"{tmp_out}/tsv")


def test_one_page_history_is_read_by_several_tasks(spark, tmp_out):
    # A made-up page of 3,000 revisions between two small ones.
    revision = ("<revision><id>{0}</id><timestamp>2016-01-01T00:00:00Z</timestamp><contributor><username>Ann</username>"
                "<id>7</id></contributor><comment>&lt;page&gt; {0} </comment><text bytes=\"99\" /></revision>\n")
    page = lambda i, ids: f"<page>\n<title>P{i}</title><ns>0</ns><id>{i}</id>\n{''.join(map(revision.format, ids))}</page>\n"
    text = "<mediawiki>\n" + page(1, [1]) + page(2, range(2, 3002)) + "<page><title>None</title><ns>0</ns><id>9</id></page>" \
        + page(3, [3002, 3003]) + "</mediawiki>\n"
    path = _write(f"{tmp_out}/long.xml", text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        pieces = spark.read.option("lineSep", "</revision>").text(path).select(F.spark_partition_id().alias("task"))
        assert pieces.distinct().count() > 5
        rows = revisions.read_revision_xml(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.rev_id, r.page_id, r.page_title) for r in rows) == [
        (i, 1 if i == 1 else 2 if i < 3002 else 3, "P1" if i == 1 else "P2" if i < 3002 else "P3") for i in range(1, 3004)]
    assert {r.comment for r in rows} == {f"<page> {i} " for i in range(1, 3004)}


def test_page_headers_reach_over_portions_of_a_file(spark, tmp_out, monkeypatch):
    """Made-up pages of 1, 9 and 4 revisions in one compressed file, of which no task looks through more than 2 at a time."""
    monkeypatch.setattr(revisions, "PORTION", 2)
    sizes = {1: 1, 2: 9, 3: 4}
    revision = "<revision><id>{}</id><timestamp>2020-01-01T00:00:00Z</timestamp><contributor><username>u</username><id>5</id></contributor><text bytes=\"9\"/></revision>"
    pages = [f"<page><title>T{p}</title><ns>0</ns><id>{p}</id>" + "".join(revision.format(100 * p + i) for i in range(n)) + "</page>"
             for p, n in sizes.items()]
    path = _write(f"{tmp_out}/portions.xml.gz", "<mediawiki>" + "\n".join(pages) + "</mediawiki>", gz=True)
    rows = revisions.read_revision_xml(spark, path).collect()
    assert sorted((r.rev_id, r.page_id, r.page_title) for r in rows) == [(100 * p + i, p, f"T{p}") for p, n in sizes.items() for i in range(n)]


def test_history_is_read_without_sorting_revisions(spark, tmp_out, capsys):
    path = _write(f"{tmp_out}/h.xml", HISTORY_XML)
    revs = revisions.read_revision_xml(spark, path)
    capsys.readouterr()
    revs.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "hashpartitioning" not in plan and revs.count() > 0


def test_tsv_quotes_do_not_swallow_fields(spark, tmp_out):
    path = _write(f"{tmp_out}/r.tsv", '5\tEd\t3\tGamma\tFalse\t"open quote\t90\t1451606400\nNone\tx\t3\tG\tTrue\tNone\tNone\t1\n')
    rows = revisions.read_revisions_tsv(spark, path).orderBy("page_title").collect()
    assert rows[1].comment == '"open quote' and rows[1].bytes == 90
    assert rows[0].user_id is None and rows[0].bytes is None and rows[0].comment == "None"
    bad = _write(f"{tmp_out}/bad.tsv", "1\t2\t3\n")
    with pytest.raises(Exception, match="8 tab-separated"):
        revisions.read_revisions_tsv(spark, bad).collect()


def test_wikidata_dump(spark, tmp_out):
    # Made-up entities: empty and missing sitelinks, a null title, and a last line without a comma.
    text = "\n".join([
        "[",
        '{"type":"item","id":"Q1","sitelinks":{"enwiki":{"site":"enwiki","title":"Alpha \\"x\\""},'
        '"ukwiki":{"site":"ukwiki","title":"Альфа"}}},',
        '{"type":"item","id":"Q6","sitelinks":[]},',
        '{"type":"item","id":"Q7"},',
        '{"type":"item","id":"Q8","sitelinks":{"dewiki":{"site":"dewiki","title":null}}}',
        "]",
    ])
    path = _write(f"{tmp_out}/wd.json", text)
    got = {r.entity_id: r.sitelinks for r in wikidata.read_wikidata_sitelinks(spark, path).collect()}
    assert got["Q1"] == {"enwiki": 'Alpha "x"', "ukwiki": "Альфа"}
    assert got["Q7"] is None and got["Q8"] == {"dewiki": None}
    assert not got["Q6"]
    from linkrec.plans import jobs

    flat = jobs.wikidata_flatten_job(spark, path, f"{tmp_out}/flat")
    assert sorted(tuple(r) for r in flat.output.collect()) == [
        ("Q1", "enwiki", 'Alpha "x"'), ("Q1", "ukwiki", "Альфа"), ("Q8", "dewiki", None)]
    lines = {frozenset((r.sitelinks or {}).items()) for r in wikidata.read_flat_sitelinks(spark, f"{tmp_out}/flat").collect()}
    assert frozenset({"dewiki": None}.items()) in lines and len(lines) == 2


def test_histories_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1, [3, 1, 2]), (2, [])], "user_id bigint, page_ids array<bigint>")
    sinks.write_histories(df, f"{tmp_out}/h")
    assert sorted(tuple(r) for r in histories.read_histories(spark, f"{tmp_out}/h").collect()) == [(1, [3, 1, 2]), (2, [])]
    with pytest.raises(Exception):
        sinks.write_histories(df, f"{tmp_out}/h")
    sinks.write_histories(df, f"{tmp_out}/h", mode="overwrite")
