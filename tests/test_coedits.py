import random
from itertools import combinations

from linkrec.operators.coedits import also_edited, shared_editors


def _frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, page_id bigint")


def _brute_force(rows):
    editors = {}
    for user, page in rows:
        if user is not None and page is not None:
            editors.setdefault(page, set()).add(user)
    return {(a, b, len(editors[a]), len(editors[b]), len(editors[a] & editors[b]))
            for a, b in combinations(sorted(editors), 2) if len(editors[a] & editors[b]) >= 2}


def test_shared_editors_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(int(draw.paretovariate(0.7)) % 40, draw.randrange(60)) for _ in range(900)]
    rows += [(user, 7) for user in range(40)] + [(None, 3), (3, None)] + rows[:50]
    got = shared_editors(_frame(spark, rows)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _brute_force(rows) and len(got) > 500


def test_ties_and_the_length_of_the_list(spark):
    rows = [(user, page) for user in (1, 2) for page in (10, 11, 12, 13)] + [(3, 11), (3, 20), (4, 20)]
    got = [tuple(r) for r in also_edited(_frame(spark, rows), 2).where("page_id IN (10, 20)").orderBy("position").collect()]
    assert got == [(10, 1, 12, 2, 1.0), (10, 2, 13, 2, 1.0)]


def test_no_edits(spark):
    assert also_edited(_frame(spark, [])).collect() == []
