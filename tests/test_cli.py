import pytest

from linkrec import cli
from linkrec.sources.histories import read_histories


def test_max_editions_limits_the_distinct_pages_of_an_editor(spark, tmp_out):
    # Made-up revisions: editor 1 edits three pages, editor 2 one page four times.
    edits = [(1, p, p) for p in (10, 11, 12)] + [(2, 10, t) for t in range(4)]
    with open(f"{tmp_out}/revisions.tsv", "w") as f:
        f.writelines(f"{u}\teditor{u}\t{p}\tPage {p}\tFalse\t\t100\t{1500000000 + t}\n" for u, p, t in edits)
    for limit, users in ((2, [2]), (3, [1, 2])):
        out = f"{tmp_out}/histories{limit}"
        cli.run(cli._parser().parse_args(["edit-histories", "--revisions", f"{tmp_out}/revisions.tsv", "--output", out,
                                          "--max-editions", str(limit)]), spark)
        assert sorted(r.user_id for r in read_histories(spark, out).collect()) == users
