"""Hand-made revisions covering every filter rule (names and ids are invented)."""

from datetime import datetime, timezone

SCHEMA = ("rev_id bigint, page_id bigint, page_ns int, page_title string, redirect_title string, user_id bigint, "
          "user_name string, user_deleted boolean, minor boolean, comment string, bytes bigint, ts timestamp")


def ts(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def rev(rev_id, user_id, name, page, minor, size, when, title=None, redirect=None, ns=0, deleted=False):
    titles = {1: "Alpha", 2: "Beta", 3: "Gamma", 4: "B"}
    redirect = redirect if redirect is not None else ("Beta" if page == 4 else None)
    return (rev_id, page, ns, title or titles.get(page, f"P{page}"), redirect, user_id, name, deleted, minor,
            "c", size, ts(when))


REVISIONS = [
    rev(1, 7, "Ann", 2, False, 50, 1451606400),       # exactly min_bytes: kept
    rev(2, 7, "Ann", 1, False, 90, 1451606500),
    rev(2, 7, "Ann", 1, False, 90, 1451606500),       # the same revision twice
    rev(3, 7, "Ann", 2, False, 90, 1451606600),       # a repeat edit
    rev(4, 7, "Ann", 3, True, 90, 1451606700),        # minor
    rev(5, 7, "Ann", 3, False, 49, 1451606800),       # too small
    rev(6, 7, "Ann", 3, False, 90, 1422748800),       # exactly the cutoff
    rev(7, 8, "Abbott", 1, False, 90, 1451606400),    # name contains "bot"
    rev(8, None, None, 1, False, 90, 1451606400),     # anonymous
    rev(9, 0, "Import", 1, False, 90, 1451606400),    # user 0
    rev(10, 9, "Cy", 4, False, 90, 1451606400),       # a redirect to Beta
    rev(11, 9, "Cy", 2, False, 90, 1451606400),       # same time: smaller page id first
    rev(12, 10, "Di", 1, False, 90, 1451606400),
    rev(13, 10, "Di", 2, False, 90, 1451606500),
    rev(14, 10, "Di", 3, False, 90, 1451606600),
    rev(15, 11, "Eve", 1, False, 90, 1451606400, deleted=True),   # hidden contributor
    rev(16, 11, "Eve", 8, False, 90, 1451606400, title="Talk:Alpha", ns=1),  # talk page
    rev(17, 12, "ROBOTIC", 1, False, 90, 1451606400),  # bot in upper case
]
