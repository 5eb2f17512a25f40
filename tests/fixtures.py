"""Small hand-made tables with awkward cases."""

PAGES = [  # page_id, ns, title, is_redirect
    (1, 0, "Alpha", False), (2, 0, "Beta", False), (3, 0, "Gamma_(x)", False), (4, 0, "B", True),
    (5, 0, "BB", True), (6, 0, "Gamma_x", True), (7, 0, "Broken", True), (8, 1, "Alpha", False),
    (9, 1, "B", False), (10, 0, "Y2K", False),
]
PAGE_SCHEMA = "page_id bigint, ns int, title string, is_redirect boolean"

REDIRECTS = [(4, 0, "Beta"), (5, 0, "B"), (6, 0, "Gamma_(x)"), (7, 0, "Nowhere")]
REDIRECT_SCHEMA = "page_id bigint, ns int, title string"

PAGELINKS = [  # src, ns, title, src_ns
    (1, 0, "Beta", 0), (1, 0, "B", 0), (2, 0, "B", 0), (3, 0, "BB", 0), (2, 0, "Gamma_(x)", 0),
    (1, 0, "Broken", 0), (1, 0, "Missing", 0), (8, 0, "Beta", 1), (1, 1, "Alpha", 0), (4, 0, "Beta", 0),
    (99, 0, "Alpha", 0),
]
PAGELINK_SCHEMA = "src bigint, ns int, title string, src_ns int"

CATEGORYLINKS = [(8, "WikiProject_Math_articles"), (8, "Stub_articles"), (8, "WikiProject_Math_pages"),
                 (9, "WikiProject_Greek_articles"), (1, "WikiProject_Art_articles"), (9, "wikiProject_X_articles"),
                 (9, "WikiProjectarticles")]
CATEGORYLINK_SCHEMA = "page_id bigint, category string"

GRAPH = [(1, 2), (1, 2), (1, 3), (1, 4), (1, 4), (2, 1), (2, 3), (3, 1), (5, 1), (5, 6), (6, 4), (7, 7)]
EDGE_SCHEMA = "src bigint, dst bigint"


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
