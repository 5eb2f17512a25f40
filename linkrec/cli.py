"""Command line: ``python -m linkrec <job> [options]`` (or through ``spark-submit``).

Each job reads its inputs, writes its outputs and prints the counts it reports. An
existing output path is never replaced: the job fails instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrec.plans import jobs
from linkrec.sources import sql_dump
from linkrec.sources.revisions import read_revisions_tsv
from linkrec.sources.wikidata import read_flat_sitelinks, read_wikidata_sitelinks


def _field(text: str) -> tuple[str, str, int]:
    """``page.is_redirect=5`` as table, field name and position."""
    name, position = text.split("=")
    table, field = name.split(".")
    return table, field, int(position)


def _positions(given: list[tuple[str, str, int]]) -> dict[str, dict[str, int]]:
    fields: dict[str, dict[str, int]] = {}
    for table, field, position in given:
        fields.setdefault(table, {})[field] = position
    return fields


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkrec", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("article-graph", help="link graph and topic labels from SQL dumps")
    a.add_argument("--pagelinks", required=True)
    a.add_argument("--pages", required=True)
    a.add_argument("--redirects", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--categories")
    a.add_argument("--categories-out")
    a.add_argument("--title-mode", choices=["exact", "stripped"], default="exact")
    a.add_argument("--partitions", type=int)
    a.add_argument("--field", action="append", default=[], type=_field, metavar="TABLE.NAME=POSITION",
                   help="where a dump holds a field, from 0, such as page.is_redirect=5; may be repeated")

    c = sub.add_parser("clean-graph", help="drop vertices without in- or out-links or with a high out/in rate")
    c.add_argument("--input", required=True)
    c.add_argument("--output")
    c.add_argument("--max-rate", type=int, default=20)
    c.add_argument("--analyze", action="store_true", help="print the out/in rate histogram instead")

    g = sub.add_parser("count-graph", help="vertices and edges of an edge list")
    g.add_argument("--input", required=True)

    s = sub.add_parser("sample", help="neighbourhood samples per vertex")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--samples", type=int, default=50)
    s.add_argument("--rounds", type=int, default=4)
    s.add_argument("--seed", type=int, default=42)

    m = sub.add_parser("language-map", help="article id pairs between two wikis")
    m.add_argument("--from", dest="left", default="enwiki")
    m.add_argument("--to", dest="right", default="ukwiki")
    m.add_argument("--from-pages", required=True)
    m.add_argument("--to-pages", required=True)
    m.add_argument("--wikidata", required=True, help="a Wikidata JSON dump, or flat sitelink lines with --flat")
    m.add_argument("--flat", action="store_true")
    m.add_argument("--output", required=True)
    m.add_argument("--field", action="append", default=[], type=_field, metavar="page.NAME=POSITION",
                   help="where both page dumps hold a field, from 0, such as page.is_redirect=5")
    m.add_argument("--title-mode", choices=["exact", "stripped"], default="exact")
    m.add_argument("--unmatched-out", help="write the title pairs that found no article there, for debugging")

    w = sub.add_parser("flatten-wikidata", help="one site -> title JSON object per entity")
    w.add_argument("--dump", required=True)
    w.add_argument("--output", required=True)

    x = sub.add_parser("xml-to-tsv", help="history XML to revision TSV")
    x.add_argument("--xml", required=True)
    x.add_argument("--output", required=True)

    h = sub.add_parser("edit-histories", help="bot-filtered editor histories as JSON lines")
    h.add_argument("--revisions", required=True)
    h.add_argument("--output", required=True)
    h.add_argument("--min-date", default="2015-02-01T00:00:00")
    h.add_argument("--min-bytes", type=int, default=50)
    h.add_argument("--minor", action="store_true")
    h.add_argument("--unique", action="store_true")
    h.add_argument("--max-editions", "--max-pages", dest="max_pages", type=int, default=1000,
                   help="distinct pages beyond which an editor is dropped as a likely bot")
    h.add_argument("--max-repeats", type=int, default=20, help="repeated edits allowed with --unique")

    r = sub.add_parser("recommend", help="train ALS on histories and print ranking metrics")
    r.add_argument("--input", required=True)
    r.add_argument("--dim", type=int, default=10)
    r.add_argument("--iter", type=int, default=10)
    r.add_argument("--factors-out")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    mode = "errorifexists"
    result = None
    if args.job == "article-graph":
        result = jobs.article_graph_job_from_dumps(
            spark, args.pagelinks, args.pages, args.redirects, args.out, args.categories, args.categories_out,
            args.title_mode, mode, args.partitions, _positions(args.field))
    elif args.job == "clean-graph":
        if args.analyze:
            jobs.out_rate_analysis_job(args.input, spark=spark).output.show(100, truncate=False)
            return
        result = jobs.graph_cleaning_job(args.input, args.output, args.max_rate, spark=spark, mode=mode)
    elif args.job == "count-graph":
        jobs.graph_count_job(args.input, spark=spark).output.show(truncate=False)
        return
    elif args.job == "sample":
        result = jobs.neighborhood_sampling_job(args.input, args.output, args.samples, args.rounds, args.seed,
                                                spark=spark, mode=mode)
    elif args.job == "language-map":
        items = read_flat_sitelinks(spark, args.wikidata) if args.flat else read_wikidata_sitelinks(spark, args.wikidata)
        if args.flat:
            from pyspark.sql import functions as F
            items = items.withColumn("entity_id", F.lit(None).cast("string"))
        at = _positions(args.field).get("page")
        result = jobs.language_mapping_job(sql_dump.read_pages(spark, args.from_pages, at),
                                           sql_dump.read_pages(spark, args.to_pages, at), items, args.output,
                                           args.left, args.right, args.title_mode, mode, args.unmatched_out)
    elif args.job == "flatten-wikidata":
        result = jobs.wikidata_flatten_job(spark, args.dump, args.output, mode)
    elif args.job == "xml-to-tsv":
        result = jobs.revision_xml_to_tsv_job(spark, args.xml, args.output, mode)
    elif args.job == "edit-histories":
        result = jobs.edit_history_job(read_revisions_tsv(spark, args.revisions), args.output, args.min_date,
                                       args.min_bytes, args.minor, args.max_pages, args.unique,
                                       args.max_repeats, mode)
    elif args.job == "recommend":
        jobs.recommender_job(spark, args.input, args.dim, args.iter, factors_out=args.factors_out,
                             mode=mode).output.show(truncate=False)
        return
    if result is not None and result.counts is not None:
        result.counts.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrec-{args.job}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])
