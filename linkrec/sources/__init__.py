"""Readers. Each returns a typed DataFrame; none collects anything to the driver."""
from linkrec.sources.histories import read_histories
from linkrec.sources.revisions import read_revision_xml, read_revisions_tsv
from linkrec.sources.sql_dump import (
    read_categorylinks,
    read_pagelinks,
    read_pages,
    read_redirects,
    read_sql_dump,
)
from linkrec.sources.tables import (
    categorylinks_table,
    edges_table,
    pagelinks_table,
    pages_table,
    read_table,
    redirects_table,
    revisions_table,
    wikidata_table,
)
from linkrec.sources.wikidata import read_flat_sitelinks, read_wikidata_sitelinks

__all__ = [
    "read_sql_dump", "read_pages", "read_pagelinks", "read_redirects", "read_categorylinks",
    "read_revision_xml", "read_revisions_tsv", "read_wikidata_sitelinks", "read_flat_sitelinks",
    "read_histories", "read_table", "pages_table", "redirects_table",
    "pagelinks_table", "categorylinks_table", "revisions_table", "edges_table", "wikidata_table",
]
