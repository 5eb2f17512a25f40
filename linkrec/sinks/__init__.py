"""Writers. Each takes ``(df, path)`` and, unless ``mode`` says otherwise, refuses an existing path."""

from linkrec.sinks.text import (
    write_article_topics,
    write_edge_list,
    write_factors,
    write_flat_sitelinks,
    write_histories,
    write_language_mapping,
    write_revisions_tsv,
    write_samples,
    write_walks,
)

__all__ = [
    "write_edge_list", "write_article_topics", "write_language_mapping", "write_histories",
    "write_revisions_tsv", "write_flat_sitelinks", "write_factors", "write_samples", "write_walks",
]
