"""Spark jobs that turn wiki dumps into link graphs, editor histories and recommendations.

The package is a set of plain functions from DataFrames to DataFrames:

* ``linkrec.sources``   readers for SQL dumps, history XML, revision TSV, Wikidata
  dumps, edge lists and stored histories, plus typed views of Parquet tables;
* ``linkrec.sinks``     text and JSON writers for every job output;
* ``linkrec.functions`` column expressions for title keys and seeded randomness;
* ``linkrec.operators`` the joins, aggregates and graph steps the jobs are made of;
* ``linkrec.plans``     end-to-end jobs and ready-made queries over a folder of tables;
* ``linkrec.streaming`` incremental versions of the revision and link jobs.
"""

__version__ = "0.1.0"
