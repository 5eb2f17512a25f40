"""Recommender queries over editor histories built from the ``revision`` table.

The ALS model and the split it trains on are shared by the queries of one Spark
application and one tables folder: the split is checkpointed once and the model fitted
once, since a fit costs several passes over the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import coedits, comparison, editors, metrics, recommend
from linkrec.plans import jobs
from linkrec.plans.editors import EDIT_HISTORY_POSITIONS_SQL, EDIT_HISTORY_SQL
from linkrec.plans.links import ARTICLE_EDGES_SQL, article_edges
from linkrec.session import checkpoint_root, filesystem, scratch_path
from linkrec.sinks.text import write_factors
from linkrec.sources.histories import read_histories
from linkrec.sources.tables import revisions_table

INTERACTIONS_SQL = f"""
WITH hist AS ({EDIT_HISTORY_SQL})
SELECT user_id, unnest(page_ids) AS page_id, 1.0 AS rating FROM hist
"""

POPULARITY_RANKING_INPUTS_SQL = f"""
WITH pos AS ({EDIT_HISTORY_POSITIONS_SQL}),
sized AS (SELECT *, max(position) OVER (PARTITION BY user_id) AS n FROM pos),
train AS (SELECT user_id, page_id FROM sized WHERE n < 2 OR position < n),
pop AS (SELECT page_id, count(DISTINCT user_id) AS users FROM train GROUP BY page_id),
top AS (SELECT list(page_id ORDER BY users DESC, page_id) AS rec
        FROM (SELECT * FROM pop ORDER BY users DESC, page_id LIMIT 100))
SELECT user_id, coalesce((SELECT rec FROM top), []) AS recommended, [page_id] AS actual
FROM sized WHERE n >= 2 AND position = n
"""

_RANKINGS = f"WITH r AS ({POPULARITY_RANKING_INPUTS_SQL})"


def _precision_sql(k: int) -> str:
    return f"len(list_filter(recommended[1:{k}], lambda x: list_contains(actual, x))) / {k}"


def _ndcg_sql(k: int) -> str:
    dcg = (f"coalesce(list_sum(list_transform(range(1, least({k}, len(recommended)) + 1), lambda i: "
           f"CASE WHEN list_contains(actual, recommended[i]) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0)")
    ideal = (f"list_sum(list_transform(range(1, least({k}, len(list_distinct(actual))) + 1), "
             f"lambda i: 1.0 / log2(i + 1)))")
    return f"CASE WHEN len(list_distinct(actual)) > 0 THEN {dcg} / {ideal} ELSE 0.0 END"


POPULARITY_PRECISION_AT_K_SQL = f"""{_RANKINGS}
SELECT 50 AS k, coalesce(avg({_precision_sql(50)}), 0.0) AS value FROM r
UNION ALL SELECT 100 AS k, coalesce(avg({_precision_sql(100)}), 0.0) AS value FROM r
"""

POPULARITY_MEAN_AVERAGE_PRECISION_SQL = f"""{_RANKINGS}
SELECT coalesce(avg(CASE WHEN len(list_distinct(actual)) > 0 THEN coalesce(list_sum(list_transform(
    range(1, len(recommended) + 1), lambda i: CASE WHEN list_contains(actual, recommended[i])
    THEN len(list_filter(recommended[1:i], lambda x: list_contains(actual, x))) / i ELSE 0.0 END)), 0.0)
    / len(list_distinct(actual)) ELSE 0.0 END), 0.0) AS value FROM r
"""

POPULARITY_MEAN_RECALL_SQL = f"""{_RANKINGS}
SELECT coalesce(avg(CASE WHEN len(list_distinct(actual)) > 0 THEN
    len(list_intersect(list_distinct(recommended), list_distinct(actual))) / len(list_distinct(actual))
    ELSE 0.0 END), 0.0) AS value FROM r
"""

POPULARITY_NDCG_AT_K_SQL = f"""{_RANKINGS}
SELECT 50 AS k, coalesce(avg({_ndcg_sql(50)}), 0.0) AS value FROM r
UNION ALL SELECT 100 AS k, coalesce(avg({_ndcg_sql(100)}), 0.0) AS value FROM r
"""


@dataclass
class TrainedModel:
    split: DataFrame
    train: DataFrame
    test: DataFrame
    model: ALSModel


_MODELS: dict[tuple[str, str, int], TrainedModel] = {}


def _histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = editors.filter_revisions(revisions_table(spark, tables_dir), distinct=False)
    return editors.edit_histories(kept)


def trained_model(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The held-out split (checkpointed) and the ALS model trained on it, built once per application
    and again after the revision table was written anew."""
    fs, table = filesystem(spark, f"{tables_dir}/revision.parquet")
    key = (spark.sparkContext.applicationId, tables_dir, fs.getFileStatus(table).getModificationTime())
    if key not in _MODELS:
        checkpoint_root(spark)
        split = recommend.split_interactions(recommend.interactions(_histories(spark, tables_dir))).checkpoint()
        recommend.check_int_ids(split)
        train = split.where(~F.col("is_test"))
        test = split.where(F.col("is_test"))
        _MODELS[key] = TrainedModel(split, train, test, recommend.fit_als(train))
    return _MODELS[key]


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (editor, page) interactions with rating 1, from the edit histories."""
    return recommend.interactions(_histories(spark, tables_dir))


def interaction_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions with a seeded, per-row 90/10 held-out flag."""
    return recommend.split_interactions(interactions(spark, tables_dir))


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of held-out pairs whose user and page the model saw in training."""
    t = trained_model(spark, tables_dir)
    return recommend.score_interactions(t.model, t.test)


def als_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best-scored pages for each held-out editor the model knows."""
    t = trained_model(spark, tables_dir)
    return recommend.recommend(t.model, t.test, 100)


def recommendations_excluding_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best-scored pages each held-out editor has not edited in training."""
    t = trained_model(spark, tables_dir)
    return recommend.recommend(t.model, t.test, 100, exclude=t.train)


def als_ranking_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each held-out editor's recommendations paired with the pages actually held out."""
    t = trained_model(spark, tables_dir)
    return recommend.ranking_inputs(recommend.recommend(t.model, t.test, 100), t.test)


def popularity_ranking_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A deterministic most-edited-pages baseline with each editor's last page held out."""
    return recommend.popularity_ranking_inputs(_histories(spark, tables_dir))


def popularity_precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision at 50 and 100 of the popularity baseline."""
    return metrics.precision_at_k(popularity_ranking_inputs(spark, tables_dir))


def popularity_mean_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean average precision of the popularity baseline."""
    return metrics.mean_average_precision(popularity_ranking_inputs(spark, tables_dir))


def popularity_mean_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-editor recall of the popularity baseline."""
    return metrics.mean_recall(popularity_ranking_inputs(spark, tables_dir))


def popularity_ndcg_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCG at 50 and 100 of the popularity baseline."""
    return metrics.ndcg_at_k(popularity_ranking_inputs(spark, tables_dir))


def _written_histories(spark: SparkSession, tables_dir: str) -> str:
    out = scratch_path(spark, "histories")
    jobs.edit_history_job(revisions_table(spark, tables_dir), out)
    return out


def histories_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories written by the edit history job, read back as typed rows."""
    return read_histories(spark, _written_histories(spark, tables_dir))


def recommender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write histories, then train ALS on them and report six ranking metrics."""
    return jobs.recommender_job(spark, _written_histories(spark, tables_dir)).output


def als_factors_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model's user and page factors as text lines; returns them read back, one row per id and side."""
    model, out = trained_model(spark, tables_dir).model, scratch_path(spark, "factors")
    parts = F.split("value", " ")
    sides = []
    for side, factors in (("user", model.userFactors), ("page", model.itemFactors)):
        write_factors(factors, f"{out}/{side}")
        sides.append(spark.read.text(f"{out}/{side}").select(
            F.lit(side).alias("side"), parts[0].cast("bigint").alias("id"),
            F.slice(parts, 2, model.rank).cast("array<float>").alias("factors")))
    return sides[0].unionByName(sides[1])


LINKED_ARTICLE_RECOMMENDATIONS_SQL = f"""
WITH own AS (SELECT user_id, page_id FROM ({EDIT_HISTORY_POSITIONS_SQL})),
e AS (SELECT DISTINCT src, dst FROM ({ARTICLE_EDGES_SQL})),
c AS (SELECT user_id, dst AS page_id, count(*) AS n_links FROM own JOIN e ON e.src = own.page_id GROUP BY user_id, dst),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_links DESC, page_id) AS position
      FROM c ANTI JOIN own USING (user_id, page_id))
SELECT user_id, position, page_id, n_links FROM r WHERE position <= 100
"""


def linked_article_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 unedited articles that most of an editor's articles link to, a rival to the factor model."""
    kept = editors.filter_revisions(revisions_table(spark, tables_dir), distinct=False)
    pairs = editors.light_first_edits(kept).select("user_id", "page_id")
    return recommend.recommend_linked(pairs, article_edges(spark, tables_dir))


ALSO_EDITED_ARTICLES_SQL = f"""
WITH h AS (SELECT user_id, page_id FROM ({EDIT_HISTORY_POSITIONS_SQL.replace("FROM revision", "FROM fr_revision")})),
n AS (SELECT page_id, count(*) AS n FROM h GROUP BY page_id),
p AS (SELECT x.page_id, y.page_id AS similar_id, count(*) AS c FROM h x JOIN h y USING (user_id)
      WHERE x.page_id <> y.page_id GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT p.*, c / sqrt(a.n * b.n) AS similarity, row_number() OVER (PARTITION BY p.page_id
             ORDER BY c * c // b.n DESC, c * c % b.n / b.n DESC, similar_id) AS position
      FROM p JOIN n a ON a.page_id = p.page_id JOIN n b ON b.page_id = similar_id)
SELECT page_id, position, similar_id, c AS n_editors, similarity FROM r WHERE position <= 100
"""


def also_edited_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each article of the third wiki, the 100 articles whose editors are most alike: advice without a model."""
    kept = editors.filter_revisions(revisions_table(spark, tables_dir, "fr_revision"), distinct=False)
    return coedits.also_edited(editors.light_first_edits(kept))


POPULAR_AND_LINKED_RATES_SQL = f"""
WITH h AS (SELECT *, position > 1 AND position = max(position) OVER (PARTITION BY user_id) AS held
           FROM ({EDIT_HISTORY_POSITIONS_SQL})),
t AS (SELECT user_id, page_id FROM h WHERE NOT held),
u AS (SELECT user_id, page_id FROM h WHERE held),
pop AS (SELECT page_id, count(*) AS n FROM t GROUP BY page_id),
e AS (SELECT DISTINCT src, dst FROM ({ARTICLE_EDGES_SQL})),
lists AS (
    SELECT 'popularity' AS kind, u.user_id, pop.page_id, n FROM u, pop
    UNION ALL SELECT 'links', user_id, dst, count(*) FROM t SEMI JOIN u USING (user_id) JOIN e ON e.src = t.page_id GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY kind, user_id ORDER BY n DESC, page_id) AS place
           FROM lists ANTI JOIN t USING (user_id, page_id)),
found AS (SELECT * FROM placed JOIN u USING (user_id, page_id) WHERE place <= 100)
SELECT 'hit_rate' AS metric, count(*) AS n_users,
       (SELECT count(*) FROM found WHERE kind = 'popularity') / count(*) AS popularity,
       (SELECT count(*) FROM found WHERE kind = 'links') / count(*) AS links FROM u
UNION ALL
SELECT 'ndcg_at_100', count(*),
       (SELECT coalesce(sum(1 / log2(1 + place)), 0) FROM found WHERE kind = 'popularity') / count(*),
       (SELECT coalesce(sum(1 / log2(1 + place)), 0) FROM found WHERE kind = 'links') / count(*) FROM u
"""


def recommender_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-based and factor-model recommendations against popular pages on each editor's last page, with bounds."""
    kept = editors.filter_revisions(revisions_table(spark, tables_dir), distinct=False)
    return comparison.compare_recommenders(editors.edit_history_positions(kept), article_edges(spark, tables_dir))
