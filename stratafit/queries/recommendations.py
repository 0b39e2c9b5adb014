"""Queries that apply the saved model: rankings, nearest neighbours and user segments."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import impact, recommend, scoring, segments
from stratafit.operators.factors import model_from_valid_factors
from stratafit.operators.ratings import filter_valid_ratings
from stratafit.plans.lineage import new_temp_path
from stratafit.queries.imports import IMPORT_SAVED_MATRICES_SQL
from stratafit.queries.inputs import (
    INPUTS_SQL,
    PREVIOUS_RANK,
    SEED,
    history,
    load_previous_factors,
    load_saved_model,
)
from stratafit.sources.tables import load_table
from stratafit.storage.versions import publish_table

APPROXIMATE_RECALL = 0.95

UNRATED_SQL = f"""{INPUTS_SQL},
unrated AS (
    SELECT user_id, item_id, list_dot_product(w, h) AS score
    FROM (FROM users, items) ANTI JOIN used USING (user_id, item_id))
"""


def recommend_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a table of the top 10 unrated items for each user."""
    top_items_df = recommend.recommend(
        load_saved_model(spark, data_dir), history(spark, data_dir), "user", 10
    )
    return publish_table(
        top_items_df, output_dir or new_temp_path(spark, "recommendations")
    )


RECOMMEND_TOP_ITEMS_SQL = f"""{UNRATED_SQL}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place,
    item_id, score
FROM unrated QUALIFY place <= 10
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar item the user rated 4 or higher."""
    model = load_saved_model(spark, data_dir)
    ratings = history(spark, data_dir)
    return recommend.explain(
        recommend_top_items(spark, data_dir), model, ratings, liked_from=4.0
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""{INPUTS_SQL},
directed AS (SELECT * FROM items WHERE len([x FOR x IN h IF x != 0]) > 0),
liked AS (
    SELECT DISTINCT user_id, item_id AS liked_id, h AS other
    FROM used JOIN directed USING (item_id) WHERE rating >= 4),
pairs AS (
    SELECT *, list_cosine_similarity(h, other) AS cosine FROM ({RECOMMEND_TOP_ITEMS_SQL})
    LEFT JOIN directed USING (item_id) LEFT JOIN liked USING (user_id))
SELECT user_id, place, item_id, count(liked_id) AS n_liked,
    first(liked_id ORDER BY cosine DESC, liked_id) FILTER (cosine IS NOT NULL) AS reason_id,
    max(cosine) AS similarity
FROM pairs GROUP BY ALL
"""


def approx_recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 unrated items per user, trading up to 5% recall for speed."""
    model = load_saved_model(spark, data_dir)
    ratings = history(spark, data_dir)
    return recommend.recommend(model, ratings, "user", 10, APPROXIMATE_RECALL)


def recommend_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the 100 highest-scoring users who have not rated it."""
    return recommend.recommend(
        load_saved_model(spark, data_dir), history(spark, data_dir), "item", 100
    )


RECOMMEND_TOP_USERS_SQL = f"""{UNRATED_SQL}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS place,
    user_id, score
FROM unrated QUALIFY place <= 100
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 and NDCG@10 per user against the items they later rated 4 or higher."""
    model = load_saved_model(spark, data_dir)
    ratings = history(spark, data_dir)
    feed_ratings = filter_valid_ratings(load_table(spark, data_dir, "rating_feed"))
    return recommend.ranking_quality(model, ratings, feed_ratings, k=10, liked_from=4.0)


RANKING_QUALITY_SQL = f"""{INPUTS_SQL},
relevant AS (
    SELECT user_id, item_id FROM messages WHERE rating >= 4
    EXCEPT SELECT user_id, item_id FROM used),
totals AS (
    SELECT user_id, count(*) AS n_relevant, count(place) AS hits, sum(1 / log2(place + 1)) AS gain
    FROM relevant JOIN users USING (user_id)
    LEFT JOIN ({RECOMMEND_TOP_ITEMS_SQL}) USING (user_id, item_id) GROUP BY ALL)
SELECT user_id, n_relevant, hits, hits / n_relevant AS recall,
    coalesce(gain, 0) / list_sum([1 / log2(p + 2) FOR p IN range(least(10, n_relevant))]) AS ndcg
FROM totals
"""


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved and previous models' predictions and top-10 recommendations per id."""
    previous_model = model_from_valid_factors(
        load_previous_factors(spark, data_dir), PREVIOUS_RANK
    )
    return impact.compute_release_impact(
        previous_model, load_saved_model(spark, data_dir), history(spark, data_dir)
    )


RELEASE_IMPACT_SQL = f"""{INPUTS_SQL},
previous AS (
    SELECT IF(file_name = 'w.csv', 'user', 'item') AS side, id, list(value ORDER BY factor) AS was
    FROM ({IMPORT_SAVED_MATRICES_SQL}) WHERE file_name IN ('w.csv', 'h.csv')
    GROUP BY ALL HAVING count(*) = {PREVIOUS_RANK}),
ids AS MATERIALIZED (FROM vectors FULL JOIN previous USING (side, id)),
pairs AS MATERIALIZED (
    SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.was, i.was) AS earlier,
        list_dot_product(u.features, i.features) AS later
    FROM ids u JOIN ids i ON u.side = 'user' AND i.side = 'item'),
made AS (
    SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id, was_made, is_made
    FROM (SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY earlier DESC NULLS LAST, item_id) <= 10
            AND earlier IS NOT NULL AS was_made,
        row_number() OVER (PARTITION BY user_id ORDER BY later DESC NULLS LAST, item_id) <= 10
            AND later IS NOT NULL AS is_made
        FROM pairs ANTI JOIN used USING (user_id, item_id))),
changes AS (
    SELECT side, id, sqrt(avg(square)) AS rms_change
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id,
        (later - earlier) ^ 2 AS square FROM pairs)
    GROUP BY ALL)
SELECT side, id, IF(was IS NULL, 'added', IF(features IS NULL, 'dropped', 'kept')) AS status,
    count(*) FILTER (was_made) AS n_previous, count(*) FILTER (is_made) AS n_current,
    count(*) FILTER (was_made AND is_made) AS n_both, rms_change
FROM ids LEFT JOIN changes USING (side, id) LEFT JOIN made USING (side, id) GROUP BY ALL
"""


def rank_request_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the candidate items for each request and user."""
    requests = load_table(spark, data_dir, "score_requests")
    return scoring.rank_candidates(requests, load_saved_model(spark, data_dir))


RANK_REQUEST_CANDIDATES_SQL = f"""{INPUTS_SQL}
SELECT request_id, user_id, item_id, w IS NOT NULL AND h IS NOT NULL AS known,
    coalesce(list_dot_product(w, h), 0) AS score,
    row_number() OVER (
        PARTITION BY request_id, user_id ORDER BY known DESC, score DESC, item_id) AS place
FROM (SELECT DISTINCT * FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity."""
    return recommend.similar(load_saved_model(spark, data_dir, ["item"]), "item", 10)


SIMILAR_ITEMS_SQL = f"""{INPUTS_SQL},
directed AS (SELECT * FROM items WHERE len([x FOR x IN h IF x != 0]) > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS other_id, list_cosine_similarity(a.h, b.h) AS similarity
    FROM directed a JOIN directed b ON a.item_id != b.item_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id)
    AS place, other_id, similarity
FROM pairs QUALIFY place <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours, trading up to 5% recall for speed."""
    return recommend.similar(
        load_saved_model(spark, data_dir, ["user"]), "user", 10, APPROXIMATE_RECALL
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 16 segments by their factor vectors."""
    model = load_saved_model(spark, data_dir, ["user"])
    segments_df = segments.segment(model.side("user"), model.rank, count=16, seed=SEED)
    return segments_df.withColumnRenamed("id", "user_id")
