"""Queries that profile the rating matrix and its block partitioning."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import balancing, blocks, components, cores, ratings, spectrum
from stratafit.plans.lineage import new_temp_path
from stratafit.queries.inputs import INPUTS_SQL, NUM_BLOCKS, SEED, history
from stratafit.sources.tables import load_table
from stratafit.storage.quarantine import Quarantine


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a block and stratum of a 10 x 10 grid."""
    return blocks.assign_blocks(history(spark, data_dir), NUM_BLOCKS)


ASSIGN_BLOCKS_SQL = f"""{INPUTS_SQL}
SELECT user_id, item_id, rating,
    (user_id % 10 + 10) % 10 AS user_block,
    (item_id % 10 + 10) % 10 AS item_block,
    (user_block - item_block + 10) % 10 AS stratum
FROM used
"""


def select_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings in stratum 3, whose blocks can be trained in parallel."""
    return blocks.select_stratum(history(spark, data_dir), NUM_BLOCKS, stratum=3)


SELECT_STRATUM_SQL = f"SELECT * FROM ({ASSIGN_BLOCKS_SQL}) WHERE stratum = 3"


def step_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's update index and step size in the first epoch, with a decay of 0.8."""
    return blocks.add_step_sizes(history(spark, data_dir), NUM_BLOCKS, beta=0.8)


STEP_SIZES_SQL = f"""
SELECT stratum, user_block,
    rank() OVER (ORDER BY stratum) - 2 + row_number() OVER (
        PARTITION BY stratum, user_block ORDER BY user_id, item_id, rating) AS update_index,
    user_id, item_id, rating, pow(100 + update_index, -0.8) AS step
FROM ({ASSIGN_BLOCKS_SQL})
"""


def block_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block skew for 2, 10 and 100 blocks per axis to help choose a grid size."""
    return blocks.block_load_report(history(spark, data_dir), grid_sizes=(2, 10, 100))


BLOCK_LOAD_REPORT_SQL = f"""{INPUTS_SQL},
sizes AS (SELECT unnest([2, 10, 100])::BIGINT AS b),
loads AS (
    SELECT b, ((user_id - item_id) % b + b) % b AS stratum, (user_id % b + b) % b, count(*) AS n
    FROM used, sizes GROUP BY ALL)
SELECT b AS num_blocks, stratum, coalesce(sum(n), 0)::BIGINT AS n_ratings,
    count(n) AS n_filled_blocks, coalesce(max(n), 0) AS max_block_ratings,
    max(n) * b / sum(n) AS imbalance
FROM (SELECT b, unnest(range(b)) AS stratum FROM sizes) LEFT JOIN loads USING (b, stratum)
GROUP BY b, stratum
"""


def approx_block_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and items per block, for sizing task memory."""
    return blocks.approx_distinct_ids_per_block(history(spark, data_dir), NUM_BLOCKS)


def balance_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user and item to one of ten blocks so that block loads are nearly equal."""
    return balancing.balance_blocks(history(spark, data_dir), NUM_BLOCKS)


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users and items that have ratings and therefore need a factor vector."""
    return ratings.get_distinct_ids(history(spark, data_dir))


DISTINCT_IDS_SQL = f"{INPUTS_SQL} SELECT side, id FROM counts"


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user and item. Training divides the L2 penalty by these counts."""
    return ratings.count_ratings_by_id(history(spark, data_dir))


RATING_COUNTS_SQL = f"{INPUTS_SQL} SELECT * FROM counts"


def to_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix in 0-based coordinate (COO) format, summing duplicate entries."""
    quarantine = Quarantine()
    return ratings.to_sparse_matrix(history(spark, data_dir, quarantine), quarantine)


TO_SPARSE_MATRIX_SQL = f"""{INPUTS_SQL}
SELECT user_id - 1 AS row_idx, item_id - 1 AS col_idx, sum(rating) AS value, count(*) AS n_obs
FROM used WHERE user_id >= 1 AND item_id >= 1 GROUP BY ALL
"""


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a global row number, ordered by user, item and rating."""
    return ratings.sort_ratings(history(spark, data_dir))


SORT_RATINGS_SQL = f"""{INPUTS_SQL}
SELECT row_number() OVER (ORDER BY user_id, item_id, rating) AS position, user_id, item_id, rating
FROM used
"""


def compact_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add contiguous 1-based user and item ids to the ratings and publish both id mappings."""
    id_maps_path = output_dir or new_temp_path(spark, "id-maps")
    return ratings.compact_ids(history(spark, data_dir), id_maps_path)


COMPACT_IDS_SQL = f"""{INPUTS_SQL}
SELECT user_id, item_id, rating,
    dense_rank() OVER (ORDER BY user_id) AS user_no, dense_rank() OVER (ORDER BY item_id) AS item_no
FROM used
"""


def profile_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dimensions, density, duplicates and mean-baseline error to help plan a run."""
    return ratings.profile_ratings(load_table(spark, data_dir, "ratings"))


PROFILE_RATING_MATRIX_SQL = f"""{INPUTS_SQL},
cells AS (SELECT count(*) AS n, count(DISTINCT rating) AS kinds FROM used GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_cells,
    (SELECT count(*) FROM cells WHERE n > 1) AS n_repeated_cells,
    (SELECT count(*) FROM cells WHERE kinds > 1) AS n_conflicting_cells,
    count(*) FILTER (user_id < 1 OR item_id < 1) AS n_low_id,
    max(user_id) AS max_user_id, max(item_id) AS max_item_id,
    n_cells / nullif(n_users * n_items, 0) AS density,
    avg(rating) AS mean_rating, var_pop(rating) AS rating_variance
FROM used
"""


def matrix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item rating graph."""
    return components.find_connected_components(history(spark, data_dir))


def matrix_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating graph's 10-core: the ids with enough ratings to fit rank-10 vectors."""
    return cores.compute_k_core(history(spark, data_dir), least_cells=10)


def singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten largest singular values of the rating matrix to help choose the rank."""
    return spectrum.compute_singular_values(
        history(spark, data_dir), count=10, seed=SEED
    )
