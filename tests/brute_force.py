"""Brute-force reference implementations that process one rating or one pair at a time."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from stratafit.queries.inputs import INPUTS_SQL
from stratafit.training.settings import Settings
from tests.support import Vectors, connect_duckdb

Ratings = list[tuple[int, int, float]]


def select(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(f"{INPUTS_SQL} {sql}").fetchall()


def history(data_dir: str) -> Ratings:
    return select(data_dir, "SELECT user_id, item_id, rating FROM used")


def load_feed_ratings(data_dir: str) -> Ratings:
    return select(
        data_dir, "SELECT user_id, item_id, rating FROM messages ORDER BY feed_id"
    )


def load_saved_vectors(data_dir: str) -> Vectors:
    return {
        (side, id_): np.array(v) for side, id_, v in select(data_dir, "FROM vectors")
    }


def filter_by_side(vectors: Vectors, side: str) -> dict[int, np.ndarray]:
    return {
        id_: vector
        for (vector_side, id_), vector in vectors.items()
        if vector_side == side
    }


def counts(ratings: Ratings) -> Counter:
    return Counter(
        key for user, item, _ in ratings for key in (("user", user), ("item", item))
    )


def warm_start(ratings: Ratings, vectors: Vectors) -> Vectors:
    return {key: np.full(8, 0.5) for key in counts(ratings)} | vectors


def states(
    ratings: Ratings,
    start: Vectors,
    settings: Settings,
    iterations: Iterable[int] | None = None,
    n: Counter | None = None,
) -> Iterator[Vectors]:
    """Yield the vectors after each iteration of stratified gradient descent."""
    n = n or counts(ratings)
    num_blocks = settings.num_blocks
    vectors = dict(start)
    strata = defaultdict(list)
    for user, item, rating in sorted(ratings):
        strata[(user - item) % num_blocks].append(
            (("user", user), ("item", item), rating)
        )
    for iteration in range(settings.iterations) if iterations is None else iterations:
        prior_updates = sum(len(strata[t % num_blocks]) for t in range(iteration))
        updates_per_block = Counter()
        for user, item, rating in strata[iteration % num_blocks]:
            update_index = prior_updates + updates_per_block[user[1] % num_blocks]
            updates_per_block[user[1] % num_blocks] += 1
            step = (
                settings.step_scale * (settings.tau0 + update_index) ** -settings.beta
            )
            w, h = vectors[user], vectors[item]
            error = rating - w @ h
            vectors[user] = w + 2 * step * (error * h - settings.reg * w / n[user])
            vectors[item] = h + 2 * step * (error * w - settings.reg * h / n[item])
        yield dict(vectors)


def train(ratings: Ratings, start: Vectors, settings: Settings, **options) -> Vectors:
    return [start, *states(ratings, start, settings, **options)][-1]


def mse(ratings: Ratings, vectors: Vectors) -> float:
    residuals = [r - vectors["user", u] @ vectors["item", i] for u, i, r in ratings]
    return float(np.mean(np.square(residuals)))


def solve_ridge(
    ratings: Ratings, side: str, fixed_vectors: Vectors, reg: float
) -> Vectors:
    """Fit one side's vectors by ridge regression, using ratings whose other id has a fixed vector."""
    samples_by_key = defaultdict(list)
    for user, item, rating in ratings:
        target_key, other_key = (("user", user), ("item", item))[
            :: 1 if side == "user" else -1
        ]
        if other_key in fixed_vectors:
            samples_by_key[target_key].append([*fixed_vectors[other_key], rating])
    solutions = {}
    for key, rows in samples_by_key.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        x_augmented = np.vstack([x, reg**0.5 * np.eye(x.shape[1])])
        solutions[key] = np.linalg.lstsq(x_augmented, np.pad(y, (0, x.shape[1])))[0]
    return solutions


def top_k_matches(
    queries: dict[int, np.ndarray],
    targets: dict[int, np.ndarray],
    k: int,
    excluded_pairs: Iterable[tuple],
) -> list[tuple]:
    """Score every pair and return each query's top ``k`` as ``(query, rank, target, score)``."""
    ids = np.array(sorted(targets))
    columns = np.array([targets[id_] for id_ in ids]).T.copy()
    excluded_by_query = defaultdict(list)
    for query, target in excluded_pairs:
        excluded_by_query[query].append(target)
    rows = []
    for query, vector in queries.items():
        scores = sum(x * column for x, column in zip(vector, columns))
        eligible = np.flatnonzero(~np.isin(ids, excluded_by_query[query]))
        candidates = eligible[
            scores[eligible] >= np.sort(scores[eligible])[-k:].min(initial=np.inf)
        ]
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")][:k]
        rows += [
            (query, rank, int(ids[j]), float(scores[j]))
            for rank, j in enumerate(top_k, start=1)
        ]
    return rows


def nearest_neighbours(vectors: dict[int, np.ndarray], k: int) -> list[tuple]:
    unit_vectors = {
        id_: v / np.hypot.reduce(v, initial=0) for id_, v in vectors.items() if v.any()
    }
    return top_k_matches(unit_vectors, unit_vectors, k, zip(unit_vectors, unit_vectors))


def components(ratings: Ratings) -> list[tuple]:
    """Find connected components by BFS and return ``(side, id, component, n_users, n_items)`` rows."""
    adjacency = defaultdict(set)
    for user, item, _ in ratings:
        adjacency["user", user].add(("item", item))
        adjacency["item", item].add(("user", user))
    rows, visited = [], set()
    for start_node in sorted(key for key in adjacency if key[0] == "user"):
        members, frontier = set(), {start_node} - visited
        while frontier:
            members |= frontier
            frontier = {
                neighbour for key in frontier for neighbour in adjacency[key]
            } - members
        sizes = Counter(side for side, _ in members)
        rows += [(*key, start_node[1], sizes["user"], sizes["item"]) for key in members]
        visited |= members
    return rows


def singular_values(ratings: Ratings, count: int) -> np.ndarray:
    entries = np.array([row for row in ratings if row[0] >= 1 and row[1] >= 1])
    rows, columns = (
        np.unique(entries[:, axis], return_inverse=True)[1] for axis in (0, 1)
    )
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    np.add.at(matrix, (rows, columns), entries[:, 2])
    return np.pad(np.linalg.svd(matrix, compute_uv=False), (0, count))[:count]
