"""Test reports against hand-computed expected values on a minimal dataset."""

import math

import pytest

from stratafit.queries import evaluation, imports, layout, recommendations
from tests.awkward import write_tables
from tests.support import assert_same_rows, collect_rows


def vector(first_component: float) -> list[float]:
    return [first_component] + [0.0] * 7


# All rows, valid or invalid, are synthetic. The dot product of user u and item i is u * i.
TABLES = {
    "user_factors": [(1, vector(1.0)), (2, vector(2.0)), (3, None)],
    "item_factors": [(1, vector(1.0)), (2, vector(2.0)), (3, vector(3.0))],
    "ratings": [
        *[(1, 1, 2.0, None)] * 9,
        (1, 1, 4.0, None),
        (2, 2, 5.0, None),
        (0, 2, 3.0, None),
        (2, None, 1.0, None),
    ],
    "rating_feed": [
        *[(1, 1, 2, 5.0, None)] * 2,
        (2, 1, 9, 4.0, None),
        (3, 2, 1, 1.0, None),
        (4, 3, 3, 4.0, None),
    ],
    "matrix_lines": [
        ("w.csv", 1, "1,1,0,0"),
        ("w.csv", 2, "0,0,0,0"),
        ("h.csv", 1, "1,0,0,0"),
        ("h.csv", 2, "1,2,0,0"),
    ],
    "rating_lines": [
        ("a", 1, "u,i,r"),
        ("a", 2, " "),
        ("a", 3, "0,1,2"),
        ("b", 1, "1,1,1.5"),
    ],
    "item_files": [
        ("a", "4:\n1,2\n\nx\n-1,3"),
        ("b", "1:\n1,1\n2:"),
        ("c", ""),
        ("d", "1,1\n2,2"),
    ],
}

EXPECTED = {
    # The 12 valid ratings sum to 30, and their squares sum to 86.
    layout.profile_rating_matrix: [
        (13, 12, 3, 2, 3, 1, 1, 1, 2, 2, 0.5, 2.5, 86 / 12 - 2.5**2)
    ],
    imports.validate_rating_files: [
        ("triples", "a", "bad_lines", 1, 1, 1),
        ("triples", "b", "ok", 1, 0, 0),
        ("item", "a", "bad_lines", 2, 1, 1),
        ("item", "b", "second_header", 0, 3, 0),
        ("item", "c", "bad_header", 0, 0, 0),
        ("item", "d", "bad_header", 0, 2, 0),
    ],
    # Only message 1 (rating 5) is scored by all four models, which predict 2, 3, 2.5 and 4.
    # Item 1's mean rating is 2.2.
    evaluation.compare_models: [
        ("current", 2, (3**2 + 1**2) / 2, 1, 9.0),
        ("previous", 1, 4.0, 1, 4.0),
        ("global_mean", 4, (2.5**2 + 3 * 1.5**2) / 4, 1, 6.25),
        ("item_mean", 2, (1**2 + 1.2**2) / 2, 1, 1.0),
    ],
    # User 1 and item 1 each have ten ratings, user 2 has one and item 2 has two.
    evaluation.error_by_support: [
        (10, 1, 1, 1, 9.0),
        (10, 0, 1, 0, None),
        (1, 10, 1, 1, 1.0),
        (0, 0, 1, 0, None),
    ],
    # User 1's ratings for item 1 sum to 22.
    evaluation.full_matrix_error: [
        (0, 1, 9.0, 9.0),
        (1, 1, 21.0**2, 21.0**2 + 2**2 + 3**2),
        (2, 1, 1.0, 1.0 + 2**2 + 6**2),
    ],
    # User 1 is recommended items 3 and 2; the relevant items in the rating feed are 2 and 9.
    recommendations.ranking_quality: [
        (1, 2, 1, 0.5, 1 / math.log2(3) / (1 + 1 / math.log2(3)))
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_values(spark, tmp_path, query):
    assert_same_rows(
        collect_rows(query(spark, write_tables(tmp_path, TABLES))), EXPECTED[query]
    )
