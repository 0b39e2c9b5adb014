"""A small edge-case dataset. All rows, including the malformed ones, are synthetic test data."""

from datetime import date, datetime, timezone
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()
CELL_FIELDS = [("user_id", ID), ("item_id", ID)]
LINE_FIELDS = [("file_name", TEXT), ("line_no", ID), ("line", TEXT)]
SCHEMAS = {
    "ratings": [*CELL_FIELDS, ("rating", NUMBER), ("rated_on", pa.date32())],
    "rating_feed": [
        ("feed_id", ID),
        *CELL_FIELDS,
        ("rating", NUMBER),
        ("rated_at", pa.timestamp("us", "UTC")),
    ],
    "rating_lines": LINE_FIELDS,
    "matrix_lines": LINE_FIELDS,
    "item_files": [("file_name", TEXT), ("file_text", TEXT)],
    "user_factors": [("user_id", ID), ("features", pa.list_(NUMBER))],
    "item_factors": [("item_id", ID), ("features", pa.list_(NUMBER))],
    "score_requests": [("request_id", ID), *CELL_FIELDS],
    "orders": [("o_orderkey", ID), ("o_custkey", ID)],
    "lineitem": [("l_orderkey", ID), ("l_partkey", ID), ("l_quantity", NUMBER)],
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are left empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_vector(seed: int) -> list[float]:
    return np.random.default_rng(seed).uniform(-0.5, 1.2, 8).tolist()


def _utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def _line_rows(file_name: str, text: str) -> list[tuple]:
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


TRIPLES_TEXT = """\ufeff9,9,1
1,2,3
1,2,3
 +01 ,\t2 , -0.50 \r
\r
 \t
0,1,4
2,-1,4
3,3,3.
3,3,.5
3,3,1e0
3,3,NaN
3,3
3,3,3,
3;3;3
"3","3","3"
3.0,3,3
\uff13,3,3
3,\u00a03,3
3,3,3\u2028
3,3,3\x0b
9223372036854775808,1,1
-9223372036854775808,1,1
00000000000000000000000004,5,0
"""

TABLES = {
    "ratings": [
        (1, 1, 5.0, date(2024, 1, 1)),
        (1, 1, 5.0, date(2024, 1, 1)),
        (1, 1, 2.0, date(2024, 1, 1)),
        (1, 2, 3.5, date(2024, 7, 1)),
        (1, 8, 1.0, date(2020, 2, 29)),
        (2, 1, 0.0, None),
        (2, 2, 4.0, date(2025, 1, 2)),
        (2, 3, -1.0, date(1969, 12, 31)),
        (2, 3, 1.0, None),
        (4, 1, 0.1, date(2024, 6, 30)),
        (4, 5, 10.0, date(2024, 8, 1)),
        (5, 6, 2.0, date(2023, 1, 1)),
        (7, 4, -0.0, date(2023, 1, 1)),
        (14, 1, 3.0, date(2023, 1, 1)),
        (0, -3, 4.0, date(2023, 1, 1)),
        (-7, 0, 2.5, date(2023, 1, 1)),
        (-7, -3, 1.0, date(2024, 12, 1)),
        (30, 31, 3.0, date(2023, 1, 1)),
        (None, 1, 3.0, None),
        (40, None, 3.0, None),
        (41, 1, None, None),
        (1, 3, nan, None),
        (42, 42, inf, None),
        (43, 43, -inf, None),
    ],
    "rating_feed": [
        (1, 1, 1, 1.0, _utc_datetime(2024, 1, 1)),
        (2, 2, 2, 1.0, _utc_datetime(2025, 1, 1, 23, 59, 59)),
        (2, 2, 2, 1.0, _utc_datetime(2025, 1, 1, 23, 59, 59)),
        (3, 2, 1, 3.0, None),
        (5, 1, 3, 4.0, _utc_datetime(2025, 1, 2)),
        (6, 1, 3, 5.0, _utc_datetime(2025, 1, 2)),
        (7, 1, 3, 2.0, _utc_datetime(1969, 12, 31, 12)),
        (9, 50, 1, 4.0, _utc_datetime(2025, 1, 2, 13)),
        (10, 50, 51, 4.5, _utc_datetime(2025, 1, 3)),
        (11, 1, 51, 5.0, _utc_datetime(2025, 1, 2)),
        (12, -7, 2, 4.0, _utc_datetime(2025, 1, 2)),
        (13, 5, 2, 4.0, _utc_datetime(2025, 1, 2)),
        (14, None, 1, 4.0, _utc_datetime(2025, 1, 4)),
        (15, 1, 9, nan, _utc_datetime(2025, 1, 4)),
    ],
    "user_factors": [
        (-7, _random_vector(1)),
        (1, _random_vector(2)),
        (2, _random_vector(3)),
        (3, _random_vector(3)),
        (4, [0.0] * 8),
        (5, None),
        (6, []),
        (7, [1.0] * 7),
        (8, [1.0] * 7 + [None]),
        (9, [1.0] * 7 + [nan]),
        (11, [0.015625, 0.046875, 5e-6, 1.5e-5, -1e-9, -0.0, 2.675, 123.456785]),
        (12, [-inf] + [1.0] * 7),
    ],
    "item_factors": [
        (0, _random_vector(4)),
        (1, _random_vector(5)),
        (2, _random_vector(6)),
        (3, _random_vector(6)),
        (5, [0.0] * 8),
        (6, [1.0] * 9),
        (7, [2 * x for x in _random_vector(6)]),
        (9, [-x for x in _random_vector(5)]),
    ],
    "score_requests": [
        (1, 1, 3),
        (1, 1, 2),
        (1, 1, 2),
        (1, 1, 9),
        (1, 1, 4),
        (1, 2, None),
        (1, None, 1),
        (2, None, 1),
        (3, 5, None),
        (4, 0, -3),
        (4, 4, 1),
    ],
    "rating_lines": [
        *_line_rows("a b+c%20.csv", TRIPLES_TEXT + "5,5," + "9" * 400),
        *_line_rows("blank.csv", " "),
        *_line_rows("clean.csv", "2,1,4\n6,3,5\n3,2,1"),
    ],
    "item_files": [
        ("plain.txt", "1:\n1,5,2005-01-03\n2,4\n"),
        ("plain again.txt", "1:\n1,5,2005-01-03\n2,4\n"),
        ("crlf+100%.txt", " 007: \r\n +03 ,\t4.50 ,x,\u2028y\r\n\r\n-1,2,\r\n4,\r2"),
        (
            "lines.txt",
            "2:\n5\n5,\n,5\n5,2020-01-01\n5,1e0\n99999999999999999999,1\n3 :\n6,1",
        ),
        ("zero.txt", "0:\n1,1"),
        ("header.txt", "3:"),
        ("empty.txt", ""),
        ("blank.txt", " \n\r\n"),
        ("late.txt", "\n4:\n1,1"),
        ("signed.txt", "+4:\n1,1"),
        ("mark.txt", "\ufeff4:\n1,1"),
        ("huge.txt", "9223372036854775808:\n1,1"),
        ("twice.txt", "5:\n1,1\n\n 6: \n2,2\n"),
    ],
    "matrix_lines": [
        *_line_rows(
            "w.csv",
            "1,2,3,4\n .5 ,5.,-1E-2,+1e+0\r\n0,0,0,0\n1,nan,1,1\n1,2\n\n1,1,1,1",
        ),
        *_line_rows(
            "h.csv", "1,0,0,1\n0.25,0.5,1,0\n1,,1,1e999\n1d,0x1p0,?,inf\n1,1,1,1\n"
        ),
        *_line_rows("ht_a.csv", "\n1,0,3\n1,2\n4,-0.0,x"),
        *_line_rows("HT_b.csv", "1,2"),
    ],
    "orders": [(1, 0), (2, 0), (3, 1), (4, None), (5, 2)],
    "lineitem": [
        (1, 0, 10.0),
        (2, 0, 11.0),
        (1, 1, 900.0),
        (3, 1, -5.0),
        (3, 2, nan),
        (3, None, 5.0),
        (4, 0, 5.0),
        (5, 3, 30.0),
        (5, 3, 30.0),
        (9, 0, 5.0),
    ],
}
