"""The preview lists the first rows of every table by its first column, rendered as JSON."""

import json

from churnlens.plans import profiling
from tests.conftest import duckdb_frame

TABLES = {"business": "business_id", "reviewer": "user_id", "review": "review_id", "tip": "user_id",
          "checkin": "business_id"}


def test_preview_rows_and_columns(spark, tables_dir):
    got = profiling.table_preview(spark, tables_dir).toPandas()
    assert set(got.table_name) == set(TABLES)
    for name, first in TABLES.items():
        rows = got[got.table_name == name].sort_values("position")
        assert rows.position.tolist() == [1, 2, 3]
        schema = list(duckdb_frame(f"SELECT * FROM {name} LIMIT 0", tables_dir).columns)
        assert all(list(c) == schema for c in rows["columns"])
        parsed = [json.loads(r) for r in rows["rows"]]
        assert all(list(p) == schema for p in parsed)
        want = duckdb_frame(f"SELECT {first} FROM {name} ORDER BY {first} NULLS FIRST LIMIT 3", tables_dir)
        assert [p[first] for p in parsed] == want[first].tolist()
