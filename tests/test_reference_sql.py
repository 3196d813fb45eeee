"""Named queries against their DuckDB statements, on a scale folder and on the odd tables.

The Spark result is written to a scratch folder and compared inside DuckDB
with EXCEPT ALL in both directions, on columns normalized by type
(timestamps as epoch microseconds, doubles rounded).
"""

import os

import duckdb
import pytest
from pyspark.sql import types as T

from tagwave.plans import reference_sql, standard
from tagwave.sources.tables import table_path

TABLES = ("feed_posts", "board_messages", "lang_catalog", "lang_lists", "series_points")


def normalized(field: T.StructField) -> str:
    c = f'"{field.name}"'
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return f"epoch_us(CAST({c} AS TIMESTAMPTZ)) AS {c}"
    if isinstance(field.dataType, T.DateType):
        return f"CAST({c} AS DATE) AS {c}"
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return f"round(CAST({c} AS DOUBLE), 9) AS {c}"
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        return f"CAST({c} AS BIGINT) AS {c}"
    return c


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_query_matches_statement(spark, name, folder, request, scratch):
    root = request.getfixturevalue(folder)
    df = getattr(standard, name)(spark, root)
    out = os.path.join(scratch, "result")
    df.write.parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(root, table)}')")
    cols = ", ".join(normalized(f) for f in df.schema.fields)
    con.execute(f"CREATE TEMP TABLE got AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS SELECT {cols} FROM ({reference_sql.statement(name)})")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    assert extra == [] and missing == [], (extra, missing)
