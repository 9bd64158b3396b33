"""Run DuckDB statements over a data folder's parquet tables."""

import os

import duckdb

TABLES = ["txn_messages", "card_txn_rows", "landed_files", "landed_messages", "rate_xml_fetches", "rate_html_pages"]


def run(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, data_dir, sql):
    names, rows = run(data_dir, sql)
    assert names == spark_df.columns, (names, spark_df.columns)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want
