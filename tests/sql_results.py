"""Comparison of a DataFrame with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


class Duck:
    """DuckDB with every Parquet table of a folder registered as a view under its name."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                self.con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        return [d[0] for d in cur.description], cur.fetchall()


_DUCKS: dict[str, Duck] = {}


def duck(folder: str) -> Duck:
    if folder not in _DUCKS:
        _DUCKS[folder] = Duck(folder)
    return _DUCKS[folder]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The DataFrame has the SQL's columns and the same multiset of rows."""
    cols, expected = duck(folder).rows(sql)
    assert df.columns == cols
    got = sorted_rows(df.collect())
    want = sorted_rows(expected)
    assert len(got) == len(want)
    assert got == want
