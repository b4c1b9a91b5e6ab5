import datetime
import decimal
import glob
import os

import duckdb


def normalise_value(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise_value(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted(repr(tuple(normalise_value(x) for x in r)) for r in df.collect())


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return sorted(repr(tuple(normalise_value(x) for x in r)) for r in con.execute(sql).fetchall())
