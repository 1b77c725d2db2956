"""Compare a job's result with its DuckDB reference SQL over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ["videos", "segments", "fine_units", "occurrences", "annotation_responses",
          "upload_events", "ingest_jobs", "asr_documents", "subtitle_files",
          "frame_signatures", "media_listing", "unit_proposals"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same_rows(df, con, sql):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert list(df.columns) == cols
    assert got == want


def rows(df):
    return [tuple(r) for r in df.collect()]
