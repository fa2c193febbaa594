"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.6g}"))
        else:
            out.append((1, repr(x)))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, rel=1e-9):
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(s) == len(d), f"{len(s)} rows vs {len(d)}"
    for a, b in zip(s, d):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def duck(data_dir, tables=("link_emissions", "emission_facts")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
