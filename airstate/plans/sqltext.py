"""DuckDB text of the typing and enrichment rules, for reference queries.

The reference queries restate, in plain SQL over the source tables, what the
named queries return; tests run them in DuckDB and compare.  These fragments
are the shared part: typing raw text and the derived columns.
"""

from __future__ import annotations

from airstate.schema import BOOL_COLUMNS, FLOAT_COLUMNS, INT_COLUMNS, STATE_COLUMNS


def _stripped(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def float_sql(c: str) -> str:
    s = _stripped(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') "
        f"THEN TRY_CAST(rtrim({s}, 'fFdD') AS FLOAT) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN CAST('nan' AS FLOAT) "
        f"WHEN regexp_full_match(lower({s}), '-(inf|infinity)') THEN CAST('-inf' AS FLOAT) "
        f"WHEN regexp_full_match(lower({s}), '[+]?(inf|infinity)') THEN CAST('inf' AS FLOAT) END"
    )


def int_sql(c: str) -> str:
    s = _stripped(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?', 0) || "
        f"coalesce(nullif(regexp_extract({s}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def bool_sql(c: str) -> str:
    s = f"lower({_stripped(c)})"
    return (
        f"CASE WHEN {s} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {s} IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


def typed_column_sql(c: str) -> str:
    if c in FLOAT_COLUMNS:
        return float_sql(c)
    if c in INT_COLUMNS:
        return int_sql(c)
    if c in BOOL_COLUMNS:
        return bool_sql(c)
    return c


def typed_select(table: str) -> str:
    """SELECT of a raw bronze table with its 19 columns typed."""
    cols = ",\n  ".join(f"{typed_column_sql(c)} AS {c}" for c in STATE_COLUMNS)
    return f"SELECT\n  {cols},\n  ingestion_timestamp\nFROM {table}"


def epoch_text_sql(c: str) -> str:
    return f"strftime(make_timestamp(CAST({c} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def category_sql(c: str) -> str:
    from airstate.schema import CATEGORY_LABELS

    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in CATEGORY_LABELS.items())
    return f"CASE {c} {whens} END"


def position_source_sql(c: str) -> str:
    from airstate.schema import POSITION_SOURCE_LABELS

    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in POSITION_SOURCE_LABELS.items())
    return f"CASE {c} {whens} END"


def vertical_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 OR isnan({c}) THEN 'Climbing' "
        f"WHEN {c} = 0 THEN 'Constant Altitude' ELSE 'Descending' END"
    )


def ring_edges_sql(doc: str) -> str:
    """Edges of ring 0 of feature 0 of one boundary document, lower end first."""
    return f"""
ring_pts AS (
  SELECT ord, CAST(pt->>0 AS DOUBLE) AS x, CAST(pt->>1 AS DOUBLE) AS y
  FROM (
    SELECT unnest(CAST(json_extract(geojson, '$.features[0].geometry.coordinates[0]') AS JSON[])) AS pt,
           generate_subscripts(CAST(json_extract(geojson, '$.features[0].geometry.coordinates[0]') AS JSON[]), 1) AS ord
    FROM boundary_docs WHERE file_name = '{doc}'
  )
),
ring_closed AS (
  SELECT ord, x, y FROM ring_pts
  UNION ALL
  SELECT (SELECT max(ord) + 1 FROM ring_pts), f.x, f.y
  FROM ring_pts f, ring_pts l
  WHERE f.ord = 1 AND l.ord = (SELECT max(ord) FROM ring_pts) AND (f.x <> l.x OR f.y <> l.y)
),
ring_edges AS (
  SELECT
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN p.x ELSE q.x END AS xa,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN p.y ELSE q.y END AS ya,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN q.x ELSE p.x END AS xb,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN q.y ELSE p.y END AS yb
  FROM ring_closed p JOIN ring_closed q ON q.ord = p.ord + 1
)"""


def inside_flag_sql(points: str, key: str) -> str:
    """``key``, inside flag per row of ``points`` (columns key, lon, lat as floats)."""
    return f"""
SELECT pt.{key} AS {key},
  coalesce(
    pt.x >= (SELECT min(least(xa, xb)) FROM ring_edges)
    AND pt.x <= (SELECT max(greatest(xa, xb)) FROM ring_edges)
    AND pt.y >= (SELECT min(ya) FROM ring_edges)
    AND pt.y <= (SELECT max(yb) FROM ring_edges)
    AND NOT EXISTS (
      SELECT 1 FROM ring_edges e
      WHERE (e.xb - e.xa) * (pt.y - e.ya) - (e.yb - e.ya) * (pt.x - e.xa) = 0
        AND least(e.xa, e.xb) <= pt.x AND pt.x <= greatest(e.xa, e.xb)
        AND e.ya <= pt.y AND pt.y <= e.yb)
    AND (SELECT count(*) FROM ring_edges e
         WHERE e.ya <= pt.y AND pt.y < e.yb
           AND (e.xb - e.xa) * (pt.y - e.ya) - (e.yb - e.ya) * (pt.x - e.xa) > 0) % 2 = 1,
    false) AS inside
FROM (SELECT {key}, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y FROM {points}) pt"""
