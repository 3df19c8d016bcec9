"""Reference SQL pieces shared by the per-query reference statements.

The statements are plain SQL (DuckDB dialect) over the raw tables. They
restate each job's definition independently of the Spark code so that the
tests can compare the two on the same data.
"""

# Python's whitespace set as an RE2 class, for trimming.
_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")

# posts_dated: post_store plus created_at (UTC, naive) and day (yyyy/MM/dd).
POSTS_DATED_CTE = rf"""
posts_trimmed AS (
  SELECT *, regexp_replace("date", '^{_WS}+|{_WS}+$', '', 'g') AS _t FROM post_store
), posts_parts AS (
  SELECT *,
    regexp_extract(_t, '^[A-Za-z]+\s+([A-Za-z]{{3}})\s+(\d{{1,2}})\s+(\d{{1,2}}):(\d{{1,2}}):(\d{{1,2}})\s+([A-Za-z]{{3}})\s+(\d{{4}})$',
                   ['mon', 'd', 'h', 'mi', 's', 'z', 'y']) AS _p,
    regexp_extract(_t, '^(\d{{4}}-\d{{2}}-\d{{2}})T(\d{{2}}:\d{{2}}:\d{{2}})(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})$',
                   ['ymd', 'hms', 'frac', 'tz']) AS _i
  FROM posts_trimmed
), posts_fields AS (
  SELECT *,
    CASE upper(_p.mon) WHEN 'JAN' THEN '01' WHEN 'FEB' THEN '02' WHEN 'MAR' THEN '03'
      WHEN 'APR' THEN '04' WHEN 'MAY' THEN '05' WHEN 'JUN' THEN '06' WHEN 'JUL' THEN '07'
      WHEN 'AUG' THEN '08' WHEN 'SEP' THEN '09' WHEN 'OCT' THEN '10' WHEN 'NOV' THEN '11'
      WHEN 'DEC' THEN '12' END AS _mon,
    CASE upper(_p.z) WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EDT' THEN -4 WHEN 'EST' THEN -5
      WHEN 'CDT' THEN -5 WHEN 'CST' THEN -6 WHEN 'MDT' THEN -6 WHEN 'MST' THEN -7
      WHEN 'PDT' THEN -7 WHEN 'PST' THEN -8 END AS _off_h,
    CASE WHEN _i.tz = 'Z' THEN 0
      WHEN _i.tz <> '' THEN (CASE WHEN _i.tz[1] = '-' THEN -1 ELSE 1 END)
        * (CAST(_i.tz[2:3] AS INTEGER) * 60 + CAST(_i.tz[5:6] AS INTEGER)) END AS _off_m
  FROM posts_parts
), posts_dated AS (
  SELECT * EXCLUDE (_t, _p, _i, _mon, _off_h, _off_m, _ts_text, _ts_iso),
         coalesce(_ts_text, _ts_iso) AS created_at,
         strftime(coalesce(_ts_text, _ts_iso), '%Y/%m/%d') AS "day"
  FROM (
    SELECT *,
      CASE WHEN _mon IS NOT NULL AND _off_h IS NOT NULL THEN
        try_strptime(_p.y || '-' || _mon || '-' || lpad(_p.d, 2, '0') || ' ' || lpad(_p.h, 2, '0')
                     || ':' || lpad(_p.mi, 2, '0') || ':' || lpad(_p.s, 2, '0'), '%Y-%m-%d %H:%M:%S')
        - _off_h * INTERVAL 1 HOUR END AS _ts_text,
      CASE WHEN _off_m IS NOT NULL THEN
        try_strptime(_i.ymd || ' ' || _i.hms, '%Y-%m-%d %H:%M:%S')
        + CAST(floor(CAST('0' || coalesce(nullif(_i.frac, ''), '.0') AS DOUBLE) * 1000000) AS BIGINT)
          * INTERVAL 1 MICROSECOND
        - _off_m * INTERVAL 1 MINUTE END AS _ts_iso
    FROM posts_fields
  )
)"""
