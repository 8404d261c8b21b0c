"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``<name>.sql`` file states what the job of the same name returns, over the raw input tables
registered as views under their own names.  Tests run it next to the Spark job and compare.
A file whose first line is ``-- uses: a, b`` gets the shared CTE blocks ``a`` and ``b`` prepended.
"""

from __future__ import annotations

from importlib import resources

WEATHER_HISTORY_CTE = """
WITH weather_items AS (
    SELECT p.stn_id, p.response_id, p.fetched_at, unnest(from_json(p.items_json, '["JSON"]')) AS item
    FROM (SELECT stn_id, response_id, fetched_at,
                 CASE WHEN json_valid(body) THEN json_extract(body, '$.response.body.items.item') END AS items_json
          FROM weather_pages WHERE status_code = 200) p
    WHERE json_type(p.items_json) = 'ARRAY'
),
weather_ranked AS (
    SELECT stn_id, item, json_extract_string(item, '$.tm') AS tm,
           row_number() OVER (PARTITION BY stn_id, json_extract_string(item, '$.tm')
                              ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM weather_items
),
weather_history AS (
    SELECT stn_id, tm,
           json_extract_string(item, '$.stnNm') AS stnNm,
           json_extract_string(item, '$.avgTa') AS avgTa,
           json_extract_string(item, '$.minTa') AS minTa,
           json_extract_string(item, '$.maxTa') AS maxTa,
           json_extract_string(item, '$.sumRn') AS sumRn
    FROM weather_ranked WHERE rn = 1
),
weather_typed AS (
    SELECT stn_id, TRY_STRPTIME(tm, '%Y-%m-%d')::DATE AS tm, TRY_CAST(avgTa AS DOUBLE) AS avgTa,
           TRY_CAST(minTa AS DOUBLE) AS minTa, TRY_CAST(maxTa AS DOUBLE) AS maxTa, TRY_CAST(sumRn AS DOUBLE) AS sumRn
    FROM weather_history
),
daily_avg_temp AS (
    SELECT TRY_STRPTIME(tm, '%Y-%m-%d')::DATE AS date, TRY_CAST(avgTa AS DOUBLE) AS avg_temp
    FROM weather_history WHERE stn_id = 108
)
"""


TYPED_EVENT_LIST_CTE = """
typed_event_list_all AS (
    SELECT event_date AS raw_event_date, event_name, event_count AS raw_event_count,
           CASE WHEN event_date IS NULL OR event_date = '' THEN NULL ELSE TRY_STRPTIME(event_date, '%Y-%m-%d')::DATE END AS d,
           CASE WHEN event_count IS NULL OR event_count = '' THEN NULL ELSE TRY_CAST(event_count AS BIGINT) END AS n,
           coalesce(event_date <> '' AND NOT (regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND TRY_STRPTIME(event_date, '%Y-%m-%d') IS NOT NULL), false) AS bad_date,
           coalesce(event_count <> '' AND NOT (regexp_full_match(event_count, '[+-]?[0-9]+')
                    AND TRY_CAST(event_count AS BIGINT) IS NOT NULL), false) AS bad_count
    FROM event_list
),
typed_event_list AS (
    SELECT d AS event_date, event_name, n AS event_count FROM typed_event_list_all WHERE NOT bad_date AND NOT bad_count
)"""

TYPED_GRADUATION_COUNTS_CTE = """
typed_graduation_counts_all AS (
    SELECT date AS raw_date, event_count AS raw_event_count,
           CASE WHEN date IS NULL OR date = '' THEN NULL ELSE TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS d,
           CASE WHEN event_count IS NULL OR event_count = '' THEN NULL ELSE TRY_CAST(event_count AS BIGINT) END AS n,
           coalesce(date <> '' AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL), false) AS bad_date,
           coalesce(event_count <> '' AND NOT (regexp_full_match(event_count, '[+-]?[0-9]+')
                    AND TRY_CAST(event_count AS BIGINT) IS NOT NULL), false) AS bad_count
    FROM graduation_counts
),
typed_graduation_counts AS (
    SELECT d AS date, n AS event_count FROM typed_graduation_counts_all WHERE NOT bad_date AND NOT bad_count
)"""

GRADUATION_DETAIL_CTE = """
graduation_detail AS (
    SELECT landed_month, regexp_replace(office_code, '^\\s+|\\s+$', '', 'g') AS office_code,
           regexp_replace(school_code, '^\\s+|\\s+$', '', 'g') AS school_code,
           strptime(event_ymd, '%Y%m%d')::DATE AS event_date, event_name, contains(event_name, '예행연습') AS rehearsal,
           school_level, academic_year
    FROM school_events
    WHERE contains(event_name, '졸업식') AND regexp_full_match(event_ymd, '[0-9]{8}') AND TRY_STRPTIME(event_ymd, '%Y%m%d') IS NOT NULL
)"""

# One monthly run at the default run date, 2023-02-01: new counts of February 2023 over the stored counts.
GRADUATION_COUNTS_RUN_CTE = """
run_new_counts AS (
    SELECT CAST(t.d AS DATE) AS date,
           (SELECT count(*) FROM graduation_detail g WHERE g.landed_month = '2023-02' AND g.event_date = CAST(t.d AS DATE)) AS event_count
    FROM generate_series(DATE '2023-02-01', last_day(DATE '2023-02-01'), INTERVAL 1 DAY) t(d)
),
run_stored_counts AS (
    SELECT date, max(event_count) AS event_count FROM typed_graduation_counts WHERE date IS NOT NULL GROUP BY date
),
run_counts AS (
    SELECT date, event_count FROM run_new_counts
    UNION ALL
    SELECT date, event_count FROM run_stored_counts WHERE date NOT IN (SELECT date FROM run_new_counts)
)"""

BLOCKS = {
    "weather_history": WEATHER_HISTORY_CTE.strip()[len("WITH "):],
    "typed_event_list": TYPED_EVENT_LIST_CTE.strip(),
    "typed_graduation_counts": TYPED_GRADUATION_COUNTS_CTE.strip(),
    "graduation_detail": GRADUATION_DETAIL_CTE.strip(),
    "graduation_counts_run": GRADUATION_COUNTS_RUN_CTE.strip(),
}


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The DuckDB SQL for ``name``, with its shared CTE blocks prepended."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first, _, body = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    blocks = ",\n".join(BLOCKS[b.strip()] for b in first[len("-- uses:"):].split(","))
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {blocks},\n{body[5:]}"
    return f"WITH {blocks}\n{body}"
