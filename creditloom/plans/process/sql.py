"""DuckDB SQL equivalents of the process monitoring queries."""

from creditloom.plans.sql_fragments import date_spine, safe_divide

_AS_OF = "TIMESTAMP '2024-04-30 18:00:00'"


def _seconds_between_sql(start: str, end: str) -> str:
    return f"date_diff('microsecond', {start}, {end}) // 1000000"


def _reached_stages_cte(as_of: str = "TIMESTAMP 'infinity'") -> str:
    """Build the CTEs `log` (valid events) and `reached` (one row per case and stage reached)."""
    return f"""
WITH RECURSIVE log AS (
    SELECT *, list_position(['APPLY', 'REVIEW', 'SIGN', 'DISBURSE'], stage) AS stage_no
    FROM process_event WHERE case_id IS NOT NULL AND ts <= {as_of}),
reached AS (
    SELECT case_id, stage, stage_no, min(ts) AS reached_at, NULL::TIMESTAMP AS previous_at
    FROM log WHERE stage_no = 1 GROUP BY ALL
    UNION ALL
    SELECT e.case_id, e.stage, e.stage_no, min(e.ts), r.reached_at
    FROM reached r
    JOIN log e ON e.case_id = r.case_id AND e.stage_no = r.stage_no + 1 AND e.ts >= r.reached_at
    GROUP BY ALL)"""


STAGE_TIMES = f"""{_reached_stages_cte()}
SELECT case_id,
       min(reached_at) FILTER (stage = 'APPLY') AS apply_ts,
       min(reached_at) FILTER (stage = 'REVIEW') AS review_ts,
       min(reached_at) FILTER (stage = 'SIGN') AS sign_ts,
       min(reached_at) FILTER (stage = 'DISBURSE') AS disburse_ts,
       count(stage)::INT AS stages_reached
FROM (SELECT DISTINCT case_id FROM log) LEFT JOIN reached USING (case_id)
GROUP BY case_id"""

DAILY_FUNNEL = f"""{_reached_stages_cte(_AS_OF)},
progress AS (
    SELECT min(reached_at)::DATE AS entry_date, max(stage_no) AS furthest
    FROM reached GROUP BY case_id)
SELECT entry_date, stage, stage_no, count(*) FILTER (furthest >= stage_no) AS cases,
       {safe_divide("cases", "count(*) FILTER (stage_no BETWEEN 2 AND furthest + 1)")} AS step_rate,
       {safe_divide("cases", "count(*)")} AS overall_rate
FROM (SELECT *, unnest(['APPLY', 'REVIEW', 'SIGN', 'DISBURSE']) AS stage,
             unnest([1, 2, 3, 4]) AS stage_no
      FROM progress)
GROUP BY entry_date, stage, stage_no"""

PROCESS_WORKBOOK_LINES = f"""{_reached_stages_cte(_AS_OF)},
stays AS (
    SELECT stage, min(reached_at::DATE) OVER same_case AS entry_date,
           {_seconds_between_sql("previous_at", "reached_at")} AS wait,
           stage_no = max(stage_no) OVER same_case AND {_seconds_between_sql("reached_at", _AS_OF)} > 172800
               AND case_id NOT IN (SELECT case_id FROM log WHERE stage = 'CLOSE') AS is_stuck
    FROM reached
    WINDOW same_case AS (PARTITION BY case_id)),
tabs AS (
    SELECT entry_date, unnest(['funnel', 'times', 'stuck']) AS sheet,
           unnest([stages, stages[2:4], stages[1:3]]) AS shown
    FROM (SELECT DISTINCT entry_date, ['APPLY', 'REVIEW', 'SIGN', 'DISBURSE'] AS stages FROM stays))
SELECT entry_date, sheet, (1 + list_position(shown, stage))::INT AS row_no, stage,
       count(is_stuck) FILTER (is_stuck OR sheet <> 'stuck') AS cases,
       if(sheet = 'funnel', cases / max(cases) OVER (PARTITION BY entry_date), NULL)
           AS overall_rate,
       median(wait) FILTER (sheet = 'times') AS median_seconds
FROM (SELECT *, unnest(shown) AS stage FROM tabs) LEFT JOIN stays USING (entry_date, stage)
GROUP BY entry_date, sheet, shown, stage"""

STAGE_DURATIONS = f"""{_reached_stages_cte(_AS_OF)}
SELECT reached_at::DATE AS reached_date, stage, count(*) AS cases,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds,
       max(wait) AS max_seconds
FROM (SELECT *, {_seconds_between_sql("previous_at", "reached_at")} AS wait FROM reached WHERE stage_no > 1)
GROUP BY ALL"""

STUCK_CASES = f"""{_reached_stages_cte(_AS_OF)}
SELECT case_id, stage, reached_at, {_seconds_between_sql("reached_at", _AS_OF)} AS waiting_seconds,
       (SELECT count(DISTINCT event_id) FROM log e
        WHERE e.case_id = r.case_id AND e.stage = 'ERROR') AS errors,
       customer_id, product, amount
FROM (FROM reached QUALIFY stage_no = max(stage_no) OVER (PARTITION BY case_id)) r
LEFT JOIN credit_application ON application_id = case_id
WHERE stage <> 'DISBURSE' AND waiting_seconds > 172800
  AND case_id NOT IN (SELECT case_id FROM log WHERE stage = 'CLOSE')"""

BACKLOG_DAILY = f"""{_reached_stages_cte()},
stays AS (
    SELECT stage, reached_at::DATE AS reached_on, closed_on,
           lead(reached_at::DATE) OVER (PARTITION BY case_id ORDER BY stage_no) AS moved_on
    FROM reached
    LEFT JOIN (SELECT case_id, min(ts)::DATE AS closed_on
               FROM log WHERE stage = 'CLOSE' GROUP BY ALL) USING (case_id))
SELECT report_date, stage, count(*) FILTER (reached_on = report_date) AS arrived,
       count(*) FILTER (reached_on <= report_date AND (moved_on <= report_date) IS NOT TRUE
                        AND (closed_on <= report_date) IS NOT TRUE) AS waiting
FROM (SELECT *, unnest(['APPLY', 'REVIEW', 'SIGN']) AS stage FROM {date_spine("ts::DATE", "log")})
LEFT JOIN stays USING (stage)
GROUP BY ALL"""

STAGE_TRANSITIONS = f"""
WITH steps AS (
    SELECT case_id, stage AS from_stage, lead(stage) OVER in_order AS to_stage,
           {_seconds_between_sql("ts", "lead(ts) OVER in_order")} AS gap
    FROM (SELECT DISTINCT * FROM process_event)
    WHERE case_id IS NOT NULL AND ts IS NOT NULL AND stage IS NOT NULL
    WINDOW in_order AS (PARTITION BY case_id ORDER BY ts, event_id))
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT case_id) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share, avg(gap) AS mean_seconds
FROM steps
GROUP BY from_stage, to_stage"""

ERROR_BURSTS = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY case_id ORDER BY ts) + INTERVAL 300 SECOND AS is_break
    FROM (SELECT DISTINCT * FROM process_event)
    WHERE stage = 'ERROR' AND case_id IS NOT NULL AND ts IS NOT NULL)
SELECT case_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors,
       count(DISTINCT detail) AS messages
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY case_id ORDER BY ts) AS burst
      FROM marked)
GROUP BY case_id, burst
HAVING errors >= 3"""

_WAITS_CTE = f"""{_reached_stages_cte(_AS_OF)},
ends AS (
    SELECT r.reached_at AS started_at, ['REVIEW', 'SIGN', 'DISBURSE'][r.stage_no] AS stage,
           r.case_id, n.reached_at AS passed_at,
           (SELECT min(ts) FROM log c
            WHERE c.case_id = r.case_id AND c.stage = 'CLOSE' AND c.ts >= r.reached_at) AS closed_at
    FROM reached r LEFT JOIN reached n ON n.case_id = r.case_id AND n.stage_no = r.stage_no + 1
    WHERE r.stage_no < 4),
waits AS (
    SELECT started_at::DATE AS start_date, stage, least(passed_at, closed_at, {_AS_OF}) AS ended_at,
           case_id, {_seconds_between_sql("started_at", "ended_at")} AS waited,
           CASE ended_at WHEN passed_at THEN 1 WHEN closed_at THEN 2 ELSE 3 END AS ending
    FROM ends)"""

STAGE_WAIT_CURVES = f"""{_WAITS_CTE},
-- One wait at a time, the censored last in a tie, which gives the same curves as all at once.
queued AS (
    SELECT *, row_number() OVER (
                  PARTITION BY start_date, stage ORDER BY waited DESC, ending DESC) AS at_risk
    FROM waits),
weighed AS (
    SELECT *, coalesce(product(if(ending = 3, 1, 1 - 1 / at_risk)) OVER (
                  PARTITION BY start_date, stage ORDER BY at_risk DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) / at_risk AS mass
    FROM queued),
curves AS (
    SELECT *, sum(if(ending = 1, mass, 0)) OVER (
                  PARTITION BY start_date, stage ORDER BY waited) AS passed_share
    FROM weighed)
SELECT start_date, stage, horizon_hours, count(*) AS cases,
       count(*) FILTER (ending = 3) AS open_cases,
       sum(if(ending = 1 AND waited <= 3600 * horizon_hours, mass, 0)) AS reached_share,
       sum(if(ending = 2 AND waited <= 3600 * horizon_hours, mass, 0)) AS closed_share,
       min(waited) FILTER (passed_share > 0.499999999) AS median_seconds
FROM (SELECT *, unnest([1, 6, 24, 48, 168, 336]) AS horizon_hours FROM curves)
GROUP BY start_date, stage, horizon_hours"""

STAGE_PACE_ALERTS = f"""{_WAITS_CTE},
banded AS (
    SELECT start_date, stage, first_second,
           sum(least(waited, 2 * first_second) - first_second + 1) AS spent,
           count(*) FILTER (ending = 1 AND waited <= 2 * first_second) AS passed
    FROM waits JOIN (SELECT (1::BIGINT << n) - 1 AS first_second FROM range(40) powers (n))
        ON waited >= first_second
    GROUP BY ALL),
paced AS (
    SELECT *, (SELECT sum(passed) / sum(spent) FROM banded b
               WHERE b.stage = d.stage AND b.first_second = d.first_second
                     AND d.start_date - b.start_date BETWEEN 1 AND 28) AS per_second
    FROM banded d)
SELECT start_date, stage, sum(if(per_second IS NULL, 0, passed))::BIGINT AS reached,
       sum(per_second * spent) AS expected, {safe_divide("reached", "expected")} AS pace,
       {safe_divide("reached - expected", "sqrt(expected)")} AS z_score,
       if(abs(z_score) > 3.09, if(z_score > 0, 'FAST', 'SLOW'), 'NONE') AS alert
FROM paced GROUP BY start_date, stage"""

OPEN_CASE_OUTLOOK = f"""{_WAITS_CTE},
queued AS (
    SELECT *, waited // 60 AS minutes,
           row_number() OVER (PARTITION BY stage ORDER BY waited // 60 DESC, ending DESC) AS at_risk
    FROM waits),
weighed AS (
    SELECT *, coalesce(product(if(ending = 3, 1, 1 - 1 / at_risk)) OVER (
                  PARTITION BY stage ORDER BY at_risk DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS surviving,
           if(ending = 1, surviving / at_risk, 0) AS mass
    FROM queued),
ahead AS (
    SELECT *, sum(mass) OVER (PARTITION BY stage ORDER BY minutes
                              RANGE BETWEEN 1 FOLLOWING AND 1440 FOLLOWING) AS soon,
           sum(mass) OVER (PARTITION BY stage ORDER BY minutes
                           RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ever,
           sum(if(stage = 'SIGN', mass, 0)) OVER () AS signing,
           sum(if(stage = 'DISBURSE', mass, 0)) OVER () AS paying
    FROM weighed)
SELECT case_id, stage, start_date, minutes, coalesce(soon, 0) / surviving AS pass_soon,
       coalesce(ever, 0) / surviving AS pass_ever,
       pass_ever * CASE stage WHEN 'REVIEW' THEN signing * paying WHEN 'SIGN' THEN paying
                              ELSE 1 END AS finish
FROM ahead WHERE ending = 3"""
