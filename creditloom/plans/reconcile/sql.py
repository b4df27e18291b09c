"""DuckDB SQL queries for the reconciliation results."""

from creditloom.plans.sql_fragments import (
    APPROVED_AMOUNT,
    date_spine,
    safe_divide,
    total,
)

MAPPED_LEDGER = """
SELECT r.*, s.status, l.status AS line_status,
       (r.status_code IS NOT NULL AND s.status IS NULL)
       OR (r.line_code IS NOT NULL AND l.status IS NULL) AS is_unmapped
FROM ledger_right r
LEFT JOIN status_map s ON s.status_code = r.status_code
LEFT JOIN status_map l ON l.status_code = r.line_code"""


def _one_row_per_id(ledger: str) -> str:
    """Build a subquery that deduplicates by ID, adding each ID's `entries` and `entry_sum`.

    An arbitrary row is kept for each ID. Rows with a null ID are all kept.
    """
    return f"""(
        SELECT *, if(application_id IS NULL, 1, count(*) OVER same_id) AS entries,
               if(application_id IS NULL, amount, sum(amount) OVER same_id) AS entry_sum,
               min(biz_date) OVER same_id AS first_date,
               if(application_id IS NULL, posted_at, min(posted_at) OVER same_id) AS first_posted_at
        FROM {ledger}
        WINDOW same_id AS (PARTITION BY application_id)
        QUALIFY application_id IS NULL OR row_number() OVER same_id = 1)"""


_JOINED_LEDGERS = f"""
    {_one_row_per_id("ledger_left")} l
    FULL JOIN {_one_row_per_id(f"({MAPPED_LEDGER})")} r USING (application_id)"""

_KEY_OUTCOMES = """
    WHEN application_id IS NULL THEN 'NULL_KEY'
    WHEN l.entries > 1 OR r.entries > 1 THEN 'DUPLICATE_KEY'
    WHEN r.entries IS NULL THEN 'LEFT_ONLY'
    WHEN l.entries IS NULL THEN 'RIGHT_ONLY'"""

_ITEMS = f"""(
    SELECT CASE {_KEY_OUTCOMES}
                WHEN r.status_code IS NOT NULL AND r.status IS NULL THEN 'UNMAPPED_STATUS'
                WHEN l.status IS DISTINCT FROM r.status AND l.amount IS DISTINCT FROM r.amount
                    THEN 'STATUS_AND_AMOUNT'
                WHEN l.status IS DISTINCT FROM r.status THEN 'STATUS_MISMATCH'
                WHEN l.amount IS DISTINCT FROM r.amount THEN 'AMOUNT_MISMATCH'
                ELSE 'MATCH' END AS outcome,
           application_id, least(l.first_posted_at, r.first_posted_at)::DATE AS posted_on,
           l.entries AS left_entries, r.entries AS right_entries,
           l.entry_sum AS left_sum, r.entry_sum AS right_sum
    FROM {_JOINED_LEDGERS})"""

_ITEM_AMOUNTS = (
    f"{total('left_sum')} AS left_amount, {total('right_sum')} AS right_amount"
)

_ITEM_TOTALS = f"""
    count(*) AS items, coalesce(sum(left_entries), 0)::BIGINT AS left_rows,
    coalesce(sum(right_entries), 0)::BIGINT AS right_rows, {_ITEM_AMOUNTS}"""

OUTCOME_TOTALS = f"""
SELECT outcome, {_ITEM_TOTALS}, (right_amount - left_amount)::DECIMAL(28,2) AS difference
FROM {_ITEMS}
GROUP BY outcome"""

DAILY_OUTCOMES_AT_CUT_OFF = f"""
WITH ledger_left AS (FROM main.ledger_left WHERE posted_at < '2024-05-01'),
     ledger_right AS (FROM main.ledger_right WHERE posted_at < '2024-05-01')
SELECT posted_on, outcome, {_ITEM_TOTALS} FROM {_ITEMS} GROUP BY posted_on, outcome"""

RECONCILIATION_WORKBOOK_LINES = f"""
WITH dated AS (SELECT *, count(*) OVER (PARTITION BY posted_on) AS of_day FROM {_ITEMS}),
placed AS (
    SELECT 'summary' AS sheet, * REPLACE (NULL::BIGINT AS application_id) FROM dated
    UNION ALL
    SELECT 'breaks', * FROM dated WHERE outcome NOT IN ('MATCH', 'NULL_KEY'))
SELECT posted_on, sheet,
       (1 + row_number() OVER (PARTITION BY posted_on, sheet ORDER BY outcome, application_id))::INT
           AS row_no,
       outcome, application_id, count(*) AS items, count(*) / of_day AS share, {_ITEM_AMOUNTS}
FROM placed
GROUP BY posted_on, sheet, outcome, application_id, of_day"""

LEDGER_CORRECTIONS = f"""
WITH entries AS (
    SELECT 'LEFT' AS side, application_id, status, amount, false AS is_unmapped FROM ledger_left
    UNION ALL
    SELECT 'RIGHT', application_id, status, amount, status_code IS NOT NULL AND status IS NULL
    FROM ledger_right LEFT JOIN status_map USING (status_code)),
held AS (
    SELECT side, application_id, count(*) AS entries, sum(amount) AS held_amount,
           min(status) AS held_status, bool_or(is_unmapped) AS is_unmapped
    FROM entries GROUP BY side, application_id),
wanted AS (
    SELECT unnest(['LEFT', 'RIGHT']) AS side, application_id, status, amount, true AS is_known
    FROM credit_application)
SELECT side, application_id,
       CASE WHEN is_known IS NULL THEN 'SET_ASIDE' WHEN entries IS NULL THEN 'INSERT'
            WHEN entries > 1 THEN 'COLLAPSE'
            WHEN is_unmapped OR held_status IS DISTINCT FROM status
                 OR held_amount IS DISTINCT FROM amount THEN 'UPDATE' END AS action,
       coalesce(entries, 0) AS rows_before,
       coalesce(held_amount, 0)::DECIMAL(28,2) AS amount_before,
       status AS new_status, amount AS new_amount,
       (coalesce(amount, 0) - amount_before)::DECIMAL(28,2) AS amount_change
FROM held FULL JOIN wanted USING (side, application_id)
WHERE action IS NOT NULL"""

ONE_SIDED_APPLICATIONS = f"""
SELECT application_id, if(r.entries IS NULL, 'LEFT_ONLY', 'RIGHT_ONLY') AS outcome,
       coalesce(l.entries, r.entries) AS entries,
       coalesce(l.entry_sum, r.entry_sum, 0)::DECIMAL(28,2) AS amount,
       coalesce(l.first_date, r.first_date) AS biz_date
FROM {_JOINED_LEDGERS}
WHERE application_id IS NOT NULL AND (l.entries IS NULL OR r.entries IS NULL)"""

STATUS_OUTCOMES = f"""
SELECT application_id,
       if(greatest(l.entries, r.entries) = 1, l.status, NULL) AS left_status,
       if(greatest(l.entries, r.entries) = 1, r.status, NULL) AS right_status,
       if(greatest(l.entries, r.entries) = 1, l.line_status, NULL) AS left_line,
       if(greatest(l.entries, r.entries) = 1, r.line_status, NULL) AS right_line,
       CASE {_KEY_OUTCOMES}
            WHEN r.is_unmapped THEN 'UNMAPPED_STATUS'
            WHEN l.status IS DISTINCT FROM r.status OR l.line_status IS DISTINCT FROM r.line_status
                THEN 'STATUS_MISMATCH'
            ELSE 'MATCH' END AS outcome
FROM {_JOINED_LEDGERS}"""

AMOUNT_BREAKS = f"""
SELECT application_id, l.biz_date, l.product, l.amount AS left_amount, r.amount AS right_amount,
       (r.amount::DECIMAL(19,2) - l.amount)::DECIMAL(19,2) AS difference
FROM {_JOINED_LEDGERS}
WHERE l.entries = 1 AND r.entries = 1 AND l.amount IS DISTINCT FROM r.amount"""

AMOUNT_BREAK_CAUSES = f"""
WITH patterns AS (
    SELECT *, CASE WHEN difference IS NULL THEN 'MISSING_AMOUNT'
                   WHEN abs(difference) <= 0.01 THEN 'ROUNDING'
                   WHEN right_amount = 100 * left_amount::DECIMAL(28,2)
                     OR left_amount = 100 * right_amount::DECIMAL(28,2) THEN 'UNIT_ERROR'
                   WHEN right_amount = -left_amount THEN 'SIGN_ERROR' END AS pattern,
           row_number() OVER (PARTITION BY biz_date, product, pattern, difference) AS turn
    FROM ({AMOUNT_BREAKS})),
partnered AS (
    SELECT *,
           count(*) OVER (PARTITION BY biz_date, product, pattern, abs(difference), turn) AS signs
    FROM patterns)
SELECT biz_date, product, coalesce(pattern, if(signs = 2, 'OFFSETTING', 'UNEXPLAINED')) AS cause,
       count(*) AS breaks, {total("difference")} AS net_difference,
       {total("abs(difference)")} AS gross_difference
FROM partnered
GROUP BY ALL"""

STATUS_MATRIX = f"""
SELECT if(l.entries IS NULL, 'ABSENT', l.status) AS left_status,
       CASE WHEN r.entries IS NULL THEN 'ABSENT'
            WHEN r.status_code IS NOT NULL THEN coalesce(r.status, 'UNMAPPED') END AS right_status,
       count(*) AS applications,
       {total("l.amount")} AS left_amount, {total("r.amount")} AS right_amount
FROM {_JOINED_LEDGERS}
WHERE application_id IS NOT NULL AND greatest(l.entries, r.entries) = 1
GROUP BY left_status, right_status"""

CERTIFIED_FIGURES = f"""
WITH agreed AS (
    SELECT application_id AS agreed_id, l.status AS agreed_status, l.amount AS agreed_amount
    FROM {_JOINED_LEDGERS}
    WHERE l.entries = 1 AND r.entries = 1 AND (r.status_code IS NULL OR r.status IS NOT NULL)
      AND l.status IS NOT DISTINCT FROM r.status AND l.amount IS NOT DISTINCT FROM r.amount)
SELECT biz_date, product, count(*) AS applications, count(agreed_id) AS confirmed,
       count(*) FILTER (status = 'APPROVED') AS approved, {APPROVED_AMOUNT} AS approved_amount,
       {total("agreed_amount", "status = 'APPROVED'")} AS confirmed_amount,
       {safe_divide("approved", "applications")} AS approval_rate,
       confirmed = applications AS certified
FROM credit_application
LEFT JOIN agreed ON agreed_id = application_id AND agreed_status IS NOT DISTINCT FROM status
                AND agreed_amount IS NOT DISTINCT FROM amount
GROUP BY biz_date, product"""

_POSTINGS = """(
    SELECT 'LEFT' AS side, * FROM ledger_left
    UNION ALL BY NAME
    SELECT 'RIGHT' AS side, * FROM ledger_right)"""

CONTROL_TOTALS = f"""
SELECT biz_date, product,
       count(*) FILTER (side = 'LEFT') AS left_rows, count(*) FILTER (side = 'RIGHT') AS right_rows,
       {total("amount", "side = 'LEFT'")} AS left_amount,
       {total("amount", "side = 'RIGHT'")} AS right_amount,
       right_rows - left_rows AS row_difference,
       (right_amount - left_amount)::DECIMAL(28,2) AS amount_difference,
       row_difference = 0 AND amount_difference = 0 AS balanced
FROM {_POSTINGS}
GROUP BY biz_date, product"""

ROW_COUNT_DIFFERENCES = f"""
WITH l AS (SELECT application_id, customer_id, product, biz_date, status, amount FROM ledger_left),
r AS (SELECT application_id, customer_id, product, biz_date, coalesce(status, status_code), amount
      FROM ({MAPPED_LEDGER}))
SELECT *, 'LEFT' AS side, count(*) AS surplus FROM (FROM l EXCEPT ALL FROM r) GROUP BY ALL
UNION ALL
SELECT *, 'RIGHT', count(*) FROM (FROM r EXCEPT ALL FROM l) GROUP BY ALL"""


def _numbered_unmatched_rows(ledger: str, other: str) -> str:
    return f"""(
        SELECT *, count(*) OVER alike AS leftovers,
               row_number() OVER (alike ORDER BY posted_at, application_id NULLS LAST)::INT
                   AS pair_no
        FROM {ledger} ANTI JOIN {other} USING (application_id)
        WINDOW alike AS (PARTITION BY customer_id, product, biz_date, amount))"""


FALLBACK_MATCH_PAIRS = f"""
SELECT customer_id, product, biz_date, amount, pair_no, l.application_id AS left_id,
       r.application_id AS right_id, l.leftovers > 1 OR r.leftovers > 1 AS ambiguous
FROM {_numbered_unmatched_rows("ledger_left", "ledger_right")} l
JOIN {_numbered_unmatched_rows("ledger_right", "ledger_left")} r
USING (customer_id, product, biz_date, amount, pair_no)"""

_OPEN_ITEMS = f"""(
    SELECT application_id,
           min(posted_at::DATE) FILTER (side = 'LEFT') AS left_day,
           min(posted_at::DATE) FILTER (side = 'RIGHT') AS right_day,
           if(left_day IS NULL OR left_day > right_day, 'LEFT', 'RIGHT') AS waiting_for,
           if(waiting_for = 'LEFT', right_day, left_day) AS opened_on,
           if(waiting_for = 'LEFT', left_day, right_day) AS cleared_on
    FROM {_POSTINGS}
    WHERE application_id IS NOT NULL
    GROUP BY application_id
    HAVING left_day IS DISTINCT FROM right_day)"""

OPEN_ITEMS_DAILY = f"""
SELECT report_date, waiting_for,
       count(*) FILTER (opened_on = report_date) AS opened,
       count(*) FILTER (cleared_on = report_date) AS cleared,
       count(*) FILTER (opened_on <= report_date AND (cleared_on <= report_date) IS NOT TRUE)
           AS still_open,
       count(*) FILTER (opened_on <= report_date - 3 AND (cleared_on <= report_date) IS NOT TRUE)
           AS overdue
FROM (SELECT *, unnest(['LEFT', 'RIGHT']) AS waiting_for
      FROM {date_spine("posted_at::DATE", _POSTINGS)})
LEFT JOIN {_OPEN_ITEMS} USING (waiting_for)
GROUP BY ALL"""

_LENGTH_PREFIXED_ROW = " || ".join(
    f"coalesce(length({name}::VARCHAR) || ':' || {name}::VARCHAR, '-')"
    for name in (
        "application_id",
        "customer_id",
        "product",
        "biz_date",
        "status",
        "amount",
    )
)


def _checksum(count_col: str) -> str:
    word_sums = [
        f"sum({count_col} * ('0x' || digest[{n}:{n + 14}])::BIGINT::HUGEINT)"
        for n in (1, 16)
    ]
    return f"sha256(concat_ws(':', sum({count_col}), {', '.join(word_sums)}))"


RANGE_CHECKSUMS = f"""
WITH counted AS (
    SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS l, count(*) FILTER (NOT is_left) AS r
    FROM (SELECT application_id, customer_id, product, biz_date, status, amount, true AS is_left
          FROM ledger_left
          UNION ALL
          SELECT application_id, customer_id, product, biz_date, coalesce(status, status_code),
                 amount, false
          FROM ({MAPPED_LEDGER}))
    GROUP BY ALL),
ranges AS (
    SELECT range_width, application_id & -range_width AS range_start,
           sum(l)::BIGINT AS left_rows, sum(r)::BIGINT AS right_rows,
           sum(abs(l - r))::BIGINT AS differing_rows, bool_and(l = r) AS agrees,
           {_checksum("l")} AS left_checksum, {_checksum("r")} AS right_checksum
    FROM (SELECT *, sha256({_LENGTH_PREFIXED_ROW}) AS digest, unnest([65536, 4096, 256, 16]) AS range_width
          FROM counted)
    GROUP BY range_width, range_start)
FROM ranges narrow
WHERE range_width = 65536 OR EXISTS (
    FROM ranges wide
    WHERE NOT wide.agrees AND wide.range_width = 16 * narrow.range_width
          AND wide.range_start = narrow.range_start & (-16 * narrow.range_width))"""

TOTAL_BRIDGE = f"""
WITH postings AS (
    SELECT -1 AS sign, application_id, customer_id, product, biz_date, amount, posted_at
    FROM ledger_left
    UNION ALL
    SELECT 1, application_id, customer_id, product, biz_date, amount, posted_at FROM ledger_right),
ranked AS (
    SELECT *, application_id IS NULL OR row_number() OVER latest_first = 1 AS is_current,
           biz_date IS NOT DISTINCT FROM first_value(biz_date) OVER latest_first
           AND product IS NOT DISTINCT FROM first_value(product) OVER latest_first
           AND amount IS NOT DISTINCT FROM first_value(amount) OVER latest_first AS is_alike,
           application_id IS NOT NULL
           AND count(DISTINCT sign) OVER (PARTITION BY application_id) = 2 AS has_counterpart
    FROM postings
    WINDOW latest_first AS (
        PARTITION BY application_id, sign
        ORDER BY posted_at DESC, biz_date DESC NULLS LAST, product DESC NULLS LAST,
                 amount DESC NULLS LAST, customer_id DESC NULLS LAST)),
pairs AS (
    SELECT l, r, CASE WHEN l.biz_date IS DISTINCT FROM r.biz_date THEN 'OTHER_DAY'
                      WHEN l.product IS DISTINCT FROM r.product THEN 'OTHER_PRODUCT' END AS moved
    FROM ranked l JOIN ranked r ON l.application_id = r.application_id
    WHERE l.is_current AND r.is_current AND l.sign < r.sign),
leftovers AS (
    SELECT *, customer_id IS NOT NULL AND product IS NOT NULL AND biz_date IS NOT NULL
              AND amount IS NOT NULL
              AND count(*) OVER (PARTITION BY customer_id, product, biz_date, amount, turn) = 2
              AS is_paired
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, product, biz_date, amount, sign)
                    AS turn
          FROM ranked WHERE is_current AND NOT has_counterpart)),
lines (biz_date, product, cause, entries, amount) AS (
    SELECT biz_date, product, if(is_alike, 'REPEATED', 'SUPERSEDED'), sign,
           sign * amount::DECIMAL(28,2)
    FROM ranked WHERE NOT is_current
    UNION ALL SELECT l.biz_date, l.product, moved, -1, -l.amount FROM pairs WHERE moved IS NOT NULL
    UNION ALL SELECT r.biz_date, r.product, moved, 1, l.amount FROM pairs WHERE moved IS NOT NULL
    UNION ALL
    SELECT biz_date, product,
           CASE WHEN b - a IS NULL THEN 'MISSING_AMOUNT' WHEN abs(b - a) <= 0.01 THEN 'ROUNDING'
                WHEN b = 100 * a OR a = 100 * b THEN 'UNIT_ERROR' WHEN b = -a THEN 'SIGN_ERROR'
                ELSE 'UNEXPLAINED' END,
           0, coalesce(b, 0) - coalesce(a, 0)
    FROM (SELECT r.biz_date, r.product, l.amount::DECIMAL(28,2) AS a, r.amount::DECIMAL(28,2) AS b
          FROM pairs)
    WHERE a IS DISTINCT FROM b
    UNION ALL SELECT biz_date, product, 'LOST_ID', 0, 0 FROM leftovers WHERE is_paired AND sign = 1
    UNION ALL
    SELECT biz_date, product, if(sign = 1, 'RIGHT_ONLY', 'LEFT_ONLY'), sign,
           sign * amount::DECIMAL(28,2)
    FROM leftovers WHERE NOT is_paired)
SELECT biz_date, product, cause, count(*) AS items, sum(entries)::BIGINT AS row_difference,
       {total("amount")} AS amount_difference
FROM lines GROUP BY biz_date, product, cause"""
