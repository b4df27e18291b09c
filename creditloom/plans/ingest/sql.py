"""DuckDB SQL equivalents of the extraction and pull queries."""

from creditloom.plans.sql_fragments import (
    CLEAN_APPLICATIONS,
    CLEAN_DRAWDOWNS,
    CONFORMED_LEGACY,
    IS_VALID_APPLICATION,
    day,
    newest,
    parse_decimal,
    safe_divide,
    total,
    trim_to_null,
)

APPLICATION_EXTRACT = """
SELECT application_id, customer_id, product, biz_date, status, amount, annual_rate, remark,
       applied_at
FROM credit_application"""

LEDGER_EXTRACT = (
    "SELECT * FROM ledger_right WHERE posted_at < TIMESTAMP '2024-05-01 00:00:00'"
)

LEGACY_EXTRACT = f"SELECT * FROM {CONFORMED_LEGACY}"

DAILY_EXTRACT = """
SELECT application_id, customer_id, product, applied_at, status, amount, annual_rate, channel
FROM credit_application
WHERE product = 'A' AND applied_at::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""

PRODUCT_DRAWDOWNS = "SELECT * FROM drawdown WHERE product = 'B'"

ALL_SOURCES = f"""
SELECT 'mysql' AS source_db, application_id, customer_id, product, biz_date, status, amount,
       NULL::DECIMAL(9,6) AS annual_rate, posted_at
FROM ledger_left
UNION ALL
SELECT 'postgres', application_id, customer_id, product, biz_date, status, amount, NULL, posted_at
FROM ledger_right LEFT JOIN status_map USING (status_code)
UNION ALL
SELECT 'oracle', application_id, customer_id, product, biz_date, status, amount, annual_rate, NULL
FROM {CONFORMED_LEGACY}"""

_SURVIVORSHIP_FIELDS = ", ".join(
    f"first({name} ORDER BY distrust, posted_at DESC, {name} DESC)"
    f" FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("customer_id", "biz_date", "status", "amount")
)

MASTER_RECORDS = f"""
SELECT application_id, {_SURVIVORSHIP_FIELDS}, count(DISTINCT source_db)::INT AS sources
FROM (SELECT *, list_position(['mysql', 'postgres', 'oracle'], source_db) AS distrust
      FROM ({ALL_SOURCES}))
WHERE application_id IS NOT NULL
GROUP BY application_id"""

CLEAN_RECORDS = f"SELECT * EXCLUDE (source_db, extracted_at) FROM {CLEAN_APPLICATIONS}"

DATE_SPELLINGS = f"""
SELECT *, {day("raw_text")} AS draw_date
FROM (SELECT draw_date AS raw_text, count(*) AS pulled FROM raw_drawdown GROUP BY ALL)"""

AMOUNT_SPELLINGS = f"""
SELECT *, {parse_decimal("raw_text")} AS amount
FROM (SELECT amount AS raw_text, count(*) AS pulled FROM raw_drawdown GROUP BY ALL)"""

LATEST_DRAWDOWNS = f"SELECT * FROM {newest('raw_drawdown', 'drawdown_id')}"

_CHECKED_LOADS = f"""(
    SELECT DISTINCT *,
           if(customer_id IS NULL, ['customer_present'], [])
           || if(status IS NULL, ['status_present'], [])
           || if(amount > 0, [], ['amount_positive'])
           || if(biz_date IS NULL, ['date_valid'], []) AS failed_rules
    FROM {CLEAN_APPLICATIONS})"""

FAILED_RULES = f"""
SELECT load_id, application_id, row_version, failed_rules, len(failed_rules) = 0 AS is_valid
FROM {_CHECKED_LOADS}"""

VALIDATION_SUMMARY = f"""
SELECT extracted_at::DATE AS pull_date, source_db, rule_name, count(*) AS checked,
       count(*) FILTER (list_contains(failed_rules, rule_name)) AS failed,
       {safe_divide("failed", "checked")} AS failure_rate
FROM (SELECT *, unnest(['customer_present', 'status_present', 'amount_positive', 'date_valid'])
                AS rule_name
      FROM {_CHECKED_LOADS})
GROUP BY pull_date, source_db, rule_name"""

EXTRACT_AUDIT = """
SELECT extracted_at::DATE AS pull_date, source_db, count(*) AS delivered,
       count(*) - count(DISTINCT load_id) AS repeats,
       count(DISTINCT load_id) FILTER (seen IS NULL) AS fresh,
       count(DISTINCT load_id) FILTER (row_version > seen) AS newer,
       count(DISTINCT load_id) FILTER (row_version = seen) AS repulled,
       count(DISTINCT load_id) FILTER (row_version < seen) AS stale
FROM (SELECT *, max(row_version) OVER (
                    PARTITION BY application_id ORDER BY load_id
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM raw_application)
GROUP BY ALL"""

STORED_APPLICATIONS = f"""
SELECT application_id, row_version, customer_id, product, biz_date, status, amount, annual_rate,
       source_db
FROM {newest(CLEAN_APPLICATIONS, "application_id")}
WHERE {IS_VALID_APPLICATION}"""

DRAWDOWN_OUTCOMES = f"""
SELECT drawdown_id, row_version, application_id, product, draw_date, status, amount,
       CASE WHEN deleted THEN 'DELETED'
            WHEN application_id IS NULL OR application_id NOT IN (
                SELECT application_id FROM credit_application
                UNION SELECT application_id FROM raw_application) THEN 'UNKNOWN_APPLICATION'
            WHEN status IS NULL THEN 'NO_STATUS'
            WHEN amount IS NULL OR amount <= 0 THEN 'BAD_AMOUNT'
            WHEN draw_date IS NULL THEN 'BAD_DATE'
            ELSE 'STORED' END AS outcome
FROM {newest(CLEAN_DRAWDOWNS, "drawdown_id")}"""

FORMAT_DRIFT = f"""
WITH cells AS (
    SELECT 'raw_application' AS source_table, extracted_at,
           unnest(['product', 'status', 'amount', 'annual_rate', 'biz_date']) AS column_name,
           unnest([product, status, amount, annual_rate, biz_date]) AS content
    FROM (SELECT DISTINCT * FROM raw_application)
    UNION ALL
    SELECT 'raw_drawdown', extracted_at, unnest(['product', 'status', 'amount', 'draw_date']),
           unnest([product, status, amount, draw_date])
    FROM (SELECT DISTINCT * FROM raw_drawdown)),
shaped AS (
    SELECT source_table, column_name, extracted_at::DATE AS pull_date,
           if({trim_to_null("content")} IS NULL, NULL, content) AS filled,
           regexp_replace(regexp_replace(filled, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape
    FROM cells),
compared AS (
    SELECT *, min(pull_date) OVER (PARTITION BY source_table, column_name, shape) AS first_seen,
           count(shape) OVER (PARTITION BY source_table, column_name, shape, pull_date) AS alike
    FROM shaped)
SELECT source_table, column_name, pull_date, count(*) AS records,
       count(*) - count(filled) AS missing, count(DISTINCT filled) AS distinct_values,
       count(DISTINCT shape) AS distinct_shapes, first(shape ORDER BY -alike, shape) AS top_shape,
       count(shape) FILTER (first_seen = pull_date) AS new_shape_records
FROM compared
GROUP BY source_table, column_name, pull_date"""

_FULL_LOADS = f"""
WITH runs (run_no, until) AS (
    VALUES (1, TIMESTAMP '2024-04-30'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP 'infinity')),
known AS (
    SELECT application_id, min(since) AS known_since
    FROM (SELECT application_id, extracted_at AS since FROM raw_application
          UNION ALL SELECT application_id, TIMESTAMP '-infinity' FROM credit_application)
    GROUP BY application_id),
versions AS (
    SELECT run_no, 'CREDIT' AS feed, application_id AS record_id, row_version, load_id,
           if({IS_VALID_APPLICATION}, 'STORED', 'QUARANTINED') AS state,
           biz_date AS record_date, amount
    FROM {CLEAN_APPLICATIONS} JOIN runs ON extracted_at < until
    UNION ALL
    SELECT run_no, 'DRAWDOWN', drawdown_id, row_version, load_id,
           CASE WHEN deleted THEN 'DELETED'
                WHEN known_since IS NULL OR known_since >= until THEN 'WAITING'
                WHEN status IS NOT NULL AND amount > 0 AND draw_date IS NOT NULL THEN 'STORED'
                ELSE 'QUARANTINED' END,
           draw_date, amount
    FROM {CLEAN_DRAWDOWNS} JOIN runs ON extracted_at < until
    LEFT JOIN known USING (application_id)),
full_loads AS (
    FROM versions QUALIFY row_number() OVER (
        PARTITION BY run_no, feed, record_id ORDER BY row_version DESC, load_id DESC) = 1)"""

RUN_CHANGES = f"""{_FULL_LOADS}
SELECT * EXCLUDE (load_id), lag(state) OVER history AS previous_state,
       lag(record_date) OVER history AS previous_record_date,
       lag(amount) OVER history AS previous_amount
FROM full_loads
WINDOW history AS (PARTITION BY feed, record_id ORDER BY run_no)
QUALIFY state IS DISTINCT FROM previous_state OR amount IS DISTINCT FROM previous_amount
        OR record_date IS DISTINCT FROM previous_record_date"""

# Predicate per movement type, based on whether a record is stored for a date after a run
# (`is_there`) and before it (`was_there`).
_MOVEMENTS = {
    "new": "is_there AND old_state IS NULL",
    "released": "is_there AND old_state = 'WAITING'",
    "mended": "is_there AND old_state IN ('QUARANTINED', 'DELETED')",
    "moved_in": "NOT was_there AND old_state = 'STORED'",
    "corrected": "is_there AND was_there AND net != 0",
    "moved_out": "NOT is_there AND state = 'STORED'",
    "voided": "state = 'DELETED'",
    "set_aside": "state IN ('QUARANTINED', 'WAITING')",
}
_MOVEMENT_AGGREGATES = ",\n".join(
    f"count(*) FILTER ({condition}) AS {name}_rows, {total('net', condition)} AS {name}_amount"
    for name, condition in _MOVEMENTS.items()
)

DAY_BALANCES = f"""{_FULL_LOADS},
homes AS (SELECT DISTINCT feed, record_id, record_date FROM full_loads WHERE state = 'STORED'),
compared AS (
    SELECT n.run_no, h.feed, h.record_date, n.state, n.amount, o.state AS old_state,
           o.amount AS old_amount,
           (n.state = 'STORED' AND n.record_date = h.record_date) IS true AS is_there,
           (o.state = 'STORED' AND o.record_date = h.record_date) IS true AS was_there,
           if(is_there, n.amount, 0) - if(was_there, o.amount, 0) AS net
    FROM homes h JOIN full_loads n ON n.feed = h.feed AND n.record_id = h.record_id
    LEFT JOIN full_loads o
           ON o.feed = h.feed AND o.record_id = h.record_id AND o.run_no = n.run_no - 1)
SELECT run_no, feed, record_date, count(*) FILTER (was_there) AS opening_rows,
       {total("old_amount", "was_there")} AS opening_amount, {_MOVEMENT_AGGREGATES},
       count(*) FILTER (is_there) AS closing_rows, {total("amount", "is_there")} AS closing_amount
FROM compared WHERE is_there OR was_there
GROUP BY run_no, feed, record_date
HAVING bool_or(is_there != was_there OR net != 0)"""


def _landing_controls_sql(table: str, cleaned_sql: str, rules: dict[str, str]) -> str:
    is_valid = f"coalesce({' AND '.join(rules.values())}, false)"
    controls = {"valid": is_valid, "invalid": f"NOT {is_valid}"}
    controls |= {name: f"({rule}) IS NOT true" for name, rule in rules.items()}
    return "\nUNION ALL".join(f"""
SELECT '{table}' AS source_table, '{name}' AS control, count(*) AS checked,
       {total("amount")} AS checked_amount, count(*) FILTER ({condition}) AS found,
       {total("amount", condition)} AS found_amount, {safe_divide("found", "checked")} AS share
FROM (SELECT DISTINCT * FROM {cleaned_sql})""" for name, condition in controls.items())


_SHARED_RULES = {
    "status_present": "status IS NOT NULL",
    "amount_positive": "amount > 0",
}
_DRAWDOWN_RULES = {**_SHARED_RULES, "date_valid": "draw_date IS NOT NULL"}
_APPLICATION_RULES = {
    "customer_present": "customer_id IS NOT NULL",
    **_SHARED_RULES,
    "date_valid": "biz_date IS NOT NULL",
}

LANDING_CONTROLS = f"""{_landing_controls_sql("raw_application", CLEAN_APPLICATIONS, _APPLICATION_RULES)}
UNION ALL{_landing_controls_sql("raw_drawdown", CLEAN_DRAWDOWNS, _DRAWDOWN_RULES)}"""


def _payouts_in_ranges_sql(split_col: str, num_ranges: int) -> str:
    row_number = f"row_number() OVER (ORDER BY d.{split_col} NULLS LAST, drawdown_id)"
    return f"""
SELECT '{split_col}' AS split_by, drawdown_id, d.application_id, d.customer_id, d.product,
       requested_at, d.amount, channel, a.status AS application_status,
       (({row_number} * least({num_ranges}, count(*) OVER ()) - 1) // count(*) OVER () + 1)::INT AS range_no
FROM drawdown d LEFT JOIN credit_application a USING (application_id)
WHERE d.status = 'SUCCESS'"""


PAYOUTS_IN_RANGES = f"""{_payouts_in_ranges_sql("customer_id", 32)}
UNION ALL{_payouts_in_ranges_sql("requested_at", 8)}"""
