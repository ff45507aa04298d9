"""Common table expressions and formulas shared by the queries' DuckDB statements."""

from __future__ import annotations


def param(key: str, field: str) -> str:
    """Return SQL that extracts a value field from the first event parameter matching ``key``."""
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{field}"


def to_naive_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def chi_squared_tail(chi2: str, dof: str = "1") -> str:
    """Return SQL for the chi-squared p-value: one minus the regularized lower incomplete gamma power series."""
    term = f"exp(({dof} / 2 + i) * ln({chi2} / 2) - {chi2} / 2 - lgamma({dof} / 2 + i + 1))"
    series = (
        f"list_sum(list_transform(range(200 + ceil({chi2})::BIGINT), lambda i: {term}))"
    )
    return f"CASE WHEN {chi2} = 0 THEN 1 WHEN {chi2} > 0 THEN greatest(1 - {series}, 0) END"


def two_by_two_test(
    source: str, count_cols: str = "visitors_a conversions_a visitors_b conversions_b"
) -> str:
    """Return a SELECT that adds the Yates-corrected 2x2 ``chi2`` and its unrounded p-value ``p`` to ``source``."""
    n_a, successes_a, n_b, successes_b = count_cols.split()
    n = f"({n_a} + {n_b})"
    successes = f"({successes_a} + {successes_b})"
    cell_terms = [
        f"pow(greatest(abs({observed} - {row_total} * {col_total} / {n}) - 0.5, 0), 2) / ({row_total} * {col_total} / {n})"
        for row_total, row_successes in ((n_a, successes_a), (n_b, successes_b))
        for observed, col_total in (
            (row_successes, successes),
            (f"({row_total} - {row_successes})", f"({n} - {successes})"),
        )
    ]
    chi2 = f"CASE WHEN least({n_a}, {n_b}, {successes}, {n} - {successes}) > 0 THEN {' + '.join(cell_terms)} END"
    return f"SELECT *, {chi_squared_tail('chi2')} AS p FROM (SELECT *, {chi2} AS chi2 FROM {source})"


WHITE_SPACE = "(' ' || chr(9) || chr(13) || chr(10))"
IS_ARM = "test_version IN ('Version A', 'Version B')"

ARM_COUNTS = """
    count(*) FILTER (test_version = 'Version A') AS visitors_a,
    count(*) FILTER (test_version = 'Version A' AND is_converted) AS conversions_a,
    count(*) FILTER (test_version = 'Version B') AS visitors_b,
    count(*) FILTER (test_version = 'Version B' AND is_converted) AS conversions_b"""

ACTIVITY_COUNTS = """
    count(*) AS event_rows,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase_click') AS purchase_clicks"""

EVENTS = f"""
flat AS (
    SELECT *, {param("test_version", "string_value")} AS test_version,
           {param("ga_session_id", "int_value")} AS ga_session_id,
           {param("engagement_time_msec", "int_value")} AS engagement_time_msec,
           {param("page_location", "string_value")} AS page_location,
           regexp_extract(page_location, '^[^?#]*') AS page
    FROM web_events),
versioned AS (SELECT * FROM flat WHERE test_version IS NOT NULL),
views AS (SELECT * FROM versioned WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL),
clicks AS (SELECT * FROM versioned WHERE event_name = 'purchase_click' AND user_pseudo_id IS NOT NULL)"""

VISITORS = f"""{EVENTS},
results AS (
    SELECT v.user_pseudo_id, v.test_version, c.user_pseudo_id IS NOT NULL AS is_converted
    FROM (SELECT DISTINCT user_pseudo_id, test_version FROM versioned WHERE event_name = 'page_view') v
    LEFT JOIN (SELECT DISTINCT user_pseudo_id FROM clicks) c USING (user_pseudo_id)),
visitors AS (SELECT * FROM results WHERE user_pseudo_id IS NOT NULL)"""

SUBJECTS = f"""{EVENTS},
subjects AS (
    SELECT user_pseudo_id, min(test_version) AS arm FROM views GROUP BY ALL
    HAVING count(DISTINCT test_version) = 1 AND arm IN ('Version A', 'Version B'))"""

ROUND_VISITORS = """
known AS (SELECT * FROM round_events WHERE user_pseudo_id IS NOT NULL AND test_version IS NOT NULL),
round_visitors AS (
    SELECT DISTINCT round_id, user_pseudo_id, test_version,
           EXISTS (FROM known c WHERE c.round_id = v.round_id AND c.user_pseudo_id = v.user_pseudo_id
                                  AND c.event_name = 'purchase_click') AS is_converted
    FROM known v WHERE event_name = 'page_view')"""


def _json_number(field: str) -> str:
    text = f"(doc ->> '{field}')"
    pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


# DuckDB's JSON parser accepts non-standard JSON and keeps the first value of a duplicate key, so
# those cases are tested against Python's parser instead.
REVIEWS = f"""
json_lines AS (SELECT *, try_cast(line_text AS JSON) AS doc FROM feedback_lines),
documents AS (SELECT * FROM json_lines WHERE json_type(doc) = 'OBJECT'),
reviews AS (
    SELECT line_id, line_text,
           CASE WHEN json_type(doc, '/_id/$oid') = 'VARCHAR' THEN doc ->> '/_id/$oid' END AS doc_id,
           doc ->> 'user_pseudo_id' AS user_pseudo_id,
           doc ->> 'test_version' AS test_version,
           doc ->> 'comment_text' AS comment_text,
           try_cast(round({_json_number("star_rating")}) AS INT) AS star_rating,
           {_json_number("time_to_convert_seconds")} AS time_to_convert_seconds,
           CASE WHEN json_type(doc, '/tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
           CASE WHEN json_type(doc, '/timestamp') != 'VARCHAR' THEN {_json_number("timestamp")} END AS written_epoch
    FROM documents)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

STAGED = f"""
staged AS (
    SELECT *, staged_at = min(staged_at) OVER (PARTITION BY file_name) AS is_first,
           regexp_full_match(line_text, '{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}') AS is_valid,
           list_transform([regexp_extract(line_text, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$', 1),
                           regexp_extract(line_text, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$', 2),
                           regexp_extract(line_text, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$', 3)],
                          lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, ''))) AS fields
    FROM staged_lines),
records AS (
    SELECT file_name, line_no, fields[1] AS user_pseudo_id, fields[2] AS event_name, fields[3] AS test_version
    FROM staged WHERE is_first AND is_valid AND line_no != 1)"""
