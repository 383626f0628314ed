"""DuckDB SQL fragments shared across plans."""

ACTIVE = (
    "(SELECT user_id, user_name FROM learners WHERE lower(active_status) = 'active')"
)

MEMBERS = "(SELECT DISTINCT subscription_id, user_id FROM report_rosters WHERE user_id IS NOT NULL)"

DISTINCT_COMPLETIONS = (
    "(SELECT DISTINCT user_id, lesson_id, completion_date FROM lesson_completions)"
)

ROSTER_ACTIVITY = f"""(
    SELECT * FROM {DISTINCT_COMPLETIONS} JOIN {ACTIVE} USING (user_id) JOIN {MEMBERS} USING (user_id)
)"""

VALID_FEED = """(
    SELECT * FROM completion_feed
    WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND completion_date IS NOT NULL
)"""

CSV_HEADER = "'Name,Number of lessons completed,Date'"

CSV_NAME = r"""
    CASE WHEN user_name = '' OR regexp_matches(user_name, '[,"\r\n]')
         THEN '"' || replace(user_name, '"', '""') || '"' ELSE user_name END
"""

CURRENT_LEARNERS = """(
    WITH last_changes AS (
        SELECT * FROM learner_changes
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT user_id, user_name, active_status, change_id AS last_change_id
    FROM last_changes WHERE change_kind <> 'delete'
    UNION ALL
    SELECT user_id, user_name, active_status, NULL FROM learners ANTI JOIN last_changes USING (user_id)
)"""


def report(
    condition: str = "true", source: str = "lesson_completions", users: str = ACTIVE
) -> str:
    """Return SQL for the lesson report over the rows of ``source`` that match ``condition``."""
    return f"""
        SELECT user_name, count(DISTINCT (user_id, lesson_id)) AS lessons_completed,
               completion_date::VARCHAR AS report_day
        FROM {source} JOIN {users} USING (user_id)
        WHERE {condition}
        GROUP BY user_name, completion_date
    """


def parse_strict_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a yyyy-MM-dd date, yielding null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
             THEN try_cast({expr} AS DATE) END
    """


def parse_strict_id(expr: str) -> str:
    """Return SQL that parses ``expr`` as a BIGINT of 1 to 18 digits, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN try_cast({expr} AS BIGINT) END"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


RUN_WINDOWS = f"""(
    WITH bounds AS (
        SELECT *, coalesce(start_date <> '', false) AS has_start, {parse_strict_date("start_date")} AS low,
                  coalesce(end_date <> '', false) AS has_end, {parse_strict_date("end_date")} AS high
        FROM report_runs
    ), judged AS (
        SELECT *, CASE WHEN has_start AND low IS NULL OR has_end AND high IS NULL THEN 'bad_date'
                       WHEN low > high THEN 'reversed'
                       WHEN has_start AND has_end THEN 'range'
                       WHEN has_start OR has_end THEN 'lone_bound_ignored'
                       ELSE 'default_day' END AS outcome
        FROM bounds
    )
    SELECT *, outcome NOT IN ('bad_date', 'reversed') AS is_valid,
           CASE WHEN outcome = 'range' THEN low WHEN is_valid THEN interval_start::DATE END AS window_start,
           CASE WHEN outcome = 'range' THEN high WHEN is_valid THEN interval_start::DATE END AS window_end,
           'lesson_completion_report_' || window_start || '_' || window_end || '.csv' AS file_name
    FROM judged
)"""

EXPORT_LINES = rf"""(
    WITH lines AS (
        SELECT *, regexp_replace(raw_line, '\r$', '') AS line, string_split(line, ',') AS fields
        FROM completion_export
    )
    SELECT line_id, file_name,
           {parse_strict_id("fields[1]")} AS completion_id,
           {parse_strict_id("fields[2]")} AS user_id,
           {parse_strict_id("fields[3]")} AS lesson_id,
           {parse_strict_date("fields[4]")} AS completion_date,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN line = 'completion_id,user_id,lesson_id,completion_date' THEN 'header'
                WHEN len(fields) <> 4 THEN 'field_count'
                WHEN completion_id IS NULL OR user_id IS NULL OR lesson_id IS NULL THEN 'bad_id'
                WHEN completion_date IS NULL THEN 'bad_date' END AS fault
    FROM lines
)"""
