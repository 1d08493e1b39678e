"""DuckDB batch queries giving the expected results of streaming jobs that do not parse HTML."""

from hiretrace.plans.sql import FETCHES, SITES, SPACE, USABLE, page_key, utc_date_sql

FETCH_VERDICTS = f"""
    SELECT
        {utc_date_sql("fetched_at")} AS fetch_day,
        CASE
            WHEN NOT regexp_matches(lower(url), '^{SPACE}*https?://') THEN 'bad_url'
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'error_status'
            WHEN html IS NULL THEN 'no_body'
            ELSE 'usable'
        END AS verdict,
        count(*) AS fetches,
        count(*) FILTER (epoch_us(logged_at) - epoch_us(fetched_at) > 3600e6) AS late_fetches
    FROM (SELECT DISTINCT * FROM fetch_log)
    GROUP BY ALL"""

CURRENT_PAGES = f"""
    WITH {FETCHES}
    SELECT
        url_key,
        fetch_id,
        fetched_at,
        min(fetched_at) OVER (PARTITION BY url_key) AS first_fetched_at,
        length(html)::INT AS html_chars
    FROM fetches
    WHERE {USABLE}
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id) = 1"""

HOST_ERROR_WINDOWS = """
    SELECT
        hostname,
        to_timestamp((epoch_us(fetched_at) // 900000000 - quarters_back) * 900) AS window_start,
        count(*) AS fetches,
        count(*) FILTER (coalesce(http_status, 500) >= 500 OR http_status IN (403, 429))
            AS failures,
        failures / fetches AS failure_share
    FROM (SELECT DISTINCT *, unnest(range(4)) AS quarters_back FROM fetch_log)
    WHERE hostname IS NOT NULL
    GROUP BY hostname, window_start
    HAVING fetches >= 3 AND 2 * failures >= fetches"""

CRAWL_VISITS = """
    WITH requests AS (
        SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time) AS pause
        FROM (SELECT DISTINCT * FROM fetch_log WHERE hostname IS NOT NULL)
        WINDOW in_time AS (PARTITION BY hostname ORDER BY fetched_at, fetch_id)
    ),
    visits AS (
        SELECT *, count(*) FILTER (pause > 1800e6) OVER in_time AS visit
        FROM requests
        WINDOW in_time AS (PARTITION BY hostname ORDER BY fetched_at, fetch_id)
    )
    SELECT
        hostname,
        min(fetched_at) AS started_at,
        max(fetched_at) AS ended_at,
        count(*) AS fetches,
        count(*) FILTER (http_status < 400) AS answered,
        count(*) FILTER (pause < 1.5e6) AS hasty
    FROM visits
    GROUP BY hostname, visit"""

SITE_ALERTS = f"""
    WITH {FETCHES}, {SITES},
    changes AS (
        SELECT fetch_id, url_key, if({USABLE}, 'up', 'down') AS new_state, fetched_at AS changed_at
        FROM fetches
        WHERE url_key IN (SELECT {page_key("site_tested")} FROM sites)
        WINDOW in_time AS (PARTITION BY url_key ORDER BY fetched_at, fetch_id)
        QUALIFY new_state != lag(new_state, 1, 'up') OVER in_time
    )
    SELECT *, if(new_state = 'up', lag(changed_at) OVER in_time, NULL) AS down_since
    FROM changes
    WINDOW in_time AS (PARTITION BY url_key ORDER BY changed_at, fetch_id)"""
