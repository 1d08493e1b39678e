"""What the batch jobs that need no HTML reader return, stated in plain SQL.

The statements are for DuckDB, with each input table as a view under its name. They take no care
over hot keys or cost, which keeps them short, and the tests compare the jobs with them.
"""

SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]"
USABLE = "coalesce(http_status < 400 AND html IS NOT NULL, false)"
_ORIGIN = "[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def strip_sql(text: str) -> str:
    """SQL for a text without white space at its ends."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def utc_date_sql(instant: str) -> str:
    """SQL for the UTC date of an instant."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def host(address: str) -> str:
    """SQL for the host of an address."""
    return f"nullif(lower(regexp_extract({address}, '^{SPACE}*{_ORIGIN}', 1)), '')"


def page_key(address: str) -> str:
    """SQL for the key under which an address finds its page."""
    requested = f"regexp_extract({address}, '^{SPACE}*([^#]*)', 1)"
    origin = f"regexp_extract({requested}, '^{_ORIGIN}')"
    rest = f"substr({requested}, length({origin}) + 1)"
    return f"lower({origin}) || if({origin} != '' AND {rest} NOT LIKE '/%', '/', '') || {rest}"


FETCHES = f"fetches AS (SELECT DISTINCT *, {page_key('url')} AS url_key FROM fetch_log)"

_PAGES = f"""{FETCHES},
    current_pages AS (
        SELECT * FROM fetches WHERE {USABLE}
        QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id) = 1
    )"""

SITES = rf"""
    sites AS (
        SELECT
            row_id,
            lower({strip_sql("company")}) AS name_key,
            nullif({strip_sql("website")}, '') AS bare,
            if(bare LIKE 'http%', bare, 'https://' || bare) AS site_stripped,
            if(website LIKE 'http%', website, 'https://' || bare) AS site_tested,
            split_part(replace(regexp_extract(site_tested, '://([^/?#]*)', 1), 'www.', ''), '.', 1)
                || left(bare, 0) AS network_slug,
            'https://www.worknet.example/company/' || network_slug || '/jobs/' AS network_url,
            rtrim(regexp_extract(lower(bare), '^(https?://)?(www\.)?([^?#]*)', 3), '/') AS identity,
            if(contains(identity, '.'), identity, NULL) AS site_key
        FROM roster
    )"""


def _nullify_placeholders_sql(text: str) -> str:
    missing = "('', 'Not specified', 'Not Defined', 'Not Mentioned')"
    return f"if({strip_sql(text)} IN {missing}, NULL, {strip_sql(text)})"


_SIGHTINGS = f"""
    reports AS (
        SELECT
            *,
            lag(run_at) OVER (PARTITION BY row_id ORDER BY run_at) AS run_before,
            lead(run_at) OVER (PARTITION BY row_id ORDER BY run_at) AS run_after
        FROM (SELECT DISTINCT * FROM run_archive)
    ),
    sightings AS (
        SELECT
            row_id,
            run_at,
            slot::INT AS slot,
            job.url AS job_url,
            {_nullify_placeholders_sql("job.title")} AS title,
            regexp_replace(lower({_nullify_placeholders_sql("job.title")}), '{SPACE}+', ' ', 'g') AS title_key,
            {_nullify_placeholders_sql("job.job_location")} AS location,
            {_nullify_placeholders_sql("job.post_date")} AS post_date
        FROM (
            SELECT row_id, run_at, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS slot
            FROM reports
        )
        WHERE job.url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id, run_at, job.url ORDER BY slot) = 1
    )"""

_REGISTRY = f"""{_SIGHTINGS},
    registry AS (
        SELECT postings.*, reports.run_after AS closed_at
        FROM (
            SELECT
                row_id,
                job_url,
                min(run_at) AS first_seen,
                max(run_at) AS last_seen,
                count(*) AS runs_seen,
                arg_max(title_key, run_at) FILTER (title_key IS NOT NULL) AS title_key,
                arg_max(location, run_at) FILTER (location IS NOT NULL) AS location
            FROM sightings
            GROUP BY row_id, job_url
        ) AS postings
        JOIN reports ON reports.row_id = postings.row_id AND reports.run_at = postings.last_seen
    )"""

PAGE_SNAPSHOT = f"""
    WITH {_PAGES}
    SELECT url_key, fetch_id, url, fetched_at, http_status, length(html)::INT AS html_chars
    FROM current_pages"""

PAGE_VERSION_HISTORY = f"""
    WITH {FETCHES},
    compared AS (
        SELECT *, html IS DISTINCT FROM lag(html) OVER in_time AS is_change
        FROM fetches WHERE {USABLE}
        WINDOW in_time AS (PARTITION BY url_key ORDER BY fetched_at, fetch_id)
    ),
    numbered AS (
        SELECT *, sum(is_change::INT) OVER in_time AS version_no
        FROM compared
        WINDOW in_time AS (PARTITION BY url_key ORDER BY fetched_at, fetch_id)
    )
    SELECT
        url_key,
        version_no::INT AS version_no,
        min(fetch_id) FILTER (is_change) AS first_fetch_id,
        min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER (PARTITION BY url_key ORDER BY version_no) AS valid_to,
        count(*) AS fetches
    FROM numbered
    GROUP BY url_key, version_no"""

COMPANY_SITES = f"WITH {SITES} SELECT * EXCLUDE (bare, identity) FROM sites"

ROSTER_VALIDATION = f"""
    WITH {SITES}
    SELECT row_id, 'missing_name' AS issue, NULL::BIGINT AS first_row_id
    FROM sites WHERE name_key IS NULL OR name_key = ''
    UNION ALL
    SELECT row_id, 'missing_website', NULL FROM sites WHERE site_stripped IS NULL
    UNION ALL
    SELECT row_id, 'not_an_address', NULL
    FROM sites WHERE site_stripped IS NOT NULL AND (site_key IS NULL OR contains(site_key, '@'))
    UNION ALL
    SELECT row_id, 'bad_scheme', NULL FROM sites WHERE len(split(site_stripped, '://')) != 2
    UNION ALL
    SELECT row_id, 'stray_space', NULL FROM sites WHERE site_stripped != site_tested
    UNION ALL
    SELECT row_id, 'repeated_name', min(row_id) OVER (PARTITION BY name_key) AS first_row_id
    FROM sites WHERE name_key != '' QUALIFY first_row_id < row_id
    UNION ALL
    SELECT row_id, 'repeated_site', min(row_id) OVER (PARTITION BY site_key) AS first_row_id
    FROM sites WHERE site_key IS NOT NULL QUALIFY first_row_id < row_id"""

WEBSITE_REPAIRS = rf"""
    WITH {_PAGES}, {SITES}
    SELECT row_id, website, url_key AS suggested_website, fetched_at
    FROM sites JOIN roster USING (row_id) JOIN current_pages ON site_key = rtrim(
        regexp_extract(lower({strip_sql("url_key")}), '^https?://(www\.)?([^?]*)', 2), '/'
    )
    WHERE {page_key("site_tested")} NOT IN (SELECT url_key FROM current_pages)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id ORDER BY contains(url_key, '?'), fetched_at DESC, fetch_id
    )"""

COMPANY_CLUSTERS = f"""
    WITH RECURSIVE {SITES},
    links AS (
        SELECT a.row_id AS here, b.row_id AS there
        FROM sites a JOIN sites b ON a.name_key = b.name_key AND a.name_key != ''
        UNION
        SELECT a.row_id, b.row_id FROM sites a JOIN sites b ON a.site_key = b.site_key
    ),
    reached AS (
        SELECT row_id, row_id AS member FROM sites
        UNION
        SELECT row_id, there FROM reached JOIN links ON member = here
    )
    SELECT row_id, min(member) AS cluster_id, count(*) AS cluster_rows
    FROM reached GROUP BY row_id"""

# DuckDB's levenshtein counts bytes, so the edit is spelt out in characters.
SIMILAR_COMPANY_NAMES = f"""
    WITH {SITES},
    names AS (
        SELECT name_key AS name, min(row_id) AS row_id
        FROM sites WHERE length(name_key) >= 8 GROUP BY name_key
    ),
    cuts AS (
        SELECT name, left(name, cut) AS head, substr(name, cut + 2) AS tail
        FROM (SELECT name, unnest(range(length(name))) AS cut FROM names)
    ),
    pairs AS (
        SELECT a.name AS one, b.name AS other FROM cuts a JOIN cuts b USING (head, tail)
        UNION
        SELECT cuts.name, names.name FROM cuts JOIN names ON names.name = head || tail
    )
    SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.row_id AS row_id_a, b.row_id AS row_id_b
    FROM pairs
    JOIN names a ON a.name = least(one, other)
    JOIN names b ON b.name = greatest(one, other)
    WHERE one != other"""

SITE_MOVE_CHAINS = f"""
    WITH RECURSIVE {_PAGES}, {SITES},
    front_pages AS (
        SELECT {host("url_key")} AS old_host, {host("final_url")} AS new_host
        FROM current_pages WHERE regexp_full_match(url_key, '{_ORIGIN}/')
        QUALIFY row_number() OVER (PARTITION BY old_host ORDER BY fetched_at DESC, fetch_id) = 1
    ),
    walks AS (
        SELECT row_id, [{host("site_stripped")}] AS hosts, false AS in_loop
        FROM sites WHERE {host("site_stripped")} IS NOT NULL
        UNION ALL
        SELECT row_id, list_append(hosts, new_host), list_contains(hosts, new_host)
        FROM walks JOIN front_pages ON old_host = hosts[-1] AND new_host != old_host
        WHERE NOT in_loop
    )
    SELECT
        row_id,
        hosts[1] AS start_host,
        if(in_loop, NULL, hosts[-1]) AS current_host,
        if(in_loop, NULL, len(hosts) - 1)::INT AS moves,
        in_loop
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY len(hosts) DESC) = 1"""

JOB_FILTER_SCORECARD = """
    WITH judged AS (
        SELECT
            is_job,
            length(coalesce(link_text, '')) AS size,
            regexp_matches(lower(href), 'job|opening|position') AS three_words,
            regexp_matches(lower(href), 'job|opening|position|req') AS four_words,
            size >= 6 AND contains(lower(href), 'job') AS early,
            size >= 9 AND three_words AS loose,
            loose AND NOT regexp_matches(lower(href), 'privacy|blog|about') AS "strict",
            size >= 7 AND four_words AS fallback,
            size >= 6 AND four_words
                AND NOT regexp_matches(lower(href), 'privacy|blog|about|terms|login') AS presence,
            size >= 6 AND four_words AND NOT regexp_matches(
                lower(coalesce(link_text, '')),
                'our open positions|job openings|job opportunities|frequently asked questions'
                    || '|privacy|terms|about'
            ) AS main
        FROM link_labels
    )
    SELECT
        rule_name,
        count(*) FILTER (accepted AND is_job) AS hits,
        count(*) FILTER (accepted AND NOT is_job) AS false_alarms,
        count(*) FILTER (NOT accepted AND is_job) AS misses,
        hits / nullif(hits + false_alarms, 0) AS precision_share,
        hits / nullif(hits + misses, 0) AS recall_share
    FROM judged
    UNPIVOT (accepted FOR rule_name IN (early, loose, "strict", fallback, presence, main))
    GROUP BY rule_name"""

FETCH_HEALTH_BY_HOST = f"""
    WITH requests AS (
        SELECT DISTINCT *, date_trunc('week', {utc_date_sql("fetched_at")})::DATE AS week_start
        FROM fetch_log
    ),
    stretches AS (
        SELECT *, count(*) FILTER (http_status < 400) OVER in_time AS stretch
        FROM requests
        WINDOW in_time AS (PARTITION BY hostname, week_start ORDER BY fetched_at, fetch_id)
    ),
    runs AS (
        SELECT *, count(*) FILTER (coalesce(http_status, 400) >= 400) OVER together AS failure_run
        FROM stretches
        WINDOW together AS (PARTITION BY hostname, week_start, stretch)
    )
    SELECT
        hostname,
        week_start,
        count(*) AS fetches,
        count(*) FILTER (http_status < 400) AS answered,
        count(*) FILTER (http_status IS NULL) AS no_answer,
        count(*) FILTER (http_status IN (403, 429, 999)) AS blocked,
        count(*) FILTER (http_status IN (404, 410)) AS missing,
        fetches - answered - no_answer - blocked - missing AS other_errors,
        avg(elapsed_ms) AS mean_ms,
        max(failure_run) AS longest_failure_run
    FROM runs
    GROUP BY hostname, week_start"""

ARCHIVE_JOB_ROWS = f"WITH {_SIGHTINGS} SELECT * FROM sightings"

RUN_TO_RUN_CHANGES = f"""
    WITH {_SIGHTINGS},
    shown AS (SELECT * FROM sightings JOIN reports USING (row_id, run_at)),
    earlier AS (
        SELECT * EXCLUDE (run_at), run_after AS run_at, run_at AS previous_run_at
        FROM shown WHERE run_after IS NOT NULL
    ),
    later AS (
        SELECT *, run_before AS previous_run_at FROM shown WHERE run_before IS NOT NULL
    )
    SELECT
        row_id,
        run_at,
        job_url,
        previous_run_at,
        if(earlier.slot IS NULL, 'added', if(later.slot IS NULL, 'removed', 'retitled'))
            AS change_kind,
        earlier.title AS old_title,
        later.title AS new_title
    FROM earlier FULL JOIN later USING (row_id, run_at, job_url, previous_run_at)
    WHERE earlier.slot IS NULL OR later.slot IS NULL OR earlier.title_key != later.title_key"""

POSTING_REGISTRY = f"WITH {_REGISTRY} SELECT * FROM registry"

OUTCOME_TRANSITIONS = """
    WITH outcomes AS (
        SELECT DISTINCT row_id, run_at, CASE
            WHEN lower(run_status) IN ('success', 'jobs found', 'job found', 'found') THEN 'hiring'
            WHEN lower(run_status) IN ('invalid', 'invalid website') THEN 'no_website'
            WHEN lower(run_status) IN ('no careers page', 'no career page') THEN 'no_careers_page'
            WHEN lower(run_status) IN ('no jobs found', 'not found', 'career page but no jobs')
                THEN 'no_jobs'
            ELSE 'unknown'
        END AS from_outcome
        FROM run_archive
    ),
    moves AS (
        SELECT *, lead(from_outcome) OVER (PARTITION BY row_id ORDER BY run_at) AS to_outcome
        FROM outcomes
    )
    SELECT
        from_outcome,
        to_outcome,
        count(*) AS transitions,
        count(DISTINCT row_id) AS companies,
        count(*) / sum(count(*)) OVER (PARTITION BY from_outcome) AS share
    FROM moves
    WHERE to_outcome IS NOT NULL
    GROUP BY from_outcome, to_outcome"""

HIRING_STREAKS = f"""
    WITH {_SIGHTINGS},
    calendar AS (
        SELECT run_at, row_number() OVER (ORDER BY run_at DESC) AS age FROM reports GROUP BY run_at
    ),
    streaks AS (
        SELECT *, age + dense_rank() OVER (PARTITION BY row_id ORDER BY run_at) AS streak
        FROM sightings JOIN calendar USING (run_at)
    )
    SELECT
        row_id,
        min(run_at) AS started_at,
        max(run_at) AS ended_at,
        count(DISTINCT run_at)::INT AS runs,
        count(DISTINCT job_url) AS postings,
        min(age) = 1 AS ongoing
    FROM streaks
    GROUP BY row_id, streak"""

HIRING_TREND = f"""
    WITH {_REGISTRY},
    companies AS (
        SELECT
            sector,
            run_at,
            EXISTS (FROM sightings s WHERE s.row_id = r.row_id AND s.run_at = r.run_at)
                AS is_hiring,
            (SELECT count(*) FROM registry p WHERE p.row_id = r.row_id AND p.first_seen = r.run_at)
                AS opened
        FROM reports r LEFT JOIN roster USING (row_id)
    ),
    runs AS (
        SELECT
            sector,
            run_at,
            count(*) AS companies,
            count(*) FILTER (is_hiring) AS hiring,
            sum(opened)::BIGINT AS new_postings
        FROM companies
        GROUP BY sector, run_at
    )
    SELECT
        *,
        hiring / companies AS hiring_share,
        sum(hiring) OVER last_three / sum(companies) OVER last_three AS smoothed_share
    FROM runs
    WINDOW last_three AS (PARTITION BY sector ORDER BY run_at ROWS 2 PRECEDING)"""

REPOSTED_JOBS = f"""
    WITH {_REGISTRY}
    SELECT
        again.row_id,
        again.job_url,
        again.title_key,
        again.first_seen,
        earlier.job_url AS earlier_url,
        ({utc_date_sql("again.first_seen")} - {utc_date_sql("earlier.last_seen")})::INT AS gap_days
    FROM registry again JOIN registry earlier
        ON again.row_id = earlier.row_id
        AND again.title_key = earlier.title_key
        AND lower(again.location) IS NOT DISTINCT FROM lower(earlier.location)
        AND epoch_us(again.first_seen) - epoch_us(earlier.last_seen) BETWEEN 1 AND 90 * 86400e6
    QUALIFY row_number() OVER (
        PARTITION BY again.row_id, again.job_url ORDER BY earlier.last_seen DESC, earlier.job_url
    ) = 1"""

POSTING_SURVIVAL = f"""
    WITH {_REGISTRY},
    durations AS (
        SELECT
            sector,
            ({utc_date_sql("coalesce(closed_at, last_seen)")} - {utc_date_sql("first_seen")})::INT
                AS duration_days,
            count(*) AS postings,
            count(closed_at) AS closed
        FROM registry LEFT JOIN roster USING (row_id)
        GROUP BY ALL
    ),
    risks AS (
        SELECT *, sum(postings) OVER (PARTITION BY sector ORDER BY duration_days DESC) AS at_risk
        FROM durations
    )
    SELECT
        sector,
        duration_days,
        at_risk::BIGINT AS at_risk,
        closed,
        product(1 - closed / at_risk) OVER (PARTITION BY sector ORDER BY duration_days) AS survival
    FROM risks
    WHERE closed > 0"""

URL_PARAMETER_RULES = rf"""
    WITH {FETCHES},
    addresses AS (
        SELECT
            {host("url_key")} AS page_host,
            split_part(url_key, '?', 1) AS base,
            list_filter(
                list_append(
                    string_split(regexp_extract(url_key, '(?s)\?(.*)', 1), '&'),
                    regexp_extract(url, '(?s)#.+')
                ),
                lambda given: given != ''
            ) AS parameters,
            list_transform(
                parameters, lambda given: if(given LIKE '#%', '#', split_part(given, '=', 1))
            ) AS names,
            html
        FROM fetches WHERE {USABLE}
        QUALIFY row_number() OVER (
            PARTITION BY base, parameters ORDER BY fetched_at DESC, fetch_id
        ) = 1
    ),
    rules AS (SELECT DISTINCT page_host, unnest(names) AS parameter FROM addresses),
    alike AS (
        SELECT
            page_host,
            parameter,
            count(*) AS members,
            count(*) FILTER (list_contains(names, parameter)) AS holders,
            count(DISTINCT html) AS bodies
        FROM rules JOIN addresses USING (page_host)
        GROUP BY
            page_host,
            parameter,
            base,
            list_filter(parameters, lambda given, place: names[place] != parameter)
    )
    SELECT
        page_host,
        parameter,
        sum(holders)::BIGINT AS addresses,
        count(*) FILTER (members > 1) AS support,
        count(*) FILTER (members > 1 AND bodies = 1) AS agreeing,
        agreeing / nullif(support, 0) AS confidence,
        coalesce(confidence >= 0.95, false) AS droppable
    FROM alike GROUP BY page_host, parameter"""
