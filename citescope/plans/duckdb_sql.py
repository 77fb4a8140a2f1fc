"""What each job returns, stated as DuckDB SQL over the source tables; the tests compare the two.

Each constant is a standalone query over the source tables registered as views
named ``publications``, ``organizations``, ``organization_history``, ``country_codes`` and ``extract_export``.
It is written independently of the Spark jobs: DuckDB's own JSON reader decides
which lines are well formed and its own ``quantile_cont`` gives exact quartiles.
"""

from __future__ import annotations

_PREPARED_COLUMNS = (
    "line_id", "pubid", "preferred", "year", "date", "journal_name", "name", "publisher", "type",
    "concept", "research_orgs", "times_cited", "recent_citations", "score", "country", "state",
    "city", "latitude", "longitude", "country_code", "state_code", "org_id", "month",
)
_NUMERIC = ("year", "times_cited", "recent_citations", "score", "latitude", "longitude", "month")


def _date_rule(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"""CASE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_STRPTIME({t}, '%Y-%m-%d')::DATE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN TRY_STRPTIME({t} || '-01', '%Y-%m-%d')::DATE
      WHEN regexp_full_match({t}, '\\d{{4}}') THEN TRY_STRPTIME({t} || '-01-01', '%Y-%m-%d')::DATE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN TRY_STRPTIME({t}, '%Y-%m-%dT%H:%M:%S')::DATE
    END"""


def _int(key: str) -> str:
    v = f"(j->>'{key}')"
    return f"CASE WHEN regexp_full_match(trim({v}), '[+-]?\\d+') THEN TRY_CAST(trim({v}) AS BIGINT) END AS {key}"


_LINES = """
lines AS (
  SELECT line_id, file, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM extract_export
),
parsed AS (
  SELECT line_id, t::JSON AS j FROM lines
  WHERE t <> '' AND CASE WHEN json_valid(t) THEN json_type(t::JSON) = 'OBJECT' ELSE false END
),
rows AS (
  SELECT line_id,
    j->>'pubid' AS pubid, j->>'preferred' AS preferred, """ + _int("year") + """,
    j->>'date' AS date, j->>'title' AS title, j->>'name' AS name, j->>'name_1' AS name_1, j->>'type' AS type,
    CAST(j->'concept' AS VARCHAR[]) AS concept, CAST(j->'research_orgs' AS VARCHAR[]) AS research_orgs,
    """ + _int("times_cited") + ", " + _int("recent_citations") + """,
    TRY_CAST(j->>'score' AS DOUBLE) AS score,
    j->>'country' AS country, j->>'state' AS state, j->>'city' AS city,
    TRY_CAST(j->>'latitude' AS DOUBLE) AS latitude, TRY_CAST(j->>'longitude' AS DOUBLE) AS longitude,
    j->>'country_code' AS country_code, j->>'state_code' AS state_code, j->>'org_id' AS org_id
  FROM parsed
)"""

_PREPARED = _LINES + """,
dated AS (
  SELECT r.*, """ + _date_rule("r.date") + """ AS pdate FROM rows r
),
prepared AS (
  SELECT d.line_id, d.pubid, d.preferred, d.year, d.pdate AS date, d.title AS journal_name, d.name,
    d.name_1 AS publisher, d.type, d.concept, d.research_orgs, d.times_cited, d.recent_citations,
    CASE WHEN isnan(d.score) THEN NULL ELSE d.score END AS score, d.country, d.state, d.city,
    d.latitude, d.longitude, c.alpha3 AS country_code, d.state_code, d.org_id,
    CAST(month(d.pdate) AS INTEGER) AS month
  FROM dated d LEFT JOIN country_codes c ON d.country_code = c.alpha2
)"""

_CURRENT = """
cur AS (
  SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)"""

_FULL = _CURRENT + """,
pairs AS (
  SELECT p.*, unnest(p.research_orgs) AS org_id FROM cur p
),
full_extract AS (
  SELECT p.id AS pubid, p.title.preferred AS preferred, p.year, p.date, p.journal.title AS title,
    o.name, p.publisher.name AS name_1, p.type, list_transform(p.concepts, lambda x: x.concept) AS concept,
    p.research_orgs, p.metrics.times_cited AS times_cited, p.metrics.recent_citations AS recent_citations,
    CASE WHEN isnan(p.altmetrics.score) THEN NULL ELSE p.altmetrics.score END AS score,
    o.address.country AS country, o.address.state AS state, o.address.city AS city,
    o.address.latitude AS latitude, o.address.longitude AS longitude,
    o.address.country_code AS country_code, o.address.state_code AS state_code, p.org_id
  FROM pairs p LEFT JOIN organizations o ON p.org_id = o.id
)"""

_CORPUS = _FULL + """,
prepared AS (
  SELECT f.pubid, f.preferred, """ + _date_rule("f.date") + """ AS date, f.name, f.score, f.times_cited,
    f.country, f.latitude, f.longitude, c.alpha3 AS country_code
  FROM full_extract f LEFT JOIN country_codes c ON f.country_code = c.alpha2
)"""

_TOPIC = """,
topic AS (
  SELECT * FROM prepared
  WHERE contains(preferred, 'vaccine') OR contains(preferred, 'vaccination') OR contains(preferred, 'antibody')
),
board AS (
  SELECT name, count(pubid) AS publications, max(score) AS altmetrics_score, avg(times_cited) AS times_cited
  FROM topic WHERE name IS NOT NULL GROUP BY name
)"""

_SITES = """,
sites AS (
  SELECT name, latitude, longitude, country_code, country, count(pubid) AS publications,
    max(score) AS altmetrics_score, CAST(coalesce(sum(times_cited), 0) AS BIGINT) AS times_cited
  FROM prepared
  WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND country_code IS NOT NULL AND country IS NOT NULL
  GROUP BY ALL
)"""

_COUNTRIES = """,
countries AS (
  SELECT country_code, country, count(pubid) AS publications, max(score) AS altmetrics_score,
    CAST(coalesce(sum(times_cited), 0) AS BIGINT) AS times_cited
  FROM prepared WHERE country_code IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)"""

_MONTHLY = """,
counts AS (
  SELECT date_trunc('month', date)::DATE AS m, count(*) AS n FROM prepared WHERE date IS NOT NULL GROUP BY 1
),
cal AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM counts
),
monthly AS (
  SELECT cal.m, CAST(coalesce(counts.n, 0) AS BIGINT) AS publications FROM cal LEFT JOIN counts USING (m)
)"""

_MONTHLY_SELECT = """
SELECT strftime(m, '%Y-%m') AS month, publications,
  CAST(median(publications) OVER () AS DOUBLE) AS median_publications
FROM monthly"""

_CUMULATIVE = """
SELECT date, CAST(sum(count(pubid)) OVER (ORDER BY date) AS BIGINT) AS cumulative_publications
FROM prepared WHERE date IS NOT NULL GROUP BY date"""

_MONTHLY_CTES = _MONTHLY
_MONTHLY = _MONTHLY_CTES + _MONTHLY_SELECT


def _leaderboard(order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, name, publications,
  altmetrics_score, times_cited
FROM board"""


def _topic_points(metric: str) -> str:
    return f"""
SELECT s.name, s.latitude, s.longitude, s.country, b.{metric}
FROM (SELECT DISTINCT name, latitude, longitude, country FROM topic WHERE name IS NOT NULL) s
JOIN board b USING (name)"""


def _country_board(order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, country_code, country,
  publications, altmetrics_score, times_cited
FROM countries"""


PREPARED_EXTRACT_SQL = "WITH" + _PREPARED + "\nSELECT * FROM prepared"
SCAN_EXTRACT_JSONL_SQL = "WITH" + _LINES + "\nSELECT * FROM rows"
QUARANTINE_EXPORT_LINES_SQL = """
SELECT line_id, file, line FROM (
  SELECT line_id, file, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM extract_export
) WHERE t <> '' AND NOT CASE WHEN json_valid(t) THEN json_type(t::JSON) = 'OBJECT' ELSE false END"""
DAILY_COUNTS_SQL = "WITH" + _PREPARED + """
SELECT date, count(pubid) AS publications FROM prepared WHERE date IS NOT NULL GROUP BY date"""
CUMULATIVE_PUBLICATIONS_SQL = "WITH" + _PREPARED + _CUMULATIVE
MONTHLY_PUBLICATIONS_SQL = "WITH" + _PREPARED + _MONTHLY
FILTER_KEYWORDS_SQL = "WITH" + _PREPARED + _TOPIC + "\nSELECT line_id, pubid, name, preferred FROM topic"
TOPIC_LEADERBOARD_SQL = "WITH" + _PREPARED + _TOPIC + _leaderboard("publications DESC NULLS LAST, name")
TOPIC_LEADERBOARD_BY_CITATIONS_SQL = "WITH" + _PREPARED + _TOPIC + _leaderboard("times_cited DESC NULLS LAST, name")
TOPIC_LEADERBOARD_DISPLAY_SQL = "WITH" + _PREPARED + _TOPIC + """
SELECT CAST(row_number() OVER (ORDER BY publications DESC NULLS LAST, name) AS INTEGER) AS position, name,
  printf('%.0f', publications::DOUBLE) AS publications, printf('%.1f', altmetrics_score) AS altmetrics_score,
  printf('%.0f', times_cited) AS times_cited
FROM board"""
TOPIC_LEADERBOARD_CUSTOM_SQL = ("WITH" + _PREPARED + _TOPIC.replace(
    "contains(preferred, 'vaccine') OR contains(preferred, 'vaccination') OR contains(preferred, 'antibody')",
    "contains(preferred, 'wastewater') OR contains(preferred, 'surveillance')",
) + _leaderboard("publications DESC NULLS LAST, name"))
TOPIC_MAP_POINTS_SQL = "WITH" + _PREPARED + _TOPIC + _topic_points("publications")
TOPIC_MAP_POINTS_BY_SCORE_SQL = "WITH" + _PREPARED + _TOPIC + _topic_points("altmetrics_score")
ORG_SITE_METRICS_SQL = "WITH" + _PREPARED + _SITES + "\nSELECT * FROM sites"
ORG_MAP_POINTS_SQL = "WITH" + _PREPARED + _SITES + "\nSELECT name, latitude, longitude, country, publications FROM sites"
ORG_MAP_POINTS_BY_CITATIONS_SQL = (
    "WITH" + _PREPARED + _SITES + "\nSELECT name, latitude, longitude, country, times_cited FROM sites"
)
TOP_SITES_PREVIEW_SQL = "WITH" + _PREPARED + _SITES + """
SELECT CAST(row_number() OVER (ORDER BY publications DESC, name, latitude, longitude, country_code, country)
  AS INTEGER) AS position, *
FROM sites ORDER BY position LIMIT 5"""
COUNTRY_CHOROPLETH_SQL = "WITH" + _PREPARED + _COUNTRIES + "\nSELECT country_code, country, publications FROM countries"
COUNTRY_CHOROPLETH_BY_CITATIONS_SQL = (
    "WITH" + _PREPARED + _COUNTRIES + "\nSELECT country_code, country, times_cited FROM countries"
)
COUNTRY_LEADERBOARD_SQL = "WITH" + _PREPARED + _COUNTRIES + _country_board(
    "publications DESC NULLS LAST, country_code, country")
COUNTRY_LEADERBOARD_BY_SCORE_SQL = "WITH" + _PREPARED + _COUNTRIES + _country_board(
    "altmetrics_score DESC NULLS LAST, country_code, country")
EXTRACT_NULL_PROFILE_SQL = "WITH" + _PREPARED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM prepared"
    for c in _PREPARED_COLUMNS
)
DESCRIBE_NUMERIC_SQL = "WITH" + _PREPARED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM prepared"""
    for c in _NUMERIC
)

CURRENT_PUBLICATIONS_SQL = "WITH" + _CURRENT + "\nSELECT * FROM cur"
EXPLODE_AFFILIATIONS_SQL = "WITH" + _CURRENT + "\nSELECT id AS pubid, unnest(research_orgs) AS org_id FROM cur"
UNMATCHED_AFFILIATIONS_SQL = "WITH" + _CURRENT + """,
pairs AS (SELECT id AS pubid, unnest(research_orgs) AS org_id FROM cur)
SELECT org_id, count(*) AS pairs, count(DISTINCT pubid) AS publications FROM pairs
WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT id FROM organizations) GROUP BY org_id"""
BUILD_FULL_EXTRACT_SQL = "WITH" + _FULL + "\nSELECT * FROM full_extract"
BUILD_EXTRACT_SQL = "WITH" + _FULL + """
SELECT * FROM full_extract ORDER BY score DESC NULLS LAST, pubid, org_id NULLS LAST LIMIT 10000"""
INVALID_PUBLICATION_DATES_SQL = "WITH" + _CURRENT + f"""
SELECT id, date FROM cur WHERE date IS NOT NULL AND ({_date_rule('date')}) IS NULL"""
UNKNOWN_COUNTRY_CODES_SQL = """
SELECT o.id, o.address.country_code AS country_code,
  CASE WHEN o.address.country_code IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM organizations o LEFT JOIN country_codes c ON o.address.country_code = c.alpha2
WHERE c.alpha2 IS NULL"""
COUNTRY_NAME_MISMATCHES_SQL = """
SELECT o.id, o.address.country_code AS country_code, o.address.country AS country, c.country_name
FROM organizations o JOIN country_codes c ON o.address.country_code = c.alpha2
WHERE o.address.country IS DISTINCT FROM c.country_name"""

CORPUS_CUMULATIVE_PUBLICATIONS_SQL = "WITH" + _CORPUS + _CUMULATIVE
CORPUS_MONTHLY_PUBLICATIONS_SQL = "WITH" + _CORPUS + _MONTHLY
CORPUS_TOPIC_LEADERBOARD_SQL = "WITH" + _CORPUS + _TOPIC + _leaderboard("publications DESC NULLS LAST, name")
CORPUS_TOPIC_MAP_POINTS_SQL = "WITH" + _CORPUS + _TOPIC + _topic_points("publications")
CORPUS_ORG_SITE_METRICS_SQL = "WITH" + _CORPUS + _SITES + "\nSELECT * FROM sites"
CORPUS_COUNTRY_LEADERBOARD_SQL = "WITH" + _CORPUS + _COUNTRIES + _country_board(
    "publications DESC NULLS LAST, country_code, country")



def _refresh_counts(base_name: str, base: str, prefix: str) -> str:
    return f"""
SELECT '{base_name}' AS report, count(*) AS rows FROM {base}
UNION ALL SELECT '{prefix}cumulative_publications', count(DISTINCT date) FROM prepared WHERE date IS NOT NULL
UNION ALL SELECT '{prefix}monthly_publications', count(*) FROM monthly
UNION ALL SELECT '{prefix}topic_leaderboard', count(*) FROM board
UNION ALL SELECT '{prefix}topic_map_points', count(*)
  FROM (SELECT DISTINCT name, latitude, longitude, country FROM topic WHERE name IS NOT NULL)"""


DASHBOARD_REFRESH_SQL = "WITH" + _PREPARED + _TOPIC + _SITES + _COUNTRIES + _MONTHLY_CTES + _refresh_counts(
    "prepared_extract", "prepared", "") + """
UNION ALL SELECT 'org_map_points', count(*) FROM sites
UNION ALL SELECT 'country_choropleth', count(*) FROM countries
UNION ALL SELECT 'country_leaderboard', count(*) FROM countries"""
CORPUS_DASHBOARD_REFRESH_SQL = "WITH" + _CORPUS + _TOPIC + _SITES + _COUNTRIES + _MONTHLY_CTES + _refresh_counts(
    "full_extract", "full_extract", "corpus_") + """
UNION ALL SELECT 'corpus_org_site_metrics', count(*) FROM sites
UNION ALL SELECT 'corpus_country_leaderboard', count(*) FROM countries"""
CORPUS_COUNTRY_METRICS_SQL = "WITH" + _CORPUS + _COUNTRIES + """
SELECT country_code, country, publications, altmetrics_score, times_cited FROM countries"""

PUBLISHER_LEADERBOARD_SQL = "WITH" + _FULL + """,
board AS (
  SELECT name_1 AS publisher, count(pubid) AS publications, max(score) AS altmetrics_score,
    CAST(coalesce(sum(times_cited), 0) AS BIGINT) AS times_cited
  FROM full_extract WHERE name_1 IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY publications DESC NULLS LAST, publisher) AS INTEGER) AS position, *
FROM board"""
CONCEPT_TRENDS_SQL = "WITH" + _CURRENT + f""",
terms AS (
  SELECT id, date_trunc('month', ({_date_rule('date')}))::DATE AS m,
    unnest(list_distinct(list_transform(concepts, lambda x: x.concept))) AS concept
  FROM cur
)
SELECT strftime(m, '%Y-%m') AS month, concept, count(*) AS publications
FROM terms WHERE m IS NOT NULL AND concept IS NOT NULL GROUP BY ALL"""

COUNTRY_RELATIVE_IMPACT_SQL = "WITH" + _CURRENT + """,
cited AS (
  SELECT id, research_orgs, metrics.times_cited / avg(metrics.times_cited) OVER (PARTITION BY year, type) AS relative,
    avg(metrics.times_cited) OVER (PARTITION BY year, type) AS expected
  FROM cur WHERE year IS NOT NULL AND type IS NOT NULL AND metrics.times_cited IS NOT NULL
),
placed AS (
  SELECT DISTINCT p.id, p.relative, c.alpha3 AS country_code
  FROM (SELECT id, relative, unnest(research_orgs) AS org_id FROM cited WHERE expected > 0) p
  JOIN organizations o ON o.id = p.org_id JOIN country_codes c ON c.alpha2 = o.address.country_code
)
SELECT country_code, count(*) AS publications, avg(relative) AS relative_impact FROM placed GROUP BY country_code"""
ORGANIZATION_COLLABORATIONS_SQL = "WITH" + _CURRENT + """,
named AS (SELECT DISTINCT id, org FROM (SELECT id, unnest(research_orgs) AS org FROM cur) WHERE org IS NOT NULL),
joint AS (
  SELECT a.org AS org_a, b.org AS org_b, count(*) AS publications
  FROM named a JOIN named b ON a.id = b.id AND a.org < b.org GROUP BY ALL
)
SELECT org_a, org_b, x.name AS name_a, y.name AS name_b, publications
FROM joint LEFT JOIN organizations x ON x.id = org_a LEFT JOIN organizations y ON y.id = org_b"""
AFFILIATIONS_AS_OF_PUBLICATION_SQL = "WITH" + _CURRENT + f""",
pairs AS (SELECT id AS pubid, unnest(research_orgs) AS org_id, ({_date_rule('date')}) AS date FROM cur),
versions AS (SELECT * FROM organization_history QUALIFY row_number() OVER (PARTITION BY id, valid_from) = 1)
SELECT p.pubid, p.org_id, p.date, v.valid_from, v.name, v.address.country AS country, v.address.state AS state,
  v.address.city AS city, v.address.latitude AS latitude, v.address.longitude AS longitude,
  v.address.country_code AS country_code, v.address.state_code AS state_code
FROM pairs p ASOF LEFT JOIN versions v ON p.org_id = v.id AND p.date >= v.valid_from"""


def _top_pairs(deliveries: str) -> str:
    return f"""
  SELECT DISTINCT pubid, org_id, score FROM (
    SELECT id AS pubid, unnest(research_orgs) AS org_id, CASE WHEN isnan(altmetrics.score) THEN NULL ELSE altmetrics.score END AS score
    FROM (SELECT * FROM {deliveries} QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
    ORDER BY score DESC NULLS LAST, pubid, org_id NULLS LAST LIMIT 10000)"""


EXTRACT_CHANGES_SQL = f"""
WITH early AS (SELECT * FROM publications WHERE ingested_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
before AS ({_top_pairs('early')}),
after AS ({_top_pairs('publications')})
SELECT coalesce(a.pubid, b.pubid) AS pubid, coalesce(a.org_id, b.org_id) AS org_id,
  CASE WHEN b.pubid IS NULL THEN 'entered' WHEN a.pubid IS NULL THEN 'left' ELSE 'rescored' END AS change,
  b.score AS score_before, a.score AS score_after
FROM after a FULL JOIN before b ON a.pubid = b.pubid AND coalesce(a.org_id, '') = coalesce(b.org_id, '')
WHERE a.pubid IS NULL OR b.pubid IS NULL OR a.score IS DISTINCT FROM b.score"""
PUBLISH_STRICT_EXTRACT_SQL = "WITH" + _LINES + f"""
SELECT line_id, 'date' AS field, date AS value FROM rows WHERE date IS NOT NULL AND ({_date_rule('date')}) IS NULL
UNION ALL
SELECT line_id, 'country_code', country_code FROM rows
WHERE country_code IS NULL OR country_code NOT IN (SELECT alpha2 FROM country_codes)"""
DASHBOARD_SELECTION_SQL = "WITH" + _PREPARED + _TOPIC + _SITES + _COUNTRIES + f""",
points AS ({_topic_points('times_cited')})
SELECT 'topic' AS view, name, latitude, longitude, NULL::VARCHAR AS country_code, country, times_cited::DOUBLE AS value FROM points
UNION ALL SELECT 'organizations', name, latitude, longitude, NULL, country, altmetrics_score::DOUBLE FROM sites
UNION ALL SELECT 'countries', NULL, NULL, NULL, country_code, country, times_cited::DOUBLE FROM countries"""

# Job name -> the SQL statement of its result.
AFFILIATION_REPAIRS_SQL = "WITH" + _LINES + """,
old AS (SELECT r.* FROM rows r JOIN parsed p USING (line_id) WHERE NOT list_contains(json_keys(p.j), 'org_id')),
versions AS (
  SELECT id, name, address.latitude AS lat, address.longitude AS lon, address.country_code AS code, address.country AS country FROM organizations
  UNION
  SELECT id, name, address.latitude, address.longitude, address.country_code, address.country FROM organization_history
),
elements AS (SELECT DISTINCT line_id, unnest(research_orgs) AS e FROM old),
matching AS (
  SELECT l.line_id, x.e FROM old l JOIN elements x USING (line_id)
  WHERE (SELECT count(*) FROM elements y WHERE y.line_id = l.line_id) = 1
    OR EXISTS (SELECT 1 FROM versions v WHERE v.id = x.e AND v.name IS NOT DISTINCT FROM l.name AND v.lat IS NOT DISTINCT FROM l.latitude
      AND v.lon IS NOT DISTINCT FROM l.longitude AND v.code IS NOT DISTINCT FROM l.country_code AND v.country IS NOT DISTINCT FROM l.country)
    OR (coalesce(l.name, l.country_code, l.country, l.latitude::VARCHAR, l.longitude::VARCHAR) IS NULL
      AND NOT EXISTS (SELECT 1 FROM versions v WHERE v.id = x.e))
)
SELECT l.line_id, l.pubid, l.name, CASE WHEN count(m.line_id) = 1 THEN max(m.e) END AS org_id, count(m.line_id)::INTEGER AS matches
FROM old l LEFT JOIN matching m USING (line_id) GROUP BY l.line_id, l.pubid, l.name"""
EXPECTED_FINAL_MONTHS_SQL = f"""WITH firsts AS (
  SELECT ingested_at, date_trunc('month', ingested_at) AS arrived, ({_date_rule('date')}) AS d
  FROM publications
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1 AND NOT regexp_full_match(date, '\\s*\\d{{4}}\\s*')
),
dated AS (
  SELECT ingested_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND d < DATE '2022-01-01' AS known, year(d) * 12 + month(d) AS m,
    greatest(0, year(arrived) * 12 + month(arrived) - year(d) * 12 - month(d)) AS delay
  FROM firsts WHERE d IS NOT NULL
),
months AS (SELECT m, count(*) FILTER (known) AS publications, count(*) AS arrived FROM dated GROUP BY m HAVING count(*) FILTER (known) > 0),
growth AS (
  SELECT k, coalesce(sum(b) / nullif(sum(a), 0), 1) AS growth FROM (
    SELECT months.m, k, (SELECT count(*) FROM dated WHERE known AND dated.m = months.m AND delay <= k) AS a,
      (SELECT count(*) FROM dated WHERE known AND dated.m = months.m AND delay <= k + 1) AS b
    FROM months, range(0, 2022 * 12) r(k) WHERE months.m + k + 1 <= 2022 * 12
  ) GROUP BY k
)
SELECT printf('%04d-%02d', (m - 1) // 12, (m - 1) % 12 + 1) AS month, publications,
  publications * coalesce((SELECT product(growth) FROM growth WHERE k >= 2022 * 12 - m), 1) AS expected, arrived
FROM months"""
TOPIC_SEARCH_SQL = "WITH" + _CURRENT + """,
titles AS (
  SELECT id AS pubid, title.preferred AS preferred, list_transform(regexp_extract_all(title.preferred, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)) AS words
  FROM cur
),
worded AS (SELECT *, count(*) OVER () AS total, avg(len(words)) OVER () AS mean FROM titles WHERE len(words) > 0),
found AS (
  SELECT pubid, preferred, total, len(words) / mean AS relative, w, len(list_filter(words, lambda x: x = w)) AS f
  FROM worded, (SELECT unnest(['vaccine', 'hesitancy']) AS w) WHERE list_contains(words, w)
),
scored AS (
  SELECT pubid, preferred, ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * relative) AS part
  FROM (SELECT *, count(*) OVER (PARTITION BY w) AS n FROM found)
)
SELECT row_number() OVER (ORDER BY round(sum(part), 9) DESC, pubid)::INTEGER AS position, pubid, preferred, sum(part) AS relevance
FROM scored GROUP BY pubid, preferred ORDER BY position LIMIT 100"""
MAP_TILES_SQL = "WITH sites AS (" + CORPUS_ORG_SITE_METRICS_SQL + """),
cells AS (
  SELECT z AS zoom, least(floor((longitude + 180) / 360 * 2 ** z), 2 ** z - 1)::INTEGER AS x,
    least(floor((90 - latitude) / 180 * 2 ** z), 2 ** z - 1)::INTEGER AS y, *
  FROM sites, (SELECT unnest(range(0, 11))::INTEGER AS z) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT zoom, x, y, 90 - (y + 0.5) * 180 / 2 ** zoom AS latitude, (x + 0.5) * 360 / 2 ** zoom - 180 AS longitude, count(*) AS sites,
  sum(publications)::BIGINT AS publications, max(altmetrics_score) AS altmetrics_score, sum(times_cited)::BIGINT AS times_cited
FROM cells GROUP BY zoom, x, y"""

# Exact numbers; the job estimates them within 3%.
PUBLICATIONS_IN_PERIOD_SQL = "WITH" + _CURRENT + f""",
placed AS (
  SELECT p.id, c.alpha3 FROM (SELECT id, ({_date_rule('date')}) AS d, unnest(research_orgs) AS org FROM cur) p
  JOIN organizations o ON o.id = p.org JOIN country_codes c ON c.alpha2 = o.address.country_code
  WHERE d BETWEEN DATE '2020-03-15' AND DATE '2021-06-30'
)
SELECT alpha3 AS country_code, count(DISTINCT id) AS publications FROM placed GROUP BY GROUPING SETS ((alpha3), ())"""

COUNTRY_LEADERBOARD_HISTORY_SQL = """WITH months AS (
  SELECT unnest(generate_series(min(date_trunc('month', ingested_at)), max(date_trunc('month', ingested_at)), INTERVAL 1 MONTH)) AS m
  FROM publications
),
known AS (
  SELECT m, p.* FROM months JOIN publications p ON ingested_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY ingested_at DESC) = 1
),
versions AS (
  SELECT m, h.* FROM months JOIN organization_history h ON valid_from < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY valid_from DESC) = 1
),
pairs AS (
  SELECT m, unnest(research_orgs) AS org, CASE WHEN NOT isnan(altmetrics.score) THEN altmetrics.score END AS score, metrics.times_cited AS cited
  FROM known
),
board AS (
  SELECT p.m, c.alpha3 AS country_code, v.address.country AS country, count(*) AS publications, max(score) AS altmetrics_score,
    coalesce(sum(cited), 0)::BIGINT AS times_cited
  FROM pairs p JOIN versions v ON v.m = p.m AND v.id = p.org JOIN country_codes c ON c.alpha2 = v.address.country_code
  WHERE v.address.country IS NOT NULL GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS month,
  row_number() OVER (PARTITION BY m ORDER BY publications DESC, country_code, country)::INTEGER AS position,
  country_code, country, publications, altmetrics_score, times_cited
FROM board"""
ORGANIZATION_PROFILES_SQL = "WITH" + _CURRENT + """,
named AS (
  SELECT id, unnest(list_distinct(research_orgs)) AS org_id, metrics.times_cited AS cited, list_distinct(list_transform(concepts, lambda x: x.concept)) AS terms,
    CASE WHEN NOT isnan(altmetrics.score) THEN altmetrics.score END AS score
  FROM cur
),
metrics AS (
  SELECT org_id, count(*) AS publications, max(score) AS altmetrics_score, coalesce(sum(cited), 0)::BIGINT AS times_cited,
    coalesce(list(id ORDER BY score DESC, id) FILTER (score IS NOT NULL), [])[:5] AS top_publications
  FROM named GROUP BY org_id
),
counted AS (SELECT org_id, term, count(*) AS n FROM (SELECT org_id, unnest(terms) AS term FROM named) GROUP BY ALL),
topics AS (SELECT org_id, list(term ORDER BY n DESC, term)[:5] AS concepts FROM counted GROUP BY org_id),
joint AS (SELECT a.org_id, b.org_id AS partner, count(*) AS n FROM named a JOIN named b ON a.id = b.id AND a.org_id <> b.org_id GROUP BY ALL),
closest AS (SELECT org_id, list(partner ORDER BY n DESC, partner)[:5] AS partners FROM joint GROUP BY org_id)
SELECT m.org_id, o.name, publications, altmetrics_score, times_cited, coalesce(concepts, []) AS concepts,
  coalesce(partners, []) AS partners, top_publications
FROM metrics m LEFT JOIN organizations o ON o.id = m.org_id LEFT JOIN topics t ON t.org_id = m.org_id
LEFT JOIN closest c ON c.org_id = m.org_id"""
PREPRINT_VERSIONS_SQL = "WITH" + _CURRENT + """,
titles AS (
  SELECT id, type, list_distinct(list_transform(regexp_extract_all(title.preferred, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM cur
),
compared AS (
  SELECT p.id AS preprint_id, w.id AS published_id, len(list_intersect(p.words, w.words)) AS shared, len(p.words) + len(w.words) - shared AS either
  FROM titles p JOIN titles w ON p.type = 'preprint' AND w.type <> 'preprint' AND 5 * len(p.words) >= 4 * len(w.words)
    AND 5 * len(w.words) >= 4 * len(p.words) AND len(w.words) > 0
)
SELECT preprint_id, published_id, shared / either AS overlap FROM compared WHERE 5 * shared >= 4 * either
QUALIFY row_number() OVER (PARTITION BY preprint_id ORDER BY overlap DESC, published_id) = 1"""

DUCKDB_SQL = {
    "current_publications": CURRENT_PUBLICATIONS_SQL,
    "build_extract": BUILD_EXTRACT_SQL,
    "build_full_extract": BUILD_FULL_EXTRACT_SQL,
    "export_extract_jsonl": BUILD_EXTRACT_SQL,
    "scan_extract_jsonl": SCAN_EXTRACT_JSONL_SQL,
    "quarantine_export_lines": QUARANTINE_EXPORT_LINES_SQL,
    "explode_affiliations": EXPLODE_AFFILIATIONS_SQL,
    "unmatched_affiliations": UNMATCHED_AFFILIATIONS_SQL,
    "prepare_extract": PREPARED_EXTRACT_SQL,
    "org_site_metrics": ORG_SITE_METRICS_SQL,
    "org_map_points": ORG_MAP_POINTS_SQL,
    "org_map_points_by_citations": ORG_MAP_POINTS_BY_CITATIONS_SQL,
    "top_sites_preview": TOP_SITES_PREVIEW_SQL,
    "country_choropleth": COUNTRY_CHOROPLETH_SQL,
    "country_choropleth_by_citations": COUNTRY_CHOROPLETH_BY_CITATIONS_SQL,
    "country_leaderboard": COUNTRY_LEADERBOARD_SQL,
    "country_leaderboard_by_score": COUNTRY_LEADERBOARD_BY_SCORE_SQL,
    "unknown_country_codes": UNKNOWN_COUNTRY_CODES_SQL,
    "country_name_mismatches": COUNTRY_NAME_MISMATCHES_SQL,
    "invalid_publication_dates": INVALID_PUBLICATION_DATES_SQL,
    "extract_null_profile": EXTRACT_NULL_PROFILE_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "daily_counts": DAILY_COUNTS_SQL,
    "cumulative_publications": CUMULATIVE_PUBLICATIONS_SQL,
    "monthly_publications": MONTHLY_PUBLICATIONS_SQL,
    "filter_keywords": FILTER_KEYWORDS_SQL,
    "topic_leaderboard": TOPIC_LEADERBOARD_SQL,
    "topic_leaderboard_by_citations": TOPIC_LEADERBOARD_BY_CITATIONS_SQL,
    "topic_leaderboard_display": TOPIC_LEADERBOARD_DISPLAY_SQL,
    "topic_leaderboard_custom": TOPIC_LEADERBOARD_CUSTOM_SQL,
    "topic_map_points": TOPIC_MAP_POINTS_SQL,
    "topic_map_points_by_score": TOPIC_MAP_POINTS_BY_SCORE_SQL,
    "corpus_cumulative_publications": CORPUS_CUMULATIVE_PUBLICATIONS_SQL,
    "corpus_monthly_publications": CORPUS_MONTHLY_PUBLICATIONS_SQL,
    "corpus_topic_leaderboard": CORPUS_TOPIC_LEADERBOARD_SQL,
    "corpus_topic_map_points": CORPUS_TOPIC_MAP_POINTS_SQL,
    "corpus_org_site_metrics": CORPUS_ORG_SITE_METRICS_SQL,
    "corpus_country_leaderboard": CORPUS_COUNTRY_LEADERBOARD_SQL,
    "scan_extract_csv": SCAN_EXTRACT_JSONL_SQL,
    "stream_current_publications": CURRENT_PUBLICATIONS_SQL,
    "stream_export_ingest": PREPARED_EXTRACT_SQL,
    "stream_corpus_monthly_publications": CORPUS_MONTHLY_PUBLICATIONS_SQL,
    "stream_corpus_country_metrics": CORPUS_COUNTRY_METRICS_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "incremental_report_refresh": DASHBOARD_REFRESH_SQL,
    "corpus_dashboard_refresh": CORPUS_DASHBOARD_REFRESH_SQL,
    "country_relative_impact": COUNTRY_RELATIVE_IMPACT_SQL,
    "organization_collaborations": ORGANIZATION_COLLABORATIONS_SQL,
    "affiliations_as_of_publication": AFFILIATIONS_AS_OF_PUBLICATION_SQL,
    "extract_changes": EXTRACT_CHANGES_SQL,
    "publish_strict_extract": PUBLISH_STRICT_EXTRACT_SQL,
    "dashboard_selection": DASHBOARD_SELECTION_SQL,
    "publisher_leaderboard": PUBLISHER_LEADERBOARD_SQL,
    "concept_trends": CONCEPT_TRENDS_SQL,
    "affiliation_repairs": AFFILIATION_REPAIRS_SQL,
    "expected_final_months": EXPECTED_FINAL_MONTHS_SQL,
    "topic_search": TOPIC_SEARCH_SQL,
    "map_tiles": MAP_TILES_SQL,
    "country_leaderboard_history": COUNTRY_LEADERBOARD_HISTORY_SQL,
    "organization_profiles": ORGANIZATION_PROFILES_SQL,
    "preprint_versions": PREPRINT_VERSIONS_SQL,
}
