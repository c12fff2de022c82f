"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

The tests run each statement over the same Parquet tables, registered as
views under their table names, and compare the rows with the Spark job's.
"""

# Unicode white space (the White_Space property) for RE2 patterns.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_DOMAIN = "regexp_replace(lower(source_domain), '^www\\.', '')"

COUNT_ARTICLES_SQL = f"""
SELECT date_crawled, language, count(*) AS rows,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE title IS NOT NULL AND regexp_full_match(title, '{_WS}*')) AS blank_titles
FROM articles GROUP BY date_crawled, language
"""

DEDUPE_ARTICLES_SQL = """
SELECT DISTINCT article_id, url, title, date_crawled, language, crawled_at FROM articles
"""

FILL_PUBLISH_DATE_SQL = """
SELECT article_id, date_crawled,
       coalesce(date_publish, CAST(date_crawled AS TIMESTAMP) AT TIME ZONE 'UTC') AS date_publish
FROM articles
"""

LIMIT_ARTICLES_SQL = """
SELECT article_id, title, date_crawled, language FROM articles ORDER BY article_id LIMIT 1000
"""

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY article_id) AS row_number, article_id, title FROM articles
"""

PUBLISH_DATE_ANOMALIES_SQL = f"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, source_domain, crawled_at, date_publish FROM articles)
SELECT {_DOMAIN} AS domain, count(*) AS total,
       count(*) FILTER (WHERE date_publish IS NULL) AS missing,
       count(*) FILTER (WHERE date_publish > crawled_at) AS future,
       count(*) FILTER (WHERE date_publish <= crawled_at AND date_publish < crawled_at - INTERVAL 30 DAY) AS stale
FROM a GROUP BY 1
"""

UNREGISTERED_DOMAINS_SQL = f"""
SELECT {_DOMAIN} AS domain, count(DISTINCT article_id) AS articles, min(date_crawled) AS first_seen
FROM articles
WHERE source_domain IS NOT NULL AND {_DOMAIN} NOT IN (SELECT domain FROM source_sites)
GROUP BY 1
"""

DOMAIN_LANGUAGE_MISMATCH_SQL = f"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, source_domain, language FROM articles)
SELECT s.domain, s.home_language, count(*) AS total,
       count(*) FILTER (WHERE a.language <> s.home_language) AS other_language
FROM a JOIN source_sites s ON {_DOMAIN.replace('source_domain', 'a.source_domain')} = s.domain
GROUP BY 1, 2
"""

_PAGE_KEY = (
    "regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\\-]*://)?([^/?#]*)', 1)"
    " || regexp_replace(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\\-]*://)?([^/?#]*)', 2)), '^www\\.', '')"
    " || regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?[^/?#]*([^?#]*)', 1)"
)

LATEST_CRAWL_PER_URL_SQL = f"""
WITH a AS (SELECT *, {_PAGE_KEY} AS page_key FROM articles),
r AS (SELECT page_key, article_id, title, crawled_at,
             row_number() OVER (PARTITION BY page_key ORDER BY crawled_at DESC, article_id DESC) AS rn,
             count(DISTINCT article_id) OVER (PARTITION BY page_key) AS crawls
      FROM a)
SELECT page_key, article_id, title, crawled_at, crawls FROM r WHERE rn = 1
"""

SYNDICATED_HEADLINES_SQL = f"""
WITH a AS (
  SELECT article_id, crawled_at, {_DOMAIN} AS domain,
         lower(trim(regexp_replace(title, '{_WS}+', ' ', 'g'))) AS headline_key
  FROM articles)
SELECT headline_key, count(DISTINCT domain) AS domains, count(DISTINCT article_id) AS articles,
       min(crawled_at) AS first_crawled_at
FROM a WHERE headline_key IS NOT NULL AND headline_key <> ''
GROUP BY 1 HAVING count(DISTINCT domain) >= 2
"""

PUBLISH_LAG_BY_DOMAIN_SQL = f"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, source_domain, crawled_at, date_publish FROM articles),
l AS (SELECT {_DOMAIN} AS domain,
             (epoch_us(crawled_at) - epoch_us(date_publish)) / 3600000000.0 AS lag_hours
      FROM a WHERE date_publish IS NOT NULL)
SELECT domain, count(*) AS n,
       quantile_disc(lag_hours, 0.5) AS p50, quantile_disc(lag_hours, 0.9) AS p90,
       quantile_disc(lag_hours, 0.99) AS p99
FROM l GROUP BY 1
"""

_NORM = f"""
WITH v AS (
  SELECT annotator, article_id, label_id, labelled_at,
         lower(regexp_replace(label, '^{_WS}+|{_WS}+$', '', 'g')) AS label
  FROM headline_labels),
n AS (
  SELECT annotator, article_id, label_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY annotator, article_id
                                 ORDER BY labelled_at DESC, label_id DESC) AS rn
    FROM v WHERE label IN ('positive', 'neutral', 'negative')) WHERE rn = 1)
"""

NORMALISE_LABELS_SQL = _NORM + "SELECT annotator, article_id, label_id, label FROM n"

_MAJ = _NORM + """,
c AS (SELECT article_id, label, count(*) AS c FROM n GROUP BY 1, 2),
m AS (SELECT article_id, sum(c) AS votes, max(c) AS top FROM c GROUP BY 1),
maj AS (
  SELECT m.article_id, m.votes,
         CASE WHEN count(*) = 1 THEN min(c.label) END AS label
  FROM m JOIN c ON c.article_id = m.article_id AND c.c = m.top
  GROUP BY m.article_id, m.votes)
"""

MAJORITY_LABEL_SQL = _MAJ + "SELECT article_id, CAST(votes AS BIGINT) AS votes, label FROM maj"

ANNOTATOR_AGREEMENT_SQL = _NORM + """
SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, count(*) AS shared,
       count(*) FILTER (WHERE a.label = b.label) AS agreed,
       count(*) FILTER (WHERE a.label = b.label) / count(*) AS rate
FROM n a JOIN n b ON a.article_id = b.article_id AND a.annotator < b.annotator
GROUP BY 1, 2
"""

ANNOTATOR_ACCURACY_SQL = _MAJ + """
SELECT n.annotator, count(*) AS labels, count(*) FILTER (WHERE n.label = maj.label) AS agreed,
       count(*) FILTER (WHERE n.label = maj.label) / count(*) AS rate
FROM n JOIN maj ON n.article_id = maj.article_id AND maj.label IS NOT NULL
GROUP BY 1
"""

# The token pattern, with its quote doubled for use inside an SQL string.
_TOKEN = r"[\p{L}\p{N}]+(?:[''&.-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]"

TOKEN_FREQUENCY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, title FROM articles WHERE language = 'en'),
t AS (SELECT article_id, lower(unnest(regexp_extract_all(coalesce(title, ''), '{_TOKEN}'))) AS token FROM a)
SELECT token, count(*) AS occurrences, count(DISTINCT article_id) AS articles FROM t GROUP BY 1
"""

TOKENIZE_SQL = f"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, title FROM articles),
t AS (SELECT article_id, unnest(regexp_extract_all(coalesce(title, ''), '{_TOKEN}')) AS token,
             generate_subscripts(regexp_extract_all(coalesce(title, ''), '{_TOKEN}'), 1) - 1 AS position
      FROM a)
SELECT article_id, CAST(position AS INTEGER) AS position, token FROM t
"""
