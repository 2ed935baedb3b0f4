"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Used as an independent check: the same raw tables are registered in DuckDB as
views under their own names and each statement must return the rows of the
Spark job. The clean-review CTE re-states the review load (typing rules,
theme dictionary, sentiment words) in SQL, generated from the same vocabulary
constants the Spark expressions use.
"""

from __future__ import annotations

from ..functions import taxonomy as tx

# Unicode white space for RE2 (DuckDB): ASCII \s misses these.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_DEC = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_matches({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END"


def _date(x: str) -> str:
    forms = [(r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
             (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
             (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y"),
             (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "%Y-%m-%dT%H:%M:%SZ"),
             (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "%Y-%m-%dT%H:%M:%S.%gZ")]
    whens = " ".join(f"WHEN regexp_matches({x}, '{p}') THEN CAST(try_strptime({x}, '{f}') AS DATE)"
                     for p, f in forms)
    return f"CASE {whens} END"


def _any(n: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({n}, {_q(w)})" for w in words) + ")"


def _count(n: str, words: list[str]) -> str:
    return "(" + " + ".join(f"CAST(contains({n}, {_q(w)}) AS INTEGER)" for w in dict.fromkeys(words)) + ")"


def _clean_reviews_cte() -> str:
    hits = ", ".join(f"CASE WHEN {_any('n', kws)} THEN {_q(t)} END" for t, kws in tx.FEATURE_KEYWORDS.items())
    pos, neg = _count("n", tx.POSITIVE_WORDS), _count("n", tx.NEGATIVE_WORDS)
    return f"""
typed AS (
  SELECT review_id, product_name, brand, category, {_num('rating')} AS rating, {_num('price')} AS price,
         review_title, review_text, {_date('review_date')} AS review_date, received_at, source_channel,
         coalesce(review_title, '') || ' ' || coalesce(review_text, '') AS combined_text
  FROM review_feed WHERE review_id IS NOT NULL AND review_text IS NOT NULL),
normed AS (
  SELECT *, trim(regexp_replace(lower(combined_text), '{_WS}+', ' ', 'g')) AS n FROM typed),
tagged AS (
  SELECT *, list_filter([{hits}], lambda x: x IS NOT NULL) AS th, {pos} AS pos, {neg} AS neg FROM normed),
clean AS (
  SELECT review_id, product_name, brand, category, rating, price, review_title, review_text, review_date,
         received_at, source_channel, combined_text,
         CASE WHEN len(th) = 0 THEN ['general'] ELSE th END AS feature_tags,
         CASE WHEN rating <= 2 OR neg > pos THEN 'negative'
              WHEN rating >= 4 AND pos >= neg THEN 'positive' ELSE 'mixed' END AS sentiment_label
  FROM tagged),
d AS (SELECT * FROM clean WHERE category IS NOT NULL AND brand IS NOT NULL AND rating BETWEEN 1 AND 5),
themes AS (SELECT d.*, unnest(feature_tags) AS theme FROM d)"""


CLEAN_REVIEWS_CTE = _clean_reviews_cte()

REVIEW_KPIS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT count(*) AS review_count, avg(rating) AS avg_rating, count(DISTINCT brand) AS brand_count,
       count(DISTINCT product_name) AS product_count FROM d"""

BRAND_RATINGS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT brand, avg(rating) AS avg_rating, count(*) AS review_count FROM d GROUP BY brand"""

THEME_SENTIMENT_COUNTS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT category, brand, theme AS feature_tags, sentiment_label, count(*) AS review_count
FROM themes GROUP BY ALL"""

PAIN_POINTS_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
g AS (SELECT category, brand, theme AS feature_tags, count(review_id) AS review_count, avg(rating) AS avg_rating
      FROM themes WHERE sentiment_label IN ('negative', 'mixed') GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, avg_rating ASC NULLS LAST, category, brand, feature_tags)
            AS INTEGER) AS rank, * FROM g
ORDER BY rank LIMIT 10"""

THEME_TOTALS_TOP6_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
g AS (SELECT theme AS feature_tags, count(*) AS mentions FROM themes WHERE review_date IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, feature_tags) AS INTEGER) AS rank, feature_tags, mentions
FROM g ORDER BY rank LIMIT 6"""

MONTHLY_VOLUME_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, category, count(*) AS review_count
FROM d WHERE review_date IS NOT NULL GROUP BY ALL"""

MONTHLY_RATING_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, category, avg(rating) AS avg_rating
FROM d WHERE review_date IS NOT NULL GROUP BY ALL"""

PRODUCT_RISK_DATED_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
g AS (SELECT brand, product_name, category, count(review_id) AS review_count, avg(rating) AS avg_rating,
             avg(CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1.0 ELSE 0.0 END) AS negative_or_mixed_share
      FROM d WHERE review_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
SELECT *, review_count * negative_or_mixed_share * (5 - avg_rating) AS risk_score FROM g"""

SUMMARY_TOTALS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT count(*) AS total_reviews, avg(rating) AS avg_rating, count(DISTINCT brand) AS brand_count,
       count(DISTINCT product_name) AS product_count,
       avg(CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1.0 ELSE 0.0 END) AS negative_or_mixed_share
FROM d"""

BRAND_COMPARISON_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
g AS (SELECT category, brand, count(*) AS review_count, avg(rating) AS avg_rating,
             avg(CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1.0 ELSE 0.0 END) AS negative_or_mixed_share
      FROM d GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY avg_rating DESC, review_count DESC, brand)
               AS INTEGER) AS rank_in_category FROM g"""

FACET_VALUES_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT DISTINCT 'category' AS facet, category AS value FROM clean WHERE category IS NOT NULL
UNION SELECT DISTINCT 'brand', brand FROM clean WHERE brand IS NOT NULL"""

LATE_REVIEW_REPORT_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
r AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS received_month,
             date_diff('day', review_date, CAST(timezone('UTC', received_at) AS DATE)) AS lag_days
      FROM clean WHERE review_date IS NOT NULL)
SELECT received_month, count(*) AS row_count, count(*) FILTER (WHERE lag_days > 30) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, avg(lag_days) AS avg_lag_days FROM r GROUP BY 1"""

SYNDICATED_REVIEW_GROUPS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT product_name, review_text, count(DISTINCT review_id) AS copies, min(rating) AS min_rating,
       max(rating) AS max_rating, min(received_at) AS first_received
FROM clean WHERE product_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT review_id) >= 2"""

_COLLAPSED_MARKET = """m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asin, snapshot_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM market_snapshots) WHERE rn = 1)"""

MARKET_CHANGES_SQL = f"""WITH {_COLLAPSED_MARKET}
SELECT asin, snapshot_date, current_price, list_price, review_count, current_price - list_price AS price_change_30d,
       review_count - first_value(review_count) OVER (PARTITION BY asin ORDER BY snapshot_date)
         AS review_count_change_30d
FROM m"""

MARKET_MONITOR_SQL = f"""WITH {_COLLAPSED_MARKET},
c AS (SELECT *, current_price - list_price AS price_change_30d,
             review_count - first_value(review_count) OVER (PARTITION BY asin ORDER BY snapshot_date)
               AS review_count_change_30d FROM m)
SELECT asin, brand, product_name, category, current_price, list_price, current_rating, review_count, sales_rank,
       price_change_30d, review_count_change_30d,
       round(current_rating * 20 + review_count_change_30d / 100 - sales_rank / 5, 2) AS market_strength_score
FROM c WHERE snapshot_date = (SELECT max(snapshot_date) FROM m) AND category IS NOT NULL AND brand IS NOT NULL
ORDER BY market_strength_score DESC NULLS LAST, asin"""

MARKET_KPIS_SQL = f"""SELECT count(*) AS monitored_products, avg(current_rating) AS avg_rating,
       sum(review_count) AS total_reviews, avg(price_change_30d) AS avg_price_change
FROM ({MARKET_MONITOR_SQL}) AS mon"""

MARKET_REDELIVERIES_SQL = """SELECT asin, snapshot_date, count(*) AS deliveries, count(DISTINCT fetch_id) AS distinct_fetches,
       count(DISTINCT (current_price, list_price, current_rating, review_count, sales_rank)) > 1 AS restated,
       arg_min_null(current_price, (fetched_at, fetch_id)) AS first_price,
       arg_max_null(current_price, (fetched_at, fetch_id)) AS last_price,
       CAST(date_diff('day', snapshot_date, CAST(timezone('UTC', min(fetched_at)) AS DATE)) AS INTEGER) AS lag_days
FROM market_snapshots GROUP BY asin, snapshot_date HAVING count(*) > 1"""

PRICE_RANK_SENSITIVITY_SQL = f"""WITH {_COLLAPSED_MARKET}
SELECT category, count(*) AS n, regr_slope(ln(sales_rank), current_price / list_price - 1) AS slope,
       regr_intercept(ln(sales_rank), current_price / list_price - 1) AS intercept
FROM m WHERE current_price > 0 AND list_price > 0 AND sales_rank > 0 AND category IS NOT NULL GROUP BY category"""


def _rule_case(expr: str, rules) -> str:
    parts, default = [], None
    for words, value in rules:
        if not words:
            default = value
            continue
        parts.append(f"WHEN {_any(expr, words)} THEN {_q(value)}")
    return f"CASE {' '.join(parts)} ELSE {_q(default)} END"


def _display_theme(expr: str) -> str:
    named = " ".join(f"WHEN {expr} = {_q(k)} THEN {_q(v)}" for k, v in tx.THEME_DISPLAY.items())
    words = f"list_transform(string_split(replace({expr}, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:]))"
    return f"CASE {named} ELSE array_to_string({words}, ' ') END"


_NEG_SHARE = "avg(CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1.0 ELSE 0.0 END)"

_RISK = f"""risk AS (
  SELECT brand, product_name, category, count(review_id) AS review_count, avg(rating) AS avg_rating,
         {_NEG_SHARE} AS negative_mixed_share
  FROM d WHERE product_name IS NOT NULL GROUP BY ALL),
scored AS (SELECT *, review_count * negative_mixed_share * (5 - avg_rating) AS risk_score FROM risk),
th AS (SELECT quantile_cont(risk_score, 0.75) AS q75, quantile_cont(risk_score, 0.40) AS q40 FROM scored),
prio AS (SELECT scored.*, CASE WHEN risk_score >= q75 THEN 'High' WHEN risk_score >= q40 THEN 'Medium'
                               ELSE 'Monitor' END AS priority FROM scored, th)"""

PRODUCT_RISK_PRIORITY_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_RISK}
SELECT * FROM prio"""

TOP_RISK_PRODUCT_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_RISK}
SELECT * FROM prio ORDER BY risk_score DESC NULLS LAST, brand, product_name, category LIMIT 1"""

MONTHLY_PRODUCT_RISK_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
g AS (SELECT brand, product_name, category, CAST(date_trunc('month', review_date) AS DATE) AS review_month,
             count(review_id) AS review_count, avg(rating) AS avg_rating, {_NEG_SHARE} AS negative_or_mixed_share
      FROM d WHERE review_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
SELECT *, review_count * negative_or_mixed_share * (5 - avg_rating) AS risk_score FROM g"""

THEME_COOCCURRENCE_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
t AS (SELECT list_sort(list_distinct(list_filter(feature_tags, lambda x: x <> 'general'))) AS tags,
             sentiment_label IN ('negative', 'mixed') AS nm FROM d),
a AS (SELECT unnest(tags) AS theme_a, tags, nm FROM t),
p AS (SELECT theme_a, unnest(tags) AS theme_b, nm FROM a)
SELECT theme_a, theme_b, count(*) AS review_count, sum(CAST(nm AS BIGINT)) AS negative_or_mixed_count
FROM p WHERE theme_a < theme_b GROUP BY ALL"""

BRAND_THEME_SHARE_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
t AS (SELECT brand, unnest(list_distinct(feature_tags)) AS feature_tags,
             CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1.0 ELSE 0.0 END AS nm FROM d),
g AS (SELECT brand, feature_tags, count(*) AS mentions, avg(nm) AS negative_share FROM t GROUP BY ALL),
b AS (SELECT brand, count(*) AS brand_reviews FROM d GROUP BY brand)
SELECT g.brand, feature_tags, mentions, brand_reviews, mentions / brand_reviews AS share, negative_share
FROM g JOIN b USING (brand)"""

_PAIN = f"""pain AS (
  SELECT category, brand, theme AS feature_tags, count(review_id) AS review_count, avg(rating) AS avg_rating
  FROM themes WHERE sentiment_label IN ('negative', 'mixed') GROUP BY ALL),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY review_count DESC, avg_rating ASC NULLS LAST, category, brand,
                                 feature_tags) AS INTEGER) AS rank, * FROM pain)"""

ACTION_CARDS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_PAIN}
SELECT rank, category, brand, feature_tags, {_display_theme('feature_tags')} AS display_theme, review_count,
       avg_rating,
       CASE WHEN avg_rating <= 2.0 AND review_count >= 8 THEN 'High Priority'
            WHEN avg_rating <= 2.7 AND review_count >= 5 THEN 'Medium Priority' ELSE 'Monitor' END AS priority,
       {_rule_case('lower(feature_tags)', [(w, t) for w, t, _ in tx.DASHBOARD_ACTION_RULES])} AS team,
       {_rule_case('lower(feature_tags)', [(w, a) for w, _, a in tx.DASHBOARD_ACTION_RULES])} AS action
FROM ranked WHERE rank <= 7"""

SUMMARY_RISKS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_PAIN}
SELECT rank, brand, category, feature_tags, {_display_theme('feature_tags')} AS display_theme, review_count,
       avg_rating, CASE WHEN avg_rating <= 2.0 AND review_count >= 8 THEN 'High' ELSE 'Medium' END AS priority,
       {_rule_case('lower(feature_tags)', tx.SUMMARY_OWNER_RULES)} AS owner
FROM ranked WHERE rank <= 5"""

SUMMARY_ACTIONS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_PAIN}
SELECT rank, {_rule_case('lower(feature_tags)', tx.SUMMARY_OWNER_RULES)} AS owner,
       {_display_theme('feature_tags')} AS display_theme,
       {_rule_case('lower(feature_tags)', tx.SUMMARY_ACTION_RULES)} AS action
FROM ranked WHERE rank <= 5"""

MARKET_ASOF_30D_CHANGES_SQL = f"""WITH {_COLLAPSED_MARKET}
SELECT a.asin, a.snapshot_date, b.snapshot_date AS base_date, a.current_price - b.current_price AS price_change,
       a.current_rating - b.current_rating AS rating_change, a.review_count - b.review_count AS review_count_change,
       b.sales_rank - a.sales_rank AS rank_change
FROM m a ASOF LEFT JOIN m b ON a.asin = b.asin AND b.snapshot_date <= a.snapshot_date - INTERVAL 30 DAY"""

MARKET_RANK_MOVERS_SQL = f"""WITH {_COLLAPSED_MARKET},
dd AS (SELECT DISTINCT snapshot_date FROM m ORDER BY snapshot_date DESC LIMIT 2),
ds AS (SELECT max(snapshot_date) AS d1, min(snapshot_date) AS d0, count(*) AS nd FROM dd),
p AS (SELECT a.asin, b.sales_rank AS rank_d0, a.sales_rank AS rank_d1, b.sales_rank - a.sales_rank AS improvement
      FROM ds, m a JOIN m b ON a.asin = b.asin
      WHERE ds.nd = 2 AND a.snapshot_date = ds.d1 AND b.snapshot_date = ds.d0
        AND a.sales_rank IS NOT NULL AND b.sales_rank IS NOT NULL)
SELECT *, CAST(row_number() OVER (ORDER BY improvement DESC, asin) AS INTEGER) AS position FROM p"""

MARKET_PRICE_ALERTS_SQL = f"""WITH {_COLLAPSED_MARKET},
l AS (SELECT asin, snapshot_date, current_price,
             lag(snapshot_date) OVER (PARTITION BY asin ORDER BY snapshot_date) AS previous_date,
             lag(current_price) OVER (PARTITION BY asin ORDER BY snapshot_date) AS previous_price FROM m)
SELECT asin, snapshot_date, previous_date, previous_price, current_price,
       1 - current_price / previous_price AS drop_pct
FROM l WHERE current_price IS NOT NULL AND previous_price IS NOT NULL AND current_price <= 0.9 * previous_price"""

MARKET_FACET_VALUES_SQL = f"""WITH {_COLLAPSED_MARKET},
lt AS (SELECT * FROM m WHERE snapshot_date = (SELECT max(snapshot_date) FROM m))
SELECT DISTINCT 'category' AS facet, category AS value FROM lt WHERE category IS NOT NULL
UNION SELECT DISTINCT 'brand', brand FROM lt WHERE brand IS NOT NULL"""

ROLLING_REVIEW_VELOCITY_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
w AS (SELECT brand, product_name, CAST(date_trunc('week', review_date) AS DATE) AS week, count(*) AS reviews
      FROM d WHERE review_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
SELECT *, sum(reviews) OVER (PARTITION BY brand, product_name ORDER BY week
                             RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS trailing_4w FROM w"""


MONTHLY_THEME_TREND_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
t AS (SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, theme AS feature_tags
      FROM themes WHERE review_date IS NOT NULL),
top AS (SELECT feature_tags FROM t GROUP BY 1 ORDER BY count(*) DESC, feature_tags LIMIT 6)
SELECT review_month, feature_tags, count(*) AS mentions FROM t WHERE feature_tags IN (SELECT feature_tags FROM top)
GROUP BY ALL"""


THEME_SPIKE_WEEKS_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
w AS (SELECT theme AS feature_tags, CAST(date_trunc('week', review_date) AS DATE) AS week, count(*) AS mentions
      FROM themes WHERE review_date IS NOT NULL AND sentiment_label IN ('negative', 'mixed') GROUP BY ALL),
b AS (SELECT a.feature_tags, a.week, a.mentions,
             coalesce((SELECT sum(p.mentions) FROM w p WHERE p.feature_tags = a.feature_tags
                       AND p.week >= a.week - INTERVAL 28 DAY AND p.week < a.week), 0) / 4.0 AS baseline
      FROM w a)
SELECT feature_tags, week, mentions, CAST(baseline AS DOUBLE) AS baseline FROM b
WHERE mentions >= 20 AND mentions >= 2 * baseline"""


def _norm_question(x: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(lower({x}), '[^a-z0-9\\s/]', ' ', 'g'), '\\s+', ' ', 'g'))")


def _first_match(expr: str, rules) -> str:
    whens = " ".join(f"WHEN {_any(expr, words)} THEN {_q(value)}" for value, words in rules)
    return f"CASE {whens} END"


QUESTION_CLASSIFY_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
q AS (SELECT qid, {_norm_question('question')} AS norm_question FROM questions),
nb AS (SELECT brand, {_norm_question('brand')} AS nb FROM (SELECT DISTINCT brand FROM d)),
hit AS (SELECT qid, arg_min(brand, (-length(brand), brand)) AS brand
        FROM q JOIN nb ON length(nb) > 0 AND contains(norm_question, nb) GROUP BY qid)
SELECT q.qid, norm_question, {_first_match('norm_question', tx.QUESTION_CATEGORY_RULES)} AS category, hit.brand,
       {_any('norm_question', tx.COMPLAINT_TERMS)} AS is_complaint,
       {_any('norm_question', tx.PRODUCT_QUESTION_TERMS)} AS is_product_question
FROM q LEFT JOIN hit USING (qid)"""

REVIEW_CONTEXT_LINES_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
t AS (SELECT * FROM d ORDER BY review_id, received_at LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY review_id, received_at) AS INTEGER) AS rank, review_id,
       'Review ID: ' || review_id || ' | Brand: ' || coalesce(brand, 'nan') || ' | Product: '
       || coalesce(product_name, 'nan') || ' | Rating: ' || coalesce(CAST(rating AS VARCHAR), 'nan')
       || ' | Text: ' || coalesce(review_text, 'nan') AS line
FROM t"""


def _quality_sql() -> str:
    cols = ["review_id", "product_name", "brand", "category", "rating", "price", "review_title", "review_text",
            "review_date", "source_channel"]
    parsers = {"rating": _num, "price": _num, "review_date": _date}
    parts = []
    for c in cols:
        blank = f"({c} IS NOT NULL AND {_strip(c)} = '')"
        unparse = (f"sum(CASE WHEN {c} IS NOT NULL AND NOT {blank} AND ({parsers[c](c)}) IS NULL THEN 1 ELSE 0 END)"
                   if c in parsers else "CAST(NULL AS BIGINT)")
        parts.append(f"""SELECT '{c}' AS column_name, count(*) AS total, count(*) - count({c}) AS nulls,
       sum(CASE WHEN {blank} THEN 1 ELSE 0 END) AS blanks, {unparse} AS unparseable,
       count(DISTINCT {c}) AS distinct_values FROM review_feed""")
    return "\nUNION ALL ".join(parts)


REVIEW_DATA_QUALITY_SQL = _quality_sql()


def _category_pattern(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} = {_q(c)} THEN {_q(p)}" for c, p in tx.CATEGORY_TEXT_PATTERNS.items())
    return f"CASE {whens} END"


QUESTION_CANDIDATES_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
qn AS (SELECT qid, {_norm_question('question')} AS norm_question FROM questions),
nb AS (SELECT brand, {_norm_question('brand')} AS nb FROM (SELECT DISTINCT brand FROM d)),
hit AS (SELECT qid, arg_min(brand, (-length(brand), brand)) AS brand
        FROM qn JOIN nb ON length(nb) > 0 AND contains(norm_question, nb) GROUP BY qid),
q AS (SELECT qn.qid, {_first_match('norm_question', tx.QUESTION_CATEGORY_RULES)} AS category, hit.brand,
             {_any('norm_question', tx.COMPLAINT_TERMS)} AS is_complaint
      FROM qn LEFT JOIN hit USING (qid)),
kept AS (
  SELECT q.qid, q.is_complaint, d.review_id, d.rating, d.sentiment_label,
         (d.sentiment_label IN ('negative', 'mixed') OR d.rating <= 3)
         AND NOT {_any("lower(coalesce(d.review_title, '') || ' ' || coalesce(d.review_text, ''))",
                       tx.NO_COMPLAINT_PHRASES)} AS x
  FROM q JOIN d
    ON (q.category IS NULL OR lower(d.category) = lower(q.category)
        OR regexp_matches(lower(coalesce(d.product_name, '') || ' ' || coalesce(d.review_text, '')),
                          {_category_pattern('q.category')}))
   AND (q.brand IS NULL OR lower(d.brand) = lower(q.brand))),
use_x AS (SELECT qid, bool_or(is_complaint AND x) AS use_x FROM kept GROUP BY qid)
SELECT kept.qid, review_id, rating, sentiment_label FROM kept JOIN use_x USING (qid) WHERE NOT use_x OR x"""

FACET_FILTER_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT * FROM d"""

REVIEW_INGEST_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT * FROM clean"""


MARKET_TAKEAWAYS_SQL = f"""WITH mon AS ({MARKET_MONITOR_SQL})
SELECT * FROM (SELECT 'strongest' AS kind, asin, brand || ' ' || product_name AS label,
                      CAST(market_strength_score AS DOUBLE) AS value
               FROM mon WHERE market_strength_score IS NOT NULL ORDER BY market_strength_score DESC, asin LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'fastest_growth', asin, brand || ' ' || product_name, CAST(review_count_change_30d AS DOUBLE)
               FROM mon WHERE review_count_change_30d IS NOT NULL ORDER BY review_count_change_30d DESC, asin LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'largest_price_drop', asin, brand || ' ' || product_name, CAST(price_change_30d AS DOUBLE)
               FROM mon WHERE price_change_30d IS NOT NULL ORDER BY price_change_30d ASC, asin LIMIT 1)"""

_MONITOR_CTES = f"""{_COLLAPSED_MARKET},
c AS (SELECT *, current_price - list_price AS price_change_30d,
             review_count - first_value(review_count) OVER (PARTITION BY asin ORDER BY snapshot_date)
               AS review_count_change_30d FROM m),
mon AS (SELECT *, round(current_rating * 20 + review_count_change_30d / 100 - sales_rank / 5, 2)
                  AS market_strength_score
        FROM c WHERE snapshot_date = (SELECT max(snapshot_date) FROM m)
          AND category IS NOT NULL AND brand IS NOT NULL)"""

PRODUCT_RISK_VS_MARKET_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_RISK}, {_MONITOR_CTES}
SELECT p.brand, p.product_name, p.category, mon.asin, p.risk_score, p.priority, mon.market_strength_score,
       mon.current_rating, mon.sales_rank, mon.price_change_30d
FROM prio p JOIN mon ON lower(trim(p.brand)) = lower(trim(mon.brand))
                    AND lower(trim(p.product_name)) = lower(trim(mon.product_name))"""

_ITEM = r"""\s*(?:'[^']*'|"[^"]*")\s*"""
_LIST_LITERAL = rf"^\s*\[(?:{_ITEM}(?:,{_ITEM})*,?)?\s*\]\s*$"

TAG_STRING_REREAD_SQL = f"""SELECT review_id,
  CASE WHEN feature_tags IS NULL THEN ['general']
       WHEN regexp_matches(feature_tags, {_q(_LIST_LITERAL)})
         THEN list_transform(regexp_extract_all(regexp_extract(feature_tags, {_q(r"^\s*\[(.*)\]\s*$")}, 1),
                                                {_q("""'[^']*'|"[^"]*\"""")}), lambda x: x[2:-2])
       WHEN contains(feature_tags, '|')
         THEN list_filter(list_transform(string_split(feature_tags, '|'), lambda x: {_strip('x')}),
                          lambda x: x <> '')
       ELSE [feature_tags] END AS feature_tags,
  sentiment_label, rating
FROM tag_exports"""


def _likelihood(c: str, n: str) -> str:
    part = lambda x: f"(CASE WHEN {x} > 0 THEN {x} * ln({x} / {n}::DOUBLE) ELSE 0 END)"
    return f"({part(c)} + {part(f'({n} - {c})')})"


PRODUCT_QUALITY_BREAKS_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
r AS (SELECT brand, product_name, category, review_date,
        CASE WHEN sentiment_label IN ('negative', 'mixed') THEN 1 ELSE 0 END AS bad
      FROM d WHERE product_name IS NOT NULL AND review_date IS NOT NULL),
dates AS (SELECT DISTINCT brand, product_name, category, review_date AS break_date FROM r),
s AS (SELECT brand, product_name, category, break_date,
        count(*) FILTER (review_date < break_date) AS n1, coalesce(sum(bad) FILTER (review_date < break_date), 0) AS c1,
        count(*) FILTER (review_date >= break_date) AS n2, coalesce(sum(bad) FILTER (review_date >= break_date), 0) AS c2
      FROM dates JOIN r USING (brand, product_name, category) GROUP BY ALL),
g AS (SELECT *, {_likelihood("c1", "n1")} + {_likelihood("c2", "n2")} - {_likelihood("(c1 + c2)", "(n1 + n2)")} AS gain
      FROM s WHERE n1 >= 10 AND n2 >= 10),
m AS (SELECT *, max(gain) OVER (PARTITION BY brand, product_name, category) AS most FROM g)
SELECT brand, product_name, category, break_date, n1 AS reviews_before, n2 AS reviews_after,
  c1 / n1::DOUBLE AS share_before, c2 / n2::DOUBLE AS share_after, gain
FROM m WHERE most > 1e-6 AND gain >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY brand, product_name, category ORDER BY break_date) = 1"""


def queries() -> dict[str, str]:
    return {
        "review_kpis": REVIEW_KPIS_SQL,
        "brand_ratings": BRAND_RATINGS_SQL,
        "theme_sentiment_counts": THEME_SENTIMENT_COUNTS_SQL,
        "pain_points": PAIN_POINTS_SQL,
        "theme_totals_top6": THEME_TOTALS_TOP6_SQL,
        "monthly_volume": MONTHLY_VOLUME_SQL,
        "monthly_rating": MONTHLY_RATING_SQL,
        "product_risk_dated": PRODUCT_RISK_DATED_SQL,
        "summary_totals": SUMMARY_TOTALS_SQL,
        "brand_comparison": BRAND_COMPARISON_SQL,
        "facet_values": FACET_VALUES_SQL,
        "late_review_report": LATE_REVIEW_REPORT_SQL,
        "syndicated_review_groups": SYNDICATED_REVIEW_GROUPS_SQL,
        "market_changes": MARKET_CHANGES_SQL,
        "market_monitor": MARKET_MONITOR_SQL,
        "market_kpis": MARKET_KPIS_SQL,
        "market_redeliveries": MARKET_REDELIVERIES_SQL,
        "price_rank_sensitivity": PRICE_RANK_SENSITIVITY_SQL,
        "product_risk_priority": PRODUCT_RISK_PRIORITY_SQL,
        "top_risk_product": TOP_RISK_PRODUCT_SQL,
        "monthly_product_risk": MONTHLY_PRODUCT_RISK_SQL,
        "theme_cooccurrence": THEME_COOCCURRENCE_SQL,
        "brand_theme_share": BRAND_THEME_SHARE_SQL,
        "action_cards": ACTION_CARDS_SQL,
        "summary_risks": SUMMARY_RISKS_SQL,
        "summary_actions": SUMMARY_ACTIONS_SQL,
        "market_asof_30d_changes": MARKET_ASOF_30D_CHANGES_SQL,
        "market_rank_movers": MARKET_RANK_MOVERS_SQL,
        "market_price_alerts": MARKET_PRICE_ALERTS_SQL,
        "market_facet_values": MARKET_FACET_VALUES_SQL,
        "rolling_review_velocity": ROLLING_REVIEW_VELOCITY_SQL,
        "monthly_theme_trend": MONTHLY_THEME_TREND_SQL,
        "theme_spike_weeks": THEME_SPIKE_WEEKS_SQL,
        "question_classify": QUESTION_CLASSIFY_SQL,
        "review_context_lines": REVIEW_CONTEXT_LINES_SQL,
        "review_data_quality": REVIEW_DATA_QUALITY_SQL,
        "question_candidates": QUESTION_CANDIDATES_SQL,
        "facet_filter": FACET_FILTER_SQL,
        "review_ingest": REVIEW_INGEST_SQL,
        "market_takeaways": MARKET_TAKEAWAYS_SQL,
        "product_risk_vs_market": PRODUCT_RISK_VS_MARKET_SQL,
        "product_quality_breaks": PRODUCT_QUALITY_BREAKS_SQL,
        "tag_string_reread": TAG_STRING_REREAD_SQL,
    }
