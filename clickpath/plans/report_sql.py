"""DuckDB SQL for the reports, in plainer forms than the Spark jobs; the tests compare both."""

from clickpath.plans.sql_equivalents import (CREDITS, DAILY, IDENTITIES, PURCHASES_RESOLVED, RETENTION, RULE_ITEMS_SQL,
                                             SESSION_BASE, STAGED, TOUCHPOINTS, _bands, _with)

MODELS = """(VALUES ('First Touch', 1), ('Last Touch', 2), ('Linear', 3), ('U-Shaped', 4), ('Time Decay', 5)) m(model, i)"""
BY_MODEL = f"""SELECT channel, model, sum([first_touch_revenue, last_touch_revenue, linear_revenue, ushaped_revenue,
                                          time_decay_revenue][i]) AS revenue FROM credits, {MODELS} GROUP BY 1, 2"""
LIMITED_PAIRS = TOUCHPOINTS.replace(
    "s.session_start_time <= c.conversion_time",
    "s.session_start_time <= c.conversion_time AND s.session_start_time >= c.conversion_time - INTERVAL 720 HOUR")

ATTRIBUTION_LOOKBACK_WINDOW_SQL = f"""
SELECT a.channel, a.model, l.revenue, a.revenue AS unlimited_revenue
FROM ({_with(*SESSION_BASE, TOUCHPOINTS, CREDITS)} {BY_MODEL}) a
LEFT JOIN ({_with(*SESSION_BASE, LIMITED_PAIRS, CREDITS)} {BY_MODEL}) l USING (channel, model)"""

REPEAT_PURCHASE_RATE_SQL = _with(*SESSION_BASE, IDENTITIES, PURCHASES_RESOLVED) + """,
firsts AS (SELECT global_user_id AS u, date_trunc('month', min(event_time))::DATE AS cohort_month FROM resolved
           WHERE event_name = 'purchase' AND global_user_id IS NOT NULL GROUP BY 1),
buys AS (SELECT coalesce(i.stitched_user_id, s.anonymous_id) AS u, epoch_us(s.session_start_time) AS t
         FROM sessions s LEFT JOIN identities i ON s.anonymous_id = i.anonymous_id
         WHERE total_purchases > 0 AND s.anonymous_id IS NOT NULL),
gaps AS (SELECT u, list_sort(list(t))[2] - list_sort(list(t))[1] AS gap FROM buys GROUP BY u)
SELECT cohort_month, d AS within_days, count(*) AS purchasers,
       count(*) FILTER (WHERE gap <= d * 86400000000) AS repeat_purchasers,
       count(*) FILTER (WHERE gap <= d * 86400000000) / count(*) AS repeat_rate
FROM firsts LEFT JOIN gaps USING (u), (VALUES (30), (60), (90)) v(d) GROUP BY 1, 2"""

COHORT_RETENTION_BY_CHANNEL_SQL = _with(*SESSION_BASE, IDENTITIES, RETENTION) + """,
channels AS (SELECT i.stitched_user_id AS user_id, coalesce(s.start_source, 'direct') AS channel
             FROM sessions s JOIN identities i ON s.anonymous_id = i.anonymous_id
             QUALIFY row_number() OVER (PARTITION BY i.stitched_user_id
                                        ORDER BY s.session_start_time, s.custom_session_id) = 1),
sizes AS (SELECT channel, cohort_month, count(*) AS cohort_size FROM user_cohorts JOIN channels USING (user_id) GROUP BY 1, 2)
SELECT channel, cohort_month, cohort_size, datediff('month', cohort_month, month) AS month_number,
       count(*) AS active_users, count(*) / cohort_size AS retention_rate
FROM user_months JOIN user_cohorts USING (user_id) JOIN channels USING (user_id) JOIN sizes USING (channel, cohort_month)
GROUP BY 1, 2, 3, 4"""

SESSION_DURATION_DISTRIBUTION_SQL = _with(*SESSION_BASE) + """,
ranked AS (SELECT primary_device, epoch_us(session_end_time) - epoch_us(session_start_time) AS d, events_in_session AS e,
                  row_number() OVER (PARTITION BY primary_device ORDER BY session_end_time - session_start_time) AS rd,
                  row_number() OVER (PARTITION BY primary_device ORDER BY events_in_session) AS re,
                  count(*) OVER (PARTITION BY primary_device) AS n
           FROM sessions WHERE custom_session_id IS NOT NULL)
SELECT primary_device, p AS percentile, max(n) AS sessions, min(d) FILTER (WHERE rd * 100 >= p * n) / 1e6 AS duration_seconds,
       min(e) FILTER (WHERE re * 100 >= p * n) AS events
FROM ranked, (VALUES (10), (25), (50), (75), (90), (95), (99)) v(p) GROUP BY 1, 2"""

CATEGORY_RULES = """lines AS (
  SELECT DISTINCT ecommerce.transaction_id AS t, it.item_category AS c
  FROM (SELECT ecommerce, unnest(items) AS it FROM web_events
        WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL)),
total AS (SELECT count(DISTINCT t)::DOUBLE AS n FROM lines),
freq AS (SELECT c, count(*) AS k FROM lines WHERE c IS NOT NULL GROUP BY c)"""
PRODUCT_AFFINITY_BY_CATEGORY_SQL = _with(CATEGORY_RULES) + """
SELECT a.c AS category_a, b.c AS category_b, count(*) AS pair_txn_count, fa.k AS category_a_txn_count,
       fb.k AS category_b_txn_count, count(*) / n AS support, count(*) / fa.k AS confidence_a_to_b,
       count(*) / fb.k AS confidence_b_to_a, (count(*) / n) / ((fa.k / n) * (fb.k / n)) AS lift
FROM lines a JOIN lines b ON a.t = b.t AND a.c < b.c JOIN freq fa ON fa.c = a.c JOIN freq fb ON fb.c = b.c, total
GROUP BY a.c, b.c, fa.k, fb.k, n HAVING count(*) >= 5 AND lift > 1.0"""

PRODUCT_PERFORMANCE_SQL = """
WITH hits AS (SELECT * FROM web_events WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
              QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
lines AS (SELECT event_id, event_name AS e, ecommerce.transaction_id AS t, unnest(items) AS it FROM hits),
counted AS (
  SELECT it.item_id AS item_id, max(it.item_name) AS item_name, max(it.item_category) AS item_category,
         count(DISTINCT event_id) FILTER (WHERE e = 'view_item') AS views,
         count(DISTINCT event_id) FILTER (WHERE e = 'add_to_cart') AS cart_adds,
         count(DISTINCT t) FILTER (WHERE e = 'purchase') AS orders,
         coalesce(sum(it.quantity) FILTER (WHERE e = 'purchase'), 0)::BIGINT AS units,
         coalesce(sum(it.price * it.quantity) FILTER (WHERE e = 'purchase'), 0)::DOUBLE AS item_revenue
  FROM lines GROUP BY 1)
SELECT *, cart_adds / nullif(views, 0) AS cart_rate, orders / nullif(views, 0) AS purchase_rate FROM counted"""

PROFIT_LIFETIME_VALUE_SQL = _with(STAGED, IDENTITIES) + """,
buys AS (SELECT coalesce(i.stitched_user_id, e.user_pseudo_id) AS u, make_timestamp(e.event_timestamp)::DATE AS day,
                e.ecommerce.purchase_revenue_in_usd AS r, e.items
         FROM web_events e LEFT JOIN identities i ON i.anonymous_id = e.user_pseudo_id
         WHERE e.event_name = 'purchase' AND e.user_pseudo_id IS NOT NULL),
elements AS (SELECT u, day, unnest(items) AS it FROM buys),
costed AS (SELECT u, it.quantity * (SELECT unit_cost_usd FROM item_costs c WHERE c.item_id = it.item_id AND valid_from <= day
                                    ORDER BY valid_from DESC, cost_id DESC LIMIT 1) AS cost FROM elements),
costs AS (SELECT u, sum(cost) AS c, count(*) - count(cost) AS missing FROM costed GROUP BY u),
revenue AS (SELECT u, sum(r) AS r FROM buys GROUP BY u)
SELECT u AS global_user_id, r AS revenue, coalesce(c, 0) AS item_cost, coalesce(missing, 0) AS uncosted_items,
       r - coalesce(c, 0) AS profit FROM revenue LEFT JOIN costs USING (u)"""

CHANNEL_RETURN_ON_SPEND_SQL = _with(*SESSION_BASE, IDENTITIES, PURCHASES_RESOLVED, TOUCHPOINTS) + """,
sold AS (SELECT a.event_time, coalesce(s.start_source, 'direct') AS channel
         FROM (SELECT r.*, a.session_index FROM resolved r JOIN assigned a ON r.event_id = a.event_id
               WHERE r.event_name = 'purchase' AND r.global_user_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY r.global_user_id ORDER BY r.event_time, r.event_id) = 1) a
         JOIN sessions s ON s.anonymous_id = a.anonymous_id AND s.session_index = a.session_index),
rows AS (
  SELECT spend_date::TIMESTAMP AS t, source AS c, cost_usd AS s, NULL::DOUBLE AS r, 0 AS n FROM ad_spend
  UNION ALL SELECT conversion_time, channel, NULL, purchase_revenue / total_touchpoints, 0 FROM touchpoints
  UNION ALL SELECT event_time, channel, NULL, NULL, 1 FROM sold),
sums AS (SELECT date_trunc('month', t)::DATE AS month, lower(trim(c)) AS channel, coalesce(sum(s), 0) AS spend,
                coalesce(sum(r), 0) AS attributed_revenue, sum(n)::BIGINT AS new_customers FROM rows GROUP BY 1, 2)
SELECT *, attributed_revenue / nullif(spend, 0) AS return_on_spend, spend / nullif(new_customers, 0) AS acquisition_cost
FROM sums"""

STEP_NAMES = {"page_view": "Page View", "view_item": "View Item", "add_to_cart": "Add to Cart",
              "begin_checkout": "Begin Checkout", "purchase": "Purchase"}
# From every page view, the nearest event of each next step is the quickest way on.
QUICKEST = [f"""way{n} AS (SELECT w.d, e.k, w.start FROM way{n - 1} w ASOF JOIN (FROM ordered WHERE event_name = '{name}') e
                            ON w.d = e.d AND w.k < e.k WHERE e.event_time <= w.start + INTERVAL 168 HOUR)"""
            for n, name in enumerate(STEP_NAMES, 1) if n > 1]
ORDERED_FUNNEL_SQL = _with(STAGED, """ordered AS (
  SELECT anonymous_id AS d, event_time, event_name, row_number() OVER (PARTITION BY anonymous_id ORDER BY event_time, event_id) AS k
  FROM staged WHERE anonymous_id IS NOT NULL)""", "way1 AS (SELECT d, k, event_time AS start FROM ordered WHERE event_name = 'page_view')",
                           *QUICKEST) + ", counts AS (" + " UNION ALL ".join(
    f"SELECT {n} AS step_number, '{label}' AS step, count(DISTINCT d) AS devices FROM way{n}"
    for n, label in enumerate(STEP_NAMES.values(), 1)) + """)
SELECT *, devices / nullif(first_value(devices) OVER steps, 0) AS share_of_first,
       1 - lead(devices) OVER steps / nullif(devices, 0) AS drop_to_next
FROM counts WINDOW steps AS (ORDER BY step_number)"""

SEASONAL_REVENUE_ANOMALIES_SQL = _with(STAGED, DAILY) + """,
days AS (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS revenue_date FROM daily),
series AS (SELECT revenue_date, coalesce(daily_revenue, 0) AS revenue FROM days LEFT JOIN daily ON purchase_date = revenue_date),
past AS (SELECT *, list(revenue) OVER (PARTITION BY dayofweek(revenue_date) ORDER BY revenue_date
                                       ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS p FROM series),
middle AS (SELECT *, list_aggregate(p, 'median') AS m FROM past),
spread AS (SELECT *, 1.4826::DOUBLE * list_aggregate(list_transform(p, lambda x: abs(x - m)), 'median') AS s FROM middle)
SELECT revenue_date, revenue, m AS expected_revenue, s AS deviation, m + 2 * s AS upper_band,
       CASE WHEN m IS NOT NULL THEN greatest(m - 2 * s, 0) END AS lower_band,
       CASE WHEN s > 0 AND revenue > m + 2 * s THEN 'Spike' WHEN s > 0 AND revenue < greatest(m - 2 * s, 0) THEN 'Drop'
            ELSE 'Normal' END AS anomaly_flag
FROM spread"""

ANOMALY_DRIVERS_SQL = _with(*SESSION_BASE, DAILY, _bands(15)) + """,
bought AS (SELECT a.event_time::DATE AS day, coalesce(s.start_source, 'direct') AS channel, a.purchase_revenue AS r,
                  coalesce(a.device_category, '(not set)') AS device_category, coalesce(a.country, '(not set)') AS country
           FROM assigned a LEFT JOIN sessions s ON a.anonymous_id IS NOT DISTINCT FROM s.anonymous_id
                                               AND a.session_index IS NOT DISTINCT FROM s.session_index
           WHERE a.event_name = 'purchase'),
placed AS (SELECT *, row_number() OVER (ORDER BY purchase_date) AS i FROM bands),
near AS (SELECT f.purchase_date, f.daily_revenue - f.rolling_14d_avg_revenue AS excess, d.purchase_date AS day,
                count(*) OVER (PARTITION BY f.purchase_date) AS n
         FROM placed f JOIN placed d ON d.i BETWEEN f.i - 14 AND f.i
         WHERE f.anomaly_flag <> 'Normal' AND d.daily_revenue IS NOT NULL),
groups AS (SELECT purchase_date, channel, device_category, country,
                  coalesce(sum(r) FILTER (WHERE day = purchase_date), 0) AS revenue, coalesce(sum(r), 0) / any_value(n) AS expected_revenue,
                  any_value(excess) AS excess, grouping(channel, device_category, country) AS free
           FROM near JOIN bought USING (day) GROUP BY purchase_date, CUBE (channel, device_category, country))
SELECT purchase_date, channel, device_category, country, revenue, expected_revenue,
       (revenue - expected_revenue) / excess AS explained_share
FROM groups WHERE free < 7 AND (revenue - expected_revenue) / excess >= 0.2"""

PURCHASE_SURVIVAL_SQL = _with(*SESSION_BASE, IDENTITIES) + """,
buys AS (SELECT coalesce(i.stitched_user_id, s.anonymous_id) AS u, epoch_us(s.session_start_time) AS t
         FROM sessions s LEFT JOIN identities i ON s.anonymous_id = i.anonymous_id
         WHERE total_purchases > 0 AND s.anonymous_id IS NOT NULL),
users AS (SELECT list_sort(list(t)) AS ts FROM buys GROUP BY u),
spans AS (SELECT (coalesce(ts[2], (SELECT max(event_timestamp) FROM web_events)) - ts[1]) // 86400000000 AS d,
                 len(ts) > 1 AS again FROM users),
days AS (SELECT unnest(range(0, max(d) + 1)) AS day FROM spans),
counts AS (SELECT day AS days_since_first, (SELECT count(*) FROM spans WHERE d >= day) AS at_risk,
                  (SELECT count(*) FROM spans WHERE d = day AND again) AS repurchased FROM days)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY days_since_first) AS remaining_share FROM counts"""

AUTOMATED_TRAFFIC_SQL = """
WITH hits AS (SELECT DISTINCT event_id, user_pseudo_id AS d, event_timestamp AS t FROM web_events WHERE user_pseudo_id IS NOT NULL),
paced AS (SELECT d, t - lag(t) OVER (PARTITION BY d ORDER BY t, event_id) AS p FROM hits),
pauses AS (SELECT d, CASE WHEN p < 1860000000 THEN p // 1000000 END AS s FROM paced),
same AS (SELECT d, max(n) AS most FROM (SELECT d, s, count(s) AS n FROM pauses GROUP BY d, s) GROUP BY d),
devices AS (SELECT d, count(*) AS events, count(s) AS gaps, median(s) AS m FROM pauses GROUP BY d)
SELECT d AS anonymous_id, events, gaps, m AS median_gap_seconds, most / gaps AS top_gap_share,
       m < 10 OR most / gaps >= 0.5 AS is_automated
FROM devices JOIN same USING (d) WHERE gaps >= 30"""

ORDER_RECONCILIATION_SQL = _with(STAGED) + """,
hits AS (SELECT *, event_timestamp - lag(event_timestamp) OVER o AS pause FROM staged WHERE event_name = 'purchase'
         WINDOW o AS (PARTITION BY anonymous_id, transaction_id ORDER BY event_timestamp, event_id)),
placed AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 60000000) OVER (
             PARTITION BY anonymous_id, transaction_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS i FROM hits)
SELECT arg_min(event_id, (event_timestamp, event_id)) AS event_id, min(event_time) AS order_time, anonymous_id, transaction_id,
       (list(purchase_revenue ORDER BY event_timestamp, event_id))[1] AS order_revenue, sum(purchase_revenue) AS reported_revenue,
       count(*) AS hits
FROM placed GROUP BY anonymous_id, transaction_id, i"""

SPEND_BUDGET_SHIFT_SQL = f"""
WITH returns AS MATERIALIZED (SELECT * FROM ({CHANNEL_RETURN_ON_SPEND_SQL}) WHERE spend > 0 AND channel IS NOT NULL)
SELECT a.month, a.channel AS from_channel, b.channel AS to_channel, a.spend / 10 AS shifted_spend,
       a.attributed_revenue / 10 AS revenue_lost, a.spend / 10 * b.attributed_revenue / b.spend AS revenue_gained,
       a.spend / 10 * b.attributed_revenue / b.spend - a.attributed_revenue / 10 AS revenue_change
FROM returns a JOIN returns b ON a.month = b.month AND a.channel <> b.channel"""

BASKET_VALUE_UPLIFT_SQL = f"""
WITH top AS MATERIALIZED (SELECT item_name FROM ({RULE_ITEMS_SQL})),
hits AS (SELECT user_pseudo_id AS d, ecommerce.transaction_id AS t, ecommerce.purchase_revenue_in_usd AS r,
                list_transform(items, lambda i: i.item_name) AS names
         FROM web_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL),
orders AS (SELECT max(r) AS v, flatten(list(names)) AS names FROM hits GROUP BY d, t
           HAVING max(r) IS NOT NULL AND max(len(names)) > 0),
both_kinds AS (SELECT item_name, v, coalesce(list_contains(names, item_name), false) AS has FROM top, orders)
SELECT item_name, count(*) FILTER (WHERE has) AS baskets_with, count(*) FILTER (WHERE NOT has) AS baskets_without,
       avg(v) FILTER (WHERE has) AS mean_value_with, avg(v) FILTER (WHERE NOT has) AS mean_value_without,
       avg(v) FILTER (WHERE has) - avg(v) FILTER (WHERE NOT has) AS value_uplift
FROM both_kinds GROUP BY item_name"""

REPORT_SQL = {
    "spend_budget_shift": SPEND_BUDGET_SHIFT_SQL,
    "basket_value_uplift": BASKET_VALUE_UPLIFT_SQL,
    "order_reconciliation": ORDER_RECONCILIATION_SQL,
    "automated_traffic": AUTOMATED_TRAFFIC_SQL,
    "ordered_funnel": ORDERED_FUNNEL_SQL,
    "seasonal_revenue_anomalies": SEASONAL_REVENUE_ANOMALIES_SQL,
    "anomaly_drivers": ANOMALY_DRIVERS_SQL,
    "purchase_survival": PURCHASE_SURVIVAL_SQL,
    "attribution_lookback_window": ATTRIBUTION_LOOKBACK_WINDOW_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "cohort_retention_by_channel": COHORT_RETENTION_BY_CHANNEL_SQL,
    "session_duration_distribution": SESSION_DURATION_DISTRIBUTION_SQL,
    "product_affinity_by_category": PRODUCT_AFFINITY_BY_CATEGORY_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "profit_lifetime_value": PROFIT_LIFETIME_VALUE_SQL,
    "channel_return_on_spend": CHANNEL_RETURN_ON_SPEND_SQL,
}
