"""Independent DuckDB SQL for the jobs whose result SQL can state.

Each statement runs over the raw tables registered as views under their own
names (`web_events`, `what_if_scenarios`, `mart_checks`) and is written in a
plainer form than the Spark jobs (single windows per key, plain `ntile`, a real
range join, distinct counts), so the two cannot share a mistake. The tests
compare every job with its statement. Money is summed as an exact decimal and
returned as a double, as the jobs do.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

STAGED = """staged AS (
  SELECT event_id, event_date, event_timestamp, make_timestamp(event_timestamp) AS event_time, event_name,
         user_pseudo_id AS anonymous_id, user_id,
         device.category AS device_category, device.operating_system AS operating_system,
         device.web_info.browser AS browser,
         geo.continent AS continent, geo.country AS country, geo.city AS city,
         traffic_source.source AS start_source, traffic_source.medium AS start_medium,
         traffic_source.name AS start_campaign,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS session_number,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS param_source,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS param_medium,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS param_campaign,
         ecommerce.purchase_revenue_in_usd AS purchase_revenue, ecommerce.transaction_id AS transaction_id,
         ecommerce.total_item_quantity AS total_item_quantity
  FROM web_events)"""

IDENTITIES = """identities AS (
  SELECT anonymous_id, user_id AS stitched_user_id FROM (
    SELECT anonymous_id, user_id,
           row_number() OVER (PARTITION BY anonymous_id ORDER BY first_time, user_id) AS rn
    FROM (SELECT anonymous_id, user_id, min(event_time) AS first_time FROM staged
          WHERE anonymous_id IS NOT NULL AND user_id IS NOT NULL GROUP BY anonymous_id, user_id))
  WHERE rn = 1)"""

ASSIGNED = """flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR (event_timestamp - prev_ts) // 60000000 > 30 THEN 1 ELSE 0 END AS is_start
  FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY anonymous_id ORDER BY event_timestamp, event_id) AS prev_ts
        FROM staged)),
assigned AS (
  SELECT *, CASE WHEN anonymous_id IS NULL THEN NULL ELSE
           sum(is_start) OVER (PARTITION BY anonymous_id ORDER BY event_timestamp, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS session_index
  FROM flagged)"""

SESSIONS = """sessions AS (
  SELECT anonymous_id, anonymous_id || '-' || CAST(session_index AS VARCHAR) AS custom_session_id, session_index,
         min(event_time) AS session_start_time, max(event_time) AS session_end_time,
         count(event_name) AS events_in_session,
         count(*) FILTER (WHERE event_name = 'purchase') AS total_purchases,
         CAST(sum(CAST(purchase_revenue AS DECIMAL(38,18))) AS DOUBLE) AS session_revenue,
         max(device_category) AS primary_device, max(country) AS geo_country,
         first(param_source ORDER BY event_timestamp, event_id) AS start_source,
         first(param_medium ORDER BY event_timestamp, event_id) AS start_medium
  FROM assigned GROUP BY anonymous_id, session_index)"""

SESSION_COLS = ("anonymous_id, custom_session_id, session_start_time, session_end_time, events_in_session, "
                "total_purchases, session_revenue, primary_device, geo_country, start_source, start_medium")

TOUCHPOINTS = """conversions AS (
  SELECT anonymous_id, transaction_id, event_time AS conversion_time, purchase_revenue FROM staged
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND anonymous_id IS NOT NULL),
pairs AS (
  SELECT c.transaction_id, c.conversion_time, c.purchase_revenue, s.custom_session_id, s.session_start_time,
         coalesce(s.start_source, 'direct') AS channel, s.primary_device
  FROM conversions c JOIN sessions s
    ON c.anonymous_id = s.anonymous_id AND s.session_start_time <= c.conversion_time),
touchpoints AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY session_start_time, custom_session_id,
                                   conversion_time, purchase_revenue NULLS FIRST) AS touchpoint_rank,
         count(*) OVER (PARTITION BY transaction_id) AS total_touchpoints
  FROM pairs)"""

CREDITS = """weights AS (
  SELECT *, power(2.0::DOUBLE, touchpoint_rank - total_touchpoints) AS decay_raw FROM touchpoints),
credits AS (
  SELECT transaction_id, custom_session_id, channel, touchpoint_rank, total_touchpoints, purchase_revenue,
         purchase_revenue * CASE WHEN touchpoint_rank = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS first_touch_revenue,
         purchase_revenue * CASE WHEN touchpoint_rank = total_touchpoints THEN 1.0 ELSE 0.0 END::DOUBLE
             AS last_touch_revenue,
         purchase_revenue * (1.0::DOUBLE / total_touchpoints) AS linear_revenue,
         purchase_revenue * CASE WHEN total_touchpoints = 1 THEN 1.0::DOUBLE
                                 WHEN total_touchpoints = 2 THEN 0.5::DOUBLE
                                 WHEN touchpoint_rank = 1 OR touchpoint_rank = total_touchpoints THEN 0.4::DOUBLE
                                 ELSE 0.2::DOUBLE / (total_touchpoints - 2) END AS ushaped_revenue,
         purchase_revenue * (decay_raw / sum(decay_raw) OVER (PARTITION BY transaction_id)) AS time_decay_revenue,
         primary_device
  FROM weights)"""

MODEL_SUMS = ", ".join(
    f"sum({c}) AS {c}"
    for c in ["first_touch_revenue", "last_touch_revenue", "linear_revenue", "ushaped_revenue",
              "time_decay_revenue"])

DEPTH = """depth AS (
  SELECT anonymous_id, session_id,
         max(step) AS max_funnel_step,
         min(CASE WHEN step = 1 THEN event_time END) AS first_page_view_time,
         min(CASE WHEN step = 5 THEN event_time END) AS purchase_time
  FROM (SELECT *, CASE event_name WHEN 'page_view' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3
                  WHEN 'begin_checkout' THEN 4 WHEN 'purchase' THEN 5 END AS step
        FROM staged WHERE session_id IS NOT NULL
          AND event_name IN ('page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'))
  GROUP BY anonymous_id, session_id)"""

SUMMARY = """summary AS (
  SELECT count(*) AS total_sessions,
         count(*) FILTER (WHERE max_funnel_step >= 1) AS step_1_page_view,
         count(*) FILTER (WHERE max_funnel_step >= 2) AS step_2_view_item,
         count(*) FILTER (WHERE max_funnel_step >= 3) AS step_3_add_to_cart,
         count(*) FILTER (WHERE max_funnel_step >= 4) AS step_4_checkout,
         count(*) FILTER (WHERE max_funnel_step = 5) AS step_5_purchase,
         avg((epoch_us(purchase_time) - epoch_us(first_page_view_time)) // 60000000) AS avg_time_to_convert_minutes
  FROM depth)"""

STEPS = """steps AS (
  SELECT step_number, step, sessions,
         CASE WHEN first_v = 0 THEN NULL ELSE sessions::DOUBLE / first_v END AS share_of_first,
         CASE WHEN step_number = 5 OR sessions = 0 THEN NULL
              ELSE (sessions - next_v)::DOUBLE / sessions END AS drop_to_next
  FROM (SELECT *, lead(sessions) OVER (ORDER BY step_number) AS next_v,
               first_value(sessions) OVER (ORDER BY step_number) AS first_v
        FROM (SELECT 1 AS step_number, 'Page View' AS step, step_1_page_view AS sessions FROM summary
              UNION ALL SELECT 2, 'View Item', step_2_view_item FROM summary
              UNION ALL SELECT 3, 'Add to Cart', step_3_add_to_cart FROM summary
              UNION ALL SELECT 4, 'Begin Checkout', step_4_checkout FROM summary
              UNION ALL SELECT 5, 'Purchase', step_5_purchase FROM summary)))"""

PURCHASES_RESOLVED = """resolved AS (
  SELECT s.*, coalesce(i.stitched_user_id, s.anonymous_id) AS global_user_id
  FROM staged s LEFT JOIN identities i ON s.anonymous_id = i.anonymous_id)"""

RETENTION = """user_months AS (
  SELECT DISTINCT i.stitched_user_id AS user_id, date_trunc('month', s.session_start_time)::DATE AS month
  FROM sessions s JOIN identities i ON s.anonymous_id = i.anonymous_id),
user_cohorts AS (SELECT user_id, min(month) AS cohort_month FROM user_months GROUP BY user_id),
retention AS (
  SELECT c.cohort_month, sz.cohort_size,
         (date_part('year', m.month) - date_part('year', c.cohort_month)) * 12
           + date_part('month', m.month) - date_part('month', c.cohort_month) AS month_number,
         count(DISTINCT m.user_id) AS active_users
  FROM user_months m JOIN user_cohorts c ON m.user_id = c.user_id
  JOIN (SELECT cohort_month, count(*) AS cohort_size FROM user_cohorts GROUP BY cohort_month) sz
    ON sz.cohort_month = c.cohort_month
  GROUP BY 1, 2, 3)"""

CLV = """buyers AS (
  SELECT global_user_id, event_time, purchase_revenue FROM resolved
  WHERE event_name = 'purchase' AND global_user_id IS NOT NULL),
first_buy AS (
  SELECT global_user_id, date_trunc('month', min(event_time))::DATE AS cohort_month FROM buyers GROUP BY 1),
cells AS (
  SELECT f.cohort_month,
         (date_part('year', b.event_time) - date_part('year', f.cohort_month)) * 12
           + date_part('month', b.event_time) - date_part('month', f.cohort_month) AS month_index,
         count(DISTINCT b.global_user_id) AS active_purchasers,
         sum(CAST(b.purchase_revenue AS DECIMAL(38,18))) AS month_revenue
  FROM buyers b JOIN first_buy f ON b.global_user_id = f.global_user_id GROUP BY 1, 2),
clv AS (
  SELECT c.cohort_month, z.cohort_size, c.month_index::BIGINT AS month_index, c.active_purchasers,
         CAST(c.month_revenue AS DOUBLE) AS month_revenue,
         CAST(sum(c.month_revenue) OVER (PARTITION BY c.cohort_month ORDER BY c.month_index
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue,
         CAST(sum(c.month_revenue) OVER (PARTITION BY c.cohort_month ORDER BY c.month_index
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / z.cohort_size AS cumulative_clv
  FROM cells c JOIN (SELECT cohort_month, count(*) AS cohort_size FROM first_buy GROUP BY 1) z
    ON c.cohort_month = z.cohort_month)"""

INTERVALS = """intervals AS (
  SELECT anonymous_id, custom_session_id, session_start_time, session_revenue,
         (epoch_us(session_start_time) - epoch_us(lag(session_start_time) OVER (
            PARTITION BY anonymous_id ORDER BY session_start_time, custom_session_id))) // 86400000000
           AS days_since_last_purchase
  FROM sessions WHERE total_purchases > 0 AND anonymous_id IS NOT NULL)"""


def _metrics(compat: bool) -> str:
    gaps = """gaps AS (
  SELECT anonymous_id, avg(days_since_last_purchase) AS avg_gap, stddev_samp(days_since_last_purchase) AS sd_gap,
         var_pop(days_since_last_purchase) AS vp, count(days_since_last_purchase) AS n, count(*) AS p
  FROM intervals GROUP BY anonymous_id)"""
    if compat:
        mult = "greatest(coalesce(g.p, 0), 1)"
        sd = "CASE WHEN b.session_rows * g.n >= 2 THEN sqrt(b.session_rows * g.vp * g.n / (b.session_rows * g.n - 1)) END"
    else:
        mult = "1"
        sd = "g.sd_gap"
    return gaps + f""",
base AS (
  SELECT anonymous_id, max(session_start_time) AS last_seen, count(custom_session_id) AS total_sessions,
         sum(total_purchases) AS purchases, sum(CAST(session_revenue AS DECIMAL(38,18))) AS revenue,
         count(*) AS session_rows
  FROM sessions GROUP BY anonymous_id),
metrics AS (
  SELECT b.anonymous_id, b.last_seen, b.total_sessions,
         (b.purchases * {mult})::BIGINT AS lifetime_purchases,
         CAST(b.revenue * {mult} AS DOUBLE) AS lifetime_revenue,
         ((epoch_us({AS_OF}) - epoch_us(b.last_seen)) // 86400000000)::BIGINT AS recency_days,
         g.avg_gap AS avg_days_between_purchases, {sd} AS stddev_days_between_purchases
  FROM base b LEFT JOIN gaps g ON b.anonymous_id = g.anonymous_id)"""


SCORES = """scores AS (
  SELECT *,
         ntile(5) OVER (ORDER BY recency_days DESC, anonymous_id ASC NULLS FIRST) AS r_score,
         ntile(5) OVER (ORDER BY lifetime_purchases ASC, anonymous_id ASC NULLS FIRST) AS f_score,
         ntile(5) OVER (ORDER BY lifetime_revenue ASC NULLS FIRST, anonymous_id ASC NULLS FIRST) AS m_score
  FROM metrics WHERE lifetime_purchases > 0),
health AS (
  SELECT anonymous_id, last_seen, total_sessions, lifetime_purchases, lifetime_revenue, recency_days,
         avg_days_between_purchases, stddev_days_between_purchases,
         r_score::BIGINT AS r_score, f_score::BIGINT AS f_score, m_score::BIGINT AS m_score,
         r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_concat_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
              WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk'
              WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Users'
              WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers'
              ELSE 'Standard' END AS rfm_segment,
         coalesce(avg_days_between_purchases IS NOT NULL AND stddev_days_between_purchases IS NOT NULL
                  AND stddev_days_between_purchases > 0
                  AND recency_days > avg_days_between_purchases + 2 * stddev_days_between_purchases, false)
           AS is_high_churn_risk
  FROM scores)"""

HEALTH_COLS = ("anonymous_id, last_seen, total_sessions, lifetime_purchases, lifetime_revenue, recency_days, "
               "avg_days_between_purchases, stddev_days_between_purchases, r_score, f_score, m_score, "
               "rfm_concat_score, rfm_segment, is_high_churn_risk")

ITEMS = """items AS (
  SELECT ecommerce.transaction_id AS transaction_id, it.item_id, it.item_name, it.price
  FROM (SELECT ecommerce, unnest(items) AS it FROM web_events
        WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL))"""

RULES = """lines AS (SELECT DISTINCT transaction_id, item_name FROM items WHERE item_name IS NOT NULL),
freq AS (SELECT item_name, count(DISTINCT transaction_id) AS c FROM items GROUP BY item_name),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM items),
pair_counts AS (
  SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS ab
  FROM lines a JOIN lines b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
  GROUP BY 1, 2),
rules AS (
  SELECT p.item_a, p.item_b, p.ab AS pair_txn_count, fa.c AS item_a_txn_count, fb.c AS item_b_txn_count,
         p.ab::DOUBLE / t.n AS support, p.ab::DOUBLE / fa.c AS confidence_a_to_b,
         p.ab::DOUBLE / fb.c AS confidence_b_to_a,
         (p.ab::DOUBLE / t.n) / ((fa.c::DOUBLE / t.n) * (fb.c::DOUBLE / t.n)) AS lift
  FROM pair_counts p JOIN freq fa ON fa.item_name = p.item_a JOIN freq fb ON fb.item_name = p.item_b, total t
  WHERE p.ab >= 5),
kept_rules AS (SELECT * FROM rules WHERE lift > 1.0),
top AS (
  SELECT item_a, item_b, pair_txn_count, support, confidence_a_to_b, confidence_b_to_a, lift FROM kept_rules
  WHERE lift > 1.5 ORDER BY lift DESC, item_a, item_b LIMIT 20)"""

DAILY = """daily AS (
  SELECT CAST(event_time AS DATE) AS purchase_date,
         CAST(sum(CAST(purchase_revenue AS DECIMAL(38,18))) AS DOUBLE) AS daily_revenue,
         count(DISTINCT transaction_id) AS daily_orders
  FROM staged WHERE event_name = 'purchase' GROUP BY 1)"""


def _bands(rows: int) -> str:
    return f"""rolled AS (
  SELECT *, avg(daily_revenue) OVER w AS rolling_14d_avg_revenue,
         stddev_samp(daily_revenue) OVER w AS rolling_14d_stddev_revenue
  FROM daily WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)),
banded AS (
  SELECT *, CASE WHEN rolling_14d_avg_revenue IS NOT NULL
                 THEN rolling_14d_avg_revenue + 2 * coalesce(rolling_14d_stddev_revenue, 0) END AS upper_band,
         CASE WHEN rolling_14d_avg_revenue IS NOT NULL
              THEN greatest(0.0::DOUBLE, rolling_14d_avg_revenue - 2 * coalesce(rolling_14d_stddev_revenue, 0))
         END AS lower_band
  FROM rolled),
bands AS (
  SELECT purchase_date, daily_revenue, daily_orders, rolling_14d_avg_revenue, rolling_14d_stddev_revenue,
         upper_band, lower_band,
         CASE WHEN daily_revenue > upper_band AND coalesce(rolling_14d_stddev_revenue, 0) > 0 THEN 'Spike'
              WHEN daily_revenue < lower_band AND coalesce(rolling_14d_stddev_revenue, 0) > 0 THEN 'Drop'
              ELSE 'Normal' END AS anomaly_flag
  FROM banded)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SESSION_BASE = (STAGED, ASSIGNED, SESSIONS)

READ_EVENT_SHARDS_SQL = "SELECT * FROM web_events"

STAGE_EVENTS_SQL = _with(STAGED) + "SELECT * FROM staged"

STAGE_ITEMS_SQL = _with(ITEMS) + "SELECT * FROM items"

STITCH_IDENTITIES_SQL = _with(STAGED, IDENTITIES) + "SELECT * FROM identities"

RESOLVE_IDENTITY_SQL = _with(STAGED, IDENTITIES, PURCHASES_RESOLVED) + \
    "SELECT event_id, anonymous_id, event_time, event_name, global_user_id FROM resolved"

ASSIGN_SESSIONS_SQL = _with(STAGED, ASSIGNED) + "SELECT event_id, anonymous_id, event_time, session_index FROM assigned"

SUMMARIZE_SESSIONS_SQL = _with(*SESSION_BASE) + f"SELECT {SESSION_COLS} FROM sessions"

PURCHASE_TOUCH_ATTRIBUTION_SQL = _with(STAGED, IDENTITIES, PURCHASES_RESOLVED) + """
SELECT DISTINCT global_user_id, transaction_id, purchase_revenue, event_time,
       first_value(param_source) OVER w AS first_touch_source, first_value(param_medium) OVER w AS first_touch_medium,
       last_value(param_source) OVER w AS last_touch_source, last_value(param_medium) OVER w AS last_touch_medium
FROM resolved WHERE event_name = 'purchase'
WINDOW w AS (PARTITION BY global_user_id ORDER BY event_timestamp, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

CONVERSION_TOUCHPOINTS_SQL = _with(*SESSION_BASE, TOUCHPOINTS) + """
SELECT transaction_id, conversion_time, purchase_revenue, custom_session_id, session_start_time, channel,
       touchpoint_rank, total_touchpoints FROM touchpoints"""

ATTRIBUTION_CREDITS_SQL = _with(*SESSION_BASE, TOUCHPOINTS, CREDITS) + """
SELECT transaction_id, custom_session_id, channel, touchpoint_rank, total_touchpoints, purchase_revenue,
       first_touch_revenue, last_touch_revenue, linear_revenue, ushaped_revenue, time_decay_revenue FROM credits"""

CHANNEL_ATTRIBUTION_SQL = _with(*SESSION_BASE, TOUCHPOINTS, CREDITS) + \
    f"SELECT channel, {MODEL_SUMS} FROM credits GROUP BY channel ORDER BY linear_revenue DESC NULLS LAST, channel"

CHANNEL_ATTRIBUTION_BY_DEVICE_SQL = _with(*SESSION_BASE, TOUCHPOINTS, CREDITS) + \
    f"SELECT channel, primary_device, {MODEL_SUMS} FROM credits GROUP BY channel, primary_device"

ATTRIBUTION_BY_MODEL_SQL = _with(*SESSION_BASE, TOUCHPOINTS, CREDITS,
                                 f"ch AS (SELECT channel, {MODEL_SUMS} FROM credits GROUP BY channel)") + """
SELECT channel, 'First Touch' AS model, first_touch_revenue AS revenue FROM ch
UNION ALL SELECT channel, 'Last Touch', last_touch_revenue FROM ch
UNION ALL SELECT channel, 'Linear', linear_revenue FROM ch
UNION ALL SELECT channel, 'U-Shaped', ushaped_revenue FROM ch
UNION ALL SELECT channel, 'Time Decay', time_decay_revenue FROM ch"""

FUNNEL_EVENTS_SQL = _with(STAGED) + """
SELECT event_id, anonymous_id, session_id, event_name, event_time,
       lead(event_name) OVER w AS next_event_name, lead(event_time) OVER w AS next_event_time,
       CASE event_name WHEN 'page_view' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3
            WHEN 'begin_checkout' THEN 4 WHEN 'purchase' THEN 5 END::INTEGER AS funnel_step
FROM staged
WHERE session_id IS NOT NULL AND event_name IN ('page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
WINDOW w AS (PARTITION BY anonymous_id, session_id ORDER BY event_timestamp, event_id)"""

SESSION_FUNNEL_DEPTH_SQL = _with(STAGED, DEPTH) + \
    "SELECT anonymous_id, session_id, max_funnel_step::INTEGER AS max_funnel_step, first_page_view_time, " \
    "purchase_time FROM depth"

FUNNEL_SUMMARY_SQL = _with(STAGED, DEPTH, SUMMARY) + "SELECT * FROM summary"

FUNNEL_SUMMARY_COMPAT_SQL = _with(STAGED, DEPTH) + """
SELECT count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT CASE WHEN max_funnel_step >= 1 THEN session_id END) AS step_1_page_view,
       count(DISTINCT CASE WHEN max_funnel_step >= 2 THEN session_id END) AS step_2_view_item,
       count(DISTINCT CASE WHEN max_funnel_step >= 3 THEN session_id END) AS step_3_add_to_cart,
       count(DISTINCT CASE WHEN max_funnel_step >= 4 THEN session_id END) AS step_4_checkout,
       count(DISTINCT CASE WHEN max_funnel_step = 5 THEN session_id END) AS step_5_purchase,
       avg((epoch_us(purchase_time) - epoch_us(first_page_view_time)) // 60000000) AS avg_time_to_convert_minutes
FROM depth"""

FUNNEL_STEPS_SQL = _with(STAGED, DEPTH, SUMMARY, STEPS) + \
    "SELECT step_number::INTEGER AS step_number, step, sessions, share_of_first, drop_to_next FROM steps"

FUNNEL_KPIS_SQL = _with(STAGED, DEPTH, SUMMARY, STEPS) + """
SELECT CASE WHEN s.step_1_page_view = 0 THEN NULL ELSE s.step_5_purchase::DOUBLE / s.step_1_page_view END
         AS overall_conversion,
       s.avg_time_to_convert_minutes, b.drop_to_next AS largest_drop, b.step AS drop_from_step,
       b.next_step AS drop_to_step
FROM summary s LEFT JOIN (
  SELECT drop_to_next, step, lead(step) OVER (ORDER BY step_number) AS next_step, step_number FROM steps
) b ON b.step_number = (SELECT step_number FROM steps WHERE step_number <= 4 AND drop_to_next IS NOT NULL
                        ORDER BY drop_to_next DESC, step_number ASC LIMIT 1)"""

FUNNEL_BY_CHANNEL_SQL = _with(STAGED, DEPTH) + """,
entry AS (SELECT anonymous_id, session_id, first(param_source ORDER BY event_timestamp, event_id) AS src
          FROM staged WHERE session_id IS NOT NULL GROUP BY anonymous_id, session_id)
SELECT coalesce(e.src, 'direct') AS channel, count(*) AS total_sessions,
       count(*) FILTER (WHERE max_funnel_step >= 1) AS step_1_page_view,
       count(*) FILTER (WHERE max_funnel_step >= 2) AS step_2_view_item,
       count(*) FILTER (WHERE max_funnel_step >= 3) AS step_3_add_to_cart,
       count(*) FILTER (WHERE max_funnel_step >= 4) AS step_4_checkout,
       count(*) FILTER (WHERE max_funnel_step = 5) AS step_5_purchase
FROM depth d JOIN entry e ON d.anonymous_id IS NOT DISTINCT FROM e.anonymous_id AND d.session_id = e.session_id
GROUP BY 1"""

FIRST_PURCHASE_COHORTS_SQL = _with(STAGED, IDENTITIES, PURCHASES_RESOLVED) + """
SELECT global_user_id, min(event_time) AS first_purchase_time, date_trunc('month', min(event_time))::DATE AS cohort_month
FROM resolved WHERE event_name = 'purchase' GROUP BY global_user_id"""

COHORT_RETENTION_SQL = _with(*SESSION_BASE, IDENTITIES, RETENTION) + """
SELECT cohort_month, cohort_size, month_number::BIGINT AS month_number, active_users,
       active_users::DOUBLE / cohort_size AS retention_rate
FROM retention ORDER BY cohort_month, month_number"""

COHORT_CLV_SQL = _with(STAGED, IDENTITIES, PURCHASES_RESOLVED, CLV) + \
    "SELECT * FROM clv ORDER BY cohort_month, month_index"


def _matrix(source: str, offset: str, value: str) -> str:
    cells = ", ".join(f"max(CASE WHEN {offset} = {k} THEN {value} END)::DOUBLE AS m_{k}" for k in range(12))
    return f"SELECT cohort_month, {cells} FROM {source} GROUP BY cohort_month ORDER BY cohort_month"


COHORT_RETENTION_MATRIX_SQL = _with(*SESSION_BASE, IDENTITIES, RETENTION, """ret AS (
  SELECT cohort_month, month_number, active_users::DOUBLE / cohort_size AS retention_rate FROM retention)""") + \
    _matrix("ret", "month_number", "retention_rate")

COHORT_CLV_MATRIX_SQL = _with(STAGED, IDENTITIES, PURCHASES_RESOLVED, CLV) + \
    _matrix("clv", "month_index", "cumulative_clv")

PURCHASE_INTERVALS_SQL = _with(*SESSION_BASE, INTERVALS) + "SELECT * FROM intervals"

CUSTOMER_METRICS_SQL = _with(*SESSION_BASE, INTERVALS, _metrics(False)) + "SELECT * FROM metrics"

RFM_SCORES_SQL = _with(*SESSION_BASE, INTERVALS, _metrics(False), SCORES) + """
SELECT anonymous_id, recency_days, lifetime_purchases, lifetime_revenue, r_score, f_score, m_score, rfm_concat_score
FROM health"""

RFM_SEGMENTS_SQL = _with(*SESSION_BASE, INTERVALS, _metrics(False), SCORES) + \
    "SELECT anonymous_id, r_score, f_score, m_score, rfm_segment FROM health"

CHURN_RISK_SQL = _with(*SESSION_BASE, INTERVALS, _metrics(False), SCORES) + """
SELECT anonymous_id, recency_days, avg_days_between_purchases, stddev_days_between_purchases, is_high_churn_risk
FROM health"""

HEALTH_BASE = (*SESSION_BASE, INTERVALS, _metrics(False), SCORES)

CUSTOMER_HEALTH_SQL = _with(*HEALTH_BASE) + f"SELECT {HEALTH_COLS} FROM health"

CUSTOMER_HEALTH_COMPAT_SQL = _with(*SESSION_BASE, INTERVALS, _metrics(True), SCORES) + \
    f"SELECT {HEALTH_COLS} FROM health"

SEGMENT_VALUES_SQL = _with(*HEALTH_BASE) + "SELECT DISTINCT rfm_segment FROM health"

SELECT_AUDIENCE_SQL = _with(*HEALTH_BASE) + """
SELECT anonymous_id, rfm_segment, rfm_concat_score, is_high_churn_risk, lifetime_revenue, recency_days,
       lifetime_purchases FROM health"""

AUDIENCE_SUMMARY_SQL = _with(*HEALTH_BASE) + """
SELECT count(*) AS users, avg(lifetime_revenue) AS avg_lifetime_revenue, avg(recency_days) AS avg_recency_days
FROM health"""

_KPI_SQL = """count(*) AS customers, CAST(sum(CAST(lifetime_revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue,
       avg(lifetime_revenue) AS ltv,
       avg(CASE WHEN is_high_churn_risk THEN 1.0 ELSE 0.0 END)::DOUBLE AS churn_rate"""

CUSTOMER_KPIS_SQL = _with(*HEALTH_BASE) + f"SELECT {_KPI_SQL} FROM health"

CUSTOMER_KPIS_BY_SEGMENT_SQL = _with(*HEALTH_BASE) + f"SELECT rfm_segment, {_KPI_SQL} FROM health GROUP BY 1"

SEGMENT_REVENUE_PROJECTION_SQL = _with(*HEALTH_BASE, f"k AS (SELECT rfm_segment, {_KPI_SQL} FROM health GROUP BY 1)") + """,
proj AS (
  SELECT k.rfm_segment, s.scenario_id, m.month, k.customers AS users, 1 - k.churn_rate AS retention, k.ltv,
         (1 - k.churn_rate) * (1 + s.retention_shift_pct / 100) AS retention_new,
         k.ltv * (1 + s.retention_shift_pct / 100) * (1 + s.aov_shift_pct / 100) AS ltv_new
  FROM k CROSS JOIN what_if_scenarios s CROSS JOIN (SELECT range::INTEGER AS month FROM range(1, 13)) m)
SELECT rfm_segment, scenario_id, month, users, retention, retention_new, ltv, ltv_new,
       users * ltv AS total_current, users * ltv_new AS total_new, users * ltv_new - users * ltv AS total_delta,
       users * power(retention, month) * ltv / 12 AS month_revenue_current,
       users * power(retention_new, month) * ltv_new / 12 AS month_revenue_new,
       retention_new > 1 AS retention_above_one
FROM proj"""

SEGMENT_ACQUISITION_MIX_SQL = _with(*HEALTH_BASE) + """,
acq AS (SELECT user_pseudo_id, first(traffic_source.source ORDER BY event_timestamp, event_id) AS acquisition_source
        FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT h.rfm_segment, a.acquisition_source, count(*) AS customers,
       CAST(sum(CAST(h.lifetime_revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue
FROM health h LEFT JOIN acq a ON a.user_pseudo_id = h.anonymous_id
WHERE h.anonymous_id IS NOT NULL GROUP BY 1, 2"""

ITEM_PAIRS_SQL = _with(ITEMS) + """
SELECT a.transaction_id, a.item_name AS item_a, b.item_name AS item_b
FROM (SELECT DISTINCT transaction_id, item_name FROM items WHERE item_name IS NOT NULL) a
JOIN (SELECT DISTINCT transaction_id, item_name FROM items WHERE item_name IS NOT NULL) b
  ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name"""

ITEM_FREQUENCIES_SQL = _with(ITEMS) + """
SELECT item_name, count(DISTINCT transaction_id) AS item_txn_count,
       (SELECT count(DISTINCT transaction_id) FROM items) AS total_txn
FROM items GROUP BY item_name"""

ASSOCIATION_RULES_SQL = _with(ITEMS, RULES) + "SELECT * FROM kept_rules ORDER BY lift DESC, item_a, item_b"

RULE_SUMMARY_SQL = _with(ITEMS, RULES) + """
SELECT count(*) AS rule_count, max(lift) AS max_lift, max(confidence_a_to_b) AS max_confidence_a_to_b FROM kept_rules"""

TOP_RULES_SQL = _with(ITEMS, RULES) + "SELECT * FROM top ORDER BY lift DESC, item_a, item_b"

RULE_ITEMS_SQL = _with(ITEMS, RULES) + """
SELECT (row_number() OVER (ORDER BY item_name) - 1)::INTEGER AS item_index, item_name
FROM (SELECT item_a AS item_name FROM top UNION SELECT item_b FROM top)"""

LIFT_MATRIX_SQL = _with(ITEMS, RULES) + """
SELECT r.item_a, c.item_b, coalesce(t.lift, 0.0) AS lift
FROM (SELECT DISTINCT item_a FROM top) r CROSS JOIN (SELECT DISTINCT item_b FROM top) c
LEFT JOIN top t ON t.item_a = r.item_a AND t.item_b = c.item_b"""

DAILY_REVENUE_SQL = _with(STAGED, DAILY) + "SELECT * FROM daily"

REVENUE_BANDS_SQL = _with(STAGED, DAILY, _bands(15)) + "SELECT * FROM bands ORDER BY purchase_date DESC"

REVENUE_BANDS_14_SQL = _with(STAGED, DAILY, _bands(14)) + "SELECT * FROM bands"

ANOMALOUS_DAYS_SQL = _with(STAGED, DAILY, _bands(15)) + """
SELECT purchase_date, daily_revenue, rolling_14d_avg_revenue, upper_band, lower_band, anomaly_flag
FROM bands WHERE anomaly_flag <> 'Normal'"""

DAILY_CHANNEL_REVENUE_SQL = _with(*SESSION_BASE) + """
SELECT CAST(a.event_time AS DATE) AS purchase_date, coalesce(s.start_source, 'direct') AS channel,
       CAST(sum(CAST(a.purchase_revenue AS DECIMAL(38,18))) AS DOUBLE) AS daily_revenue,
       count(DISTINCT a.transaction_id) AS daily_orders
FROM assigned a LEFT JOIN sessions s
  ON a.anonymous_id IS NOT DISTINCT FROM s.anonymous_id AND a.session_index IS NOT DISTINCT FROM s.session_index
WHERE a.event_name = 'purchase' GROUP BY 1, 2"""

CHECK_UNIQUE_SQL = """
SELECT event_id AS value, count(*) AS occurrences FROM web_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "SELECT event_id FROM web_events WHERE user_pseudo_id IS NULL"

CHECK_BETWEEN_SQL = """
SELECT event_id, ecommerce.purchase_revenue_in_usd AS value FROM web_events
WHERE ecommerce.purchase_revenue_in_usd < 0"""

QUARANTINE_BAD_EVENTS_SQL = """
SELECT event_id, reason FROM (
  SELECT event_id, CASE
    WHEN user_pseudo_id IS NULL THEN 'missing_device'
    WHEN event_name IS NULL THEN 'missing_name'
    WHEN event_date IS NULL OR NOT regexp_full_match(event_date, '[0-9]{8}')
         OR try_strptime(event_date, '%Y%m%d') IS NULL THEN 'bad_date'
    WHEN ecommerce.purchase_revenue_in_usd < 0 THEN 'negative_revenue'
    WHEN event_name = 'purchase' AND ecommerce.transaction_id IS NULL THEN 'purchase_without_transaction'
  END AS reason FROM web_events)
WHERE reason IS NOT NULL"""

INCREMENTAL_EVENT_MERGE_SQL = """
SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1"""

ORACLE_SQL = {
    "read_event_shards": READ_EVENT_SHARDS_SQL,
    "stage_events": STAGE_EVENTS_SQL,
    "stage_items": STAGE_ITEMS_SQL,
    "stitch_identities": STITCH_IDENTITIES_SQL,
    "resolve_identity": RESOLVE_IDENTITY_SQL,
    "assign_sessions": ASSIGN_SESSIONS_SQL,
    "summarize_sessions": SUMMARIZE_SESSIONS_SQL,
    "purchase_touch_attribution": PURCHASE_TOUCH_ATTRIBUTION_SQL,
    "conversion_touchpoints": CONVERSION_TOUCHPOINTS_SQL,
    "attribution_credits": ATTRIBUTION_CREDITS_SQL,
    "channel_attribution": CHANNEL_ATTRIBUTION_SQL,
    "attribution_by_model": ATTRIBUTION_BY_MODEL_SQL,
    "channel_attribution_by_device": CHANNEL_ATTRIBUTION_BY_DEVICE_SQL,
    "funnel_events": FUNNEL_EVENTS_SQL,
    "session_funnel_depth": SESSION_FUNNEL_DEPTH_SQL,
    "funnel_summary": FUNNEL_SUMMARY_SQL,
    "funnel_summary_compat": FUNNEL_SUMMARY_COMPAT_SQL,
    "funnel_steps": FUNNEL_STEPS_SQL,
    "funnel_kpis": FUNNEL_KPIS_SQL,
    "funnel_by_channel": FUNNEL_BY_CHANNEL_SQL,
    "first_purchase_cohorts": FIRST_PURCHASE_COHORTS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_clv": COHORT_CLV_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "cohort_clv_matrix": COHORT_CLV_MATRIX_SQL,
    "purchase_intervals": PURCHASE_INTERVALS_SQL,
    "customer_metrics": CUSTOMER_METRICS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "churn_risk": CHURN_RISK_SQL,
    "customer_health": CUSTOMER_HEALTH_SQL,
    "customer_health_compat": CUSTOMER_HEALTH_COMPAT_SQL,
    "segment_values": SEGMENT_VALUES_SQL,
    "select_audience": SELECT_AUDIENCE_SQL,
    "audience_summary": AUDIENCE_SUMMARY_SQL,
    "customer_kpis": CUSTOMER_KPIS_SQL,
    "customer_kpis_by_segment": CUSTOMER_KPIS_BY_SEGMENT_SQL,
    "segment_revenue_projection": SEGMENT_REVENUE_PROJECTION_SQL,
    "segment_acquisition_mix": SEGMENT_ACQUISITION_MIX_SQL,
    "item_pairs": ITEM_PAIRS_SQL,
    "item_frequencies": ITEM_FREQUENCIES_SQL,
    "association_rules": ASSOCIATION_RULES_SQL,
    "rule_summary": RULE_SUMMARY_SQL,
    "top_rules": TOP_RULES_SQL,
    "rule_items": RULE_ITEMS_SQL,
    "lift_matrix": LIFT_MATRIX_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "revenue_bands": REVENUE_BANDS_SQL,
    "revenue_bands_14": REVENUE_BANDS_14_SQL,
    "anomalous_days": ANOMALOUS_DAYS_SQL,
    "daily_channel_revenue": DAILY_CHANNEL_REVENUE_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_between": CHECK_BETWEEN_SQL,
    "quarantine_bad_events": QUARANTINE_BAD_EVENTS_SQL,
    "incremental_event_merge": INCREMENTAL_EVENT_MERGE_SQL,
}

SESSION_ENGAGEMENT_BY_DEVICE_SQL = _with(*SESSION_BASE) + """
SELECT primary_device, count(*) AS sessions, avg(events_in_session) AS avg_events_per_session,
       avg((epoch_us(session_end_time) - epoch_us(session_start_time)) // 60000000) AS avg_duration_minutes,
       avg(CASE WHEN events_in_session <= 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS bounce_rate,
       count(*) FILTER (WHERE total_purchases > 0) AS converting_sessions,
       avg(CASE WHEN total_purchases > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS conversion_rate
FROM sessions WHERE anonymous_id IS NOT NULL GROUP BY primary_device"""

ORACLE_SQL["session_engagement_by_device"] = SESSION_ENGAGEMENT_BY_DEVICE_SQL

# The streaming jobs end, after the whole export has been read, equal to their batch counterparts.
STREAM_DEDUP_EVENTS_SQL = """
SELECT event_id, event_date, event_timestamp, event_name, user_pseudo_id FROM web_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1"""

ORACLE_SQL.update({
    "stream_sessions": SUMMARIZE_SESSIONS_SQL,
    "stream_daily_revenue": DAILY_REVENUE_SQL,
    "stream_dedup_events": STREAM_DEDUP_EVENTS_SQL,
    "stream_funnel_summary": FUNNEL_SUMMARY_SQL,
    "stream_revenue_alerts": ANOMALOUS_DAYS_SQL,
    "stream_identity_map": STITCH_IDENTITIES_SQL,
})
