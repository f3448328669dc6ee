"""The results of the profile-table jobs stated in DuckDB SQL, for checking the Spark jobs.

Each constant is named for what it computes and runs over DuckDB views named after the tables
(`profile_records`). The statements follow the same rules as the jobs: sums of doubles are taken
exactly through their shortest decimal text, and rounding is half away from zero on that text.
"""

from __future__ import annotations

from profilelake.schema import BRONZE_COLUMNS, PROFILE_COLUMNS

_BRONZE = ", ".join(BRONZE_COLUMNS)


def _exact(expr: str) -> str:
    return f"({expr})::VARCHAR::DECIMAL(38, 9)"


def _round(expr: str, places: int) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {places})::DOUBLE"


_DISTINCT = f"distinct_rows AS (SELECT DISTINCT {_BRONZE} FROM profile_records)"

_PAIRS = (
    "pairs AS (SELECT days_since_first_order::DOUBLE AS x, days_since_last_order::DOUBLE AS y "
    "FROM distinct_rows WHERE orders = 1 AND days_since_first_order IS NOT NULL "
    "AND days_since_last_order IS NOT NULL)"
)

_FACTOR = f"factor AS (SELECT CASE WHEN var_pop(x) > 0 THEN {_round('regr_slope(y, x)', 9)} END AS s FROM pairs)"


def _repaired(places: int) -> str:
    columns = ", ".join(
        (
            "CASE WHEN factor.s IS NULL OR factor.s = 0 THEN days_since_last_order::DOUBLE "
            f"ELSE {_round('days_since_last_order / factor.s', places)} END AS days_since_last_order"
        )
        if c == "days_since_last_order"
        else c
        for c in BRONZE_COLUMNS
    )
    return f"silver AS (SELECT {columns} FROM distinct_rows, factor)"


_SCORES = (
    "scores AS (SELECT customer_id, CASE WHEN items <> 0 THEN "
    f"{_round('revenue / items', 2)} END AS avg_cost_spent_by_customer "
    "FROM distinct_rows WHERE male_items > 0)"
)

_CAMPAIGN_ORDER = "ORDER BY avg_cost_spent_by_customer DESC NULLS LAST, customer_id ASC NULLS LAST"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM profile_records"

TOTAL_REVENUE_SQL = f"SELECT sum({_exact('revenue')})::DOUBLE AS total_revenue FROM profile_records"

MEAN_REVENUE_SQL = (
    f"SELECT (sum({_exact('revenue')}) / count(revenue))::DOUBLE AS mean_revenue FROM profile_records"
)

ROWS_PER_CARD_FLAG_SQL = "SELECT cc_payments, count(*) AS n_rows FROM profile_records GROUP BY cc_payments"

DISTINCT_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS n_customers FROM profile_records"

STORED_PROFILES_SQL = "SELECT * FROM profile_records"

BRONZE_PROJECTION_SQL = f"SELECT {_BRONZE} FROM profile_records"

SUFFIXED_PROFILES_SQL = "SELECT " + ", ".join(f"{c} AS {c}_missing" for c in PROFILE_COLUMNS) + " FROM profile_records"

SPEND_PER_ITEM_SQL = (
    f"SELECT {_BRONZE}, CASE WHEN items <> 0 THEN revenue / items END AS spend_per_item FROM profile_records"
)

CARD_PAYERS_SQL = f"SELECT {_BRONZE} FROM profile_records WHERE cc_payments = 1"

FEMALE_ITEM_BUYERS_SQL = f"SELECT {_BRONZE} FROM profile_records WHERE female_items > 0"

LAST_AFTER_FIRST_SQL = f"SELECT {_BRONZE} FROM profile_records WHERE days_since_last_order > days_since_first_order"

DEVICE_USERS_SQL = (
    f"SELECT {_BRONZE} FROM profile_records WHERE desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0"
)

REVENUE_PER_ITEM_SQL = (
    "SELECT customer_id, revenue, items, CASE WHEN items <> 0 THEN revenue / items END AS ratio "
    "FROM profile_records"
)

ROUNDED_REVENUE_SQL = (
    f"SELECT customer_id, revenue, {_round('revenue', 0)} AS r0, {_round('revenue', 2)} AS r2, "
    f"{_round('revenue', -1)} AS rm1 FROM profile_records"
)

REVENUE_TEXT_SQL = "SELECT customer_id, revenue, format('{:,.2f}', revenue) AS revenue_text FROM profile_records"

RAW_MISSING_REPORT_SQL = (
    "SELECT count(*) AS n_rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c in PROFILE_COLUMNS)
    + ") AS rows_with_missing, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_missing" for c in PROFILE_COLUMNS)
    + " FROM profile_records"
)

REPEATED_BRONZE_ROWS_SQL = (
    f"SELECT {_BRONZE}, count(*) AS copies FROM profile_records GROUP BY {_BRONZE} HAVING count(*) > 1"
)

DISTINCT_BRONZE_ROWS_SQL = f"SELECT DISTINCT {_BRONZE} FROM profile_records"

BRONZE_DUPLICATE_REPORT_SQL = (
    f"WITH g AS (SELECT count(*) AS c FROM profile_records GROUP BY {_BRONZE}) "
    "SELECT count(*) FILTER (WHERE c > 1) AS duplicate_groups, coalesce(sum(c), 0)::BIGINT AS rows_before, "
    "count(*) AS rows_after FROM g"
)

VIOLATIONS_BEFORE_REPAIR_SQL = (
    f"WITH {_DISTINCT} SELECT count(*) FILTER (WHERE days_since_last_order > days_since_first_order) "
    "AS violations FROM distinct_rows"
)

CONFLICTING_CUSTOMER_IDS_SQL = (
    f"WITH {_DISTINCT} SELECT customer_id, count(*) AS n_rows FROM distinct_rows "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"
)

COHORT_FEATURES_SQL = (
    f"WITH {_DISTINCT} SELECT customer_id, days_since_first_order::DOUBLE AS feature_0, "
    "days_since_last_order::DOUBLE AS label FROM distinct_rows WHERE orders = 1"
)

UNIT_FIT_SQL = (
    f"WITH {_DISTINCT}, {_PAIRS} SELECT CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept, count(*) AS n FROM pairs"
)

UNIT_FIT_QUALITY_SQL = (
    f"WITH {_DISTINCT}, {_PAIRS} SELECT count(*) AS n, "
    "CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN "
    "1 - greatest(regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x), 0) / regr_syy(y, x) END AS r2, "
    "CASE WHEN var_pop(x) > 0 THEN "
    "sqrt(greatest(regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x), 0) / count(*)) END AS rmse FROM pairs"
)

REPAIRED_TO_TENS_SQL = f"WITH {_DISTINCT}, {_PAIRS}, {_FACTOR}, {_repaired(-1)} SELECT * FROM silver"

REPAIRED_TO_DAYS_SQL = f"WITH {_DISTINCT}, {_PAIRS}, {_FACTOR}, {_repaired(0)} SELECT * FROM silver"

REPAIRED_BY_ROW_SQL = f"""
WITH {_DISTINCT}, {_PAIRS}, {_FACTOR},
labelled AS (
  SELECT distinct_rows.*, days_since_first_order::DOUBLE AS x, days_since_last_order::DOUBLE AS y,
    CASE WHEN days_since_last_order IS NULL THEN NULL
      WHEN orders = 1 AND abs(y - x) < abs(y / s - x) THEN 'days' ELSE 'hours' END AS found
  FROM distinct_rows, factor
),
exact AS (
  SELECT CASE WHEN var_pop(x) > 0 THEN {_round("regr_slope(y, x)", 9)} END AS e
  FROM labelled WHERE orders = 1 AND found = 'hours' AND x IS NOT NULL AND y IS NOT NULL
),
usable AS (SELECT s, e, coalesce(s <> 0 AND e <> 0, false) AS ok FROM factor, exact)
SELECT {", ".join(c if c != "days_since_last_order" else f"""CASE WHEN NOT ok THEN y
  WHEN found = 'days' THEN {_round("y", -1)} ELSE {_round("y / e", -1)} END AS days_since_last_order""" for c in BRONZE_COLUMNS)},
  CASE WHEN ok THEN found END AS unit
FROM labelled, usable
"""

VIOLATIONS_AFTER_REPAIR_SQL = (
    f"WITH {_DISTINCT}, {_PAIRS}, {_FACTOR}, {_repaired(-1)} SELECT count(*) FILTER "
    "(WHERE days_since_last_order > days_since_first_order) AS violations FROM silver"
)

_CARD_TOTAL = f"round(sum({_exact('revenue')}), 0)"

CARD_REVENUE_REPORT_SQL = (
    f"WITH {_DISTINCT} SELECT format('{{:,.2f}}', {_CARD_TOTAL}::DOUBLE) AS creditcard_revenue_formatted "
    "FROM distinct_rows WHERE cc_payments = 1"
)

CARD_REVENUE_TOTAL_SQL = (
    f"WITH {_DISTINCT} SELECT {_CARD_TOTAL}::DOUBLE AS creditcard_revenue FROM distinct_rows WHERE cc_payments = 1"
)

_SHARE = _round("100.0::DOUBLE * count(*) FILTER (WHERE cc_payments = 1) / nullif(count(*), 0)::DOUBLE", 2)

CARD_SHARE_REPORT_SQL = f"WITH {_DISTINCT} SELECT {_SHARE} AS card_share_pct FROM distinct_rows WHERE female_items > 0"

CARD_SHARE_TEXT_SQL = (
    f"WITH {_DISTINCT}, share AS (SELECT {_SHARE} AS p FROM distinct_rows WHERE female_items > 0) "
    "SELECT 'Q2: Percentage of customers who have purchased female items have paid by credit card=' "
    "|| format('{:.2f}', p) || '%' AS value FROM share WHERE p IS NOT NULL"
)

CARD_FLAG_GROUPS_SQL = (
    f"WITH {_DISTINCT} SELECT cc_payments, count(*) AS n_rows FROM distinct_rows "
    "WHERE female_items > 0 GROUP BY cc_payments"
)

_DEVICE_MEAN = _round(f"avg({_exact('revenue')})", 2)

DEVICE_REVENUE_REPORT_SQL = (
    f"WITH {_DISTINCT} SELECT {_DEVICE_MEAN} AS avg_revenue_from_ios_android_pc FROM distinct_rows "
    "WHERE desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0"
)

DEVICE_REPORT_MESSAGE_SQL = (
    f"WITH {_DISTINCT}, m AS (SELECT {_DEVICE_MEAN} AS v FROM distinct_rows "
    "WHERE desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0) "
    "SELECT 'Q3: Average revenue from customers who used iOS|Android|DesktopPC is ' || format('{:.2f}', v) "
    "AS message FROM m"
)

CAMPAIGN_AUDIENCE_SIZE_SQL = (
    f"WITH {_DISTINCT} SELECT count(*) AS eligible, count(*) // 10 AS audience FROM distinct_rows "
    "WHERE male_items > 0"
)

CAMPAIGN_RANKING_SQL = (
    f"WITH {_DISTINCT}, {_SCORES} SELECT row_number() OVER ({_CAMPAIGN_ORDER}) AS rank, customer_id, "
    "avg_cost_spent_by_customer FROM scores"
)

CAMPAIGN_PREVIEW_SQL = (
    f"WITH {_DISTINCT}, {_SCORES} SELECT row_number() OVER ({_CAMPAIGN_ORDER}) AS rank, customer_id, "
    "avg_cost_spent_by_customer FROM scores QUALIFY rank <= 20"
)

CAMPAIGN_AUDIENCE_SQL = (
    f"WITH {_DISTINCT}, {_SCORES} SELECT customer_id, avg_cost_spent_by_customer FROM scores "
    f"QUALIFY row_number() OVER ({_CAMPAIGN_ORDER}) <= (SELECT count(*) // 10 FROM scores)"
)

_REVENUE_ORDER = "ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST"

TOP_TENTH_BY_REVENUE_SQL = (
    f"SELECT customer_id, revenue FROM profile_records QUALIFY row_number() OVER ({_REVENUE_ORDER}) "
    "<= (SELECT count(*) // 10 FROM profile_records)"
)

TOP_TWO_FIFTHS_BY_REVENUE_SQL = (
    f"SELECT customer_id, revenue FROM profile_records QUALIFY row_number() OVER ({_REVENUE_ORDER}) "
    "<= (SELECT 2 * count(*) // 5 FROM profile_records)"
)

GOLD_VALUES_SQL = (
    f"WITH {_DISTINCT}, {_SCORES}, "
    f"q1 AS (SELECT {_CARD_TOTAL}::DOUBLE AS v FROM distinct_rows WHERE cc_payments = 1), "
    f"q2 AS (SELECT {_SHARE} AS v FROM distinct_rows WHERE female_items > 0), "
    f"q3 AS (SELECT {_DEVICE_MEAN} AS v FROM distinct_rows "
    "WHERE desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0), "
    f"q4 AS (SELECT row_number() OVER ({_CAMPAIGN_ORDER}) AS rank, customer_id, avg_cost_spent_by_customer AS v "
    "FROM scores QUALIFY rank <= (SELECT count(*) // 10 FROM scores)) "
    "SELECT 'q1' AS report, 1::BIGINT AS rank, NULL::VARCHAR AS customer_id, v AS value FROM q1 "
    "UNION ALL SELECT 'q2', 1, NULL, v FROM q2 UNION ALL SELECT 'q3', 1, NULL, v FROM q3 "
    "UNION ALL SELECT 'q4', rank, customer_id, v FROM q4"
)

SILVER_QUALITY_LOG_SQL = (
    f"WITH {_DISTINCT}, {_PAIRS}, {_FACTOR}, {_repaired(-1)}, "
    "raw AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c in PROFILE_COLUMNS)
    + f") AS rows_with_missing FROM profile_records), "
    f"g AS (SELECT count(*) AS c FROM profile_records GROUP BY {_BRONZE}) "
    "SELECT raw.raw_rows, raw.rows_with_missing, "
    "(SELECT count(*) FILTER (WHERE c > 1) FROM g) AS duplicate_groups, "
    "(SELECT count(*) FROM distinct_rows) AS silver_rows, "
    "(SELECT count(*) FILTER (WHERE days_since_last_order > days_since_first_order) FROM distinct_rows) "
    "AS violations_before, (SELECT count(*) FROM pairs) AS cohort_rows, factor.s AS slope, "
    "coalesce(factor.s <> 0, false) AS repaired, "
    "(SELECT count(*) FILTER (WHERE days_since_last_order > days_since_first_order) FROM silver) "
    "AS violations_after FROM raw, factor"
)

_DISTINCT_PROFILES = "profiles AS (SELECT DISTINCT * FROM profile_records)"

PAYMENT_METHOD_MIX_SQL = (
    f"WITH {_DISTINCT_PROFILES}, c AS (SELECT count(*) AS n, "
    "count(*) FILTER (WHERE cc_payments >= 1) AS cc, count(*) FILTER (WHERE paypal_payments >= 1) AS paypal, "
    "count(*) FILTER (WHERE afterpay_payments >= 1) AS afterpay, "
    "count(*) FILTER (WHERE apple_payments >= 1) AS apple FROM profiles) "
    + " UNION ALL ".join(
        f"SELECT '{m}' AS method, {m} AS profiles, "
        + _round(f"100.0::DOUBLE * {m} / nullif(n, 0)::DOUBLE", 2)
        + " AS share_pct FROM c"
        for m in ["cc", "paypal", "afterpay", "apple"]
    )
)

RETURN_RATE_BY_POPULATION_SQL = (
    f"WITH {_DISTINCT_PROFILES}, p AS (SELECT * FROM profiles WHERE items IS NOT NULL AND returns IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS population, count(*) AS profiles, coalesce(sum(items), 0)::BIGINT AS items, "
        "coalesce(sum(returns), 0)::BIGINT AS returns, "
        + _round("100.0::DOUBLE * sum(returns) / nullif(sum(items), 0)::DOUBLE", 2)
        + f" AS return_rate_pct FROM p WHERE {column} > 0"
        for name, column in [("female", "female_items"), ("male", "male_items"), ("unisex", "unisex_items")]
    )
)

CAMPAIGN_AUDIENCE_BY_DEVICE_SQL = (
    f"WITH {_DISTINCT}, scores AS (SELECT customer_id, CASE WHEN items <> 0 THEN "
    f"{_round('revenue / items', 2)} END AS avg_cost_spent_by_customer, desktop_orders, android_orders, "
    "ios_orders FROM distinct_rows WHERE male_items > 0), "
    f"audience AS (SELECT * FROM scores QUALIFY row_number() OVER ({_CAMPAIGN_ORDER}) "
    "<= (SELECT count(*) // 10 FROM scores)) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS channel, count(*) AS audience_rows, "
        + _round(f"avg({_exact('avg_cost_spent_by_customer')})", 2)
        + f" AS mean_score FROM audience WHERE {column} > 0 HAVING count(*) > 0"
        for name, column in [("desktop", "desktop_orders"), ("android", "android_orders"), ("ios", "ios_orders")]
    )
)

CUSTOMER_CONFLICTS_SQL = (
    f"WITH {_DISTINCT} SELECT customer_id, count(*) AS n_rows, min(revenue) AS min_revenue, "
    "max(revenue) AS max_revenue, min(orders) AS min_orders, max(orders) AS max_orders "
    "FROM distinct_rows WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"
)

_IS_CUSTOMER = "customer_id IS NOT NULL AND customer_id <> 'C000000000000'"

MAILING_LIST_SQL = f"""
WITH {_DISTINCT}, {_SCORES},
audience AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER ({_CAMPAIGN_ORDER}) <= (SELECT count(*) // 10 FROM scores)
),
answers AS (
  SELECT customer_id, lower(trim(is_newsletter_subscriber)) AS answer FROM profile_records
)
SELECT customer_id, max(avg_cost_spent_by_customer) AS avg_cost_spent_by_customer
FROM audience
WHERE {_IS_CUSTOMER}
  AND customer_id IN (SELECT customer_id FROM answers WHERE answer IN ('y', 'yes'))
  AND customer_id NOT IN (
    SELECT customer_id FROM answers WHERE answer IN ('n', 'no') AND customer_id IS NOT NULL
  )
GROUP BY customer_id
"""

QUARANTINED_PROFILES_SQL = """
WITH checked AS (
  SELECT customer_id, list_filter([
    CASE WHEN cc_payments NOT IN (0, 1) THEN 'card_flag' END,
    CASE WHEN days_since_first_order < 0 OR days_since_last_order < 0 THEN 'negative_days' END,
    CASE WHEN female_items + male_items + unisex_items <> items THEN 'item_total' END,
    CASE WHEN msite_orders + desktop_orders + android_orders + ios_orders + other_device_orders <> orders
      THEN 'device_total' END,
    CASE WHEN work_orders + home_orders + parcelpoint_orders + other_collection_orders <> orders
      THEN 'collection_total' END,
    CASE WHEN items = 0 AND revenue <> 0 THEN 'revenue_without_items' END
  ], lambda rule: rule IS NOT NULL) AS broken_rules
  FROM profile_records
)
SELECT * FROM checked WHERE len(broken_rules) > 0
"""

CATEGORY_AFFINITY_SQL = f"""
WITH customers AS (SELECT * FROM profile_records WHERE {_IS_CUSTOMER}),
counts AS (
  UNPIVOT customers
  ON wapp_items, wftw_items, mapp_items, wacc_items, macc_items, mftw_items, wspt_items, mspt_items,
    curvy_items, sacc_items
  INTO NAME category VALUE bought
),
buyers AS (SELECT DISTINCT customer_id, category FROM counts WHERE bought > 0),
names AS (
  SELECT unnest(['wapp_items', 'wftw_items', 'mapp_items', 'wacc_items', 'macc_items', 'mftw_items',
    'wspt_items', 'mspt_items', 'curvy_items', 'sacc_items']) AS category
),
sizes AS (
  SELECT category, count(customer_id) AS n FROM names LEFT JOIN buyers USING (category) GROUP BY category
),
shared AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n
  FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.category < b.category
  GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, a.n AS buyers_a, b.n AS buyers_b,
  coalesce(shared.n, 0) AS buyers_both,
  CASE WHEN a.n > 0 AND b.n > 0 THEN
    coalesce(shared.n, 0)::DOUBLE * (SELECT count(DISTINCT customer_id) FROM customers) / (a.n::DOUBLE * b.n)
  END AS lift
FROM sizes a JOIN sizes b ON a.category < b.category
LEFT JOIN shared ON shared.category_a = a.category AND shared.category_b = b.category
"""

UNIFIED_IDS_SQL = """
SELECT plain AS customer_id, list_sort(list(DISTINCT customer_id)) AS spellings, count(*) AS profiles
FROM (
  SELECT customer_id,
    translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
  FROM profile_records
)
WHERE plain <> 'C000000000000'
GROUP BY plain
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT user_id, event_type, row(ts, event_id) AS place FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
signups AS (SELECT user_id, min(place) FILTER (event_type = 'signup') AS signup FROM e GROUP BY user_id),
views AS (
  SELECT s.user_id, signup, min(place) AS view
  FROM signups s LEFT JOIN e ON e.user_id = s.user_id AND event_type = 'view' AND place > signup GROUP BY ALL
),
clicks AS (
  SELECT v.user_id, signup, view, min(place) AS click
  FROM views v LEFT JOIN e ON e.user_id = v.user_id AND event_type = 'click' AND place > view GROUP BY ALL
),
purchases AS (
  SELECT c.user_id, signup, view, click, min(place) AS purchase
  FROM clicks c LEFT JOIN e ON e.user_id = c.user_id AND event_type = 'purchase' AND place > click GROUP BY ALL
)
SELECT user_id, signup[1] AS signup_at, view[1] AS view_at, click[1] AS click_at, purchase[1] AS purchase_at
FROM purchases
"""

LAST_ERROR_BEFORE_PURCHASE_SQL = """
WITH purchases AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'purchase'),
errors AS (SELECT event_id, user_id, ts FROM events WHERE event_type = 'error')
SELECT p.event_id, p.user_id, p.ts AS purchased_at,
  max(row(e.ts, e.event_id)) FILTER (e.ts IS NOT NULL)[2] AS error_event_id, max(e.ts) AS error_at
FROM purchases p LEFT JOIN errors e ON e.user_id = p.user_id AND e.ts < p.ts
GROUP BY p.event_id, p.user_id, p.ts
"""

PROFILES_FROM_ORDERS_SQL = """
WITH lines AS (
  SELECT l_orderkey, sum(l_quantity) AS items, sum(l_quantity) FILTER (l_returnflag = 'R') AS returns
  FROM (SELECT DISTINCT * FROM lineitem) GROUP BY l_orderkey
),
today AS (SELECT max(o_orderdate)::DATE AS today FROM orders)
SELECT o_custkey::VARCHAR AS customer_id,
  date_diff('day', min(o_orderdate)::DATE, any_value(today)) AS days_since_first_order,
  date_diff('day', max(o_orderdate)::DATE, any_value(today)) AS days_since_last_order,
  count(*) AS orders, coalesce(sum(items), 0)::DOUBLE AS items, coalesce(sum(returns), 0)::DOUBLE AS returns,
  sum(o_totalprice) AS revenue
FROM orders LEFT JOIN lines ON l_orderkey = o_orderkey CROSS JOIN today
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
"""

VISITOR_SESSIONS_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts FROM e
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""
