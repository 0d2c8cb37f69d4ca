"""DuckDB SQL stating what queries return, for cross-engine tests.

Each constant is one query over the raw tables registered as views under their table
names.  The SQL restates each result from its definition (first export line per key,
strict time text, exact decimals) independently of the Spark plans, so a test can run
both engines on the same tables and compare rows.
"""

from __future__ import annotations

from marketmart.schemas import SOURCE_COLUMNS

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _ts(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_TIME_RE}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def _zip(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([0-9]+)', 1) AS BIGINT) END)")


def _dec(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({c} AS DECIMAL(18,2)) END)")


def _whole(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) AND {c} = floor({c}) THEN CAST({c} AS BIGINT) END)"


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


def _days_late(d: str, e: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {e}, {d}) / 86400000000.0) AS BIGINT)"


def _first(table: str, key: str) -> str:
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY src_line) AS _rn FROM {table}) WHERE _rn = 1)")


_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
          "order_delivered_customer_date", "order_estimated_delivery_date"]

DIM_ORDER_CTE = (
    "dim_order AS (SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _TIMES)
    + f" FROM {_first('shop_orders', 'order_id')})")

DIM_CUSTOMER_CTE = (
    "dim_customer AS (SELECT customer_id, customer_unique_id, "
    f"{_zip('customer_zip_code_prefix')} AS customer_zip_code_prefix, customer_city, "
    f"customer_state FROM {_first('buyers', 'customer_id')})")

DIM_SELLER_CTE = (
    f"dim_seller AS (SELECT seller_id, {_zip('seller_zip_code_prefix')} AS "
    f"seller_zip_code_prefix, seller_city, seller_state FROM {_first('sellers', 'seller_id')})")

DIM_PRODUCT_CTE = (
    "dim_product AS (SELECT p.product_id, t.product_category_name_english, "
    + ", ".join(f"{_whole('p.' + c)} AS {c}" for c in
                ["product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"])
    + f" FROM {_first('products', 'product_id')} p LEFT JOIN category_translation t "
      "ON p.product_category_name = t.product_category_name)")

FACT_ORDER_ITEM_CTE = (
    "pay AS (SELECT order_id, coalesce(sum(v), 0) AS total FROM (SELECT order_id, "
    f"{_dec('payment_value')} AS v FROM order_payments) GROUP BY order_id), "
    f"ord_rows AS (SELECT order_id, customer_id, {_ts('order_purchase_timestamp')} AS ts "
    "FROM shop_orders), "
    "fact_order_item AS (SELECT l.order_id || '_' || CAST(l.order_item_id AS VARCHAR) AS "
    "order_item_id, l.order_id, o.customer_id, l.product_id, l.seller_id, "
    "CAST(year(o.ts) * 10000 + month(o.ts) * 100 + day(o.ts) AS BIGINT) AS date_key, "
    "CAST(hour(o.ts) * 10000 + minute(o.ts) * 100 + second(o.ts) AS BIGINT) AS order_time_key, "
    "CAST(l.price AS DECIMAL(18,2)) AS price, CAST(l.freight_value AS DECIMAL(18,2)) AS "
    "freight_value, CAST(p.total AS DECIMAL(18,2)) AS total_order_value, "
    f"{_ts('l.shipping_limit_date')} AS shipping_limit_date "
    "FROM order_lines l LEFT JOIN ord_rows o ON l.order_id = o.order_id "
    "LEFT JOIN pay p ON l.order_id = p.order_id)")

FACT_PAYMENT_CTE = (
    "fact_payment AS (SELECT order_id || '_' || CAST(payment_sequential AS VARCHAR) AS "
    "payment_id, order_id, payment_sequential, payment_type, payment_installments, "
    f"{_dec('payment_value')} AS payment_value FROM order_payments)")

_BLANK = "'[\\t\\n\\v\\f\\r \\x{85}\\p{Z}]*'"

SENTIMENT_CTE = (
    "rv AS (SELECT DISTINCT src_line, review_id, review_comment_message AS m FROM "
    "order_reviews), "
    "tk AS (SELECT src_line, regexp_extract_all(lower(m), '\\p{L}+') AS toks FROM rv "
    f"WHERE m IS NOT NULL AND NOT regexp_full_match(m, {_BLANK})), "
    "ex AS (SELECT src_line, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev "
    "FROM tk, range(1, len(tk.toks) + 1) AS r(i)), "
    "lex AS (SELECT lower(term) AS term, polarity, multiplier FROM review_lexicon), "
    "contrib AS (SELECT ex.src_line, CASE WHEN m.multiplier IS NULL THEN "
    "CAST(p.polarity AS DECIMAL(12,8)) ELSE greatest(-1, least(1, "
    "CAST(p.polarity AS DECIMAL(12,8)) * CAST(m.multiplier AS DECIMAL(12,8)))) END AS w "
    "FROM ex JOIN lex p ON p.term = ex.tok AND p.polarity IS NOT NULL "
    "LEFT JOIN lex m ON m.term = ex.prev AND m.multiplier IS NOT NULL), "
    "sums AS (SELECT src_line, sum(w) AS s, count(w) AS n FROM contrib GROUP BY src_line), "
    "sentiment AS (SELECT rv.src_line, rv.review_id, CASE WHEN coalesce(n, 0) = 0 THEN "
    "'Neutral' WHEN s > 0.1 * n THEN 'Positive' WHEN s < -0.1 * n THEN 'Negative' "
    "ELSE 'Neutral' END AS sentiment_label, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE "
    "CAST(round_even(s / n, 4) AS DOUBLE) END AS sentiment_score "
    "FROM rv LEFT JOIN sums USING (src_line))")

DIM_REVIEW_CTE = (
    SENTIMENT_CTE + ", "
    "prods AS (SELECT DISTINCT order_id, product_id FROM order_lines), "
    "dim_review AS (SELECT r.review_id, r.order_id, p.product_id, r.review_score, "
    "r.review_comment_title, r.review_comment_message, s.sentiment_label, "
    f"s.sentiment_score, {_ts('r.review_creation_date')} AS review_creation_date, "
    f"{_ts('r.review_answer_timestamp')} AS review_answer_timestamp FROM order_reviews r "
    "LEFT JOIN sentiment s ON r.src_line = s.src_line LEFT JOIN prods p "
    "ON r.order_id = p.order_id)")

DAYS_LATE_CTE = (
    "order_days_late AS (SELECT order_id, "
    f"{_month('order_purchase_timestamp')} AS purchase_month, "
    f"{_days_late('order_delivered_customer_date', 'order_estimated_delivery_date')} AS "
    "days_late FROM dim_order WHERE order_status = 'delivered' AND "
    "order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT "
    "NULL), late_b AS (SELECT *, CASE WHEN days_late <= 0 THEN 'On Time' WHEN days_late <= 7 "
    "THEN '1–7 days late' ELSE '7+ days late' END AS delivery_status FROM order_days_late)")


def _trim(cte: str) -> str:
    return (f"SELECT * EXCLUDE (_lo, _hi) FROM (SELECT *, min(month) OVER () AS _lo, "
            f"max(month) OVER () AS _hi FROM {cte}) WHERE month > _lo AND month < _hi")


DIM_ORDER = f"WITH {DIM_ORDER_CTE} SELECT * FROM dim_order"
DIM_CUSTOMER = f"WITH {DIM_CUSTOMER_CTE} SELECT * FROM dim_customer"
DIM_SELLER = f"WITH {DIM_SELLER_CTE} SELECT * FROM dim_seller"
DIM_PRODUCT = f"WITH {DIM_PRODUCT_CTE} SELECT * FROM dim_product"
FACT_ORDER_ITEM = f"WITH {FACT_ORDER_ITEM_CTE} SELECT * FROM fact_order_item"
FACT_PAYMENT = f"WITH {FACT_PAYMENT_CTE} SELECT * FROM fact_payment"
SCORE_REVIEW_SENTIMENT = f"WITH {SENTIMENT_CTE} SELECT * FROM sentiment"
DIM_REVIEW = f"WITH {DIM_REVIEW_CTE} SELECT * FROM dim_review"

DIM_DATE = (
    f"WITH d AS (SELECT DISTINCT CAST({_ts('order_purchase_timestamp')} AS DATE) AS full_date "
    "FROM shop_orders) SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + "
    "day(full_date) AS BIGINT) AS date_key, full_date, CAST(year(full_date) AS INT) AS year, "
    "CAST(quarter(full_date) AS INT) AS quarter, CAST(month(full_date) AS INT) AS month, "
    "strftime(full_date, '%B') AS month_name, CAST(isodow(full_date) - 1 AS INT) AS "
    "day_of_week, strftime(full_date, '%A') AS day_name, isodow(full_date) >= 6 AS "
    "is_weekend FROM d WHERE full_date IS NOT NULL")

DIM_TIME = (
    f"WITH t AS (SELECT DISTINCT hour(x) AS h, minute(x) AS mi, second(x) AS s FROM "
    f"(SELECT {_ts('order_purchase_timestamp')} AS x FROM shop_orders) WHERE x IS NOT NULL) "
    "SELECT CAST(h * 10000 + mi * 100 + s AS BIGINT) AS time_key, "
    "lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(mi AS VARCHAR), 2, '0') || ':' || "
    "lpad(CAST(s AS VARCHAR), 2, '0') AS full_time, CAST(h AS INT) AS hour, "
    "CAST(mi AS INT) AS minute, CAST(s AS INT) AS second, CASE WHEN h BETWEEN 5 AND 11 THEN "
    "'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon' WHEN h BETWEEN 17 AND 20 THEN "
    "'Evening' ELSE 'Night' END AS time_of_day FROM t")

DIM_GEOLOCATION = (
    f"WITH g AS (SELECT {_zip('geolocation_zip_code_prefix')} AS z, * FROM geolocation) "
    "SELECT z AS zip_code_prefix, "
    "CAST(round_even(avg(CAST(geolocation_lat AS DECIMAL(30,15))), 6) AS DOUBLE) AS "
    "geolocation_lat, CAST(round_even(avg(CAST(geolocation_lng AS DECIMAL(30,15))), 6) AS "
    "DOUBLE) AS geolocation_lng, arg_min(geolocation_city, src_line) FILTER (WHERE "
    "geolocation_city IS NOT NULL) AS geolocation_city, arg_min(geolocation_state, src_line) "
    "FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state FROM g "
    "WHERE z IS NOT NULL GROUP BY z")

MONTHLY_REVENUE = (
    f"WITH {DIM_ORDER_CTE}, {FACT_ORDER_ITEM_CTE}, m AS (SELECT "
    f"{_month('o.order_purchase_timestamp')} AS month, CAST(sum(f.price) AS DECIMAL(28,2)) "
    "AS revenue FROM fact_order_item f JOIN dim_order o ON f.order_id = o.order_id WHERE "
    "o.order_purchase_timestamp IS NOT NULL GROUP BY 1) " + _trim("m"))

MONTHLY_ORDER_VOLUME = (
    f"WITH {DIM_ORDER_CTE}, m AS (SELECT {_month('order_purchase_timestamp')} AS month, "
    "count(DISTINCT order_id) AS order_count FROM dim_order WHERE order_purchase_timestamp "
    "IS NOT NULL GROUP BY 1) " + _trim("m"))

MONTHLY_NEW_CUSTOMERS = (
    f"WITH {DIM_ORDER_CTE}, f AS (SELECT customer_id, min(order_purchase_timestamp) AS t "
    "FROM dim_order WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1), m AS (SELECT "
    f"{_month('t')} AS month, count(customer_id) AS new_customers FROM f GROUP BY 1) "
    + _trim("m"))

TOP_CATEGORIES_BY_REVENUE = (
    f"WITH {DIM_PRODUCT_CTE}, {FACT_ORDER_ITEM_CTE} SELECT p.product_category_name_english "
    "AS category, CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue FROM fact_order_item f "
    "JOIN dim_product p ON f.product_id = p.product_id WHERE "
    "p.product_category_name_english IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, "
    "category LIMIT 10")

TOP_STATES_BY_ORDERS = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE} SELECT c.customer_state, "
    "count(DISTINCT o.order_id) AS order_count FROM dim_order o JOIN dim_customer c ON "
    "o.customer_id = c.customer_id WHERE c.customer_state IS NOT NULL GROUP BY 1 ORDER BY "
    "order_count DESC, customer_state LIMIT 15")

PAYMENT_MIX = (
    f"WITH {FACT_PAYMENT_CTE}, t AS (SELECT payment_type, CAST(coalesce(sum(payment_value), "
    "0) AS DECIMAL(28,2)) AS payment_value FROM fact_payment WHERE payment_type IS NOT NULL "
    "GROUP BY 1) SELECT payment_type, payment_value, CASE WHEN sum(payment_value) OVER () = 0 "
    "THEN NULL ELSE 100.0 * CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER () "
    "AS DOUBLE) END AS pct FROM t")

ORDER_DAYS_LATE = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE} SELECT order_id, purchase_month, days_late, "
    "delivery_status FROM late_b")

DELIVERY_PERFORMANCE = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, b(delivery_status) AS (VALUES ('On Time'), "
    "('1–7 days late'), ('7+ days late')), c AS (SELECT b.delivery_status, count(l.order_id) "
    "AS order_count FROM b LEFT JOIN late_b l USING (delivery_status) GROUP BY 1) "
    "SELECT delivery_status, order_count, CASE WHEN sum(order_count) OVER () = 0 THEN NULL "
    "ELSE 100.0 * order_count / sum(order_count) OVER () END AS pct FROM c")

MONTHLY_DELIVERY_DELAY = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, m AS (SELECT purchase_month AS month, "
    "avg(days_late) AS avg_days_late, avg(days_late) > 0 AS is_late FROM late_b WHERE "
    "purchase_month IS NOT NULL GROUP BY 1) " + _trim("m"))

REVIEW_SCORE_DISTRIBUTION = (
    f"WITH {DIM_REVIEW_CTE} SELECT review_score, count(*) AS review_count FROM dim_review "
    "WHERE review_score IS NOT NULL GROUP BY 1")

LOW_REVIEW_SHARE = (
    f"WITH {DIM_REVIEW_CTE} SELECT CASE WHEN count(review_score) = 0 THEN NULL ELSE "
    "100.0 * count_if(review_score IN (1, 2)) / count(review_score) END AS pct_low "
    "FROM dim_review")

CUSTOMER_RETENTION = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, p AS (SELECT c.customer_unique_id, "
    "count(DISTINCT o.order_id) AS n FROM dim_order o JOIN dim_customer c ON o.customer_id = "
    "c.customer_id GROUP BY 1), s AS (SELECT 'One-time' AS segment, count_if(n = 1) AS "
    "customers FROM p UNION ALL SELECT 'Repeat (2+)', count_if(n >= 2) FROM p) SELECT "
    "segment, customers, CASE WHEN sum(customers) OVER () = 0 THEN NULL ELSE 100.0 * "
    "customers / sum(customers) OVER () END AS pct FROM s")

SENTIMENT_BREAKDOWN = (
    f"WITH {DIM_REVIEW_CTE}, c AS (SELECT sentiment_label, count(*) AS review_count FROM "
    "dim_review GROUP BY 1) SELECT sentiment_label, review_count, 100.0 * review_count / "
    "sum(review_count) OVER () AS pct FROM c")

LOW_RATED_CATEGORIES = (
    f"WITH {DIM_REVIEW_CTE}, {DIM_PRODUCT_CTE}, c AS (SELECT "
    "p.product_category_name_english AS category, count(r.review_score) AS total_reviews, "
    "count_if(r.review_score <= 2) AS low_reviews FROM dim_review r JOIN dim_product p ON "
    "r.product_id = p.product_id WHERE p.product_category_name_english IS NOT NULL GROUP BY 1) "
    "SELECT category, total_reviews, low_reviews, 100.0 * low_reviews / total_reviews AS "
    "pct_low FROM c WHERE total_reviews >= 100 ORDER BY pct_low DESC, category LIMIT 10")

MONTHLY_REVENUE_BY_STATE = (
    f"WITH {FACT_ORDER_ITEM_CTE}, {DIM_CUSTOMER_CTE} SELECT make_date(CAST(date_key // "
    "10000 AS INT), CAST(date_key // 100 % 100 AS INT), 1) AS month, c.customer_state, "
    "CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT f.order_id) AS "
    "order_count FROM fact_order_item f JOIN dim_customer c ON f.customer_id = "
    "c.customer_id WHERE f.date_key IS NOT NULL AND c.customer_state IS NOT NULL "
    "GROUP BY 1, 2")

MONTHLY_REVENUE_BY_CATEGORY = (
    f"WITH {FACT_ORDER_ITEM_CTE}, {DIM_PRODUCT_CTE} SELECT make_date(CAST(date_key // "
    "10000 AS INT), CAST(date_key // 100 % 100 AS INT), 1) AS month, "
    "p.product_category_name_english AS category, CAST(sum(f.price) AS DECIMAL(28,2)) AS "
    "revenue, count(*) AS item_count FROM fact_order_item f JOIN dim_product p ON "
    "f.product_id = p.product_id WHERE f.date_key IS NOT NULL AND "
    "p.product_category_name_english IS NOT NULL GROUP BY 1, 2")

CATEGORY_SHARE_TREND = (
    f"WITH m AS ({MONTHLY_REVENUE_BY_CATEGORY}) SELECT month, category, revenue, "
    "CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL ELSE 100.0 * "
    "CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END "
    "AS month_share, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INT) "
    "AS rank_in_month FROM m")

TOP_SELLERS_BY_REVENUE = (
    f"WITH {FACT_ORDER_ITEM_CTE}, {DIM_SELLER_CTE}, s AS (SELECT seller_id, "
    "CAST(sum(price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS order_count "
    "FROM fact_order_item GROUP BY 1 ORDER BY revenue DESC, seller_id LIMIT 20) SELECT "
    "s.seller_id, d.seller_state, s.revenue, s.order_count FROM s LEFT JOIN dim_seller d "
    "ON s.seller_id = d.seller_id")

DELIVERY_PERFORMANCE_BY_STATE = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {DAYS_LATE_CTE} SELECT c.customer_state, "
    "count(*) AS order_count, count_if(days_late <= 0) AS on_time, count_if(days_late "
    "BETWEEN 1 AND 7) AS late_1_7, count_if(days_late >= 8) AS late_8_plus, avg(days_late) "
    "AS avg_days_late FROM late_b l JOIN dim_order o ON l.order_id = o.order_id JOIN "
    "dim_customer c ON o.customer_id = c.customer_id WHERE c.customer_state IS NOT NULL "
    "GROUP BY 1")

BASKET_SIZE_DISTRIBUTION = (
    "WITH o AS (SELECT order_id, count(DISTINCT order_item_id) AS items FROM order_lines "
    "GROUP BY 1), c AS (SELECT items, count(*) AS order_count FROM o GROUP BY 1) SELECT "
    "items, order_count, 100.0 * order_count / sum(order_count) OVER () AS pct FROM c")

INSTALLMENTS_BY_PAYMENT_TYPE = (
    f"WITH {FACT_PAYMENT_CTE} SELECT payment_type, payment_installments, count(*) AS "
    "payment_count, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_value, "
    "avg(CAST(payment_value AS DOUBLE)) AS avg_value FROM fact_payment WHERE payment_type "
    "IS NOT NULL AND payment_installments IS NOT NULL GROUP BY 1, 2")

REVIEW_SCORE_BY_DELAY = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, b(delivery_status) AS (VALUES ('On Time'), "
    "('1–7 days late'), ('7+ days late')), r AS (SELECT DISTINCT src_line, order_id, "
    "review_score FROM order_reviews WHERE review_score IS NOT NULL), j AS (SELECT "
    "l.delivery_status, r.review_score FROM r JOIN late_b l ON r.order_id = l.order_id) "
    "SELECT b.delivery_status, count(j.review_score) AS review_count, avg(j.review_score) "
    "AS avg_score, CASE WHEN count(j.review_score) = 0 THEN NULL ELSE 100.0 * "
    "count_if(j.review_score IN (1, 2)) / count(j.review_score) END AS pct_low FROM b LEFT "
    "JOIN j USING (delivery_status) GROUP BY 1")

ORDERS_BY_WEEKDAY_HOUR = (
    f"WITH {DIM_ORDER_CTE} SELECT CAST(isodow(order_purchase_timestamp) - 1 AS INT) AS "
    "day_of_week, CAST(hour(order_purchase_timestamp) AS INT) AS hour, count(DISTINCT "
    "order_id) AS order_count FROM dim_order WHERE order_purchase_timestamp IS NOT NULL "
    "GROUP BY 1, 2")

ORDER_STATUS_MIX_MONTHLY = (
    f"WITH {DIM_ORDER_CTE}, c AS (SELECT {_month('order_purchase_timestamp')} AS month, "
    "order_status, count(*) AS order_count FROM dim_order WHERE order_purchase_timestamp IS "
    "NOT NULL GROUP BY 1, 2) SELECT month, order_status, order_count, 100.0 * order_count / "
    "sum(order_count) OVER (PARTITION BY month) AS pct FROM c")

PAYMENT_RECONCILIATION = (
    "WITH l AS (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0) + "
    "coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS it FROM (SELECT DISTINCT "
    "order_id, price, freight_value, src_line FROM order_lines) GROUP BY 1), p AS (SELECT "
    f"order_id, coalesce(sum({_dec('payment_value')}), 0) AS pt FROM (SELECT DISTINCT "
    "order_id, payment_value, src_line FROM order_payments) GROUP BY 1), j AS (SELECT "
    "coalesce(l.order_id, p.order_id) AS order_id, CAST(coalesce(it, 0) AS DECIMAL(28,2)) "
    "AS items_total, CAST(coalesce(pt, 0) AS DECIMAL(28,2)) AS paid_total, l.order_id IS "
    "NOT NULL AS has_lines, p.order_id IS NOT NULL AS has_payments FROM l FULL JOIN p ON "
    "l.order_id = p.order_id) SELECT order_id, items_total, paid_total, CAST(paid_total - "
    "items_total AS DECIMAL(28,2)) AS difference, has_lines, has_payments FROM j WHERE "
    "paid_total <> items_total")

REVENUE_BY_TIME_OF_DAY = (
    f"WITH {FACT_ORDER_ITEM_CTE} SELECT CASE WHEN order_time_key // 10000 BETWEEN 5 AND 11 "
    "THEN 'Morning' WHEN order_time_key // 10000 BETWEEN 12 AND 16 THEN 'Afternoon' WHEN "
    "order_time_key // 10000 BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS "
    "time_of_day, count(*) AS item_count, CAST(sum(price) AS DECIMAL(28,2)) AS revenue "
    "FROM fact_order_item WHERE order_time_key IS NOT NULL GROUP BY 1")

REVENUE_GROWTH_MOM = (
    f"WITH {DIM_ORDER_CTE}, {FACT_ORDER_ITEM_CTE}, m AS (SELECT "
    f"{_month('o.order_purchase_timestamp')} AS month, CAST(sum(f.price) AS DECIMAL(28,2)) "
    "AS revenue FROM fact_order_item f JOIN dim_order o ON f.order_id = o.order_id WHERE "
    "o.order_purchase_timestamp IS NOT NULL GROUP BY 1) SELECT a.month, a.revenue, "
    "b.revenue AS prev_revenue, CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL "
    "ELSE 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS "
    "growth_pct FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)")

REVIEW_RESPONSE_TIME = (
    f"WITH r AS (SELECT DISTINCT src_line, {_ts('review_creation_date')} AS c, "
    f"{_ts('review_answer_timestamp')} AS a FROM order_reviews) SELECT {_month('c')} AS "
    "month, count(*) AS review_count, count(a) AS answered, avg(date_diff('microsecond', "
    "c, a) / 3600000000.0) AS avg_response_hours FROM r WHERE c IS NOT NULL GROUP BY 1")

_LINE_TABLES = ["shop_orders", "buyers", "sellers", "products", "geolocation",
                "order_lines", "order_payments", "order_reviews"]

TABLE_ROW_COUNTS = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT src_line) AS "
     f"distinct_lines FROM {t}" for t in _LINE_TABLES]
    + [f"SELECT '{t}', count(*), count(*) FROM {t}"
       for t in ("category_translation", "review_lexicon")])

EXTRACT_SOURCES = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, count(*) AS row_count FROM {t}" for name, t in [
        ("customers", "buyers"), ("geolocation", "geolocation"), ("order_items", "order_lines"),
        ("order_payments", "order_payments"), ("order_reviews", "order_reviews"),
        ("orders", "shop_orders"), ("products", "products"), ("sellers", "sellers"),
        ("category_translation", "category_translation")])

_TIME_CHECKS = ([("shop_orders", c) for c in _TIMES]
                + [("order_lines", "shipping_limit_date"),
                   ("order_reviews", "review_creation_date"),
                   ("order_reviews", "review_answer_timestamp")])
_OTHER_CHECKS = [
    ("buyers", "customer_zip_code_prefix", "regexp_full_match({c}, '[0-9]+(\\.0+)?')"),
    ("sellers", "seller_zip_code_prefix", "regexp_full_match({c}, '[0-9]+(\\.0+)?')"),
    ("geolocation", "geolocation_zip_code_prefix", "regexp_full_match({c}, '[0-9]+(\\.0+)?')"),
    ("order_payments", "payment_value",
     "regexp_full_match({c}, '[0-9]+(\\.[0-9]{{1,2}})?')"),
] + [("products", c, "(NOT isnan({c}) AND {c} = floor({c}))") for c in
     ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]]

SOURCE_VALUE_QUARANTINE = " UNION ".join(
    [f"SELECT '{t}' AS table_name, src_line, '{c}' AS column_name, CAST({c} AS VARCHAR) AS "
     f"raw_value FROM {t} WHERE {c} IS NOT NULL AND {_ts(c)} IS NULL" for t, c in _TIME_CHECKS]
    + [f"SELECT '{t}', src_line, '{c}', CAST({c} AS VARCHAR) FROM {t} WHERE {c} IS NOT NULL "
       f"AND NOT coalesce({rule.format(c=c)}, false)" for t, c, rule in _OTHER_CHECKS])

_RELATIONS = [
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "order_id", False),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id", False),
    ("order_lines.seller_id", "order_lines", "seller_id", "sellers", "seller_id", False),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id", False),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id", False),
    ("shop_orders.customer_id", "shop_orders", "customer_id", "buyers", "customer_id", False),
    ("buyers.zip", "buyers", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", True),
    ("sellers.zip", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", True),
]


def _relation(name, table, col, target, tcol, as_zip):
    v = _zip(col) if as_zip else col
    tv = _zip(tcol) if as_zip else tcol
    return (f"SELECT '{name}' AS relation, count(*) AS checked_rows, count_if(t.v IS NULL) AS "
            f"orphan_rows, count(DISTINCT CASE WHEN t.v IS NULL THEN r.v END) AS orphan_keys "
            f"FROM (SELECT DISTINCT src_line, {v} AS v FROM {table}) r LEFT JOIN (SELECT "
            f"DISTINCT {tv} AS v FROM {target}) t ON r.v = t.v WHERE r.v IS NOT NULL")


REFERENCE_INTEGRITY_REPORT = " UNION ALL ".join(_relation(*r) for r in _RELATIONS)

_NATURAL_KEYS = {
    "shop_orders": ["order_id"], "buyers": ["customer_id"], "sellers": ["seller_id"],
    "products": ["product_id"], "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["review_id"],
}


def _dup(table, keys):
    k = ", ".join(keys)
    content = ", ".join(c for c, _ in SOURCE_COLUMNS[table] if c != "src_line")
    return (f"SELECT '{table}' AS table_name, sum(n_rows) AS rows, sum(n_rows) - sum(n_lines) "
            f"AS repeated_lines, count(*) AS keys, count_if(n_lines >= 2) AS repeated_keys, "
            f"count_if(n_versions >= 2) AS conflicting_keys FROM (SELECT {k}, count(*) AS "
            f"n_rows, count(DISTINCT src_line) AS n_lines, count(DISTINCT "
            f"row({content})) AS n_versions FROM {table} GROUP BY {k})")


DUPLICATE_KEY_REPORT = " UNION ALL ".join(_dup(t, k) for t, k in _NATURAL_KEYS.items())

_STAR_CTES = ", ".join([DIM_ORDER_CTE, DIM_CUSTOMER_CTE, DIM_SELLER_CTE, DIM_PRODUCT_CTE,
                        FACT_ORDER_ITEM_CTE, FACT_PAYMENT_CTE])

STAR_KEY_CHECKS = (
    f"WITH {_STAR_CTES}, dim_date AS ({DIM_DATE}), dim_time AS ({DIM_TIME}), "
    f"dim_geolocation AS ({DIM_GEOLOCATION}), dups AS ("
    + " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {d} GROUP BY {k} HAVING count(*) > 1" for d, k in [
            ("dim_customer", "customer_id"), ("dim_seller", "seller_id"),
            ("dim_product", "product_id"), ("dim_date", "date_key"), ("dim_time", "time_key"),
            ("dim_geolocation", "zip_code_prefix"), ("dim_order", "order_id")])
    + ") SELECT 'dim_keys_unique' AS check_name, coalesce(sum(n), 0) AS failing_rows FROM dups"
    + "".join(
        f" UNION ALL SELECT '{name}', count(*) FROM {fact} f WHERE f.{col} IS NOT NULL AND "
        f"f.{col} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)"
        for name, fact, col, dim, key in [
            ("fact_order", "fact_order_item", "order_id", "dim_order", "order_id"),
            ("fact_customer", "fact_order_item", "customer_id", "dim_customer", "customer_id"),
            ("fact_product", "fact_order_item", "product_id", "dim_product", "product_id"),
            ("fact_seller", "fact_order_item", "seller_id", "dim_seller", "seller_id"),
            ("fact_date", "fact_order_item", "date_key", "dim_date", "date_key"),
            ("fact_time", "fact_order_item", "order_time_key", "dim_time", "time_key"),
            ("payment_order", "fact_payment", "order_id", "dim_order", "order_id")]))


def _last(table, key):
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY src_line DESC) AS _rn FROM {table}) WHERE _rn = 1)")


MERGE_ORDER_UPDATES = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _TIMES)
    + f", src_line FROM {_last('shop_orders', 'order_id')}")

MERGE_CUSTOMER_UPDATES = (
    f"SELECT customer_id, customer_unique_id, {_zip('customer_zip_code_prefix')} AS "
    "customer_zip_code_prefix, customer_city, customer_state, src_line FROM "
    f"{_last('buyers', 'customer_id')}")

_PEOPLE = ("people AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, "
           "c.customer_unique_id AS person, c.customer_state FROM dim_order o JOIN "
           "dim_customer c ON o.customer_id = c.customer_id)")

SELLER_SCORECARD = (
    f"WITH {DIM_ORDER_CTE}, {DIM_SELLER_CTE}, {FACT_ORDER_ITEM_CTE}, {DAYS_LATE_CTE}, "
    "so AS (SELECT DISTINCT seller_id, order_id FROM fact_order_item), "
    "rv AS (SELECT DISTINCT src_line, order_id, review_score FROM order_reviews), "
    "base AS (SELECT seller_id, count(DISTINCT order_id) AS order_count, count(*) AS "
    "item_count, CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(sum(freight_value) AS "
    "DECIMAL(28,2)) AS freight FROM fact_order_item GROUP BY 1), "
    "rs AS (SELECT so.seller_id, avg(rv.review_score) AS avg_review_score FROM so JOIN rv ON "
    "so.order_id = rv.order_id GROUP BY 1), "
    "ls AS (SELECT so.seller_id, avg(CASE WHEN l.days_late > 0 THEN 1.0 ELSE 0.0 END) AS "
    "late_share FROM so JOIN order_days_late l ON so.order_id = l.order_id GROUP BY 1) "
    "SELECT b.seller_id, d.seller_state, b.order_count, b.item_count, b.revenue, b.freight, "
    "rs.avg_review_score, ls.late_share FROM base b LEFT JOIN dim_seller d USING (seller_id) "
    "LEFT JOIN rs USING (seller_id) LEFT JOIN ls USING (seller_id)")

DELIVERY_DISTANCE = (
    f"WITH {DIM_CUSTOMER_CTE}, {DIM_SELLER_CTE}, {FACT_ORDER_ITEM_CTE}, "
    f"geo AS ({DIM_GEOLOCATION}), p AS (SELECT order_id, seller_id, min(customer_id) AS "
    "customer_id FROM fact_order_item WHERE customer_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT p.order_id, p.seller_id, c.customer_zip_code_prefix AS customer_zip, "
    "s.seller_zip_code_prefix AS seller_zip, 2 * 6371.0 * asin(sqrt(least(1.0, "
    "pow(sin(radians(sg.geolocation_lat - cg.geolocation_lat) / 2), 2) + "
    "cos(radians(cg.geolocation_lat)) * cos(radians(sg.geolocation_lat)) * "
    "pow(sin(radians(sg.geolocation_lng - cg.geolocation_lng) / 2), 2)))) AS distance_km "
    "FROM p JOIN dim_customer c ON p.customer_id = c.customer_id JOIN dim_seller s ON "
    "p.seller_id = s.seller_id JOIN geo cg ON cg.zip_code_prefix = c.customer_zip_code_prefix "
    "JOIN geo sg ON sg.zip_code_prefix = s.seller_zip_code_prefix")

NEAREST_SELLER_BY_CATEGORY = (
    f"WITH {DIM_CUSTOMER_CTE}, {DIM_SELLER_CTE}, {DIM_PRODUCT_CTE}, "
    f"geo AS ({DIM_GEOLOCATION}), a AS (SELECT customer_zip_code_prefix AS customer_zip, "
    "count(*) AS customer_count FROM dim_customer GROUP BY 1), s AS (SELECT DISTINCT "
    "l.seller_id, p.product_category_name_english AS category, g.geolocation_lat AS lat, "
    "g.geolocation_lng AS lng FROM order_lines l JOIN dim_product p ON l.product_id = "
    "p.product_id JOIN dim_seller d ON d.seller_id = l.seller_id JOIN geo g ON "
    "g.zip_code_prefix = d.seller_zip_code_prefix WHERE p.product_category_name_english IS NOT "
    "NULL), m AS (SELECT customer_zip, category, seller_id, customer_count, 2 * 6371.0 * "
    "asin(sqrt(least(1.0, pow(sin(radians(lat - geolocation_lat) / 2), 2) + "
    "cos(radians(geolocation_lat)) * cos(radians(lat)) * "
    "pow(sin(radians(lng - geolocation_lng) / 2), 2)))) AS distance_km FROM a JOIN geo ON "
    "zip_code_prefix = customer_zip CROSS JOIN s WHERE lat + lng + geolocation_lat + "
    "geolocation_lng IS NOT NULL) SELECT customer_zip, category, seller_id, distance_km, "
    "customer_count FROM m QUALIFY row_number() OVER (PARTITION BY customer_zip, category "
    "ORDER BY distance_km, seller_id) = 1")

AVERAGE_ORDER_VALUE_MONTHLY = (
    f"WITH {DIM_ORDER_CTE}, l AS (SELECT DISTINCT order_id, price, freight_value, src_line "
    f"FROM order_lines), m AS (SELECT {_month('o.order_purchase_timestamp')} AS month, "
    "count(DISTINCT l.order_id) AS order_count, CAST(sum(coalesce(CAST(l.price AS "
    "DECIMAL(18,2)), 0) + coalesce(CAST(l.freight_value AS DECIMAL(18,2)), 0)) AS "
    "DECIMAL(28,2)) AS revenue FROM l JOIN dim_order o ON l.order_id = o.order_id WHERE "
    "o.order_purchase_timestamp IS NOT NULL GROUP BY 1) SELECT month, order_count, revenue, "
    "CAST(revenue AS DOUBLE) / order_count AS avg_order_value FROM m")

FREIGHT_RATIO_BY_CATEGORY = (
    f"WITH {DIM_PRODUCT_CTE}, l AS (SELECT DISTINCT product_id, price, freight_value, "
    "src_line FROM order_lines), c AS (SELECT p.product_category_name_english AS category, "
    "count(*) AS item_count, CAST(coalesce(sum(CAST(l.price AS DECIMAL(18,2))), 0) AS "
    "DECIMAL(28,2)) AS price_total, CAST(coalesce(sum(CAST(l.freight_value AS "
    "DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS freight_total FROM l JOIN dim_product p ON "
    "l.product_id = p.product_id WHERE p.product_category_name_english IS NOT NULL "
    "GROUP BY 1) SELECT *, CASE WHEN price_total = 0 THEN NULL ELSE CAST(freight_total AS "
    "DOUBLE) / CAST(price_total AS DOUBLE) END AS freight_ratio FROM c")

SENTIMENT_BY_CATEGORY = (
    f"WITH {DIM_REVIEW_CTE}, {DIM_PRODUCT_CTE}, c AS (SELECT "
    "p.product_category_name_english AS category, r.sentiment_label, count(*) AS "
    "review_count FROM dim_review r JOIN dim_product p ON r.product_id = p.product_id WHERE "
    "p.product_category_name_english IS NOT NULL GROUP BY 1, 2) SELECT category, "
    "sentiment_label, review_count, 100.0 * review_count / sum(review_count) OVER "
    "(PARTITION BY category) AS pct FROM c")

REPEAT_CUSTOMERS_BY_STATE = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {_PEOPLE}, n AS (SELECT person, "
    "count(DISTINCT order_id) AS orders FROM people GROUP BY 1), ps AS (SELECT DISTINCT "
    "person, customer_state FROM people WHERE customer_state IS NOT NULL) SELECT "
    "customer_state, count(*) AS customers, count_if(orders >= 2) AS repeat_customers, "
    "100.0 * count_if(orders >= 2) / count(*) AS repeat_pct FROM ps JOIN n USING (person) "
    "GROUP BY 1")

COHORT_RETENTION_MONTHLY = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {_PEOPLE}, pm AS (SELECT DISTINCT person, "
    f"{_month('ts')} AS month FROM people WHERE ts IS NOT NULL AND person IS NOT NULL), "
    "co AS (SELECT person, min(month) AS cohort_month FROM pm GROUP BY 1), sz AS (SELECT "
    "cohort_month, count(*) AS cohort_size FROM co GROUP BY 1), a AS (SELECT co.cohort_month, "
    "CAST((year(pm.month) - year(co.cohort_month)) * 12 + month(pm.month) - "
    "month(co.cohort_month) AS INT) AS months_since, count(*) AS active FROM pm JOIN co USING "
    "(person) GROUP BY 1, 2) SELECT a.cohort_month, a.months_since, sz.cohort_size, a.active, "
    "a.active / sz.cohort_size AS retention FROM a JOIN sz USING (cohort_month)")

PRODUCT_RANK_IN_CATEGORY = (
    f"WITH {FACT_ORDER_ITEM_CTE}, {DIM_PRODUCT_CTE}, pr AS (SELECT f.product_id, "
    "p.product_category_name_english AS category, CAST(coalesce(sum(f.price), 0) AS "
    "DECIMAL(28,2)) AS revenue, count(*) AS item_count FROM fact_order_item f JOIN "
    "dim_product p ON f.product_id = p.product_id WHERE p.product_category_name_english IS "
    "NOT NULL GROUP BY 1, 2), r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER "
    "BY revenue DESC) AS INT) AS rank FROM pr) SELECT category, product_id, revenue, "
    "item_count, rank FROM r WHERE rank <= 10")

STATE_TO_STATE_FLOWS = (
    f"WITH {FACT_ORDER_ITEM_CTE}, {DIM_SELLER_CTE}, {DIM_CUSTOMER_CTE} SELECT s.seller_state, "
    "c.customer_state, count(*) AS item_count, count(DISTINCT f.order_id) AS order_count, "
    "CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue, s.seller_state = c.customer_state AS "
    "same_state FROM fact_order_item f JOIN dim_seller s ON f.seller_id = s.seller_id JOIN "
    "dim_customer c ON f.customer_id = c.customer_id WHERE s.seller_state IS NOT NULL AND "
    "c.customer_state IS NOT NULL GROUP BY 1, 2")


def _hours(a, b):
    return f"date_diff('microsecond', {a}, {b}) / 3600000000.0"


FULFILLMENT_STAGE_TIMES = (
    f"WITH {DIM_ORDER_CTE} SELECT {_month('order_purchase_timestamp')} AS month, count(*) AS "
    f"order_count, avg({_hours('order_purchase_timestamp', 'order_approved_at')}) AS "
    f"approve_hours, avg({_hours('order_approved_at', 'order_delivered_carrier_date')}) AS "
    "carrier_hours, avg("
    f"{_hours('order_delivered_carrier_date', 'order_delivered_customer_date')}) AS "
    "deliver_hours, avg("
    f"{_hours('order_purchase_timestamp', 'order_delivered_customer_date')}) AS total_hours "
    "FROM dim_order WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1")

LATE_DELIVERY_BY_SELLER = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, so AS (SELECT DISTINCT seller_id, order_id FROM "
    "order_lines), s AS (SELECT so.seller_id, count(*) AS orders, count_if(l.days_late > 0) "
    "AS late_orders FROM so JOIN order_days_late l ON so.order_id = l.order_id GROUP BY 1) "
    "SELECT seller_id, orders, late_orders, 100.0 * late_orders / orders AS pct_late FROM s "
    "WHERE orders >= 30 ORDER BY pct_late DESC, seller_id LIMIT 20")

ACTIVE_SELLERS_MONTHLY = (
    f"WITH {FACT_ORDER_ITEM_CTE}, sm AS (SELECT seller_id, make_date(CAST(date_key // 10000 "
    "AS INT), CAST(date_key // 100 % 100 AS INT), 1) AS month, sum(price) AS r FROM "
    "fact_order_item WHERE date_key IS NOT NULL GROUP BY 1, 2), fm AS (SELECT seller_id, "
    "min(month) AS first_month FROM sm GROUP BY 1) SELECT month, count(*) AS active_sellers, "
    "count_if(month = first_month) AS new_sellers, CAST(sum(r) AS DOUBLE) / count(*) AS "
    "revenue_per_seller FROM sm JOIN fm USING (seller_id) GROUP BY 1")

REPEAT_PURCHASE_GAPS = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {_PEOPLE}, s AS (SELECT person AS "
    "customer_unique_id, order_id, lag(order_id) OVER w AS prev_order_id, CAST(row_number() "
    "OVER w AS INT) AS order_number, date_diff('microsecond', lag(ts) OVER w, ts) / "
    "86400000000.0 AS gap_days FROM people WHERE ts IS NOT NULL AND person IS NOT NULL "
    "WINDOW w AS (PARTITION BY person ORDER BY ts, order_id)) SELECT * FROM s WHERE "
    "order_number >= 2")

RFM_SEGMENTS = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {FACT_PAYMENT_CTE}, {_PEOPLE}, "
    "paid AS (SELECT order_id, sum(payment_value) AS v FROM fact_payment GROUP BY 1), "
    "ref AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 AS d FROM dim_order), "
    "pp AS (SELECT person AS customer_unique_id, CAST((SELECT d FROM ref) - "
    "max(CAST(ts AS DATE)) AS INT) AS recency_days, count(DISTINCT p.order_id) AS frequency, "
    "CAST(coalesce(sum(paid.v), 0) AS DECIMAL(28,2)) AS monetary FROM people p LEFT JOIN "
    "paid ON p.order_id = paid.order_id WHERE ts IS NOT NULL AND person IS NOT NULL "
    "GROUP BY 1) SELECT customer_unique_id, recency_days, frequency, monetary, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY -recency_days) - 1) / count(*) OVER ()) AS "
    "INT) AS r_score, CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) "
    "OVER ()) AS INT) AS f_score, CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / "
    "count(*) OVER ()) AS INT) AS m_score FROM pp")


def _long(name: str, sql: str, label: str, measures: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS kpi, {label} AS label, '{m}' AS measure, CAST({m} AS DOUBLE) AS "
        f"value FROM ({sql})" for m in measures)


def _month_label() -> str:
    return "strftime(month, '%Y-%m-%d')"


KPI_REPORT = " UNION ALL ".join([
    _long("monthly_revenue", MONTHLY_REVENUE, _month_label(), ["revenue"]),
    _long("monthly_order_volume", MONTHLY_ORDER_VOLUME, _month_label(), ["order_count"]),
    _long("monthly_new_customers", MONTHLY_NEW_CUSTOMERS, _month_label(), ["new_customers"]),
    _long("top_categories_by_revenue", TOP_CATEGORIES_BY_REVENUE, "category", ["revenue"]),
    _long("top_states_by_orders", TOP_STATES_BY_ORDERS, "customer_state", ["order_count"]),
    _long("payment_mix", PAYMENT_MIX, "payment_type", ["payment_value", "pct"]),
    _long("delivery_performance", DELIVERY_PERFORMANCE, "delivery_status",
          ["order_count", "pct"]),
    _long("monthly_delivery_delay", MONTHLY_DELIVERY_DELAY, _month_label(),
          ["avg_days_late", "is_late"]),
    _long("review_score_distribution", REVIEW_SCORE_DISTRIBUTION,
          "CAST(review_score AS VARCHAR)", ["review_count"]),
    _long("low_review_share", LOW_REVIEW_SHARE, "''", ["pct_low"]),
    _long("customer_retention", CUSTOMER_RETENTION, "segment", ["customers", "pct"]),
    _long("sentiment_breakdown", SENTIMENT_BREAKDOWN, "sentiment_label",
          ["review_count", "pct"]),
    _long("low_rated_categories", LOW_RATED_CATEGORIES, "category",
          ["total_reviews", "low_reviews", "pct_low"]),
])

CATEGORY_DELIVERY_DELAY = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, {FACT_ORDER_ITEM_CTE}, {DIM_PRODUCT_CTE}, "
    "oc AS (SELECT DISTINCT f.order_id, p.product_category_name_english AS category FROM "
    "fact_order_item f JOIN dim_product p ON f.product_id = p.product_id WHERE "
    "p.product_category_name_english IS NOT NULL) SELECT l.purchase_month AS month, "
    "oc.category, count(*) AS order_count, avg(l.days_late) AS avg_days_late, "
    "avg(CASE WHEN l.days_late > 0 THEN 1.0 ELSE 0.0 END) AS late_share FROM oc JOIN "
    "order_days_late l ON oc.order_id = l.order_id WHERE l.purchase_month IS NOT NULL "
    "GROUP BY 1, 2")

SELLER_SENTIMENT_TREND = (
    f"WITH {SENTIMENT_CTE}, so AS (SELECT DISTINCT seller_id, order_id FROM order_lines), "
    f"r AS (SELECT DISTINCT src_line, order_id, {_month(_ts('review_creation_date'))} AS "
    "month FROM order_reviews) SELECT r.month, so.seller_id, count(*) AS review_count, "
    "avg(CASE WHEN s.sentiment_label = 'Negative' THEN 1.0 ELSE 0.0 END) AS negative_share "
    "FROM r JOIN sentiment s ON r.src_line = s.src_line JOIN so ON r.order_id = so.order_id "
    "WHERE r.month IS NOT NULL GROUP BY 1, 2")

PAYMENT_INSTALLMENT_TREND = (
    f"WITH {DIM_ORDER_CTE}, {FACT_PAYMENT_CTE} SELECT "
    f"{_month('o.order_purchase_timestamp')} AS month, count(*) AS payment_count, "
    "avg(p.payment_installments) AS avg_installments, CASE WHEN sum(p.payment_value) = 0 "
    "THEN NULL ELSE CAST(sum(CASE WHEN p.payment_type = 'credit_card' THEN p.payment_value "
    "END) AS DOUBLE) / CAST(sum(p.payment_value) AS DOUBLE) END AS card_value_share FROM "
    "fact_payment p JOIN dim_order o ON p.order_id = o.order_id WHERE "
    "o.order_purchase_timestamp IS NOT NULL GROUP BY 1")

_PRODUCT_BASKETS = "b AS (SELECT DISTINCT order_id, product_id FROM order_lines)"

PRODUCT_ASSOCIATION_RULES = (
    f"WITH {_PRODUCT_BASKETS}, n AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1), "
    "t AS (SELECT count(DISTINCT order_id) AS total FROM b), "
    "p AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS pair_orders FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.product_id != y.product_id GROUP BY 1, 2 HAVING count(*) >= 2) "
    "SELECT a, c, pair_orders, pair_orders / total, pair_orders / na.k, "
    "(pair_orders / na.k) / (nc.k / total) FROM p, t, n na, n nc "
    "WHERE na.product_id = a AND nc.product_id = c")

SELLER_RESPONSE_TO_REVIEWS = (
    f"WITH {DIM_ORDER_CTE}, s AS (SELECT DISTINCT order_id, seller_id FROM order_lines), "
    f"r AS (SELECT DISTINCT src_line, order_id, {_ts('review_creation_date')} AS moment FROM order_reviews "
    "WHERE review_score IN (1, 2)), "
    "d AS (SELECT seller_id, order_id, order_delivered_customer_date AS moment FROM dim_order JOIN s USING (order_id) "
    "WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL), "
    "f AS (SELECT r.src_line, s.seller_id, r.moment, min(d.moment) AS next_at FROM r JOIN s USING (order_id) "
    "LEFT JOIN d ON d.seller_id = s.seller_id AND d.order_id != r.order_id AND d.moment > r.moment "
    "WHERE r.moment IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT seller_id, count(*), count(next_at), avg(date_diff('microsecond', moment, next_at) / 86400000000.0) "
    "FROM f GROUP BY 1")

CUSTOMER_ADDRESS_HISTORY = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, o AS (SELECT customer_unique_id AS u, order_id, "
    "order_purchase_timestamp AS moment, customer_zip_code_prefix AS z, customer_city AS city, customer_state AS state "
    "FROM dim_order JOIN dim_customer USING (customer_id) "
    "WHERE order_purchase_timestamp IS NOT NULL AND customer_zip_code_prefix IS NOT NULL), "
    "m AS (SELECT *, lag(z) OVER (PARTITION BY u ORDER BY moment, order_id) IS DISTINCT FROM z AS moved FROM o), "
    "q AS (SELECT *, sum(CAST(moved AS BIGINT)) OVER (PARTITION BY u ORDER BY moment, order_id) AS no FROM m), "
    "g AS (SELECT u, no, z, max(city) FILTER (WHERE moved) AS city, max(state) FILTER (WHERE moved) AS state, "
    "min(moment) AS valid_from, count(*) AS n FROM q GROUP BY u, no, z) "
    "SELECT u, no, z, city, state, valid_from, lead(valid_from) OVER (PARTITION BY u ORDER BY no), n FROM g")

DAILY_SALES_ANOMALIES = (
    f"WITH {FACT_ORDER_ITEM_CTE}, s AS (SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, "
    "sum(coalesce(price, 0)) AS v FROM fact_order_item WHERE date_key IS NOT NULL GROUP BY 1), "
    "c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s), "
    "f AS (SELECT day, coalesce(v, 0) AS v FROM c LEFT JOIN s USING (day)), "
    "w AS (SELECT a.day, a.v, CASE WHEN count(b.v) = 28 THEN avg(CAST(b.v AS DOUBLE)) END AS m, "
    "CASE WHEN count(b.v) = 28 THEN stddev_samp(CAST(b.v AS DOUBLE)) END AS d FROM f a LEFT JOIN f b "
    "ON b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2) "
    "SELECT day, v, m, d, coalesce(abs(v - m) > 3 * d, false) FROM w")

CITY_SPELLING_MAP = (
    "WITH l AS (SELECT DISTINCT 1 AS t, src_line, customer_state AS state, customer_city AS city FROM buyers UNION ALL "
    "SELECT DISTINCT 2, src_line, seller_state, seller_city FROM sellers UNION ALL "
    "SELECT DISTINCT 3, src_line, geolocation_state, geolocation_city FROM geolocation), "
    "c AS (SELECT state, city, count(*) AS n, trim(regexp_replace(strip_accents(lower(city)), '\\s+', ' ', 'g')) AS name "
    "FROM l WHERE state IS NOT NULL AND regexp_matches(city, '\\S') GROUP BY 1, 2) "
    "SELECT state, city, first_value(city) OVER (PARTITION BY state, name ORDER BY n DESC, city), n FROM c")

LATE_DELIVERY_CAUSES = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, l AS (SELECT order_id, max({_ts('shipping_limit_date')}) AS lim "
    "FROM order_lines GROUP BY 1), h AS (SELECT order_id, days_late, "
    "date_diff('microsecond', lim, order_delivered_carrier_date) / 3600000000.0 AS hours FROM order_days_late "
    "JOIN dim_order USING (order_id) LEFT JOIN l USING (order_id) WHERE days_late > 0) "
    "SELECT order_id, days_late, hours, hours > 0 FROM h")

ORDER_BACKLOG_DAILY = (
    f"WITH m AS ({MERGE_ORDER_UPDATES}), o AS (SELECT order_purchase_timestamp AS p, order_approved_at AS a, "
    "order_delivered_carrier_date AS c, order_delivered_customer_date AS d FROM m WHERE order_purchase_timestamp IS NOT NULL "
    "AND order_status NOT IN ('canceled', 'unavailable') "
    "AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)), "
    "days AS (SELECT CAST(unnest(generate_series(CAST(min(p) AS DATE), CAST(max(p) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM o), e AS (SELECT day, coalesce(c < day + 1, false) AS carried, coalesce(a < day + 1, false) AS approved, p FROM days "
    "LEFT JOIN o ON p < day + 1 AND NOT coalesce(d < day + 1, false)) "
    "SELECT day, count(p) FILTER (WHERE NOT carried AND NOT approved), count(p) FILTER (WHERE NOT carried AND approved), "
    "count(p) FILTER (WHERE carried) FROM e GROUP BY 1")

REPEAT_PURCHASE_CURVE = (
    f"WITH {DIM_ORDER_CTE}, {DIM_CUSTOMER_CTE}, {_PEOPLE}, o AS (SELECT person, order_id, ts, "
    "row_number() OVER w AS k, lead(ts) OVER w AS again FROM people WHERE ts IS NOT NULL AND person IS NOT NULL "
    "WINDOW w AS (PARTITION BY person ORDER BY ts, order_id)), "
    "f AS (SELECT again, CAST(floor(date_diff('microsecond', ts, coalesce(again, (SELECT max(ts) FROM o))) / 86400000000.0) AS INT) "
    "AS day FROM o WHERE k = 1), r AS (SELECT day, count(*) AS returned FROM f WHERE again IS NOT NULL GROUP BY 1), "
    "n AS (SELECT r.day, r.returned, count(*) AS at_risk FROM r JOIN f ON f.day >= r.day GROUP BY 1, 2) "
    "SELECT x.day, x.at_risk, x.returned, 1 - product(1 - y.returned / y.at_risk) FROM n x JOIN n y ON y.day <= x.day "
    "GROUP BY 1, 2, 3")

SELLER_RECORD_AT_PURCHASE = (
    f"WITH {DIM_ORDER_CTE}, {DAYS_LATE_CTE}, s AS (SELECT DISTINCT order_id, seller_id FROM order_lines), "
    "b AS (SELECT s.*, order_purchase_timestamp AS bought FROM s JOIN dim_order USING (order_id) "
    "WHERE order_purchase_timestamp IS NOT NULL), "
    "d AS (SELECT order_id, seller_id, order_delivered_customer_date AS moment, days_late FROM order_days_late "
    "JOIN dim_order USING (order_id) JOIN s USING (order_id)), "
    f"v AS (SELECT DISTINCT src_line, order_id, review_score, {_ts('review_creation_date')} AS moment FROM order_reviews), "
    "r AS (SELECT v.*, seller_id FROM v JOIN s USING (order_id) WHERE review_score IS NOT NULL AND moment IS NOT NULL), "
    "x AS (SELECT b.order_id, b.seller_id, count(d.order_id) AS n, avg(CASE WHEN days_late > 0 THEN 1.0 ELSE 0 END) "
    "FILTER (WHERE d.order_id IS NOT NULL) AS late FROM b LEFT JOIN d ON d.seller_id = b.seller_id AND d.order_id != b.order_id "
    "AND d.moment < bought GROUP BY 1, 2), "
    "y AS (SELECT b.order_id, b.seller_id, count(r.order_id) AS n, avg(review_score) AS score FROM b LEFT JOIN r "
    "ON r.seller_id = b.seller_id AND r.order_id != b.order_id AND r.moment < bought GROUP BY 1, 2) "
    "SELECT x.order_id, x.seller_id, x.n, late, y.n, score FROM x JOIN y USING (order_id, seller_id)")

QUERIES: dict[str, str] = {
    "dim_order": DIM_ORDER,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_geolocation": DIM_GEOLOCATION,
    "dim_review": DIM_REVIEW,
    "fact_order_item": FACT_ORDER_ITEM,
    "fact_payment": FACT_PAYMENT,
    "score_review_sentiment": SCORE_REVIEW_SENTIMENT,
    "monthly_revenue": MONTHLY_REVENUE,
    "monthly_order_volume": MONTHLY_ORDER_VOLUME,
    "monthly_new_customers": MONTHLY_NEW_CUSTOMERS,
    "top_categories_by_revenue": TOP_CATEGORIES_BY_REVENUE,
    "top_states_by_orders": TOP_STATES_BY_ORDERS,
    "payment_mix": PAYMENT_MIX,
    "order_days_late": ORDER_DAYS_LATE,
    "delivery_performance": DELIVERY_PERFORMANCE,
    "monthly_delivery_delay": MONTHLY_DELIVERY_DELAY,
    "review_score_distribution": REVIEW_SCORE_DISTRIBUTION,
    "low_review_share": LOW_REVIEW_SHARE,
    "customer_retention": CUSTOMER_RETENTION,
    "sentiment_breakdown": SENTIMENT_BREAKDOWN,
    "low_rated_categories": LOW_RATED_CATEGORIES,
    "monthly_revenue_by_state": MONTHLY_REVENUE_BY_STATE,
    "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY,
    "category_share_trend": CATEGORY_SHARE_TREND,
    "top_sellers_by_revenue": TOP_SELLERS_BY_REVENUE,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "installments_by_payment_type": INSTALLMENTS_BY_PAYMENT_TYPE,
    "review_score_by_delay": REVIEW_SCORE_BY_DELAY,
    "orders_by_weekday_hour": ORDERS_BY_WEEKDAY_HOUR,
    "order_status_mix_monthly": ORDER_STATUS_MIX_MONTHLY,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "revenue_by_time_of_day": REVENUE_BY_TIME_OF_DAY,
    "revenue_growth_mom": REVENUE_GROWTH_MOM,
    "review_response_time": REVIEW_RESPONSE_TIME,
    "table_row_counts": TABLE_ROW_COUNTS,
    "extract_sources": EXTRACT_SOURCES,
    "source_value_quarantine": SOURCE_VALUE_QUARANTINE,
    "reference_integrity_report": REFERENCE_INTEGRITY_REPORT,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "star_key_checks": STAR_KEY_CHECKS,
    "merge_order_updates": MERGE_ORDER_UPDATES,
    "merge_customer_updates": MERGE_CUSTOMER_UPDATES,
    "seller_scorecard": SELLER_SCORECARD,
    "delivery_distance": DELIVERY_DISTANCE,
    "average_order_value_monthly": AVERAGE_ORDER_VALUE_MONTHLY,
    "freight_ratio_by_category": FREIGHT_RATIO_BY_CATEGORY,
    "sentiment_by_category": SENTIMENT_BY_CATEGORY,
    "repeat_customers_by_state": REPEAT_CUSTOMERS_BY_STATE,
    "cohort_retention_monthly": COHORT_RETENTION_MONTHLY,
    "product_rank_in_category": PRODUCT_RANK_IN_CATEGORY,
    "state_to_state_flows": STATE_TO_STATE_FLOWS,
    "fulfillment_stage_times": FULFILLMENT_STAGE_TIMES,
    "late_delivery_by_seller": LATE_DELIVERY_BY_SELLER,
    "active_sellers_monthly": ACTIVE_SELLERS_MONTHLY,
    "repeat_purchase_gaps": REPEAT_PURCHASE_GAPS,
    "rfm_segments": RFM_SEGMENTS,
    "kpi_report": KPI_REPORT,
    "category_delivery_delay": CATEGORY_DELIVERY_DELAY,
    "seller_sentiment_trend": SELLER_SENTIMENT_TREND,
    "payment_installment_trend": PAYMENT_INSTALLMENT_TREND,
    "product_association_rules": PRODUCT_ASSOCIATION_RULES,
    "seller_response_to_reviews": SELLER_RESPONSE_TO_REVIEWS,
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY,
    "daily_sales_anomalies": DAILY_SALES_ANOMALIES,
    "city_spelling_map": CITY_SPELLING_MAP,
    "late_delivery_causes": LATE_DELIVERY_CAUSES,
    "order_backlog_daily": ORDER_BACKLOG_DAILY,
    "repeat_purchase_curve": REPEAT_PURCHASE_CURVE,
    "seller_record_at_purchase": SELLER_RECORD_AT_PURCHASE,
    "nearest_seller_by_category": NEAREST_SELLER_BY_CATEGORY,
}


def all_sql() -> dict[str, str]:
    return dict(QUERIES)
