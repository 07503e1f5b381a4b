"""Reference SQL (DuckDB dialect) stating what the jobs in ``trustlens.jobs`` return.

Each statement reads the raw tables as views under their own names
(``reviews``, ``product_meta``, ``review_labels``, ``store_aliases``) and is
written independently of the Spark plans, so the test suite can compare
the two. Jobs whose result depends on HTML entity decoding or on
randomised algorithms have no entry here; they are tested against
brute-force Python instead.
"""

# Unicode white space as Python's str.isspace defines it (RE2 class).
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _decimal(expr: str) -> str:
    pattern = f"^{_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"
    return (f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
            f"THEN TRY_CAST({_strip(expr)} AS DOUBLE) END")


def _title(expr: str) -> str:
    runs = r"'[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'"
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, {runs}), "
            r"lambda x: CASE WHEN regexp_matches(x, '^[\p{Lu}\p{Ll}\p{Lt}]') "
            "THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')")


def _nn(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


_AS_OF = "TIMESTAMP '2023-10-01 00:00:00'"

# Catalogue side: first record per product with its normalised store.
_BRANDS = f"""
first_meta AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) AS rn
                 FROM product_meta WHERE parent_asin IS NOT NULL) WHERE rn = 1),
brand_norm AS (
  SELECT parent_asin, meta_seq, title,
         {_title(_strip("coalesce(store, 'Unknown Brand')"))} AS st FROM first_meta),
brands AS (
  SELECT b.parent_asin, b.meta_seq, b.title,
         coalesce(a.canonical, CASE b.st WHEN 'Loreal Paris' THEN 'L''Oreal' WHEN 'LOREAL' THEN 'L''Oreal'
                  ELSE b.st END) AS product_store
  FROM brand_norm b LEFT JOIN store_aliases a ON a.alias = b.st)
"""

# Scored population and all per-product features.
_FEATURES = f"""
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(text, '')
                                               ORDER BY review_seq) AS rn FROM reviews) WHERE rn = 1),
keys AS (SELECT DISTINCT parent_asin FROM product_meta WHERE parent_asin IS NOT NULL),
pop AS (
  SELECT k.review_seq, k.parent_asin, k.user_id, {_nn("k.rating")} AS rt, epoch_ms(k.timestamp) AS ts,
         coalesce(k.verified_purchase, false) AS v, coalesce(k.helpful_vote, 0) AS hv, k.text,
         k.helpful_vote
  FROM kept k JOIN keys USING (parent_asin)),
base AS (
  SELECT parent_asin, count(*) AS n, count(rt) AS k, avg(rt) AS mean, min(rt) AS mn, max(rt) AS mx,
         arg_min(rt, review_seq) AS first_r, count_if(v) AS vp, sum(hv)::DOUBLE AS total,
         min(ts) AS first_ts, count_if(coalesce(ts >= {_AS_OF} - INTERVAL 90 DAY, false)) AS recent
  FROM pop GROUP BY parent_asin),
cm AS (
  SELECT p.parent_asin, avg(power(p.rt - b.mean, 2)) AS m2, avg(power(p.rt - b.mean, 3)) AS m3,
         avg(power(p.rt - b.mean, 4)) AS m4
  FROM pop p JOIN base b USING (parent_asin) GROUP BY p.parent_asin),
users AS (
  SELECT parent_asin, count(*) AS uu, count_if(user_id IS NOT NULL AND c > 1) AS rep
  FROM (SELECT parent_asin, user_id, count(*) AS c FROM pop GROUP BY parent_asin, user_id)
  GROUP BY parent_asin),
f0 AS (
  SELECT b.*, cm.m2, cm.m3, cm.m4, u.uu, u.rep,
         (b.mx - b.first_r) <= 1e-8 + 1e-5 * abs(b.first_r)
           AND (b.first_r - b.mn) <= 1e-8 + 1e-5 * abs(b.first_r) AS const,
         floor((epoch_us({_AS_OF}) - epoch_us(b.first_ts)) / 86400000000.0)::BIGINT AS age
  FROM base b JOIN cm USING (parent_asin) JOIN users u USING (parent_asin)),
capq AS (SELECT quantile_cont(total, 0.99) AS cap FROM f0),
f1 AS (SELECT f0.*, least(total, cap) AS hvc FROM f0, capq),
q AS (SELECT quantile_cont(hvc, 0.25) AS q1, quantile_cont(hvc, 0.75) AS q3 FROM f1),
z AS (SELECT avg(mean) AS zm, stddev_pop(mean) AS zs FROM f1),
features AS (
  SELECT parent_asin, n AS review_count, vp AS verified_purchases, vp / n AS verified_ratio,
         mean AS avg_rating,
         CASE WHEN n <= 1 THEN 0.0 WHEN k = 0 THEN NULL WHEN mx = mn THEN 0.0 ELSE sqrt(m2) END AS rating_std,
         CASE WHEN n <= 1 THEN 0.0 WHEN k < n THEN NULL WHEN const THEN 0.0
              ELSE m3 / power(m2, 1.5) * CASE WHEN n > 2 THEN sqrt(n * (n - 1)) / (n - 2) ELSE 1 END
         END AS rating_skew,
         CASE WHEN n <= 1 THEN 0.0 WHEN k < n THEN NULL WHEN const THEN 0.0
              WHEN n > 3 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
              ELSE m4 / (m2 * m2) - 3 END AS rating_kurtosis,
         age AS review_age_days, recent / n AS recent_review_ratio,
         CASE WHEN age > 0 THEN n / (age / 30.0) END AS review_velocity,
         uu AS unique_users, uu AS user_products_reviewed, rep / uu AS repeat_reviewer_ratio,
         hvc AS helpful_votes,
         coalesce(hvc < q1 - 1.5 * (q3 - q1) OR hvc > q3 + 1.5 * (q3 - q1), false) AS helpful_outlier,
         coalesce(abs(mean - zm) / nullif(zs, 0) > 3, false) AS rating_outlier
  FROM f1, q, z),
conf AS (
  SELECT *, least(greatest(
      coalesce(avg_rating, 0) + 0.1 * ln(1 + helpful_votes) + 0.2 * ln(1 + verified_purchases)
      + CASE WHEN unique_users > 10 THEN 0.5 ELSE 0 END
      + CASE WHEN verified_ratio > 0.7 THEN 0.5 ELSE 0 END
      + CASE WHEN review_age_days > 365 THEN 0.5 ELSE 0 END
      - CASE WHEN review_count < 5 THEN 1 ELSE 0 END
      - 2 * coalesce(repeat_reviewer_ratio, 0)
      - CASE WHEN recent_review_ratio > 0.8 AND review_velocity > 10 THEN 0.5 ELSE 0 END
      - CASE WHEN rating_outlier THEN 0.5 ELSE 0 END
      - CASE WHEN helpful_outlier THEN 0.5 ELSE 0 END, 0), 5) AS confidence_score
  FROM features),
scored AS (
  SELECT *, least(greatest(CASE
      WHEN review_count = 1 THEN 0.25 * confidence_score
      WHEN rating_outlier OR helpful_outlier OR unique_users < 3 THEN 0
      ELSE confidence_score * (1 - least(greatest(repeat_reviewer_ratio, 0), 1)) END, 0), 5)
    AS reliability_score
  FROM conf),
{_BRANDS.strip()},
scored_brand AS (
  SELECT s.*, b.product_store, b.title FROM scored s JOIN brands b USING (parent_asin))
"""

PRODUCT_REVIEW_FEATURES = _FEATURES + """
SELECT parent_asin, review_count, verified_purchases, verified_ratio, avg_rating, rating_std, rating_skew,
       rating_kurtosis, review_age_days, recent_review_ratio, review_velocity, unique_users,
       user_products_reviewed, repeat_reviewer_ratio, helpful_votes, helpful_outlier, rating_outlier
FROM features"""

VERIFIED_RATIO = _FEATURES + "SELECT parent_asin, verified_purchases, verified_ratio FROM features"
RATING_MOMENTS = _FEATURES + (
    "SELECT parent_asin, avg_rating, rating_std, rating_skew, rating_kurtosis FROM features")
RATING_OUTLIERS_ZSCORE = _FEATURES + "SELECT parent_asin, avg_rating, rating_outlier FROM features"
HELPFUL_OUTLIERS_IQR = _FEATURES + "SELECT parent_asin, helpful_votes, helpful_outlier FROM features"
REVIEW_RECENCY = _FEATURES + (
    "SELECT parent_asin, review_age_days, recent_review_ratio, review_velocity FROM features")
REVIEWER_DIVERSITY = _FEATURES + (
    "SELECT parent_asin, unique_users, user_products_reviewed, repeat_reviewer_ratio FROM features")
CONFIDENCE_SCORE = _FEATURES + "SELECT parent_asin, confidence_score FROM scored"
RELIABILITY_SCORE = _FEATURES + "SELECT parent_asin, confidence_score, reliability_score FROM scored"
REVIEW_COUNT_OUTLIERS = _FEATURES + """,
rq AS (SELECT quantile_cont(review_count, 0.25) AS q1, quantile_cont(review_count, 0.75) AS q3 FROM features)
SELECT parent_asin, review_count,
       coalesce(review_count < q1 - 1.5 * (q3 - q1) OR review_count > q3 + 1.5 * (q3 - q1), false)
         AS review_count_outlier
FROM features, rq"""
BRAND_CONFIDENCE = _FEATURES + """
SELECT product_store, count(*) AS products, sum(review_count) AS reviews,
       sum(confidence_score * review_count) / sum(review_count) AS avg_confidence,
       sum(reliability_score * review_count) / sum(review_count) AS avg_reliability
FROM scored_brand GROUP BY product_store"""
MOST_RELIABLE_PRODUCTS = _FEATURES + f"""
SELECT CAST(row_number() OVER (ORDER BY reliability_score DESC, review_count DESC, parent_asin) AS INTEGER)
         AS rank,
       parent_asin,
       CASE WHEN length(t) > 50 THEN substr(t, 1, 47) || '...' ELSE t END AS product_title,
       product_store, review_count, confidence_score, reliability_score
FROM (SELECT *, {_strip("coalesce(title, 'Unknown Product')")} AS t FROM scored_brand)
ORDER BY reliability_score DESC, review_count DESC, parent_asin LIMIT 100"""
TOP_PRODUCTS_PER_BRAND = _FEATURES + """
SELECT product_store, rank, parent_asin, review_count, reliability_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_store
                                    ORDER BY reliability_score DESC, review_count DESC, parent_asin)
                 AS INTEGER) AS rank
  FROM scored_brand) WHERE rank <= 3"""
EXAMPLE_REVIEW_BADGES = _FEATURES + f"""
SELECT parent_asin, rank, review_seq, helpful_votes, review_text, badge FROM (
  SELECT p.parent_asin, CAST(row_number() OVER (PARTITION BY p.parent_asin
                                                ORDER BY p.hv DESC, p.review_seq) AS INTEGER) AS rank,
         p.review_seq, p.hv AS helpful_votes, {_strip("coalesce(p.text, '')")} AS review_text,
         CASE WHEN s.confidence_score >= 4 THEN 'high' WHEN s.confidence_score >= 2 THEN 'medium'
              ELSE 'low' END AS badge
  FROM pop p JOIN scored s USING (parent_asin)) WHERE rank <= 3"""

_COUNTS = f"""
WITH c AS (SELECT parent_asin, count(*) AS n, count_if(coalesce(verified_purchase, false)) AS vp,
                  avg({_nn("rating")}) AS a
           FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
"""

CLIPPED_VERIFIED_RATIO = _COUNTS + (
    "SELECT parent_asin, least(greatest(vp / n, 0), 1) AS verified_ratio FROM c")
BASELINE_CONFIDENCE = _COUNTS + (
    "SELECT parent_asin, CASE WHEN a IS NOT NULL THEN least(greatest(ln(1 + n) * a, 0), 5) END "
    "AS baseline_confidence FROM c")
LOW_VOLUME_FLAG = _COUNTS + "SELECT parent_asin, n AS review_count, n < 5 AS low_volume_flag FROM c"
REVIEW_COUNT_WINDOW = _COUNTS + (
    "SELECT r.review_seq, c.n AS review_count FROM reviews r LEFT JOIN c ON r.parent_asin = c.parent_asin")
AVG_RATING_WINDOW = _COUNTS + (
    "SELECT r.review_seq, c.a AS avg_rating FROM reviews r LEFT JOIN c ON r.parent_asin = c.parent_asin")

CAP_HELPFUL_VOTES = """
WITH t AS (SELECT parent_asin, sum(coalesce(helpful_vote, 0))::DOUBLE AS total
           FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin),
q AS (SELECT quantile_cont(total, 0.99) AS cap FROM t)
SELECT parent_asin, least(total, cap) AS helpful_votes, cap FROM t, q"""

AGGREGATE_REVIEWS = f"""
SELECT parent_asin,
       list(user_id ORDER BY review_seq) AS user_id,
       list({_nn("rating")} ORDER BY review_seq) AS user_rating,
       list(text ORDER BY review_seq) AS review_text,
       list(images ORDER BY review_seq) AS images_link,
       list(epoch_ms(timestamp) ORDER BY review_seq) AS date_reviewed,
       list(verified_purchase ORDER BY review_seq) AS verified_purchases,
       coalesce(sum(helpful_vote), 0) AS helpful_votes
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin"""

AGGREGATE_META = """
SELECT parent_asin,
       arg_min(title, meta_seq) FILTER (WHERE title IS NOT NULL) AS product_title,
       arg_min(store, meta_seq) FILTER (WHERE store IS NOT NULL) AS product_store,
       arg_min(price, meta_seq) FILTER (WHERE price IS NOT NULL) AS product_price,
       list(features ORDER BY meta_seq) AS product_features,
       list(images ORDER BY meta_seq) AS product_images,
       coalesce(sum(rating_number), 0) AS total_ratings
FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin"""

COLLAPSE_TO_NUMBER = """
SELECT parent_asin, count_if(coalesce(verified_purchase, false)) AS verified_purchases,
       coalesce(sum(helpful_vote), 0) AS helpful_votes
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin"""

EXPLODE_REVIEW_BUNDLE = f"""
SELECT parent_asin, CAST(row_number() OVER (PARTITION BY parent_asin ORDER BY review_seq) AS INTEGER) AS pos,
       {_nn("rating")} AS user_rating
FROM reviews WHERE parent_asin IS NOT NULL"""

JOIN_REVIEWS_META = "WITH " + _BRANDS.strip() + """,
c AS (SELECT parent_asin, count(*) AS review_count FROM reviews WHERE parent_asin IS NOT NULL GROUP BY 1)
SELECT c.parent_asin, c.review_count, f.meta_seq, f.title FROM c JOIN first_meta f USING (parent_asin)"""

LEFT_JOIN_REVIEWS_META = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) AS rn
                          FROM product_meta) WHERE rn = 1)
SELECT r.review_seq, r.parent_asin, f.meta_seq, f.title
FROM reviews r LEFT JOIN f ON r.parent_asin IS NOT DISTINCT FROM f.parent_asin"""

MERGE_AND_ALIGN = """
WITH b AS (SELECT parent_asin, list(user_id ORDER BY review_seq) AS u, list(text ORDER BY review_seq) AS t
           FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) AS rn
                     FROM product_meta) WHERE rn = 1)
SELECT b.parent_asin, list_resize(b.u, 5, '') AS user_id, list_resize(b.t, 5, '') AS review_text, f.meta_seq
FROM b LEFT JOIN f ON b.parent_asin = f.parent_asin"""

FILL_MISSING_REVIEWS = (
    "SELECT review_seq, coalesce(text, '') AS text, coalesce(images, []::VARCHAR[]) AS images FROM reviews")

DEDUP_REVIEWS = """
SELECT review_seq, user_id, coalesce(text, '') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(text, '') ORDER BY review_seq) AS rn
      FROM reviews) WHERE rn = 1"""

DEDUP_META = """
SELECT meta_seq, parent_asin, title, store, price, rating_number
FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) AS rn FROM product_meta)
WHERE rn = 1"""

CONVERT_REVIEW_TIMESTAMPS = "SELECT review_seq, epoch_ms(timestamp) AS date_reviewed FROM reviews"

STRIP_REVIEW_TEXT = "SELECT review_seq, " + _strip("coalesce(text, 'None')") + " AS review_text FROM reviews"

CLEAN_PRODUCT_TITLES = f"""
SELECT meta_seq, CASE WHEN length(t) > 50 THEN substr(t, 1, 47) || '...' ELSE t END AS product_title
FROM (SELECT meta_seq, {_strip("coalesce(title, 'Unknown Product')")} AS t FROM product_meta)"""

META_METRICS = f"""
SELECT meta_seq, coalesce(len(images), 0) AS image_count, rating_number AS total_ratings,
       {_decimal("price")} AS product_price
FROM product_meta"""

PRICE_FLAG = f"""
SELECT meta_seq, coalesce(p, 0.0) AS product_price, p IS NULL AS price_unavailable
FROM (SELECT meta_seq, {_decimal("price")} AS p FROM product_meta)"""

NORMALIZE_BRAND = f"""
WITH n AS (SELECT meta_seq, {_title(_strip("coalesce(store, 'Unknown Brand')"))} AS st FROM product_meta)
SELECT n.meta_seq,
       coalesce(a.canonical, CASE n.st WHEN 'Loreal Paris' THEN 'L''Oreal' WHEN 'LOREAL' THEN 'L''Oreal'
                ELSE n.st END) AS product_store
FROM n LEFT JOIN store_aliases a ON a.alias = n.st"""

CLEAN_CATALOG_RECORDS = "WITH " + _BRANDS.strip() + f"""
SELECT f.parent_asin, f.meta_seq,
       CASE WHEN length(t) > 50 THEN substr(t, 1, 47) || '...' ELSE t END AS product_title,
       b.product_store, coalesce(p, 0.0) AS product_price, p IS NULL AS price_unavailable,
       coalesce(len(f.images), 0) AS image_count, coalesce(f.rating_number, 0) AS total_ratings
FROM (SELECT *, {_strip("coalesce(title, 'Unknown Product')")} AS t, {_decimal("price")} AS p
      FROM first_meta) f JOIN brands b USING (parent_asin)"""

REMOVE_SPECIAL_CHARS = (
    "SELECT review_seq, coalesce(regexp_replace(text, "
    r"'[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'"
    ", '', 'g'), '') AS plain_text FROM reviews")

ALIGN_LIST_COLUMNS = """
SELECT meta_seq, list_resize(coalesce(features, []::VARCHAR[]), 4, '') AS features,
       list_resize(coalesce(images, []::VARCHAR[]), 4, '') AS images
FROM product_meta"""

ORPHAN_REVIEWS = """
SELECT parent_asin, count(*) AS reviews, count(DISTINCT user_id) AS users, min(review_seq) AS first_seq,
       max(review_seq) AS last_seq
FROM reviews r WHERE parent_asin IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_meta m WHERE m.parent_asin = r.parent_asin)
GROUP BY parent_asin"""

REVIEWER_ACTIVITY = f"""
SELECT user_id, count(*) AS reviews, count(DISTINCT parent_asin) AS products, avg({_nn("rating")}) AS avg_rating,
       count_if(coalesce(rating = 5, false)) / count(*) AS five_star_share,
       count_if(coalesce(verified_purchase, false)) / count(*) AS verified_share,
       min(epoch_ms(timestamp)) AS first_review, max(epoch_ms(timestamp)) AS last_review
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id"""

REVIEW_BURST_DETECTION = """
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(text, '')
                                               ORDER BY review_seq) AS rn FROM reviews) WHERE rn = 1)
SELECT parent_asin, CAST(epoch_ms(timestamp) AS DATE) AS day, count(*) AS reviews,
       count_if(coalesce(rating = 5, false)) / count(*) AS five_star_share, count(DISTINCT user_id) AS users
FROM kept WHERE parent_asin IS NOT NULL AND timestamp IS NOT NULL
GROUP BY parent_asin, CAST(epoch_ms(timestamp) AS DATE) HAVING count(*) >= 10"""

REVIEWER_OVERLAP_PAIRS = """
WITH e AS (SELECT DISTINCT parent_asin AS p, user_id AS u FROM reviews
           WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS shared_users
FROM e a JOIN e b ON a.u = b.u AND a.p < b.p
GROUP BY a.p, b.p HAVING count(*) >= 3"""

_LABELS = """
WITH lab AS (SELECT DISTINCT review_seq, lower(""" + _strip("sentiment") + """) AS sentiment, annotator, labeled_at
             FROM review_labels),
l AS (SELECT * FROM lab WHERE sentiment IN ('positive', 'negative', 'neutral')),
rv AS (SELECT review_seq, parent_asin,
              CASE WHEN rating IS NULL OR isnan(rating) THEN NULL WHEN rating >= 4 THEN 'positive'
                   WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS expected FROM reviews)
"""

SENTIMENT_CONSISTENCY = _LABELS + """
SELECT parent_asin, count(*) AS labels, count_if(coalesce(sentiment = expected, false)) AS agree,
       count_if(coalesce(sentiment = expected, false)) / count(*) AS consistency
FROM l JOIN rv USING (review_seq) WHERE parent_asin IS NOT NULL AND expected IS NOT NULL
GROUP BY parent_asin"""

LABEL_AGREEMENT = _LABELS + """
SELECT l.annotator, count(*) AS labels, count(rv.expected) AS with_rating,
       CASE WHEN count(rv.expected) > 0
            THEN count_if(coalesce(rv.expected = l.sentiment, false)) / count(rv.expected) END AS agree_rating,
       count_if(EXISTS (SELECT 1 FROM l o WHERE o.review_seq = l.review_seq AND o.annotator <> l.annotator
                        AND o.sentiment <> l.sentiment)) AS contested
FROM l LEFT JOIN rv USING (review_seq) GROUP BY l.annotator"""

VALIDATE_REVIEW_ROWS = """
WITH f AS (
  SELECT r.*, r.parent_asin IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM product_meta m WHERE m.parent_asin = r.parent_asin) AS orphan,
         row_number() OVER (PARTITION BY user_id, text ORDER BY review_seq) > 1 AS rep
  FROM reviews r),
c AS (
  SELECT count(*) AS total,
         count_if(parent_asin IS NULL) AS null_parent_asin, count_if(user_id IS NULL) AS null_user_id,
         count_if(rating IS NULL OR isnan(rating)) AS missing_rating,
         count_if(NOT isnan(rating) AND (rating < 1 OR rating > 5)) AS rating_out_of_range,
         count_if(timestamp IS NULL) AS missing_timestamp,
         count_if(timestamp < 946684800000) AS timestamp_too_early,
         count_if(timestamp > epoch_ms(TIMESTAMP '2023-10-01 00:00:00')) AS timestamp_after_as_of,
         count_if(orphan) AS orphan_product, count_if(rep) AS repeat_user_text
  FROM f)
SELECT "check", bad_rows, total AS total_rows FROM c
UNPIVOT (bad_rows FOR "check" IN (null_parent_asin, null_user_id, missing_rating, rating_out_of_range,
                                  missing_timestamp, timestamp_too_early, timestamp_after_as_of,
                                  orphan_product, repeat_user_text))"""

CLEAN_REVIEW_ROWS = f"""
SELECT review_seq, parent_asin, user_id, {_nn("rating")} AS user_rating,
       {_strip("coalesce(text, '')")} AS review_text, coalesce(images, []::VARCHAR[]) AS images_link,
       epoch_ms(timestamp) AS date_reviewed, verified_purchase AS verified_purchases,
       helpful_vote AS helpful_votes
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(text, '') ORDER BY review_seq) AS rn
      FROM reviews) WHERE rn = 1"""

RATING_POLARIZATION = _FEATURES + """,
pol AS (SELECT parent_asin, count(rt) AS rated, count_if(coalesce(rt = 1, false)) AS ones,
               count_if(coalesce(rt = 5, false)) AS fives FROM pop GROUP BY parent_asin)
SELECT parent_asin, rated, ones, fives,
       CASE WHEN rated > 0 THEN (ones + fives) / rated END AS extreme_share,
       rated >= 5 AND ones > 0 AND fives > 0 AND ones + fives = rated AS polarized
FROM pol"""

PROLIFIC_STOCK_REVIEWERS = f"""
WITH s AS (SELECT user_id, lower({_strip("coalesce(text, '')")}) AS t, coalesce(rating = 5, false) AS five
           FROM reviews WHERE user_id IS NOT NULL),
tu AS (SELECT t, count(DISTINCT user_id) AS users FROM s WHERE t <> '' GROUP BY t),
u AS (SELECT s.user_id, count(*) AS reviews, count_if(five) / count(*) AS five_star_share,
             count_if(coalesce(tu.users >= 3, false)) / count(*) AS stock_text_share
      FROM s LEFT JOIN tu USING (t) GROUP BY s.user_id)
SELECT user_id, reviews, five_star_share, stock_text_share,
       five_star_share >= 0.9 AND stock_text_share >= 0.5 AS suspicious
FROM u WHERE reviews >= 10"""

CLEAN_REVIEWS_AND_META = f"""
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(text, '')
                                               ORDER BY review_seq) AS rn FROM reviews)
  WHERE rn = 1 AND parent_asin IS NOT NULL),
fm AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY meta_seq) AS rn
                 FROM product_meta WHERE parent_asin IS NOT NULL) WHERE rn = 1),
b AS (
  SELECT parent_asin,
         list(user_id ORDER BY review_seq) AS user_id,
         list({_nn("rating")} ORDER BY review_seq) AS user_rating,
         list({_strip("coalesce(text, '')")} ORDER BY review_seq) AS review_text,
         list(epoch_ms(timestamp) ORDER BY review_seq) AS date_reviewed,
         list(verified_purchase ORDER BY review_seq) AS verified_purchases,
         list(coalesce(images, []::VARCHAR[]) ORDER BY review_seq) AS images_link,
         coalesce(sum(helpful_vote), 0)::DOUBLE AS hv
  FROM kept GROUP BY parent_asin),
j AS (
  SELECT b.*, fm.features, fm.images, fm.rating_number,
         {_strip("coalesce(fm.title, 'Unknown Product')")} AS t,
         {_title(_strip("coalesce(fm.store, 'Unknown Brand')"))} AS st,
         {_decimal("fm.price")} AS p
  FROM b JOIN fm USING (parent_asin)),
cap AS (SELECT quantile_cont(hv, 0.99) AS c FROM j)
SELECT parent_asin, user_id, user_rating, review_text, date_reviewed, verified_purchases, images_link,
       least(hv, c) AS helpful_votes,
       CASE WHEN length(t) > 50 THEN substr(t, 1, 47) || '...' ELSE t END AS product_title,
       [coalesce(features, []::VARCHAR[])] AS product_features, [coalesce(images, []::VARCHAR[])] AS product_images,
       CASE st WHEN 'Loreal Paris' THEN 'L''Oreal' WHEN 'LOREAL' THEN 'L''Oreal' ELSE st END AS product_store,
       coalesce(p, 0.0) AS product_price, coalesce(rating_number, 0) AS total_ratings, p IS NULL AS price_unavailable
FROM j, cap"""

def _json_field(kind: str, field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.{field}') AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) END"
    if kind == "bool":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(j, '$.{field}') AS BOOLEAN) END"
    if kind == "list":
        return f"CASE WHEN {t} = 'ARRAY' THEN CAST(json_extract(j, '$.{field}') AS VARCHAR[]) END"
    raise ValueError(kind)


_JSON_LINES = """
WITH l AS (SELECT line_id, file_name, ltrim(line, chr(65279)) AS j FROM feed_lines WHERE starts_with(file_name, '{prefix}')),
ok AS (SELECT * FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT')
"""

INGEST_REVIEW_JSON = _JSON_LINES.format(prefix="reviews-") + f"""
SELECT line_id, file_name, {_json_field("string", "parent_asin")} AS parent_asin,
       {_json_field("string", "user_id")} AS user_id,
       coalesce({_json_field("double", "rating")}, {_decimal(_json_field("string", "rating"))}) AS user_rating,
       {_json_field("string", "text")} AS review_text, {_json_field("list", "images")} AS images_link,
       {_json_field("int", "timestamp")} AS date_reviewed, {_json_field("bool", "verified_purchase")} AS verified_purchases,
       {_json_field("int", "helpful_vote")} AS helpful_votes
FROM ok"""

INGEST_META_JSON = _JSON_LINES.format(prefix="meta-") + f"""
SELECT line_id, file_name, {_json_field("string", "parent_asin")} AS parent_asin,
       {_json_field("string", "main_category")} AS main_category, {_json_field("string", "title")} AS product_title,
       {_json_field("double", "average_rating")} AS average_rating, {_json_field("int", "rating_number")} AS total_ratings,
       {_json_field("list", "features")} AS product_features, {_json_field("list", "images")} AS product_images,
       {_json_field("string", "store")} AS product_store,
       CASE WHEN json_type(j, '$.price') = 'VARCHAR' THEN json_extract_string(j, '$.price')
            WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS VARCHAR)
       END AS product_price
FROM ok"""

# Components as the smallest product reachable through shared reviewers
# (reachability closure; its size grows with the square of the largest component).
REVIEWER_PRODUCT_COMPONENTS = """
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_asin AS p, user_id AS u FROM reviews WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL),
pp AS (SELECT DISTINCT a.p AS x, b.p AS y FROM e a JOIN e b ON a.u = b.u),
reach(x, y) AS (
  SELECT DISTINCT parent_asin, parent_asin FROM reviews WHERE parent_asin IS NOT NULL
  UNION
  SELECT r.x, pp.y FROM reach r JOIN pp ON r.y = pp.x),
comp AS (SELECT x AS parent_asin, min(y) AS component FROM reach GROUP BY x)
SELECT parent_asin, component, count(*) OVER (PARTITION BY component) AS component_products FROM comp"""

_FEATURE_LIST = """review_count, verified_purchases, verified_ratio, avg_rating, rating_std, rating_skew,
       rating_kurtosis, review_age_days, recent_review_ratio, review_velocity, unique_users,
       user_products_reviewed, repeat_reviewer_ratio, helpful_votes, helpful_outlier, rating_outlier"""

_CATALOG_FIELDS = f"""
  SELECT parent_asin,
         CASE WHEN length(t) > 50 THEN substr(t, 1, 47) || '...' ELSE t END AS product_title,
         coalesce(p, 0.0) AS product_price, p IS NULL AS price_unavailable,
         coalesce(rating_number, 0) AS total_ratings, st
  FROM (SELECT *, {_strip("coalesce(title, 'Unknown Product')")} AS t,
               {_title(_strip("coalesce(store, 'Unknown Brand')"))} AS st, {_decimal("price")} AS p
        FROM first_meta)"""

# Scoring the cleaned product table: catalogue fields use the built-in aliases only.
SCORE_CLEANED_PRODUCTS = _FEATURES + f""",
cat AS ({_CATALOG_FIELDS})
SELECT s.parent_asin, c.product_title,
       CASE c.st WHEN 'Loreal Paris' THEN 'L''Oreal' WHEN 'LOREAL' THEN 'L''Oreal' ELSE c.st END AS product_store,
       c.product_price, c.price_unavailable, c.total_ratings, {_FEATURE_LIST}, confidence_score, reliability_score
FROM scored s JOIN cat c USING (parent_asin)"""

# The end-to-end run's scored table: catalogue fields use the alias table too.
REVIEW_RELIABILITY_RUN = _FEATURES + f""",
cat AS ({_CATALOG_FIELDS})
SELECT s.parent_asin, {_FEATURE_LIST}, confidence_score, reliability_score, c.product_title,
       b.product_store, c.product_price, c.price_unavailable, c.total_ratings
FROM scored s JOIN cat c USING (parent_asin) JOIN brands b USING (parent_asin)"""

DASHBOARD_REFRESH = _FEATURES + """
SELECT 'brand_confidence' AS "table", count(DISTINCT product_store) AS rows FROM scored_brand
UNION ALL
SELECT 'reliability_breakdown', count(DISTINCT product_store) FROM scored_brand
UNION ALL
SELECT 'example_review_badges', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY parent_asin ORDER BY hv DESC, review_seq) AS rk
  FROM pop JOIN scored USING (parent_asin)) WHERE rk <= 3"""

LATE_REVIEW_LINES = f"""
WITH l AS (SELECT review_seq, timestamp AS ts FROM reviews WHERE timestamp BETWEEN 946684800000 AND epoch_ms({_AS_OF})),
g AS (SELECT ts, max(ts) OVER (ORDER BY review_seq) - ts AS lag FROM l)
SELECT epoch_ms(ts)::DATE AS day, count(*) AS reviews, count_if(lag > 86400000) AS late_reviews,
       count_if(lag > 90 * 86400000::BIGINT) AS missed_recent, max(lag) AS max_lag_ms
FROM g GROUP BY 1"""

REVIEWER_BURST_ACCOUNTS = """
SELECT user_id, epoch_ms(timestamp)::DATE AS day, count(DISTINCT parent_asin) AS products, count(*) AS reviews
FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM new_reviews)
WHERE rating = 5 AND user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT parent_asin) >= 5"""

VERIFIED_GAP = _FEATURES + """
SELECT parent_asin, count(rt) FILTER (v) AS verified_ratings, count(rt) FILTER (NOT v) AS unverified_ratings,
       avg(rt) FILTER (v) AS verified_avg, avg(rt) FILTER (NOT v) AS unverified_avg,
       avg(rt) FILTER (v) - avg(rt) FILTER (NOT v) AS rating_gap
FROM pop GROUP BY parent_asin"""

REFINE_PRODUCTS = _FEATURES + f""",
r AS (SELECT f.*, b.product_store, {_decimal("m.price")} AS p, t.total FROM features f JOIN brands b USING (parent_asin)
      JOIN first_meta m USING (parent_asin) JOIN f0 t USING (parent_asin))
SELECT parent_asin, product_store, review_count, verified_ratio, least(total, (SELECT cap FROM capq)) AS helpful_votes,
       CASE WHEN avg_rating IS NOT NULL THEN least(greatest(ln(1 + review_count) * avg_rating, 0), 5) END AS confidence_score,
       coalesce(p, 0.0) AS product_price,
       p IS NULL AS price_unavailable, review_count < 5 AS low_volume_flag,
       round_even(recent_review_ratio, 3) AS recent_review_ratio, round_even(review_velocity, 3) AS review_velocity
FROM r"""

# Query name -> reference SQL.
ORACLE_SQL: dict[str, str] = {
    "clipped_verified_ratio": CLIPPED_VERIFIED_RATIO,
    "cap_helpful_votes": CAP_HELPFUL_VOTES,
    "baseline_confidence": BASELINE_CONFIDENCE,
    "low_volume_flag": LOW_VOLUME_FLAG,
    "review_count_window": REVIEW_COUNT_WINDOW,
    "avg_rating_window": AVG_RATING_WINDOW,
    "aggregate_reviews": AGGREGATE_REVIEWS,
    "aggregate_meta": AGGREGATE_META,
    "join_reviews_meta": JOIN_REVIEWS_META,
    "fill_missing_reviews": FILL_MISSING_REVIEWS,
    "dedup_reviews": DEDUP_REVIEWS,
    "dedup_meta": DEDUP_META,
    "convert_review_timestamps": CONVERT_REVIEW_TIMESTAMPS,
    "strip_review_text": STRIP_REVIEW_TEXT,
    "clean_product_titles": CLEAN_PRODUCT_TITLES,
    "meta_metrics": META_METRICS,
    "normalize_brand": NORMALIZE_BRAND,
    "price_flag": PRICE_FLAG,
    "clean_catalog_records": CLEAN_CATALOG_RECORDS,
    "left_join_reviews_meta": LEFT_JOIN_REVIEWS_META,
    "merge_and_align": MERGE_AND_ALIGN,
    "collapse_to_number": COLLAPSE_TO_NUMBER,
    "explode_review_bundle": EXPLODE_REVIEW_BUNDLE,
    "verified_ratio": VERIFIED_RATIO,
    "rating_moments": RATING_MOMENTS,
    "rating_outliers_zscore": RATING_OUTLIERS_ZSCORE,
    "helpful_outliers_iqr": HELPFUL_OUTLIERS_IQR,
    "review_recency": REVIEW_RECENCY,
    "reviewer_diversity": REVIEWER_DIVERSITY,
    "review_count_outliers": REVIEW_COUNT_OUTLIERS,
    "brand_confidence": BRAND_CONFIDENCE,
    "example_review_badges": EXAMPLE_REVIEW_BADGES,
    "most_reliable_products": MOST_RELIABLE_PRODUCTS,
    "top_products_per_brand": TOP_PRODUCTS_PER_BRAND,
    "orphan_reviews": ORPHAN_REVIEWS,
    "reviewer_activity": REVIEWER_ACTIVITY,
    "review_burst_detection": REVIEW_BURST_DETECTION,
    "reviewer_overlap_pairs": REVIEWER_OVERLAP_PAIRS,
    "sentiment_consistency": SENTIMENT_CONSISTENCY,
    "label_agreement": LABEL_AGREEMENT,
    "product_review_features": PRODUCT_REVIEW_FEATURES,
    "confidence_score": CONFIDENCE_SCORE,
    "reliability_score": RELIABILITY_SCORE,
    "remove_special_chars": REMOVE_SPECIAL_CHARS,
    "align_list_columns": ALIGN_LIST_COLUMNS,
    "validate_review_rows": VALIDATE_REVIEW_ROWS,
    "clean_review_rows": CLEAN_REVIEW_ROWS,
    "rating_polarization": RATING_POLARIZATION,
    "clean_reviews_and_meta": CLEAN_REVIEWS_AND_META,
    "ingest_review_json": INGEST_REVIEW_JSON,
    "ingest_meta_json": INGEST_META_JSON,
    "reviewer_product_components": REVIEWER_PRODUCT_COMPONENTS,
    "score_cleaned_products": SCORE_CLEANED_PRODUCTS,
    "review_reliability_run": REVIEW_RELIABILITY_RUN,
    "dashboard_refresh": DASHBOARD_REFRESH,
    "cleaned_products_roundtrip": CLEAN_REVIEWS_AND_META,
    "prolific_stock_reviewers": PROLIFIC_STOCK_REVIEWERS,
    "late_review_lines": LATE_REVIEW_LINES,
    "reviewer_burst_accounts": REVIEWER_BURST_ACCOUNTS,
    "verified_gap": VERIFIED_GAP,
    "refine_products": REFINE_PRODUCTS,
}
