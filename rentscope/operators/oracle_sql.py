"""DuckDB restatements of the queries, used as independent checks.

Each constant is complete SQL over the raw tables registered as views under
their own names (listing_details, calendar_days, ...). The shared chain
below restates cleaning, the listing master, validation, enrichment and the
star schema in plain SQL, written separately from the Spark operators.
"""

from __future__ import annotations

# Outer whitespace for RE2: ASCII controls 9-13 and 28-31, NEL and every
# Unicode separator (which includes the no-break spaces).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"nullif(regexp_replace(CAST({expr} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _date(expr: str) -> str:
    s = _strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def _bool(expr: str) -> str:
    s = f"lower({_strip(expr)})"
    return (
        f"(CASE WHEN {s} IN ('t','true','1','yes','y') THEN true "
        f"WHEN {s} IN ('f','false','0','no','n') THEN false END)"
    )


def _price(expr: str) -> str:
    kept = f"regexp_replace(CAST({expr} AS VARCHAR), '[^0-9.\\-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({kept}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({kept} AS DOUBLE) END)"


def _pct(expr: str) -> str:
    s = _strip(expr)
    bare = _strip(f"replace({s}, '%', '')")
    num = f"(CASE WHEN regexp_full_match({bare}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({bare} AS DOUBLE) END)"
    return f"(CASE WHEN contains({s}, '%') THEN {num} / 100 WHEN {num} > 1 THEN {num} / 100 ELSE {num} END)"


def _r(expr: str, digits: int = 2) -> str:
    return f"round(CAST({expr} AS DOUBLE), {digits})"


_TEXT = ["name", "host_name", "neighbourhood", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
         "property_type", "room_type", "bathrooms_text", "license"]

_DETAILED = f"""
det AS (
  SELECT id, host_id, {_date('last_scraped')} AS last_scraped, source,
    {', '.join(_strip(c) + ' AS ' + c for c in _TEXT)},
    {_date('host_since')} AS host_since, {_pct('host_response_rate')} AS host_response_rate,
    {_pct('host_acceptance_rate')} AS host_acceptance_rate, {_bool('host_is_superhost')} AS host_is_superhost,
    latitude, longitude, accommodates, bedrooms, beds, {_price('price')} AS price,
    minimum_nights, maximum_nights, number_of_reviews, availability_30, availability_60, availability_90,
    availability_365, review_scores_rating, calculated_host_listings_count
  FROM listing_details
),
summ AS (
  SELECT id, host_id, {_strip('name')} AS name, {_strip('host_name')} AS host_name,
    {_strip('neighbourhood')} AS neighbourhood, {_strip('room_type')} AS room_type,
    latitude, longitude, price, minimum_nights, number_of_reviews, availability_365, calculated_host_listings_count
  FROM listing_summaries
),
stacked AS (
  SELECT id, host_id, last_scraped, source, name, host_name, neighbourhood_cleansed, property_type, room_type,
    host_since, host_response_rate, host_acceptance_rate, host_is_superhost, latitude, longitude, accommodates,
    bedrooms, beds, price, minimum_nights, maximum_nights, number_of_reviews, availability_30, availability_60,
    availability_90, availability_365, review_scores_rating, calculated_host_listings_count,
    'detailed' AS record_source, true AS has_detailed_record
  FROM det
  UNION ALL
  SELECT id, host_id, NULL, NULL, name, host_name, neighbourhood, NULL, room_type, NULL, NULL, NULL, NULL,
    latitude, longitude, NULL, NULL, NULL, price, minimum_nights, NULL, number_of_reviews, NULL, NULL, NULL,
    availability_365, NULL, calculated_host_listings_count, 'summary_only', false
  FROM summ s WHERE NOT EXISTS (SELECT 1 FROM det d WHERE d.id = s.id)
),
master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST,
      coalesce(source = 'city scrape', false) DESC, price DESC NULLS LAST, name) AS rn
    FROM stacked) WHERE rn = 1
),
valid_listings AS (
  SELECT * FROM master
  WHERE id IS NOT NULL
    AND coalesce(price >= 0, true)
    AND coalesce(latitude BETWEEN -90 AND 90, true)
    AND coalesce(longitude BETWEEN -180 AND 180, true)
    AND coalesce(minimum_nights >= 0, true)
    AND coalesce(number_of_reviews >= 0, true)
    AND coalesce(availability_365 BETWEEN 0 AND 365, true)
),"""

_CALENDAR = f"""
cal AS (
  SELECT listing_id, {_date('date')} AS date, {_bool('available')} AS available, minimum_nights, maximum_nights
  FROM calendar_days
),
cal_tagged AS (
  SELECT c.*,
    concat_ws(' | ',
      CASE WHEN c.listing_id IS NULL THEN 'missing_listing_id' END,
      CASE WHEN c.listing_id IS NOT NULL AND c.listing_id NOT IN (SELECT id FROM master WHERE id IS NOT NULL)
           THEN 'orphan_listing_id' END,
      CASE WHEN c.date IS NULL THEN 'missing_calendar_date' END,
      CASE WHEN count(*) OVER (PARTITION BY c.listing_id, c.date) > 1 THEN 'duplicate_listing_date' END,
      CASE WHEN c.available IS NULL THEN 'missing_availability_status' END,
      CASE WHEN c.minimum_nights < 0 THEN 'negative_minimum_nights' END,
      CASE WHEN c.maximum_nights < 0 THEN 'negative_maximum_nights' END) AS errors
  FROM cal c
),
valid_calendar AS (SELECT * EXCLUDE (errors) FROM cal_tagged WHERE errors = ''),"""

_REVIEWS = f"""
rev AS (
  SELECT listing_id, id, {_date('date')} AS date, reviewer_id, {_strip('reviewer_name')} AS reviewer_name,
    {_strip('comments')} AS comments, CAST(coalesce(length({_strip('comments')}), 0) AS BIGINT) AS review_length
  FROM review_details
),
rev_tagged AS (
  SELECT r.*,
    concat_ws(' | ',
      CASE WHEN r.id IS NULL THEN 'missing_review_id' END,
      CASE WHEN r.id IS NOT NULL AND count(*) OVER (PARTITION BY r.id) > 1 THEN 'duplicate_review_id' END,
      CASE WHEN r.listing_id IS NULL THEN 'missing_listing_id' END,
      CASE WHEN r.listing_id IS NOT NULL AND r.listing_id NOT IN (SELECT id FROM master WHERE id IS NOT NULL)
           THEN 'orphan_listing_id' END,
      CASE WHEN r.date IS NULL THEN 'missing_review_date' END) AS errors
  FROM rev r
),
valid_reviews AS (SELECT * EXCLUDE (errors) FROM rev_tagged WHERE errors = ''),"""

_ENRICHED = """
cal_summary AS (
  SELECT listing_id, min(date) AS calendar_start, max(date) AS calendar_end,
    CAST(count(DISTINCT date) AS BIGINT) AS calendar_days,
    CAST(count(available) AS BIGINT) AS availability_observations,
    CAST(count(*) FILTER (WHERE available) AS BIGINT) AS available_days,
    CAST(count(*) FILTER (WHERE NOT available) AS BIGINT) AS unavailable_days,
    CAST(count(*) FILTER (WHERE available IS NULL) AS BIGINT) AS missing_availability_days,
    CAST(median(minimum_nights) AS DOUBLE) AS median_minimum_nights,
    CAST(median(maximum_nights) AS DOUBLE) AS median_maximum_nights,
    CAST(count(*) FILTER (WHERE NOT available) AS DOUBLE) / nullif(count(available), 0) AS estimated_occupancy_proxy,
    CAST(count(*) FILTER (WHERE available) AS DOUBLE) / nullif(count(available), 0) AS estimated_availability_rate
  FROM valid_calendar GROUP BY listing_id
),
rev_summary AS (
  SELECT listing_id, min(date) AS first_detailed_review_date, max(date) AS last_detailed_review_date,
    CAST(count(DISTINCT id) AS BIGINT) AS detailed_review_count,
    CAST(count(DISTINCT reviewer_id) AS BIGINT) AS unique_reviewer_count,
    avg(review_length) AS average_review_length, CAST(median(review_length) AS DOUBLE) AS median_review_length
  FROM valid_reviews GROUP BY listing_id
),
enriched AS (
  SELECT l.*, c.calendar_days, c.estimated_occupancy_proxy, c.estimated_availability_rate,
    coalesce(l.last_scraped, DATE '2026-06-29') AS analysis_snapshot_date,
    CAST(coalesce(r.detailed_review_count, 0) AS BIGINT) AS detailed_review_count,
    CASE WHEN date_diff('day', l.host_since, coalesce(l.last_scraped, DATE '2026-06-29')) >= 0
         THEN round(date_diff('day', l.host_since, coalesce(l.last_scraped, DATE '2026-06-29')) / 365.25, 2) END
      AS host_tenure_years,
    CASE WHEN l.bedrooms > 0 THEN l.price / l.bedrooms END AS price_per_bedroom,
    CASE WHEN l.accommodates > 0 THEN l.price / l.accommodates END AS price_per_guest,
    CAST(l.calculated_host_listings_count AS BIGINT) AS host_portfolio_size,
    CASE WHEN l.calculated_host_listings_count = 1 THEN 'Single Listing'
         WHEN l.calculated_host_listings_count BETWEEN 2 AND 5 THEN 'Small Portfolio'
         WHEN l.calculated_host_listings_count BETWEEN 6 AND 20 THEN 'Medium Portfolio'
         WHEN l.calculated_host_listings_count > 20 THEN 'Large Operator'
         ELSE 'Unknown' END AS host_segment
  FROM valid_listings l
  LEFT JOIN cal_summary c ON c.listing_id = l.id
  LEFT JOIN rev_summary r ON r.listing_id = l.id
),"""

_MODEL = """
dim_host AS (
  SELECT row_number() OVER (ORDER BY host_id) AS host_key, host_id, max(host_name) AS host_name,
    max(host_is_superhost) AS host_is_superhost, max(host_segment) AS host_segment
  FROM enriched WHERE host_id IS NOT NULL GROUP BY host_id
),
dim_neighbourhood AS (
  SELECT row_number() OVER (ORDER BY n) AS neighbourhood_key, n AS neighbourhood_name
  FROM (SELECT DISTINCT neighbourhood_cleansed AS n FROM enriched WHERE neighbourhood_cleansed IS NOT NULL)
),
facts AS (
  SELECT e.id AS listing_id, h.host_key, n.neighbourhood_key, n.neighbourhood_name, e.room_type,
    e.record_source, e.has_detailed_record, e.price, e.review_scores_rating, e.estimated_occupancy_proxy,
    e.minimum_nights, e.detailed_review_count, h.host_id, h.host_name, h.host_segment AS dim_segment,
    h.host_is_superhost AS dim_superhost, e.latitude, e.longitude
  FROM enriched e
  LEFT JOIN dim_host h ON h.host_id = e.host_id
  LEFT JOIN dim_neighbourhood n ON n.neighbourhood_name = e.neighbourhood_cleansed
)"""

_CHAIN = "WITH" + _DETAILED + _CALENDAR + _REVIEWS + _ENRICHED + _MODEL

_MEASURES = f"""{_r('median(price)')} AS median_price, {_r('avg(price)')} AS average_price,
  {_r('avg(review_scores_rating)')} AS average_rating,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage"""

ROOM_TYPE_PERFORMANCE = _CHAIN + f"""
SELECT room_type, CAST(count(*) AS BIGINT) AS listing_count,
  {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS listing_share_percentage, {_MEASURES}
FROM facts GROUP BY room_type ORDER BY listing_count DESC, room_type NULLS FIRST
"""

MARKET_OVERVIEW = _CHAIN + f"""
SELECT CAST(count(DISTINCT listing_id) AS BIGINT) AS total_listings,
  CAST(count(DISTINCT host_key) AS BIGINT) AS total_hosts,
  CAST(count(DISTINCT neighbourhood_key) AS BIGINT) AS total_neighbourhoods,
  {_r('median(price)')} AS median_listing_price, {_r('avg(price)')} AS average_listing_price,
  {_r('avg(review_scores_rating)')} AS average_review_rating,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage
FROM facts
"""

HOST_SEGMENT_SUMMARY = _CHAIN + f"""
SELECT coalesce(dim_segment, 'Unknown') AS host_segment, CAST(count(DISTINCT host_key) AS BIGINT) AS host_count,
  CAST(count(*) AS BIGINT) AS listing_count,
  {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS listing_share_percentage,
  {_r('median(price)')} AS median_price, {_r('avg(review_scores_rating)')} AS average_rating,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage
FROM facts GROUP BY 1 ORDER BY listing_count DESC, host_segment
"""

SUPERHOST_COMPARISON = _CHAIN + f"""
SELECT CASE WHEN dim_superhost THEN 'Superhost' WHEN NOT dim_superhost THEN 'Non-Superhost' ELSE 'Unknown' END
    AS superhost_status,
  CAST(count(DISTINCT host_key) AS BIGINT) AS host_count, CAST(count(*) AS BIGINT) AS listing_count, {_MEASURES},
  {_r('avg(detailed_review_count)')} AS average_detailed_review_count
FROM facts WHERE host_key IS NOT NULL GROUP BY 1 ORDER BY listing_count DESC, superhost_status
"""

PRICE_BY_REVIEW_VOLUME = _CHAIN + f"""
SELECT review_volume_group, CAST(count(*) AS BIGINT) AS listing_count, {_MEASURES}
FROM (SELECT *, CASE WHEN detailed_review_count = 0 THEN 'No Reviews'
    WHEN detailed_review_count BETWEEN 1 AND 5 THEN '1 to 5 Reviews'
    WHEN detailed_review_count BETWEEN 6 AND 20 THEN '6 to 20 Reviews'
    WHEN detailed_review_count BETWEEN 21 AND 50 THEN '21 to 50 Reviews'
    ELSE 'More than 50 Reviews' END AS review_volume_group FROM facts)
GROUP BY 1
ORDER BY list_position(['No Reviews', '1 to 5 Reviews', '6 to 20 Reviews', '21 to 50 Reviews',
  'More than 50 Reviews'], review_volume_group)
"""

MINIMUM_NIGHTS_BY_ROOM_TYPE = _CHAIN + f"""
SELECT room_type, CAST(count(*) AS BIGINT) AS listing_count,
  CAST(median(minimum_nights) AS DOUBLE) AS median_minimum_nights,
  {_r('avg(minimum_nights)')} AS average_minimum_nights,
  CAST(min(minimum_nights) AS BIGINT) AS lowest_minimum_nights,
  CAST(max(minimum_nights) AS BIGINT) AS highest_minimum_nights
FROM facts GROUP BY room_type ORDER BY listing_count DESC, room_type NULLS FIRST
"""

LISTING_SOURCE_COVERAGE = _CHAIN + f"""
SELECT record_source, has_detailed_record, CAST(count(*) AS BIGINT) AS listing_count,
  {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS listing_share_percentage,
  CAST(count(price) AS BIGINT) AS listings_with_price,
  CAST(count(review_scores_rating) AS BIGINT) AS listings_with_rating,
  CAST(count(estimated_occupancy_proxy) AS BIGINT) AS listings_with_occupancy_proxy
FROM facts GROUP BY 1, 2 ORDER BY listing_count DESC, record_source
"""

NEIGHBOURHOOD_MARKET_SUMMARY = _CHAIN + f"""
SELECT neighbourhood_name, CAST(count(*) AS BIGINT) AS listing_count,
  CAST(count(DISTINCT host_key) AS BIGINT) AS unique_host_count, {_MEASURES},
  {_r("100.0 * count(*) FILTER (WHERE room_type = 'Entire home/apt') / count(*)")} AS entire_home_share_percentage
FROM facts WHERE neighbourhood_key IS NOT NULL
GROUP BY neighbourhood_name HAVING count(*) >= 10
ORDER BY median_price DESC NULLS LAST, neighbourhood_name
"""

TOP_HOSTS_BY_LISTING_COUNT = _CHAIN + f"""
SELECT host_id, host_name, dim_segment AS host_segment, dim_superhost AS host_is_superhost,
  CAST(count(*) AS BIGINT) AS listing_count, {_r('median(price)')} AS median_price,
  {_r('avg(review_scores_rating)')} AS average_rating,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage
FROM facts WHERE host_key IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY listing_count DESC, host_id LIMIT 20
"""

HOST_MARKET_CONCENTRATION = _CHAIN + """
, per_host AS (SELECT host_key, count(*) AS n FROM facts WHERE host_key IS NOT NULL GROUP BY host_key),
ranked AS (SELECT n, row_number() OVER (ORDER BY n DESC, host_key) AS rk FROM per_host),
k AS (SELECT CAST(ceil(count(*) * 0.10) AS BIGINT) AS k, count(*) AS hosts, sum(n) AS linked FROM per_host)
SELECT CAST(k.hosts AS BIGINT) AS total_hosts, CAST(k.linked AS BIGINT) AS total_host_linked_listings,
  k.k AS hosts_in_top_10_percent,
  CAST((SELECT coalesce(sum(n), 0) FROM ranked WHERE rk <= k.k) AS BIGINT) AS listings_controlled_by_top_10_percent,
  round(100.0 * (SELECT coalesce(sum(n), 0) FROM ranked WHERE rk <= k.k) / k.linked, 2)
    AS top_10_percent_listing_share
FROM k
"""

CALENDAR_SUMMARY = _CHAIN + "\nSELECT * FROM cal_summary ORDER BY listing_id\n"

REVIEW_SUMMARY = _CHAIN + "\nSELECT * FROM rev_summary ORDER BY listing_id\n"

COMPLETENESS_REPORT = "WITH" + _DETAILED.rstrip(",") + """
SELECT 'listing_master' AS dataset, 'missing_price' AS quality_issue,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS affected_rows,
  coalesce(round(100.0 * count(*) FILTER (WHERE price IS NULL) / nullif(count(*), 0), 4), 0) AS affected_percentage,
  'warning' AS severity, 'Retained as an explicit null and excluded only from price-specific analysis' AS action
FROM master
"""

CLEAN_CALENDAR = "WITH" + _CALENDAR.split("cal_tagged AS")[0].rstrip().rstrip(",") + "\nSELECT * FROM cal\n"

CLEAN_REVIEWS = "WITH" + _REVIEWS.split("rev_tagged AS")[0].rstrip().rstrip(",") + "\nSELECT * FROM rev\n"

CLEAN_NEIGHBOURHOODS = f"""
SELECT DISTINCT {_strip('neighbourhood_group')} AS neighbourhood_group, {_strip('neighbourhood')} AS neighbourhood
FROM neighbourhood_list
"""

DATE_RANGES = "WITH" + _CALENDAR.split("cal_tagged AS")[0] + _REVIEWS.split("rev_tagged AS")[0].rstrip().rstrip(",") + """
SELECT 'calendar' AS dataset, min(date) AS earliest_date, max(date) AS latest_date FROM cal
UNION ALL
SELECT 'reviews', min(date), max(date) FROM rev
"""

CALENDAR_COVERAGE = "WITH" + _CALENDAR.split("cal_tagged AS")[0] + """
per AS (SELECT listing_id, count(DISTINCT date) AS days FROM cal
        WHERE listing_id IS NOT NULL AND date IS NOT NULL GROUP BY listing_id)
SELECT CAST(count(*) AS BIGINT) AS listing_count,
  CAST(count(*) FILTER (WHERE days < 365) AS BIGINT) AS listings_below_expected,
  CAST(count(*) FILTER (WHERE days = 365) AS BIGINT) AS listings_at_expected,
  CAST(count(*) FILTER (WHERE days > 365) AS BIGINT) AS listings_above_expected,
  CAST(min(days) AS BIGINT) AS min_days, CAST(median(days) AS DOUBLE) AS median_days,
  avg(days) AS mean_days, CAST(max(days) AS BIGINT) AS max_days
FROM per
"""

DUPLICATE_KEY_COUNTS = """
SELECT 'Detailed Listings' AS dataset, 'id' AS key_columns,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM listing_details)) AS BIGINT) AS duplicate_count
FROM listing_details
UNION ALL
SELECT 'Summary Listings', 'id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM listing_summaries))
FROM listing_summaries
UNION ALL
SELECT 'Detailed Reviews', 'id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM review_details))
FROM review_details
UNION ALL
SELECT 'Calendar', 'listing_id, date',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT listing_id, date FROM calendar_days))
FROM calendar_days
UNION ALL
SELECT 'Summary Reviews', 'listing_id, date',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT listing_id, date FROM review_summaries))
FROM review_summaries
"""

RELATIONSHIP_CHECKS = """
SELECT 'Calendar IDs missing from detailed listings' AS "check",
  CAST((SELECT count(DISTINCT listing_id) FROM calendar_days c WHERE listing_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM listing_details d WHERE d.id = c.listing_id)) AS BIGINT) AS "count"
UNION ALL SELECT 'Calendar IDs missing from summary listings',
  (SELECT count(DISTINCT listing_id) FROM calendar_days c WHERE listing_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM listing_summaries d WHERE d.id = c.listing_id))
UNION ALL SELECT 'Review IDs missing from detailed listings',
  (SELECT count(DISTINCT listing_id) FROM review_details c WHERE listing_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM listing_details d WHERE d.id = c.listing_id))
UNION ALL SELECT 'Review IDs missing from summary listings',
  (SELECT count(DISTINCT listing_id) FROM review_details c WHERE listing_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM listing_summaries d WHERE d.id = c.listing_id))
UNION ALL SELECT 'Summary review IDs missing from detailed listings',
  (SELECT count(DISTINCT listing_id) FROM review_summaries c WHERE listing_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM listing_details d WHERE d.id = c.listing_id))
"""

KEY_SET_DIFF = """
SELECT 'detailed_only' AS side, id AS listing_id FROM
  (SELECT DISTINCT id FROM listing_details WHERE id IS NOT NULL
   EXCEPT SELECT DISTINCT id FROM listing_summaries WHERE id IS NOT NULL)
UNION ALL
SELECT 'summary_only', id FROM
  (SELECT DISTINCT id FROM listing_summaries WHERE id IS NOT NULL
   EXCEPT SELECT DISTINCT id FROM listing_details WHERE id IS NOT NULL)
ORDER BY side, listing_id
"""

SUMMARY_ONLY_LISTINGS = """
SELECT * FROM listing_summaries s
WHERE NOT EXISTS (SELECT 1 FROM listing_details d WHERE d.id = s.id)
"""

SAME_DAY_REVIEWS = "WITH" + _REVIEWS.split("rev_tagged AS")[0] + """
g AS (SELECT listing_id, date, CAST(count(DISTINCT id) AS BIGINT) AS review_count FROM rev
      WHERE listing_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) > 1)
SELECT listing_id, date, review_count,
  CAST(row_number() OVER (ORDER BY review_count DESC, listing_id, date) AS INTEGER) AS rank,
  CAST((SELECT count(*) FROM g) AS BIGINT) AS group_count,
  CAST((SELECT sum(review_count - 1) FROM g) AS BIGINT) AS surplus_reviews
FROM g ORDER BY rank LIMIT 10
"""

QUARANTINE_REASONS = _CHAIN + f"""
, listing_errors AS (
  SELECT concat_ws(' | ',
      CASE WHEN id IS NULL THEN 'missing_listing_id' END,
      CASE WHEN price < 0 THEN 'negative_price' END,
      CASE WHEN NOT latitude BETWEEN -90 AND 90 THEN 'invalid_latitude' END,
      CASE WHEN NOT longitude BETWEEN -180 AND 180 THEN 'invalid_longitude' END,
      CASE WHEN minimum_nights < 0 THEN 'negative_minimum_nights' END,
      CASE WHEN number_of_reviews < 0 THEN 'negative_review_count' END,
      CASE WHEN NOT availability_365 BETWEEN 0 AND 365 THEN 'invalid_availability_365' END) AS errors
  FROM master),
nb AS (SELECT DISTINCT {_strip('neighbourhood_group')} AS neighbourhood_group, {_strip('neighbourhood')} AS neighbourhood
  FROM neighbourhood_list)
SELECT 'calendar' AS dataset, errors AS validation_errors, CAST(count(*) AS BIGINT) AS row_count
FROM cal_tagged WHERE errors <> '' GROUP BY errors
UNION ALL
SELECT 'listing_master', errors, count(*) FROM listing_errors WHERE errors <> '' GROUP BY errors
UNION ALL
SELECT 'neighbourhoods', 'missing_neighbourhood', count(*) FROM nb WHERE neighbourhood IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews_detailed', errors, count(*) FROM rev_tagged WHERE errors <> '' GROUP BY errors
ORDER BY dataset, validation_errors
"""


_MONTHS = """
  CAST(year(date) AS INTEGER) AS year_number, CAST(month(date) AS INTEGER) AS month_number,
  strftime(date, '%B') AS month_name"""

MONTHLY_AVAILABILITY = _CHAIN + f"""
, nights AS (SELECT * FROM valid_calendar WHERE listing_id IN (SELECT id FROM enriched))
SELECT {_MONTHS}, CAST(count(*) AS BIGINT) AS calendar_observations,
  CAST(count(*) FILTER (WHERE available) AS BIGINT) AS available_days,
  CAST(count(*) FILTER (WHERE NOT available) AS BIGINT) AS unavailable_days,
  {_r("100.0 * count(*) FILTER (WHERE available) / nullif(count(available), 0)")} AS availability_rate_percentage,
  {_r("100.0 * count(*) FILTER (WHERE NOT available) / nullif(count(available), 0)")} AS occupancy_proxy_percentage
FROM nights GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

MONTHLY_REVIEW_ACTIVITY = _CHAIN + f"""
, kept AS (SELECT * FROM valid_reviews WHERE listing_id IN (SELECT id FROM enriched))
SELECT {_MONTHS}, CAST(count(*) AS BIGINT) AS review_count,
  CAST(count(DISTINCT listing_id) AS BIGINT) AS listings_reviewed,
  CAST(count(DISTINCT reviewer_id) AS BIGINT) AS unique_reviewers,
  {_r("avg(review_length)")} AS average_review_length
FROM kept GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

DIM_DATE = _CHAIN + """
, days AS (
  SELECT date AS d FROM valid_calendar UNION SELECT date FROM valid_reviews
  UNION SELECT analysis_snapshot_date FROM enriched)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
  CAST(day(d) AS INTEGER) AS day_number, CAST(month(d) AS INTEGER) AS month_number,
  strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
  CAST(year(d) AS INTEGER) AS year_number, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM days WHERE d IS NOT NULL
"""

DIM_HOST = _CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY host_id) AS BIGINT) AS host_key, host_id, max(host_name) AS host_name,
  min(host_since) AS host_since, max(host_is_superhost) AS host_is_superhost,
  max(host_response_rate) AS host_response_rate, max(host_acceptance_rate) AS host_acceptance_rate,
  max(host_portfolio_size) AS host_portfolio_size, max(host_segment) AS host_segment
FROM enriched WHERE host_id IS NOT NULL GROUP BY host_id
"""

DIM_NEIGHBOURHOOD = _CHAIN + """
SELECT CAST(neighbourhood_key AS BIGINT) AS neighbourhood_key, neighbourhood_name,
  'Singapore' AS city, 'Singapore' AS country
FROM dim_neighbourhood
"""

DIM_LISTING = _CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY e.id) AS BIGINT) AS listing_key, e.id AS listing_id,
  CAST(h.host_key AS BIGINT) AS host_key, CAST(n.neighbourhood_key AS BIGINT) AS neighbourhood_key,
  e.name AS listing_name, e.property_type, e.room_type, e.accommodates, e.bedrooms, e.beds,
  e.latitude, e.longitude, e.record_source, e.has_detailed_record
FROM enriched e
LEFT JOIN dim_host h ON h.host_id = e.host_id
LEFT JOIN dim_neighbourhood n ON n.neighbourhood_name = e.neighbourhood_cleansed
"""

FACT_REVIEWS = _CHAIN + """
, keys AS (SELECT id, row_number() OVER (ORDER BY id) AS listing_key FROM enriched)
SELECT r.id AS review_id, CAST(k.listing_key AS BIGINT) AS listing_key,
  CAST(strftime(r.date, '%Y%m%d') AS INTEGER) AS date_key, r.reviewer_id, r.review_length
FROM valid_reviews r JOIN keys k ON k.id = r.listing_id
"""

HOST_LEVEL_RATINGS = _CHAIN + """
SELECT host_id, host_is_superhost, avg(review_scores_rating) AS average_host_rating,
  CAST(count(*) AS BIGINT) AS rated_listing_count
FROM enriched
WHERE host_id IS NOT NULL AND host_is_superhost IS NOT NULL AND review_scores_rating IS NOT NULL
GROUP BY 1, 2
"""

PRICE_OVERVIEW = _CHAIN + f"""
SELECT CAST(count(DISTINCT id) AS BIGINT) AS total_listings, CAST(count(DISTINCT host_id) AS BIGINT) AS total_hosts,
  CAST(count(DISTINCT neighbourhood_cleansed) AS BIGINT) AS total_neighbourhoods,
  CAST(count(price) AS BIGINT) AS listings_with_price,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS missing_price_count,
  {_r('median(price)')} AS median_price, {_r('avg(price)')} AS average_price,
  {_r('quantile_cont(price, 0.25)')} AS price_25th_percentile,
  {_r('quantile_cont(price, 0.75)')} AS price_75th_percentile,
  {_r('quantile_cont(price, 0.95)')} AS price_95th_percentile,
  {_r('max(price)')} AS maximum_price,
  CAST(count(*) FILTER (WHERE detailed_review_count > 0) AS BIGINT) AS listings_with_reviews
FROM enriched
"""

ROOM_TYPE_SUMMARY = _CHAIN + f"""
SELECT room_type, CAST(count(DISTINCT id) AS BIGINT) AS listing_count, CAST(count(price) AS BIGINT) AS listings_with_price,
  {_r('median(price)')} AS median_price, {_r('avg(price)')} AS average_price,
  {_r('avg(review_scores_rating)')} AS average_rating,
  {_r('100.0 * count(DISTINCT id) / (SELECT count(DISTINCT id) FROM enriched)')} AS listing_share_percentage,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage,
  avg(estimated_occupancy_proxy) AS average_occupancy_proxy
FROM enriched GROUP BY room_type
"""

NEIGHBOURHOOD_ANALYSIS = _CHAIN + f"""
SELECT neighbourhood_cleansed, CAST(count(DISTINCT id) AS BIGINT) AS listing_count,
  CAST(count(price) AS BIGINT) AS listings_with_price, CAST(count(DISTINCT host_id) AS BIGINT) AS unique_host_count,
  {_r('median(price)')} AS median_price, {_r('avg(price)')} AS average_price,
  {_r('avg(review_scores_rating)')} AS average_rating,
  {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage,
  avg(estimated_occupancy_proxy) AS average_occupancy_proxy
FROM enriched GROUP BY neighbourhood_cleansed HAVING count(DISTINCT id) >= 10
"""

HOST_SEGMENT_PROFILE = _CHAIN + """
SELECT host_segment, CAST(count(DISTINCT id) AS BIGINT) AS listing_count,
  CAST(count(DISTINCT host_id) AS BIGINT) AS unique_host_count, median(price) AS median_price,
  avg(review_scores_rating) AS average_rating, avg(estimated_occupancy_proxy) AS average_occupancy_proxy,
  100.0 * count(DISTINCT id) / (SELECT count(DISTINCT id) FROM enriched) AS listing_share_percentage,
  100 * avg(estimated_occupancy_proxy) AS average_occupancy_proxy_percentage
FROM enriched GROUP BY host_segment
"""

HOST_CONCENTRATION_CURVE = _CHAIN + """
, per AS (SELECT host_id, CAST(count(DISTINCT id) AS BIGINT) AS listing_count FROM enriched
          WHERE host_id IS NOT NULL GROUP BY host_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY listing_count DESC, host_id) AS host_rank FROM per)
SELECT host_id, listing_count, CAST(host_rank AS BIGINT) AS host_rank,
  CAST(sum(listing_count) OVER (ORDER BY host_rank) AS BIGINT) AS cumulative_listing_count,
  100.0 * sum(listing_count) OVER (ORDER BY host_rank) / (SELECT sum(listing_count) FROM per)
    AS cumulative_listing_share_percentage,
  100.0 * host_rank / (SELECT count(*) FROM per) AS cumulative_host_share_percentage
FROM ranked
"""

VALIDATE_CALENDAR = _CHAIN + """
SELECT listing_id, date, available, minimum_nights, maximum_nights,
  CASE WHEN errors = '' THEN 'valid' ELSE 'invalid' END AS validation_status, nullif(errors, '') AS validation_errors
FROM cal_tagged
"""

VALIDATE_REVIEWS = _CHAIN + """
SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, review_length,
  CASE WHEN errors = '' THEN 'valid' ELSE 'invalid' END AS validation_status, nullif(errors, '') AS validation_errors
FROM rev_tagged
"""


_VIEW = _CHAIN + """
, mv AS (
  SELECT listing_id, coalesce(room_type, 'Unknown') AS room_type,
    coalesce(neighbourhood_name, 'Unknown') AS neighbourhood_name, coalesce(dim_segment, 'Unknown') AS host_segment,
    CASE WHEN dim_superhost THEN 'Superhost' WHEN NOT dim_superhost THEN 'Non-Superhost' ELSE 'Unknown' END
      AS superhost_status,
    host_id, host_name, record_source, price, review_scores_rating, estimated_occupancy_proxy, detailed_review_count,
    dim_superhost AS host_is_superhost, latitude, longitude
  FROM facts),
f AS (SELECT * FROM mv WHERE room_type IN ('Entire home/apt', 'Private room')
      AND (price BETWEEN 50 AND 300 OR price IS NULL))"""

FILTERED_KPIS = _VIEW + """
SELECT CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count, CAST(count(DISTINCT host_id) AS BIGINT) AS host_count,
  median(price) AS median_price, avg(review_scores_rating) AS average_rating,
  100 * avg(estimated_occupancy_proxy) AS average_occupancy_proxy_percentage
FROM f
"""

FILTERED_ROOM_PRICES = _VIEW + """
SELECT room_type, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count, median(price) AS median_price
FROM f GROUP BY room_type
"""

FILTERED_NEIGHBOURHOODS = _VIEW + f"""
SELECT neighbourhood_name, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
  CAST(count(DISTINCT host_id) AS BIGINT) AS unique_hosts, {_MEASURES}
FROM f GROUP BY neighbourhood_name
"""

FILTERED_HOST_SEGMENTS = _VIEW + """
SELECT host_segment, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
  CAST(count(DISTINCT host_id) AS BIGINT) AS host_count, median(price) AS median_price
FROM f GROUP BY host_segment
"""

FILTERED_SUPERHOSTS = _VIEW + """
SELECT superhost_status, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
  median(price) AS median_price, avg(review_scores_rating) AS average_rating
FROM f GROUP BY superhost_status
"""

FILTERED_TOP_PRICE_AREAS = _VIEW + """
, a AS (SELECT neighbourhood_name, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
        median(price) AS median_price FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, neighbourhood_name) AS INTEGER) AS rank,
  neighbourhood_name, listing_count, median_price
FROM a WHERE listing_count >= 10 AND median_price IS NOT NULL
ORDER BY rank LIMIT 10
"""

FILTERED_TOP_HOSTS = _VIEW + f"""
, h AS (SELECT host_id, max(host_name) AS host_name, max(host_segment) AS host_segment,
          max(superhost_status) AS superhost_status, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
          {_r('median(price)')} AS median_price, {_r('avg(review_scores_rating)')} AS average_rating,
          {_r('100 * avg(estimated_occupancy_proxy)')} AS average_occupancy_proxy_percentage
        FROM f WHERE host_id IS NOT NULL GROUP BY host_id)
SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, host_id) AS INTEGER) AS rank, *
FROM h ORDER BY rank LIMIT 20
"""

SOURCE_SHARE = _VIEW + f"""
SELECT record_source, CAST(count(*) AS BIGINT) AS listing_count,
  {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS listing_share_percentage
FROM mv GROUP BY record_source
"""

KEY_FIELD_MISSINGNESS = _VIEW + f"""
SELECT * FROM (
  SELECT 'price' AS "column", CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS missing_count,
    coalesce({_r('100.0 * count(*) FILTER (WHERE price IS NULL) / nullif(count(*), 0)')}, 0) AS missing_percentage FROM mv
  UNION ALL SELECT 'review_scores_rating', count(*) FILTER (WHERE review_scores_rating IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE review_scores_rating IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'host_id', count(*) FILTER (WHERE host_id IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE host_id IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'host_is_superhost', count(*) FILTER (WHERE host_is_superhost IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE host_is_superhost IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'estimated_occupancy_proxy', count(*) FILTER (WHERE estimated_occupancy_proxy IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE estimated_occupancy_proxy IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'detailed_review_count', count(*) FILTER (WHERE detailed_review_count IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE detailed_review_count IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE latitude IS NULL) / count(*)')} FROM mv
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL),
    {_r('100.0 * count(*) FILTER (WHERE longitude IS NULL) / count(*)')} FROM mv)
"""

PERCENTILE_TRIM = _CHAIN + """
SELECT id, room_type, price FROM enriched
WHERE price IS NOT NULL AND price <= (SELECT quantile_cont(price, 0.99) FROM enriched)
"""

BOX_STATISTICS = _CHAIN + """
, q AS (SELECT room_type, count(*) AS n, quantile_cont(price, 0.25) AS q1, median(price) AS med,
          quantile_cont(price, 0.75) AS q3
        FROM enriched WHERE room_type IS NOT NULL AND price IS NOT NULL GROUP BY room_type)
SELECT q.room_type, CAST(q.n AS BIGINT) AS observations, q.q1, q.med AS median, q.q3,
  min(e.price) FILTER (WHERE e.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(e.price) FILTER (WHERE e.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE e.price < q.q1 - 1.5 * (q.q3 - q.q1) OR e.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
    AS outlier_count
FROM q JOIN enriched e ON e.room_type = q.room_type AND e.price IS NOT NULL
GROUP BY q.room_type, q.n, q.q1, q.med, q.q3
"""

NEIGHBOURHOOD_SUMMARY = _CHAIN + """
SELECT neighbourhood_cleansed, CAST(count(DISTINCT id) AS BIGINT) AS listing_count,
  CAST(count(DISTINCT host_id) AS BIGINT) AS unique_host_count, round(median(price), 4) AS median_price,
  round(avg(price), 4) AS average_price, round(avg(review_scores_rating), 4) AS average_review_rating,
  round(avg(estimated_occupancy_proxy), 4) AS average_occupancy_proxy,
  round(CAST(median(minimum_nights) AS DOUBLE), 4) AS median_minimum_nights,
  round(100 * avg(CASE WHEN room_type IS NULL THEN NULL WHEN room_type = 'Entire home/apt' THEN 1.0 ELSE 0.0 END), 2)
    AS entire_home_share_percentage,
  round(100 * avg(CASE WHEN has_detailed_record THEN 1.0 ELSE 0.0 END), 2) AS detailed_record_share_percentage
FROM enriched GROUP BY neighbourhood_cleansed
"""

GROUP_SUMMARY = _CHAIN + """
, ratings AS (SELECT host_id, host_is_superhost, avg(review_scores_rating) AS r FROM enriched
    WHERE host_id IS NOT NULL AND host_is_superhost IS NOT NULL AND review_scores_rating IS NOT NULL GROUP BY 1, 2),
samples AS (
  SELECT 'H1' AS hypothesis, room_type AS "group", price AS v FROM enriched
    WHERE price IS NOT NULL AND room_type IN ('Entire home/apt', 'Private room')
  UNION ALL
  SELECT 'H2', CASE WHEN host_is_superhost THEN 'Superhost' ELSE 'Non-Superhost' END, round(r, 10) FROM ratings
  UNION ALL
  SELECT 'H3', CASE WHEN number_of_reviews > 10 THEN 'More than 10 reviews' ELSE '10 or fewer reviews' END, price
    FROM enriched WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL
  UNION ALL  -- every group has a row, also one without values
  SELECT hypothesis, label, NULL FROM (VALUES ('H1', 'Entire home/apt'), ('H1', 'Private room'), ('H2', 'Superhost'),
    ('H2', 'Non-Superhost'), ('H3', 'More than 10 reviews'), ('H3', '10 or fewer reviews')) AS g(hypothesis, label))
SELECT hypothesis, "group", CAST(count(v) AS BIGINT) AS observations, round(avg(v), 4) AS mean,
  round(median(v), 4) AS median, round(CASE WHEN count(v) >= 2 THEN stddev_samp(v) END, 4) AS standard_deviation,
  round(quantile_cont(v, 0.25), 4) AS first_quartile, round(quantile_cont(v, 0.75), 4) AS third_quartile,
  round(CASE WHEN count(v) >= 3 AND stddev_pop(v) > 0 THEN skewness(v) END, 4) AS skewness
FROM samples GROUP BY 1, 2
"""

ENRICHMENT_COVERAGE = _CHAIN + """
SELECT 'Validated listings' AS metric, CAST(count(*) AS BIGINT) AS value FROM valid_listings
UNION ALL SELECT 'Calendar summary rows', count(*) FROM cal_summary
UNION ALL SELECT 'Review summary rows', count(*) FROM rev_summary
UNION ALL SELECT 'Listings with calendar records', count(*) FROM enriched WHERE calendar_days IS NOT NULL
UNION ALL SELECT 'Listings with detailed reviews', count(*) FROM enriched WHERE detailed_review_count > 0
UNION ALL SELECT 'Neighbourhood summary rows', count(DISTINCT coalesce(neighbourhood_cleansed, '<null>')) FROM enriched
"""

VALUE_COUNTS = _CHAIN + """
, long AS (
  SELECT 'room_type' AS column_name, room_type AS value FROM enriched
  UNION ALL SELECT 'property_type', property_type FROM enriched
  UNION ALL SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM enriched
  UNION ALL SELECT 'host_segment', host_segment FROM enriched
  UNION ALL SELECT 'record_source', record_source FROM enriched),
counted AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS listing_count FROM long GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name
    ORDER BY listing_count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank FROM counted)
SELECT * FROM ranked WHERE rank <= 20
"""

NUMERIC_DESCRIBE = _CHAIN + """
, long AS (
  SELECT 0 AS p, 'price' AS column_name, price AS v FROM enriched
  UNION ALL SELECT 1, 'review_scores_rating', review_scores_rating FROM enriched
  UNION ALL SELECT 2, 'minimum_nights', minimum_nights FROM enriched
  UNION ALL SELECT 3, 'number_of_reviews', number_of_reviews FROM enriched
  UNION ALL SELECT 4, 'availability_365', availability_365 FROM enriched
  UNION ALL SELECT 5, 'estimated_occupancy_proxy', estimated_occupancy_proxy FROM enriched
  UNION ALL SELECT 6, 'detailed_review_count', detailed_review_count FROM enriched)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, CAST(min(v) AS DOUBLE) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
  CAST(max(v) AS DOUBLE) AS max
FROM long GROUP BY p, column_name ORDER BY p
"""

TOP_NEIGHBOURHOODS = _CHAIN + f"""
, a AS (
  SELECT neighbourhood_cleansed, CAST(count(DISTINCT id) AS BIGINT) AS listing_count,
    {_r('median(price)')} AS median_price, {_r('100 * avg(estimated_occupancy_proxy)')} AS occ
  FROM enriched GROUP BY neighbourhood_cleansed HAVING count(DISTINCT id) >= 10),
r AS (
  SELECT 'median_price' AS metric, CAST(row_number() OVER (ORDER BY median_price DESC,
      neighbourhood_cleansed NULLS FIRST) AS INTEGER) AS rank, neighbourhood_cleansed, median_price AS value,
    listing_count FROM a WHERE median_price IS NOT NULL
  UNION ALL
  SELECT 'occupancy_proxy_percentage', CAST(row_number() OVER (ORDER BY occ DESC,
      neighbourhood_cleansed NULLS FIRST) AS INTEGER), neighbourhood_cleansed, occ, listing_count
  FROM a WHERE occ IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

PRICE_HISTOGRAM = _CHAIN + """
, kept AS (SELECT price AS v FROM enriched
           WHERE price IS NOT NULL AND price <= (SELECT quantile_cont(price, 0.99) FROM enriched)),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM kept),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 40 AS lower, lo + i * (hi - lo) / 40 AS upper,
           lo, hi FROM b, range(1, 41) t(i) WHERE lo IS NOT NULL AND (hi > lo OR i = 1))
SELECT bin, CASE WHEN hi = lo THEN lo ELSE lower END AS lower, CASE WHEN hi = lo THEN hi ELSE upper END AS upper,
  CAST((SELECT count(*) FROM kept WHERE hi = lo OR (v >= lower AND (v < upper OR (bin = 40 AND v <= hi))))
    AS BIGINT) AS listing_count
FROM bins ORDER BY bin
"""

COLUMN_OVERLAP = """
WITH d AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'listing_details'),
s AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'listing_summaries')
SELECT coalesce(d.column_name, s.column_name) AS column_name,
  CASE WHEN d.column_name IS NOT NULL AND s.column_name IS NOT NULL THEN 'shared'
       WHEN d.column_name IS NOT NULL THEN 'detailed_only' ELSE 'summary_only' END AS presence
FROM d FULL OUTER JOIN s ON d.column_name = s.column_name
"""

MAPPABLE_LISTINGS = _CHAIN + """
SELECT listing_id, latitude, longitude, room_type, price, neighbourhood_name FROM facts
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

HEX_DENSITY = _CHAIN + """
, pts AS (SELECT latitude AS lat, longitude AS lon FROM facts
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL
            AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
bx AS (SELECT min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1 FROM pts),
sc AS (SELECT CASE WHEN x1 > x0 THEN 45 * (lon - x0) / (x1 - x0) ELSE 0.0 END AS x,
              CASE WHEN y1 > y0 THEN 25 * (lat - y0) / (y1 - y0) ELSE 0.0 END AS y, x0, x1, y0, y1
       FROM pts, bx),
c AS (SELECT *, round_even(x, 0) AS ax, round_even(y, 0) AS ay, floor(x) + 0.5 AS bx_, floor(y) + 0.5 AS by_ FROM sc),
pick AS (SELECT CASE WHEN (x - bx_) ^ 2 + 3 * (y - by_) ^ 2 <= (x - ax) ^ 2 + 3 * (y - ay) ^ 2 THEN bx_ ELSE ax END AS cx,
                CASE WHEN (x - bx_) ^ 2 + 3 * (y - by_) ^ 2 <= (x - ax) ^ 2 + 3 * (y - ay) ^ 2 THEN by_ ELSE ay END AS cy,
                x0, x1, y0, y1 FROM c)
SELECT x0 + cx * (x1 - x0) / 45 AS centre_lon, y0 + cy * (y1 - y0) / 25 AS centre_lat,
  CAST(count(*) AS BIGINT) AS listing_count
FROM pick GROUP BY cx, cy, x0, x1, y0, y1
"""

FACET_OPTIONS = _VIEW + """
SELECT facet, value, CAST(NULL AS DOUBLE) AS numeric_value,
  CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'room_type' AS facet, room_type AS value FROM mv
      UNION SELECT 'neighbourhood_name', neighbourhood_name FROM mv
      UNION SELECT 'host_segment', host_segment FROM mv)
UNION ALL SELECT 'min_price', NULL, coalesce(min(price), 0), 1 FROM mv
UNION ALL SELECT 'max_price', NULL, coalesce(max(price), 0), 1 FROM mv
"""

RAW_INGEST = """
SELECT t.source, CAST(t.row_count AS BIGINT) AS row_count, c.column_count FROM (
  SELECT 0 AS p, 'listing_details' AS source, (SELECT count(*) FROM listing_details) AS row_count
  UNION ALL SELECT 1, 'listing_summaries', (SELECT count(*) FROM listing_summaries)
  UNION ALL SELECT 2, 'calendar_days', (SELECT count(*) FROM calendar_days)
  UNION ALL SELECT 3, 'review_details', (SELECT count(*) FROM review_details)
  UNION ALL SELECT 4, 'review_summaries', (SELECT count(*) FROM review_summaries)
  UNION ALL SELECT 5, 'neighbourhood_list', (SELECT count(*) FROM neighbourhood_list)
  UNION ALL SELECT 6, 'neighbourhood_shapes', (SELECT count(*) FROM neighbourhood_shapes)) t
JOIN (SELECT table_name, CAST(count(*) AS INTEGER) AS column_count FROM information_schema.columns GROUP BY 1) c
  ON c.table_name = t.source
ORDER BY t.p
"""

FINDINGS_SUMMARY = _CHAIN + f"""
, pairs AS (SELECT CAST(detailed_review_count AS DOUBLE) AS x, price AS y FROM enriched
            WHERE detailed_review_count IS NOT NULL AND price IS NOT NULL),
ranked AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                  rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM pairs),
rooms AS (SELECT room_type, {_r('median(price)')} AS m FROM enriched GROUP BY room_type),
areas AS (SELECT neighbourhood_cleansed AS n, {_r('median(price)')} AS m,
            {_r('100 * avg(estimated_occupancy_proxy)')} AS occ
          FROM enriched GROUP BY neighbourhood_cleansed HAVING count(DISTINCT id) >= 10)
SELECT finding, value FROM (
  SELECT 0 AS p, 'Median listing price' AS finding, CAST({_r('median(price)')} AS VARCHAR) AS value FROM enriched
  UNION ALL SELECT 1, 'Highest median-price room type',
    (SELECT printf('%s (%.2f)', room_type, m) FROM rooms WHERE m IS NOT NULL ORDER BY m DESC, room_type NULLS FIRST LIMIT 1)
  UNION ALL SELECT 2, 'Highest median-price neighbourhood with at least 10 listings',
    (SELECT printf('%s (%.2f)', n, m) FROM areas WHERE m IS NOT NULL ORDER BY m DESC, n NULLS FIRST LIMIT 1)
  UNION ALL SELECT 3, 'Highest occupancy-proxy neighbourhood with at least 10 listings',
    (SELECT printf('%s (%.2f%%)', n, occ) FROM areas WHERE occ IS NOT NULL ORDER BY occ DESC, n NULLS FIRST LIMIT 1)
  UNION ALL SELECT 4, 'Listings with detailed reviews',
    CAST({_r('100 * avg(CASE WHEN detailed_review_count > 0 THEN 1.0 ELSE 0.0 END)')} AS VARCHAR) || '%' FROM enriched
  UNION ALL SELECT 5, 'Review count and price Spearman correlation',
    CAST(round(corr(rx, ry), 4) AS VARCHAR) FROM ranked)
ORDER BY p
"""

FACT_LISTING_SNAPSHOT = _CHAIN + """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS listing_key,
  CAST(strftime(analysis_snapshot_date, '%Y%m%d') AS INTEGER) AS snapshot_date_key,
  price, minimum_nights, maximum_nights, number_of_reviews, review_scores_rating,
  availability_30, availability_60, availability_90, availability_365,
  estimated_occupancy_proxy, estimated_availability_rate, detailed_review_count, host_tenure_years,
  price_per_bedroom, price_per_guest,
  CASE WHEN host_tenure_years > 0 THEN detailed_review_count / host_tenure_years END AS reviews_per_host_year
FROM enriched
"""

FACT_CALENDAR = _CHAIN + """
, keys AS (SELECT id, row_number() OVER (ORDER BY id) AS listing_key FROM enriched)
SELECT CAST(k.listing_key AS BIGINT) AS listing_key, CAST(strftime(c.date, '%Y%m%d') AS INTEGER) AS date_key,
  c.available, c.minimum_nights, c.maximum_nights
FROM valid_calendar c JOIN keys k ON k.id = c.listing_id
"""

SERVING_LISTINGS = _CHAIN + """
, hosts AS (
  SELECT host_id, max(host_name) AS host_name, max(host_is_superhost) AS host_is_superhost,
    max(host_portfolio_size) AS host_portfolio_size, max(host_segment) AS host_segment
  FROM enriched WHERE host_id IS NOT NULL GROUP BY host_id)
SELECT e.id AS listing_id, e.name AS listing_name, e.property_type, e.room_type, e.accommodates, e.bedrooms,
  e.beds, e.latitude, e.longitude, e.record_source, e.has_detailed_record, h.host_id, h.host_name,
  h.host_is_superhost, h.host_portfolio_size, h.host_segment, e.neighbourhood_cleansed AS neighbourhood_name,
  e.price, e.minimum_nights, e.maximum_nights, e.number_of_reviews, e.review_scores_rating, e.availability_30,
  e.availability_60, e.availability_90, e.availability_365, e.estimated_occupancy_proxy,
  e.estimated_availability_rate, e.detailed_review_count, e.host_tenure_years, e.price_per_bedroom,
  e.price_per_guest,
  CASE WHEN e.host_tenure_years > 0 THEN e.detailed_review_count / e.host_tenure_years END AS reviews_per_host_year
FROM enriched e LEFT JOIN hosts h ON h.host_id = e.host_id
"""

MARKET_VIEW = """
WITH served AS (""" + SERVING_LISTINGS.strip() + """)
SELECT listing_id, listing_name, coalesce(property_type, 'Unknown') AS property_type,
  coalesce(room_type, 'Unknown') AS room_type, accommodates, bedrooms, beds, latitude, longitude, record_source,
  has_detailed_record, host_id, host_name, host_is_superhost, host_portfolio_size,
  coalesce(host_segment, 'Unknown') AS host_segment, coalesce(neighbourhood_name, 'Unknown') AS neighbourhood_name,
  price, minimum_nights, maximum_nights, number_of_reviews, review_scores_rating, availability_30, availability_60,
  availability_90, availability_365, estimated_occupancy_proxy, estimated_availability_rate, detailed_review_count,
  host_tenure_years, price_per_bedroom, price_per_guest, reviews_per_host_year,
  CASE WHEN host_is_superhost THEN 'Superhost' WHEN NOT host_is_superhost THEN 'Non-Superhost' ELSE 'Unknown' END
    AS superhost_status
FROM served
"""

FILTER_LISTINGS = """
SELECT * FROM (""" + MARKET_VIEW.strip() + """)
WHERE room_type IN ('Entire home/apt', 'Private room') AND (price BETWEEN 50 AND 300 OR price IS NULL)
"""

FILTERED_TOP_OCCUPANCY_AREAS = _VIEW + """
, a AS (SELECT neighbourhood_name, CAST(count(DISTINCT listing_id) AS BIGINT) AS listing_count,
        100 * avg(estimated_occupancy_proxy) AS occupancy_proxy_percentage FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occupancy_proxy_percentage DESC, neighbourhood_name) AS INTEGER) AS rank,
  neighbourhood_name, listing_count, occupancy_proxy_percentage
FROM a WHERE listing_count >= 10 AND occupancy_proxy_percentage IS NOT NULL
ORDER BY rank LIMIT 15
"""

BLOCKED_STRETCHES = "WITH" + _DETAILED + _CALENDAR + """
blocked AS (
  SELECT listing_id, date, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS stretch
  FROM valid_calendar WHERE NOT available
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights
FROM blocked GROUP BY listing_id, stretch
"""

LISTING_PRICE_HISTORY = f"""
WITH shown AS (
  SELECT id, {_date('last_scraped')} AS scraped, max({_price('price')}) AS price
  FROM listing_details WHERE id IS NOT NULL AND {_date('last_scraped')} IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER w AS place, lag(price) OVER w AS earlier FROM shown WINDOW w AS (PARTITION BY id ORDER BY scraped)
),
begun AS (SELECT * FROM numbered WHERE place = 1 OR price IS DISTINCT FROM earlier)
SELECT id, scraped AS valid_from, lead(scraped) OVER w AS valid_to, price, lead(scraped) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY id ORDER BY scraped)
"""

REVIEW_STREAM_INTAKE = "WITH" + _REVIEWS.split("rev_tagged AS")[0].rstrip().rstrip(",") + """
SELECT DISTINCT * FROM rev
WHERE id IS NOT NULL AND date IS NOT NULL
  AND (listing_id IN (SELECT id FROM listing_details) OR listing_id IN (SELECT id FROM listing_summaries))
"""

# Query name to oracle SQL, for every query restated above.
ORACLES = {
    "room_type_performance": ROOM_TYPE_PERFORMANCE,
    "market_overview": MARKET_OVERVIEW,
    "host_segment_summary": HOST_SEGMENT_SUMMARY,
    "superhost_comparison": SUPERHOST_COMPARISON,
    "price_by_review_volume": PRICE_BY_REVIEW_VOLUME,
    "minimum_nights_by_room_type": MINIMUM_NIGHTS_BY_ROOM_TYPE,
    "listing_source_coverage": LISTING_SOURCE_COVERAGE,
    "neighbourhood_market_summary": NEIGHBOURHOOD_MARKET_SUMMARY,
    "top_hosts_by_listing_count": TOP_HOSTS_BY_LISTING_COUNT,
    "host_market_concentration": HOST_MARKET_CONCENTRATION,
    "calendar_summary": CALENDAR_SUMMARY,
    "review_summary": REVIEW_SUMMARY,
    "completeness_report": COMPLETENESS_REPORT,
    "clean_calendar": CLEAN_CALENDAR,
    "clean_reviews": CLEAN_REVIEWS,
    "clean_neighbourhoods": CLEAN_NEIGHBOURHOODS,
    "date_ranges": DATE_RANGES,
    "calendar_coverage": CALENDAR_COVERAGE,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS,
    "relationship_checks": RELATIONSHIP_CHECKS,
    "key_set_diff": KEY_SET_DIFF,
    "summary_only_listings": SUMMARY_ONLY_LISTINGS,
    "same_day_reviews": SAME_DAY_REVIEWS,
    "quarantine_reasons": QUARANTINE_REASONS,
    "monthly_availability": MONTHLY_AVAILABILITY,
    "monthly_review_activity": MONTHLY_REVIEW_ACTIVITY,
    "dim_date": DIM_DATE,
    "dim_host": DIM_HOST,
    "dim_neighbourhood": DIM_NEIGHBOURHOOD,
    "dim_listing": DIM_LISTING,
    "fact_reviews": FACT_REVIEWS,
    "host_level_ratings": HOST_LEVEL_RATINGS,
    "validate_calendar": VALIDATE_CALENDAR,
    "validate_reviews": VALIDATE_REVIEWS,
    "neighbourhood_summary": NEIGHBOURHOOD_SUMMARY,
    "group_summary": GROUP_SUMMARY,
    "enrichment_coverage": ENRICHMENT_COVERAGE,
    "value_counts": VALUE_COUNTS,
    "numeric_describe": NUMERIC_DESCRIBE,
    "column_overlap": COLUMN_OVERLAP,
    "raw_ingest": RAW_INGEST,
    "fact_listing_snapshot": FACT_LISTING_SNAPSHOT,
    "fact_calendar": FACT_CALENDAR,
    "serving_listings": SERVING_LISTINGS,
    "blocked_stretches": BLOCKED_STRETCHES,
    "listing_price_history": LISTING_PRICE_HISTORY,
    "review_stream_intake": REVIEW_STREAM_INTAKE,
}
