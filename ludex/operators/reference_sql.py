"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent statement of one query's result over the
catalogue tables registered as views under their own names.  Tests run it
with DuckDB and compare with the Spark result.  Exact means use integer
arithmetic (DuckDB's ``avg`` returns a double): ``(2*|s|*10^k + n) // (2n)``
rounds half away from zero.  Name groups use ``lower(strip_accents(x))``,
which equals the case- and accent-folded key on the catalogue's text.
"""

from __future__ import annotations


def _mean_int(x: str) -> str:
    """Exact mean of an integer column, decimal(23,4), half away from zero."""
    s = f"sum({x})::HUGEINT"
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs({s}) * 10000 + count({x})) // (2 * nullif(count({x}), 0)))"
        f" AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(23,4))"
    )


def _mean_cents(x: str) -> str:
    """Exact mean of a two-decimal column, decimal(23,6), half away from zero."""
    s = f"CAST(sum({x}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs({s}) * 10000 + count({x})) // (2 * nullif(count({x}), 0)))"
        f" AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(23,6))"
    )


def _fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


_ROI = (
    "CASE WHEN dev_budget_usd IS NULL OR dev_budget_usd = 0 THEN CAST(0 AS DECIMAL(10,2)) "
    "WHEN revenue_est_usd IS NULL THEN NULL "
    "ELSE CAST(CAST(sign(revenue_est_usd - dev_budget_usd) * sign(dev_budget_usd) * "
    "((2 * abs(CAST(revenue_est_usd AS HUGEINT) - dev_budget_usd) * 10000 + abs(dev_budget_usd)) "
    "// (2 * abs(dev_budget_usd))) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(10,2)) END"
)

GAME_SUMMARY = """
SELECT g.game_id, g.title, g.release_date, g.base_price_usd, g.metacritic_score, g.user_review_pct,
       g.revenue_est_usd, g.copies_sold_est, g.award_count, d.name AS developer_name, d.team_size,
       p.name AS publisher_name, p.tier AS publisher_tier, e.name AS engine_name, e.typical_scale AS engine_scale
FROM game g
JOIN developer d ON g.developer_id = d.developer_id
JOIN publisher p ON g.publisher_id = p.publisher_id
LEFT JOIN game_engine e ON g.engine_id = e.engine_id
"""

GENRE_PERFORMANCE = f"""
SELECT min(gr.name) AS genre, count(*) AS game_count,
       {_mean_int('g.revenue_est_usd')} AS avg_revenue,
       {_mean_int('g.metacritic_score')} AS avg_score,
       {_mean_cents('g.user_review_pct')} AS avg_user_review,
       {_mean_cents('g.base_price_usd')} AS avg_price
FROM game_genre gg
JOIN genre gr ON gg.genre_id = gr.genre_id
JOIN game g ON gg.game_id = g.game_id
WHERE gg.is_primary
GROUP BY {_fold('gr.name')}
"""

PUBLISHER_IMPACT = f"""
SELECT p.name AS publisher_name, p.tier, count(*) AS total_games,
       {_mean_int('g.revenue_est_usd')} AS avg_revenue,
       {_mean_int('g.metacritic_score')} AS avg_score,
       {_mean_int('g.copies_sold_est')} AS avg_copies
FROM game g JOIN publisher p ON g.publisher_id = p.publisher_id
GROUP BY p.publisher_id, p.name, p.tier
"""

ENGINE_PERFORMANCE = f"""
SELECT e.name AS engine_name, e.license_type, e.typical_scale, count(*) AS game_count,
       {_mean_cents('g.base_price_usd')} AS avg_price,
       {_mean_int('g.metacritic_score')} AS avg_score,
       {_mean_int('g.revenue_est_usd')} AS avg_revenue
FROM game g JOIN game_engine e ON g.engine_id = e.engine_id
GROUP BY e.engine_id, e.name, e.license_type, e.typical_scale
"""

DLC_MONETIZATION = f"""
SELECT g.title, p.tier AS publisher_tier, count(d.dlc_id) AS dlc_count,
       CAST(sum(d.price_usd) AS DECIMAL(16,2)) AS total_dlc_value,
       {_mean_cents('d.price_usd')} AS avg_dlc_price,
       g.user_review_pct
FROM game g
JOIN publisher p ON g.publisher_id = p.publisher_id
LEFT JOIN dlc d ON d.game_id = g.game_id
GROUP BY g.game_id, g.title, p.tier, g.user_review_pct
"""

PLATFORM_PRICING = """
SELECT g.title, pl.name AS platform_name, l.price_usd, l.is_exclusive, l.subscription_included
FROM listing l
JOIN game g ON l.game_id = g.game_id
JOIN platform pl ON l.platform_id = pl.platform_id
"""

GAME_ROI = f"SELECT game_id, {_ROI} AS roi FROM game"

CLASSIFY_TIER = """
WITH s AS (
  SELECT g.game_id, p.publisher_id IS NOT NULL AS known,
    CASE WHEN g.dev_budget_usd >= 100000000 THEN 40 WHEN g.dev_budget_usd >= 10000000 THEN 30
         WHEN g.dev_budget_usd >= 1000000 THEN 15 WHEN g.dev_budget_usd >= 100000 THEN 7 ELSE 0 END AS b,
    CASE WHEN g.team_size_at_launch >= 300 THEN 25 WHEN g.team_size_at_launch >= 100 THEN 20
         WHEN g.team_size_at_launch >= 50 THEN 14 WHEN g.team_size_at_launch >= 15 THEN 7
         WHEN g.team_size_at_launch >= 3 THEN 3 ELSE 0 END AS t,
    CASE p.tier WHEN 'MAJOR' THEN 20 WHEN 'MID' THEN 12 WHEN 'INDIE_LABEL' THEN 5 ELSE 0 END AS p,
    CASE WHEN g.revenue_est_usd >= 500000000 THEN 15 WHEN g.revenue_est_usd >= 50000000 THEN 12
         WHEN g.revenue_est_usd >= 5000000 THEN 7 WHEN g.revenue_est_usd >= 500000 THEN 3 ELSE 0 END AS r
  FROM game g LEFT JOIN publisher p ON g.publisher_id = p.publisher_id
), k AS (
  SELECT game_id, CASE WHEN known THEN b ELSE 0 END AS b, CASE WHEN known THEN t ELSE 0 END AS t,
         CASE WHEN known THEN p ELSE 0 END AS p, CASE WHEN known THEN r ELSE 0 END AS r FROM s
)
SELECT game_id,
  CASE WHEN b + t + p + r >= 70 THEN 'AAA' WHEN b + t + p + r >= 40 THEN 'AA'
       WHEN b + t + p + r >= 15 THEN 'INDIE' ELSE 'HOBBYIST' END AS tier,
  CAST(b + t + p + r AS INTEGER) AS total_score, CAST(b AS INTEGER) AS budget_score, CAST(t AS INTEGER) AS team_score,
  CAST(p AS INTEGER) AS publisher_score, CAST(r AS INTEGER) AS revenue_score
FROM k
"""

RELEASED_BETWEEN = """
SELECT game_id, title, release_date FROM game
WHERE release_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

TOP_RATED = """
SELECT CAST(row_number() OVER (ORDER BY metacritic_score DESC, game_id) AS INTEGER) AS rank,
       game_id, title, metacritic_score
FROM game WHERE metacritic_score >= 90
ORDER BY metacritic_score DESC, game_id LIMIT 100
"""

RELEASE_CALENDAR = f"""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, CAST(month(release_date) AS INTEGER) AS release_month,
       count(*) AS games, count(*) FILTER (WHERE is_free_to_play) AS free_games,
       count(*) FILTER (WHERE early_access) AS early_access_games,
       {_mean_cents('base_price_usd')} AS avg_price
FROM game WHERE release_date IS NOT NULL
GROUP BY 1, 2
"""

MONETIZATION_PERFORMANCE = f"""
SELECT monetization_model, count(*) AS games, count(*) FILTER (WHERE is_free_to_play) AS free_games,
       {_mean_int('revenue_est_usd')} AS avg_revenue,
       {_mean_cents('user_review_pct')} AS avg_user_review,
       {_mean_cents('base_price_usd')} AS avg_price
FROM game GROUP BY monetization_model
"""

SUBSCRIPTION_DAY1_EFFECT = f"""
SELECT on_subscription_day1, count(*) AS games,
       {_mean_cents('user_review_pct')} AS avg_user_review,
       {_mean_int('metacritic_score')} AS avg_score,
       {_mean_int('revenue_est_usd')} AS avg_revenue,
       {_mean_int('peak_ccu')} AS avg_peak_ccu
FROM game GROUP BY on_subscription_day1
"""

DLC_HEAVY_GAMES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, g.game_id) AS INTEGER) AS rank,
       g.game_id, g.title, count(*) AS dlc_count, count(d.price_usd) AS priced_dlc,
       CAST(sum(d.price_usd) AS DECIMAL(16,2)) AS total_dlc_value
FROM dlc d JOIN game g ON d.game_id = g.game_id
GROUP BY g.game_id, g.title
ORDER BY dlc_count DESC, g.game_id LIMIT 100
"""

DUPLICATE_TITLES = f"""
SELECT min(title) AS title, count(*) AS game_count, min(game_id) AS first_game_id,
       count(DISTINCT title) AS spellings
FROM game GROUP BY {_fold('title')} HAVING count(*) >= 2
"""

NAMESAKE_STUDIOS = f"""
SELECT min(d.name) AS name, count(*) AS developers, CAST(coalesce(sum(n.games), 0) AS BIGINT) AS games
FROM developer d
LEFT JOIN (SELECT developer_id, count(*) AS games FROM game GROUP BY developer_id) n
  ON d.developer_id = n.developer_id
GROUP BY {_fold('d.name')} HAVING count(*) >= 2
"""

ROI_BY_PUBLISHER_TIER = f"""
WITH r AS (SELECT g.*, p.tier, {_ROI} AS roi FROM game g JOIN publisher p ON g.publisher_id = p.publisher_id)
SELECT tier, count(*) AS games, CAST(sum(revenue_est_usd) AS BIGINT) AS total_revenue,
       CAST(sum(dev_budget_usd) AS BIGINT) AS total_budget, {_mean_cents('roi')} AS avg_roi
FROM r GROUP BY tier
"""

INTAKE_BATCH_SUMMARY = """
WITH r AS (
  SELECT batch_id, record_id, count(*) AS copies, any_value(game_id) AS game_id,
         max(epoch_us(received_at) - epoch_us(changed_at)) AS delay
  FROM game_intake GROUP BY batch_id, record_id
)
SELECT batch_id, count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE delay > 86400000000) AS late_records,
       count(*) FILTER (WHERE game_id IS NULL) AS new_games,
       count(*) FILTER (WHERE game_id IS NOT NULL) AS patches,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY batch_id
"""

DLC_ATTACH_RATE_BY_GENRE = f"""
WITH pairs AS (
  SELECT DISTINCT {_fold('gr.name')} AS k, gg.game_id
  FROM game_genre gg JOIN genre gr ON gg.genre_id = gr.genre_id JOIN game g ON gg.game_id = g.game_id
), counts AS (SELECT game_id, count(*) AS n FROM dlc GROUP BY game_id),
spelling AS (
  SELECT {_fold('gr.name')} AS k, min(gr.name) AS genre
  FROM genre gr WHERE gr.genre_id IN (SELECT genre_id FROM game_genre) GROUP BY 1
)
SELECT s.genre, count(*) AS games, count(c.n) AS games_with_dlc,
       CAST(count(c.n) AS DOUBLE) / count(*) AS attach_rate,
       {_mean_int('coalesce(c.n, 0)')} AS avg_dlc_per_game
FROM pairs p LEFT JOIN counts c ON p.game_id = c.game_id JOIN spelling s ON p.k = s.k
GROUP BY s.genre
"""

ENGINE_ADOPTION_BY_YEAR = """
WITH per AS (
  SELECT g.engine_id, CAST(year(g.release_date) AS INTEGER) AS release_year, e.name AS engine_name, count(*) AS games
  FROM game g JOIN game_engine e ON g.engine_id = e.engine_id
  WHERE g.release_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT engine_id, release_year, engine_name, games,
       CAST(games AS DOUBLE) / sum(games) OVER (PARTITION BY release_year) AS share
FROM per
"""

PUBLISHER_TIER_MARKET_SHARE = """
WITH per AS (
  SELECT CAST(year(g.release_date) AS INTEGER) AS release_year, p.tier, count(*) AS games,
         CAST(sum(g.revenue_est_usd) AS BIGINT) AS revenue
  FROM game g JOIN publisher p ON g.publisher_id = p.publisher_id
  WHERE g.release_date IS NOT NULL AND g.revenue_est_usd IS NOT NULL GROUP BY 1, 2
)
SELECT release_year, tier, games, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY release_year) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY release_year) END AS revenue_share
FROM per
"""

DLC_RELEASE_LAG = f"""
WITH lags AS (
  SELECT d.dlc_type, CAST(d.release_date - g.release_date AS BIGINT) AS lag
  FROM dlc d JOIN game g ON d.game_id = g.game_id
  WHERE d.release_date IS NOT NULL AND g.release_date IS NOT NULL
)
SELECT dlc_type, count(*) AS addons, {_mean_int('lag')} AS avg_lag_days,
       CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY dlc_type
"""

DEVELOPER_PORTFOLIO = f"""
WITH tiers AS ({CLASSIFY_TIER})
SELECT g.developer_id, d.name, count(*) AS games, count(*) FILTER (WHERE t.tier = 'AAA') AS aaa_games,
       {_mean_int('g.metacritic_score')} AS avg_score, CAST(sum(g.revenue_est_usd) AS BIGINT) AS total_revenue,
       min(g.release_date) AS first_release, max(g.release_date) AS last_release
FROM game g JOIN developer d ON g.developer_id = d.developer_id JOIN tiers t ON g.game_id = t.game_id
GROUP BY g.developer_id, d.name
"""

PLATFORM_CATALOG_STATS = f"""
WITH l AS (
  SELECT l.*, g.base_price_usd,
         l.price_usd IS NOT NULL AND g.base_price_usd IS NOT NULL AND l.price_usd <> g.base_price_usd AS differs
  FROM listing l JOIN game g ON l.game_id = g.game_id
)
SELECT p.platform_id, p.name, count(*) AS listings,
       count(*) FILTER (WHERE l.is_exclusive) AS exclusives,
       count(*) FILTER (WHERE l.subscription_included) AS subscription_listings,
       count(*) FILTER (WHERE l.differs) AS priced_differently,
       {_mean_cents('CASE WHEN l.differs THEN l.price_usd - l.base_price_usd END')} AS avg_gap
FROM l JOIN platform p ON l.platform_id = p.platform_id
GROUP BY p.platform_id, p.name
"""

FUNDING_PERFORMANCE = f"""
WITH r AS (SELECT *, {_ROI} AS roi FROM game)
SELECT funding_source, count(*) AS games, {_mean_int('dev_budget_usd')} AS avg_budget,
       {_mean_int('revenue_est_usd')} AS avg_revenue, {_mean_cents('roi')} AS avg_roi
FROM r GROUP BY funding_source
"""

ROI_BY_GENRE = f"""
WITH r AS (SELECT game_id, {_ROI} AS roi FROM game)
SELECT min(gr.name) AS genre, count(*) AS links, {_mean_cents('r.roi')} AS avg_roi,
       CASE WHEN count(r.roi) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE r.roi < 0) AS DOUBLE) / count(r.roi) END AS loss_share
FROM game_genre gg JOIN genre gr ON gg.genre_id = gr.genre_id JOIN r ON gg.game_id = r.game_id
GROUP BY {_fold('gr.name')}
"""

TIER_MIX_BY_GENRE = f"""
WITH tiers AS ({CLASSIFY_TIER})
SELECT min(gr.name) AS genre, t.tier, count(*) AS links
FROM game_genre gg JOIN genre gr ON gg.genre_id = gr.genre_id JOIN tiers t ON gg.game_id = t.game_id
WHERE gg.is_primary
GROUP BY {_fold('gr.name')}, t.tier
"""

TOP_GAMES_PER_GENRE = f"""
WITH spelling AS (
  SELECT {_fold('gr.name')} AS k, min(gr.name) AS genre
  FROM game_genre gg JOIN genre gr ON gg.genre_id = gr.genre_id GROUP BY 1
), pairs AS (
  SELECT DISTINCT {_fold('gr.name')} AS k, gg.game_id
  FROM game_genre gg JOIN genre gr ON gg.genre_id = gr.genre_id
), ranked AS (
  SELECT p.k, g.game_id, g.title, g.revenue_est_usd,
         row_number() OVER (PARTITION BY p.k ORDER BY g.revenue_est_usd DESC, g.game_id) AS rank
  FROM pairs p JOIN game g ON p.game_id = g.game_id WHERE g.revenue_est_usd IS NOT NULL
)
SELECT s.genre, CAST(r.rank AS INTEGER) AS rank, r.game_id, r.title, r.revenue_est_usd
FROM ranked r JOIN spelling s ON r.k = s.k WHERE r.rank <= 10
"""

PROPAGATE_SUBSCRIPTION = """
SELECT g.game_id,
       CASE WHEN EXISTS (SELECT 1 FROM listing l WHERE l.game_id = g.game_id AND l.subscription_included)
            THEN TRUE ELSE g.on_subscription_day1 END AS on_subscription_day1
FROM game g
"""

CHECK_SCORE_RANGE = """
SELECT DISTINCT record_id, metacritic_score, 'Metacritic score must be between 0 and 100' AS message
FROM game_intake WHERE metacritic_score IS NOT NULL AND (metacritic_score < 0 OR metacritic_score > 100)
"""

GAME_LIFECYCLE = """
with days as (
    select game_id, release_date as day from game
    union select game_id, platform_release_date from listing
    union select game_id, release_date from dlc
),
gaps as (
    select game_id, day, day - lag(day) over (partition by game_id order by day) as gap from days where day is not null
)
select
    g.game_id,
    (select count(distinct platform_id) from listing l where l.game_id = g.game_id) as platforms,
    (select count(*) from dlc d where d.game_id = g.game_id) as addons,
    min(day) as first_release,
    max(day) as last_release,
    cast(max(day) - min(day) as integer) as active_days,
    cast(max(gap) as integer) as longest_gap_days
from game g left join gaps using (game_id)
group by g.game_id
"""
