-- Articles, median shares and mean log shares per channel and weekday; an address counts once.
WITH channels AS (
    UNPIVOT (SELECT row_number() OVER () AS n, * FROM news_articles WHERE shares >= 0)
    ON COLUMNS('data_channel_is_.*') INTO NAME channel VALUE flag
),
weekdays AS (
    UNPIVOT (SELECT n, COLUMNS('weekday_is_.*') FROM
             (SELECT row_number() OVER () AS n, * FROM news_articles WHERE shares >= 0))
    ON COLUMNS('weekday_is_.*') INTO NAME weekday VALUE flag
),
articles AS (SELECT row_number() OVER () AS n, url, shares FROM news_articles WHERE shares >= 0),
placed AS (
    SELECT a.url, a.shares, a.n, coalesce(replace(c.channel, 'data_channel_is_', ''), 'none') AS channel,
           coalesce(replace(w.weekday, 'weekday_is_', ''), 'none') AS weekday
    FROM articles a
    LEFT JOIN (SELECT n, channel FROM channels WHERE flag = 1) c USING (n)
    LEFT JOIN (SELECT n, weekday FROM weekdays WHERE flag = 1) w USING (n)
),
counted AS (
    SELECT channel, weekday, max(shares) AS shares
    FROM placed GROUP BY channel, weekday, url, CASE WHEN url IS NULL THEN n END
)
SELECT channel, weekday, count(*) AS articles, quantile_disc(shares, 0.5) AS median_shares,
       avg(ln(1 + shares)) AS mean_log_shares
FROM counted GROUP BY channel, weekday
