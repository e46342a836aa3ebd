-- Share of auctions won at each price, lost bids counting as open up to their own price.
WITH bids AS (
  SELECT adplatformproviderid, iswin = 1 AND adorderid <> 0 AS won,
    CASE WHEN iswin = 1 AND adorderid <> 0 THEN winprice ELSE bidprice END AS price
  FROM ad_log WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1
), steps AS (
  SELECT p.adplatformproviderid, p.price,
    (SELECT count(*) FROM bids b WHERE b.adplatformproviderid = p.adplatformproviderid AND b.won AND b.price = p.price) AS d,
    (SELECT count(*) FROM bids b WHERE b.adplatformproviderid = p.adplatformproviderid AND NOT isnan(b.price) AND b.price >= p.price) AS n
  FROM (SELECT DISTINCT adplatformproviderid, price FROM bids WHERE won AND NOT isnan(price)) p
)
SELECT adplatformproviderid, price,
  1 - product(1 - d / n) OVER (PARTITION BY adplatformproviderid ORDER BY price) AS win_rate
FROM steps
