-- Bid and win flags per log row, with spend and cost of winning rows in currency units.
SELECT sessionid,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS bids,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS wins,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
       THEN winprice / 1000.0 ELSE 0.0 END AS ad_spend,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
       THEN adpayment / 1000.0 ELSE 0.0 END AS ad_cost
FROM ad_log
