-- uses: valuation_ledger
-- Value of the ledger's period beside budget and latest estimate of its quarter, per product group and budget bucket.
SELECT p.period_key, p.fiscal_year, p.quarter, group_code, bucket, actual, budget, estimate,
       (actual - budget)::DECIMAL(38,8) AS budget_gap, (actual - estimate)::DECIMAL(38,8) AS estimate_gap
FROM (SELECT coalesce(a.group_code, b.group_code) AS group_code, coalesce(a.bucket, b.bucket) AS bucket,
             coalesce(a.actual, 0)::DECIMAL(38,8) AS actual, coalesce(b.budget, 0)::DECIMAL(38,8) AS budget,
             coalesce(b.estimate, 0)::DECIMAL(38,8) AS estimate
      FROM (SELECT group_code, bucket, sum(value) AS actual
            FROM (SELECT *, CASE WHEN inventory_type = 'DISTRESSED' THEN 'Distressed'
                                 WHEN item_type IN ('NON PPM', 'PPM', 'Inact RM', 'ZMPS') THEN 'ZPAK/ZRAW'
                                 WHEN item_type = 'Semi Finished' THEN 'WIP' ELSE item_type END AS bucket
                  FROM valuation_ledger) v GROUP BY ALL) a
      FULL JOIN (SELECT group_code, bucket, sum(amount) FILTER (WHERE version = 'BU') AS budget,
                        sum(amount) FILTER (WHERE version = 'LE') AS estimate
                 FROM inventory_budget
                 WHERE (fiscal_year, quarter) IN (SELECT (fiscal_year, quarter) FROM valuation_ledger) GROUP BY ALL) b
        ON a.group_code IS NOT DISTINCT FROM b.group_code AND a.bucket IS NOT DISTINCT FROM b.bucket) c
CROSS JOIN (SELECT DISTINCT period_key, fiscal_year, quarter FROM valuation_ledger) p
