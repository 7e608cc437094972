-- Lowest fiscal period (calendar month) of each ISO week from the ISO year of as_of on.
SELECT year_week, fiscal_year, fiscal_period FROM (
  SELECT (isoyear(d) * 100 + week(d))::INTEGER AS year_week, year(d)::INTEGER AS fiscal_year,
         month(d)::INTEGER AS fiscal_period,
         row_number() OVER (PARTITION BY isoyear(d) * 100 + week(d) ORDER BY month(d), year(d)) AS rn
  FROM (SELECT unnest(generate_series(DATE '2025-12-29', DATE '2027-07-19', INTERVAL 1 DAY))::DATE AS d) days
) t WHERE rn = 1
