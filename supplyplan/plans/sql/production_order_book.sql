-- uses: reportable_book
SELECT DISTINCT plant, order_no, order_type, material, description, quantity, start_date, end_date, line_codes,
       start_fiscal_year, start_fiscal_period, end_fiscal_year, end_fiscal_period
FROM reportable_book
