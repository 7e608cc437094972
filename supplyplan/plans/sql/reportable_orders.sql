-- uses: reportable_book
SELECT plant, order_no, order_type, material, description, quantity, start_date, end_date, line_codes FROM reportable_book
