-- uses: valuation_ledger
-- With no inventory budget delivered, every distinct ledger key is a gap.
SELECT DISTINCT fiscal_year, group_code,
       CASE WHEN item_type IN ('NON PPM', 'PPM', 'Inact RM', 'ZMPS') THEN 'ZPAK/ZRAW'
            WHEN item_type = 'Semi Finished' THEN 'WIP' ELSE item_type END AS bucket
FROM valuation_ledger
