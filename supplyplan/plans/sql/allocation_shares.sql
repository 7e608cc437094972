-- Share of each booth in a label's batches, in percent; cells that are no number, or 0, give none.
SELECT DISTINCT name AS label, resource AS booth, try_cast(share AS DOUBLE) * 100.0 AS pct
FROM capacity_sheets WHERE sheet = 'share' AND try_cast(share AS DOUBLE) > 0
