-- uses: labelled_model, allocation_shares
-- Each labelled batch line once per booth of its label, batches rounded up per booth; volume rounded up.
SELECT m.label, m.year, m.scenario, m.profit_centre, m.material, m.line, m.volume_k, m.lot_size, m.yield_pct,
       m.batches, s.booth, s.pct,
       coalesce(ceil(round_even(m.batches::DOUBLE * s.pct / 100.0 * 1e6, 0) / 1e6), 0)::BIGINT AS allocated_batches,
       ceil(round_even(m.volume_k::DOUBLE * 1e6, 0) / 1e6)::BIGINT AS volume_up
FROM labelled_model m LEFT JOIN allocation_shares s ON s.label = m.label
