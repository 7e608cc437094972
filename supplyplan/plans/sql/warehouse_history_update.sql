-- uses: pallet_occupancy
-- A first run over an empty history takes every selected file once.
SELECT * FROM pallet_occupancy
