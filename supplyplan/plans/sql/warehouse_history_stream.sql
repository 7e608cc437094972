-- uses: pallet_occupancy
-- Draining the whole table as a stream gives the same history as one batch run.
SELECT * FROM pallet_occupancy
